"""Per-batch partial sums of the smoothed hinge loss and its derivatives."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.functions.kernels import Coordinates, Embedding
from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough that the embedded rows stay in the CPU cache while all models use them.
_BATCH_ROWS = 2500
# Beyond this many smoothing widths from the hinge point, the smoothed loss equals the exact loss
# in double precision.
_MARGIN_CUTOFF = 38


class Examples(NamedTuple):
    """Each row's embedded features, class sign (-1 or 1), class weight and fold."""

    values: Coordinates
    signs: np.ndarray
    weights: np.ndarray
    parts: np.ndarray


class FeatureMapper(NamedTuple):
    """Embeds ``(columns - centres) / scales``. ``weights`` holds one weight per class."""

    columns: Sequence[str]
    centres: Sequence[float]
    scales: Sequence[float]
    weights: Sequence[float]
    embed: Embedding

    def examples(self, batch: pa.RecordBatch) -> Iterator[Examples]:
        """Yield chunks of examples from rows with a 0/1 label ``y`` and a fold ID ``part``."""
        raw = np.column_stack([batch[name].to_numpy() for name in self.columns])
        z_scores = (raw - self.centres) / self.scales
        y = batch["y"].to_numpy()
        fields = 2.0 * y - 1, np.take(self.weights, y), batch["part"].to_numpy()
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = slice(start, start + _BATCH_ROWS)
            yield Examples(
                Coordinates(z_scores[chunk], self.embed),
                *(field[chunk] for field in fields)
            )


def hinge_sums(
    examples: Examples,
    point: np.ndarray,
    step: np.ndarray,
    shares: np.ndarray,
    width: float,
    without_part: int,
) -> np.ndarray:
    """Sum the smoothed hinge loss and its derivatives, excluding the fold ``without_part``.

    The hinge is smoothed over about ``width``. ``point`` holds the weights, then the intercept, and
    ``shares`` holds the line search step sizes in descending order.

    The result starts with the loss at ``point + size * step`` for each step size, followed by the
    duality gap (the exact hinge minus the dual bound from the smoothed one), the gradient and the
    Hessian at the first step size.
    """
    features, signs = examples.values, examples.signs
    weights = examples.weights * (examples.parts != without_part)
    search_line = np.array([point, step])
    margins, deltas = (
        features.products(search_line[:, :-1]) + search_line[:, -1:]
    ) * signs
    slack = 1 - margins
    cutoff = _MARGIN_CUTOFF * width
    first_slack = slack - shares[0] * deltas
    last_slack = slack - shares[-1] * deltas

    # For rows that stay far from the hinge point, the loss is zero or linear in the step size.
    is_linear = np.minimum(first_slack, last_slack) >= cutoff
    near_idx = np.flatnonzero(
        ~is_linear & (np.maximum(first_slack, last_slack) > -cutoff)
    )
    slacks = slack[near_idx] - shares[:, None] * deltas[near_idx]
    linear_weights = weights * is_linear
    smoothing = width * np.log1p(np.exp(np.minimum(np.abs(slacks), cutoff) / -width))
    losses = (np.maximum(slacks, 0) + smoothing) @ weights[near_idx]

    sigmoid = (1 + np.tanh(first_slack / (2 * width))) / 2
    slopes = -weights * sigmoid * signs
    curvature = weights * sigmoid * (1 - sigmoid) / width
    active_idx = np.flatnonzero(curvature)
    scaled_features = features.take(active_idx)
    sqrt_curvature = np.sqrt(curvature[active_idx])
    scaled_features *= sqrt_curvature[:, None]
    hessian = np.empty((len(point), len(point)))
    hessian[:-1, :-1] = scaled_features.T @ scaled_features
    hessian[-1] = hessian[:, -1] = np.append(
        sqrt_curvature @ scaled_features, sqrt_curvature @ sqrt_curvature
    )
    return np.concatenate(
        [
            losses + linear_weights @ slack - shares * (linear_weights @ deltas),
            [(np.maximum(first_slack, 0) - sigmoid * first_slack) @ weights],
            features.weighted_sum(slopes),
            [slopes.sum()],
            hessian.ravel(),
        ]
    )
