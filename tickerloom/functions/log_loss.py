"""Per-batch partial sums of a weighted log loss and its derivatives."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class LogLoss(NamedTuple):
    """Log loss of a linear model on ``(columns - centres) / scales`` with a 0/1 label ``y``.

    ``weights`` and ``targets`` hold one value per class. If ``dates`` is set, only rows in that
    inclusive date range are used.
    """

    columns: Sequence[str]
    centres: Sequence[float] = (0.0,)
    scales: Sequence[float] = (1.0,)
    weights: Sequence[float] = (1.0, 1.0)
    targets: Sequence[float] = (0.0, 1.0)
    dates: tuple[date, date] | None = None

    def sums(self, batch: pa.RecordBatch, points: np.ndarray) -> np.ndarray:
        """Return the loss at each of ``points``, then the gradient and Hessian at the first.

        Each point is a coefficient vector with the intercept last.
        """
        if self.dates:
            start, end = self.dates
            day = batch["date"]
            batch = batch.filter(
                pc.and_(pc.greater_equal(day, start), pc.less_equal(day, end))
            )
        raw = np.column_stack([batch[name].to_numpy() for name in self.columns])
        features = np.c_[(raw - self.centres) / self.scales, np.ones(len(batch))]
        weights, targets = np.array([self.weights, self.targets])[
            :, batch["y"].to_numpy()
        ]
        log_odds = points @ features.T
        probabilities = (1 + np.tanh(log_odds[0] / 2)) / 2
        scaled_features = (
            features * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        return np.r_[
            (np.logaddexp(0, log_odds) - targets * log_odds) @ weights,
            (weights * (probabilities - targets)) @ features,
            (scaled_features.T @ scaled_features).ravel(),
        ]
