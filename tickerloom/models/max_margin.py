"""A linear SVM solver using Newton's method on a smoothed hinge loss.

The hinge loss is non-smooth, so MLlib's quasi-Newton solver needs hundreds of passes over the data.
Smoothing the hinge and gradually shrinking the smoothing width reaches the optimum in a few dozen
passes, with convergence certified by the duality gap.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np

from tickerloom.functions.hinge import hinge_sums
from tickerloom.models.passes import AggregationRequest, Solver

_STEP_SIZES = 0.5 ** np.arange(14)
_WIDTH_SHRINK_FACTOR = 6
# Keeps the Hessian invertible when no row is near the margin.
_DAMPING = 1e-6


class Hyperplane(NamedTuple):
    """A linear SVM solution. ``width`` is the hinge smoothing width when the solver stopped."""

    weights: np.ndarray
    intercept: float
    converged: bool
    width: float = 0.5


def make_solver(
    initial: Hyperplane, without_part: int, c: float, tolerance: float, max_passes: int
) -> Solver[Hyperplane]:
    """Minimise ``||w||^2 / 2 + c * weighted hinge loss``, holding out part ``without_part``.

    The result is ``converged`` if its objective is within relative ``tolerance`` of the minimum.
    """
    penalty_mask = np.append(np.ones_like(initial.weights), 0)
    params = np.append(initial.weights, initial.intercept)
    step = np.zeros_like(penalty_mask)
    width = initial.width
    objective = math.inf
    last_optimum = None
    for _ in range(max_passes):
        candidates = params + _STEP_SIZES[:, None] * step
        line_search_args = {"point": params, "step": step, "shares": _STEP_SIZES}
        agg_fn = partial(
            hinge_sums, **line_search_args, width=width, without_part=without_part
        )
        sums = yield AggregationRequest(
            agg_fn, (len(candidates), 1, len(params), len(params) ** 2)
        )
        losses, (smoothing_gap,), gradient, hessian = (c * total for total in sums)
        objectives = losses + candidates**2 @ penalty_mask / 2
        if objectives[0] > (objective + objectives.min()) / 2:
            # Backtrack: the full step achieves less than half the improvement of a shorter one.
            params = candidates[objectives.argmin()]
            step = 0 * step
            objective = math.inf
            continue
        params = candidates[0]
        objective = objectives[0]
        gradient = gradient + penalty_mask * candidates[0]
        hessian = hessian.reshape(len(params), -1) + np.diag(penalty_mask + _DAMPING)
        step = -np.linalg.solve(hessian, gradient)
        duality_gap = (
            smoothing_gap
            + gradient**2 @ penalty_mask / 2
            + abs(gradient[-1]) * (1 + abs(params[-1]))
        )
        if duality_gap <= tolerance * objective:
            return Hyperplane(params[:-1], float(params[-1]), True, width)
        if (
            -gradient @ step < smoothing_gap / 10
            and smoothing_gap > tolerance * objective / 2
        ):
            # The optimum is roughly linear in the width, so extrapolate to predict the next one.
            params = params + step
            step = (
                0 * step
                if last_optimum is None
                else (params - last_optimum) / _WIDTH_SHRINK_FACTOR
            )
            width = width / _WIDTH_SHRINK_FACTOR
            objective = math.inf
            last_optimum = params
    return Hyperplane(params[:-1], float(params[-1]), False, width)
