"""Proximal Newton solver for elastic-net logistic regression (Lee et al., 2014).

Each pass computes the gradient and full Hessian of the loss; the Hessian is small because there are
few features. The penalised quadratic model is then minimised exactly, so only a few passes are
needed, even with highly correlated features that slow quasi-Newton and coordinate descent methods.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np

from tickerloom.functions.log_loss import LogLoss
from tickerloom.models.passes import AggregationRequest, Solver

# Line search step sizes, all evaluated in one pass in case the full step overshoots.
_STEP_SIZES = 0.25 ** np.arange(6)
_TOLERANCE = 1e-12
# Keeps the Hessian nonsingular when the penalty does not, e.g. with a constant column.
_DAMPING = 1e-12


class FitResult(NamedTuple):
    """Solver output. ``objective`` is the total loss plus penalty at the returned coefficients."""

    coefficients: np.ndarray
    intercept: float
    objective: float
    n_passes: int
    converged: bool


def solver(
    loss: LogLoss, l1: float = 0.0, l2: float = 0.0, max_passes: int = 100
) -> Solver[FitResult]:
    """Minimise ``loss + l1 * sum(|w|) + l2 / 2 * sum(w ** 2)``; the intercept is not penalised."""
    n_params = len(loss.columns) + 1
    l1, l2 = (
        np.append(np.full(n_params - 1, float(strength)), 0) for strength in (l1, l2)
    )
    params = step = np.zeros(n_params)
    armijo_bound, converged = math.inf, False
    for n_passes in range(1, max_passes + 1):
        trials = params + _STEP_SIZES[:, None] * step
        sizes = len(trials), n_params, n_params**2
        losses, gradient, hessian = yield AggregationRequest(
            partial(loss.sums, points=trials), sizes
        )
        objectives = losses + np.abs(trials) @ l1 + trials**2 @ l2 / 2
        if objectives[0] > armijo_bound:
            params = trials[objectives.argmin()]
            objective = objectives.min()
            step = 0 * step
            armijo_bound = math.inf
            continue
        params = trials[0]
        objective = objectives[0]
        gradient = gradient + l2 * trials[0]
        hessian = hessian.reshape(n_params, n_params) + np.diag(
            l2 + _DAMPING * (1 + hessian.max())
        )
        step = (
            solve_l1_quadratic(hessian, gradient - hessian @ params, l1, params)
            - params
        )
        predicted_decrease = (
            np.abs(params) - np.abs(params + step)
        ) @ l1 - gradient @ step
        if converged := bool(predicted_decrease <= _TOLERANCE * objective):
            break
        armijo_bound = objective - 1e-4 * predicted_decrease
    return FitResult(
        params[:-1], float(params[-1]), float(objective), n_passes, converged
    )


def solve_l1_quadratic(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ hessian @ x / 2 + linear @ x + l1 @ |x|`` (Osborne et al., 2000).

    Uses an active-set method: with signs fixed, the problem is a linear system. A coordinate that
    would change sign stops at zero, and a zero coordinate becomes active once its absolute
    gradient exceeds its penalty.
    """
    x, signs = x0, np.sign(x0)
    for _ in range(10 * len(x) ** 2):
        active = (signs != 0) | (l1 == 0)
        target = np.zeros(len(x))
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear + l1 * signs)[active]
        )
        crossing = np.flatnonzero((x * target < 0) & (l1 > 0))
        if len(crossing):
            step_sizes = x[crossing] / (x - target)[crossing]
            x = x + step_sizes.min() * (target - x)
            x[crossing[step_sizes.argmin()]] = 0
            signs = np.sign(x)
            continue
        x = target
        signs = np.sign(target)
        gradient = hessian @ target + linear
        violations = np.where(active, 0, np.abs(gradient) - l1)
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = -np.sign(gradient[violations.argmax()])
    return x
