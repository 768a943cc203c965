"""Linear classifiers for bounded samples of labelled rows, fitted by Newton's method."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS, _TOLERANCE = 100, 1e-9
_BATCH_ROWS = 4096
# Weak regularization that keeps the intercept finite when the sample has only one class.
_INTERCEPT_PENALTY = 1e-2

# Maps margins to element-wise losses and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LinearModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_probs = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_probs, error_probs * (1 - error_probs)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its derivatives; only margin violations contribute."""
    slack = np.maximum(0, 1 - margins)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray, labels: np.ndarray, loss_fn: Loss, penalty: float
) -> LinearModel:
    """Minimise the total loss plus ``penalty / 2`` times the squared L2 norm of the weights."""
    signs = 2.0 * labels - 1
    penalties = np.append(np.full(features.shape[1], penalty), _INTERCEPT_PENALTY)

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, slopes, curvatures = loss_fn(
            signs * (features @ params[:-1] + params[-1])
        )
        return losses.sum() + penalties @ params**2 / 2, slopes * signs, curvatures

    params = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        objective, slopes, curvatures = evaluate_objective(params)
        gradient = np.append(slopes @ features, slopes.sum()) + penalties * params
        hessian = np.diag(penalties)
        active_rows = np.flatnonzero(curvatures)
        for rows in np.split(
            active_rows, range(_BATCH_ROWS, len(active_rows), _BATCH_ROWS)
        ):
            scaled = np.c_[features[rows], np.ones(len(rows))] * np.sqrt(
                curvatures[rows, None]
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= _TOLERANCE * (1 + objective):
            break
        while evaluate_objective(params - step)[0] > objective - 1e-4 * (
            gradient @ step
        ):
            step /= 2
        params -= step
    return LinearModel(params[:-1], float(params[-1]))
