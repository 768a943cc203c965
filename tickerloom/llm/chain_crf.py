"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences.

Sequences are stored as ragged arrays (see ``ragged``). Each element has a row of feature ids. The
score of a label sequence is the sum of each element's feature weights for its label, plus the
transition weights between adjacent labels.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-6
_REMEMBERED_STEPS = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Chain(NamedTuple):
    """CRF parameters: ``weights[feature, label]`` and ``transitions[from_label, to_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels using Viterbi decoding. Ties go to the lower label."""
        scores = self._emissions(features)
        steps = _steps(offsets)
        for idx in steps:
            scores[idx] += (scores[idx - 1, :, None] + self.transitions).max(axis=1)
        labels = scores.argmax(axis=1)
        for idx in reversed(steps):
            labels[idx - 1] = (
                scores[idx - 1] + self.transitions.T[labels[idx]]
            ).argmax(axis=1)
        return labels

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Chain"]:
        """Return the negative log-likelihood of ``labels`` and its gradient (forward-backward)."""
        emissions = self._emissions(features)
        steps = _steps(offsets)
        logsumexp = np.logaddexp.reduce
        alpha = emissions.copy()
        beta = np.zeros_like(emissions)
        for idx in steps:
            alpha[idx] += logsumexp(alpha[idx - 1, :, None] + self.transitions, axis=1)
        lengths = np.diff(offsets)
        log_z = logsumexp(alpha[offsets[1:][lengths > 0] - 1], axis=1)
        alpha -= np.repeat(log_z, lengths[lengths > 0])[:, None]

        expected = np.zeros_like(self.transitions)
        observed = np.zeros_like(self.transitions)
        for idx in reversed(steps):
            suffix_scores = self.transitions + (emissions[idx] + beta[idx])[:, None, :]
            beta[idx - 1] = logsumexp(suffix_scores, axis=2)
            expected += np.exp(alpha[idx - 1, :, None] + suffix_scores).sum(axis=0)
            np.add.at(observed, (labels[idx - 1], labels[idx]), 1)
        errors = np.exp(alpha + beta)
        gold_idx = (np.arange(len(labels)), labels)
        errors[gold_idx] -= 1
        weight_gradients = [
            np.bincount(
                features.ravel(), error.repeat(features.shape[1]), len(self.weights)
            )
            for error in errors.T
        ]
        nll = (
            log_z.sum()
            - emissions[gold_idx].sum()
            - (observed * self.transitions).sum()
        )
        return nll, Chain(np.column_stack(weight_gradients), expected - observed)

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [column.take(features).sum(axis=1) for column in self.weights.T]
        )


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
) -> Chain:
    """Fit a CRF by minimizing ``loss`` plus ``penalty / 2`` times the weights' squared L2 norm.

    ``shape`` is (number of features, number of labels). Unseen features get zero weight.
    """
    feature_ids, reindexed = np.unique(features, return_inverse=True)
    reindexed, n_labels = reindexed.reshape(features.shape), shape[1]

    def unpack_params(params: np.ndarray) -> Chain:
        return Chain(*np.split(params.reshape(-1, n_labels), [len(feature_ids)]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = unpack_params(params).loss(reindexed, offsets, labels)
        regularized_gradient = np.vstack(gradient).ravel() + penalty * params
        return nll + penalty * _dot(params, params) / 2, regularized_gradient

    fitted = unpack_params(
        _minimize_lbfgs(objective, np.zeros((len(feature_ids) + n_labels) * n_labels))
    )
    weights = np.zeros(shape)
    weights[feature_ids] = fitted.weights
    return Chain(weights, fitted.transitions)


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the flat indices of the elements at each time step, starting with the second."""
    lengths = np.diff(offsets)
    longest_first = offsets[:-1][np.argsort(-lengths, kind="stable")]
    n_longer = len(lengths) - np.bincount(lengths).cumsum()
    return [longest_first[:n] + step for step, n in enumerate(n_longer[1:-1], 1)]


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Use einsum because, unlike matmul, it does not spawn threads.
    return np.einsum("i,i", left, right)


def _minimize_lbfgs(objective: Objective, x: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS (Nocedal, 1980) with backtracking."""
    (value, gradient), history = objective(x), deque(maxlen=_REMEMBERED_STEPS)
    scale = 1 / max(1, np.abs(gradient).max())
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for x_diff, grad_diff, curvature in reversed(history):
            alphas.append(_dot(x_diff, step) / curvature)
            step -= alphas[-1] * grad_diff
        step *= scale
        for x_diff, grad_diff, curvature in history:
            step += (alphas.pop() - _dot(grad_diff, step) / curvature) * x_diff
        if -_dot(gradient, step) <= _TOLERANCE * (1 + value):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * _dot(gradient, step):
            step /= 2
        grad_diff = trial[1] - gradient
        history.append((step, grad_diff, _dot(step, grad_diff)))
        x, (value, gradient), scale = (
            x + step,
            trial,
            history[-1][2] / _dot(grad_diff, grad_diff),
        )
    return x
