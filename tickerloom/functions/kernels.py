"""Feature maps that express a kernel as a dot product, computed per Arrow batch on executors."""

from collections import Counter
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POLYNOMIAL_DEGREE = 3


class Embedding(NamedTuple):
    """A feature map that computes ``terms`` for rows and projects them onto an optional ``basis``."""

    terms: Callable[[np.ndarray], np.ndarray]
    basis: np.ndarray | None = None

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.from_terms(self.terms(rows))

    def from_terms(self, terms: np.ndarray) -> np.ndarray:
        return terms if self.basis is None else terms @ self.basis

    def for_terms(self, weights: np.ndarray) -> np.ndarray:
        """Convert columns of embedding-space weights to equivalent weights on the terms."""
        return weights if self.basis is None else self.basis @ weights


class Coordinates:
    """Embedded rows. The projection is expensive, so it is computed lazily and cached."""

    def __init__(self, rows: np.ndarray, embed: Embedding):
        self._terms = embed.terms(rows)
        self._embed = embed
        self._known = np.empty((len(rows), embed.from_terms(self._terms[:0]).shape[1]))
        self._places = np.full(len(rows), -1)

    def products(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``weights`` with every embedded row."""
        return self._embed.for_terms(weights.T).T @ self._terms.T

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        return self._embed.from_terms(weights @ self._terms)

    def take(self, indices: np.ndarray) -> np.ndarray:
        uncached = indices[self._places[indices] < 0]
        self._places[uncached] = self._places.max() + 1 + np.arange(len(uncached))
        self._known[self._places[uncached]] = self._embed.from_terms(
            self._terms[uncached]
        )
        return self._known.take(self._places[indices], axis=0)


def kernel_matrix(
    rows: np.ndarray, landmarks: np.ndarray, kernel: str, gamma: float
) -> np.ndarray:
    """Compute the ``rbf``, ``poly``, ``sigmoid`` or ``linear`` kernel between rows and landmarks."""
    if kernel == "rbf":
        # Append the squared norms so that one matrix product gives the whole exponent.
        left = np.column_stack([rows, (rows**2).sum(axis=1), np.ones(len(rows))])
        right = np.vstack(
            [-2 * landmarks.T, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
        )
        exponents = left @ (-gamma * right)
        return np.exp(np.minimum(exponents, 0, out=exponents), out=exponents)
    dot_products = rows @ landmarks.T
    if kernel == "poly":
        return (gamma * dot_products) ** POLYNOMIAL_DEGREE
    return np.tanh(gamma * dot_products) if kernel == "sigmoid" else dot_products


def build_landmark_embedding(
    landmarks: np.ndarray, kernel: str, gamma: float, rank_cutoff: float
) -> Embedding:
    """Build a Nystroem embedding, dropping eigenvalues below ``rank_cutoff`` times the largest."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_matrix(landmarks, landmarks, kernel, gamma)
    )
    eigenvalues = np.maximum(eigenvalues, np.finfo(float).eps)
    meets_cutoff = eigenvalues >= rank_cutoff * eigenvalues.max()
    basis = eigenvectors[:, meets_cutoff] / np.sqrt(eigenvalues[meets_cutoff])
    return Embedding(lambda rows: kernel_matrix(rows, landmarks, kernel, gamma), basis)


def build_polynomial_embedding(n_features: int, gamma: float) -> Embedding:
    """Build the exact ``poly`` feature map: all monomials of its degree (680 for 15 features).

    Each monomial is scaled by the square root of its multinomial coefficient.
    """
    index_tuples = product(range(n_features), repeat=POLYNOMIAL_DEGREE)
    monomials = Counter(tuple(sorted(factors)) for factors in index_tuples)
    factors = np.array(list(monomials)).T
    scales = np.sqrt(gamma**POLYNOMIAL_DEGREE * np.array(list(monomials.values())))

    def embed(rows: np.ndarray) -> np.ndarray:
        embedded = np.tile(scales, (len(rows), 1))
        for columns in factors:
            embedded *= rows.take(columns, axis=1)
        return embedded

    return Embedding(embed)


def embed_column(
    features: Column,
    n_features: int,
    embed: Embedding,
    projection: np.ndarray | None = None,
) -> Column:
    """Embed the array column ``features`` and multiply by the optional ``projection`` matrix."""

    def project(batch: pa.Array) -> pa.Array:
        rows = batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
        embedded = (
            embed(rows)
            if projection is None
            else embed.terms(rows) @ embed.for_terms(projection)
        )
        offsets = np.arange(len(embedded) + 1, dtype=np.int32) * embedded.shape[1]
        return pa.ListArray.from_arrays(offsets, embedded.ravel())

    return F.arrow_udf(project, "array<double>")(features)
