"""Executor-side row packing, histogram building and scoring for ``models.packed_forest``.

A packed row has a one-byte *code* per feature: ``2 * bin + label``.
Trees are complete binary trees. Node ``n`` has children ``2n`` and ``2n + 1`` on the next level, and
a leaf routes all of its rows to the left child.

All indices are in range; ``take`` uses ``mode="wrap"`` only because that is its fastest mode.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.functions.read_ahead import prefetch_batches
from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

N_BINS = 32
N_CODES = 2 * N_BINS
BLOCKS_DDL = "forest int, codes binary, seeds binary"
# Large enough to amortize the per-block histogram cost, and small enough for the CPU caches.
_BLOCK_ROWS = 120_000
# Up to this many nodes, the joint histograms of two features are small relative to a block.
_MAX_PAIRWISE_NODES = 8
# Lookups for this many rows fit in the per-core cache.
_CHUNK_ROWS = 20_000


class TreeLevel(NamedTuple):
    """The split ``feature`` and the ``highest`` code routed left, indexed by tree and node."""

    feature: np.ndarray
    highest: np.ndarray


class RowBlock(NamedTuple):
    """Each row's codes and the 64-bit random seed that determines its bootstrap counts."""

    codes: np.ndarray
    seeds: np.ndarray


def pack(
    batches: Iterator[pa.RecordBatch], edges: Sequence[Sequence[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Pack rows with ``features``, a 0/1 label ``y`` and ``seeds`` (one per forest) into blocks.

    Each forest has its own bin ``edges`` and uses only the rows with a non-null seed for it.
    """
    buffers = [[] for _ in edges]
    for batch in filter(len, prefetch_batches(batches)):
        seeds, y = batch["seeds"].flatten(), batch["y"].to_numpy().astype(np.uint8)
        features, has_seed, seeds = (
            _to_column_major(values, len(batch))
            for values in (
                batch["features"].flatten(),
                seeds.is_valid(),
                seeds.fill_null(0),
            )
        )
        for forest, (forest_edges, chunks, mask) in enumerate(
            zip(edges, buffers, has_seed)
        ):
            if mask.any():
                codes = _bin_features(
                    features if mask.all() else features.compress(mask, axis=1),
                    forest_edges,
                )
                chunks.append(
                    RowBlock((codes | y[mask]).T, seeds[forest][mask].astype("<i8"))
                )
            if sum(len(chunk.seeds) for chunk in chunks) >= _BLOCK_ROWS:
                yield _merge_into_block(forest, chunks)
                chunks.clear()
    yield from (
        _merge_into_block(forest, chunks)
        for forest, chunks in enumerate(buffers)
        if chunks
    )


def _merge_into_block(forest: int, chunks: Sequence[RowBlock]) -> pa.RecordBatch:
    """Serialize ``chunks`` as one block with its codes in column-major order."""
    codes = np.hstack([chunk.codes.T for chunk in chunks]).tobytes()
    seeds = np.hstack([chunk.seeds for chunk in chunks]).tobytes()
    return pa.record_batch(
        {"forest": np.int32([forest]), "codes": [codes], "seeds": [seeds]}
    )


def unpack(batch: pa.RecordBatch) -> Iterator[RowBlock]:
    for codes, seeds in zip(batch["codes"], batch["seeds"]):
        seeds = np.frombuffer(seeds.as_buffer(), "<u8")
        yield RowBlock(
            np.frombuffer(codes.as_buffer(), np.uint8).reshape(-1, len(seeds)).T, seeds
        )


def poisson_quantiles() -> np.ndarray:
    """Build a lookup table from 16-bit random values to Poisson samples with mean 1."""
    cdf = np.cumsum([1 / math.e / math.factorial(n) for n in range(16)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def bootstrap_counts(
    seeds: np.ndarray, key: np.uint64, quantiles: np.ndarray
) -> np.ndarray:
    """Compute each row's bootstrap count by multiply-shift hashing with the tree's odd ``key``."""
    hashes = seeds * key
    hashes >>= np.uint64(48)
    return quantiles.take(hashes.view(np.int64), mode="wrap")


def count_draws(
    block: RowBlock,
    keys: np.ndarray,
    quantiles: np.ndarray,
    levels: Sequence[TreeLevel],
    tried: np.ndarray,
) -> np.ndarray:
    """Build histograms of bootstrap counts for the candidate features in ``tried``.

    The result is flattened by tree, candidate, node below ``levels`` and code.
    """
    counts = np.empty((*tried.shape, N_CODES))
    columns = np.ascontiguousarray(block.codes.T)
    if tried.shape[2] <= _MAX_PAIRWISE_NODES:
        build_histograms = partial(_count_histograms_pairwise, columns)
    else:
        build_histograms = partial(_count_histograms, np.ascontiguousarray(block.codes))
    for tree, nodes in enumerate(_route_rows_to_nodes(levels, len(keys), columns)):
        draws = bootstrap_counts(block.seeds, keys[tree], quantiles)
        for candidate_counts, histograms in zip(
            counts[tree], build_histograms(nodes, draws, tried[tree])
        ):
            candidate_counts[:] = histograms.reshape(candidate_counts.shape)
    return counts.ravel()


def _count_histograms(
    rows: np.ndarray, nodes: np.ndarray, draws: np.ndarray, tried: np.ndarray
) -> np.ndarray:
    """Build one tree's histograms for each candidate by looking up the sampled rows' codes.

    Adjacent rows access different features, so the codes are in row-major order here.
    """
    n_features = rows.shape[1]
    n_cells = tried.shape[1] * N_CODES
    features = np.ascontiguousarray(tried.T, np.min_scalar_type(n_features))
    histograms = np.zeros((len(tried), n_cells))
    chunk_size = max(_CHUNK_ROWS, 4 * n_cells)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        sampled_idx = np.flatnonzero(draws[chunk] > 0)
        weights = draws[chunk].take(sampled_idx, mode="wrap").astype(float)
        node_ids = nodes[chunk].take(sampled_idx, mode="wrap")
        cell_offsets = node_ids.astype(np.min_scalar_type(n_cells)) * N_CODES
        row_offsets = np.multiply(sampled_idx, n_features, out=sampled_idx)
        cells = np.empty_like(sampled_idx)
        for histogram, feature_ids in zip(
            histograms, features.take(node_ids, axis=0, mode="wrap").T
        ):
            cells[:] = feature_ids
            cells += row_offsets
            cells[:] = cell_offsets + rows[chunk].take(cells, mode="wrap")
            histogram += np.bincount(cells, weights, n_cells)
    return histograms


def _count_histograms_pairwise(
    columns: np.ndarray, nodes: np.ndarray, draws: np.ndarray, tried: np.ndarray
) -> Iterator[np.ndarray]:
    """Build one tree's histograms as marginals of joint histograms of candidate pairs.

    Equivalent to ``_count_histograms``, for levels with few nodes.
    """
    n_nodes = tried.shape[1]
    draws = draws.astype(float)
    codes = np.zeros((len(tried) + len(tried) % 2, len(nodes)), np.uint8)
    for node, features in enumerate(tried.T):
        in_node = (nodes == node).view(np.uint8)
        for candidate_codes, feature in zip(codes, features):
            candidate_codes |= columns[feature] * in_node
    for first, second in zip(codes[::2], codes[1::2]):
        cells = (nodes * N_BINS + second // 2).astype(np.uint16) * N_CODES + first
        joint = np.bincount(cells, draws, n_nodes * N_BINS * N_CODES)
        yield joint.reshape(n_nodes, N_BINS, N_CODES).sum(axis=1)
        yield np.stack(
            [joint[y::2].reshape(-1, N_BINS).sum(axis=1) for y in (0, 1)], axis=1
        )


def mean_votes(
    features: pa.ListArray,
    edges: Sequence[np.ndarray],
    levels: Sequence[TreeLevel],
    votes: np.ndarray,
) -> pa.Array:
    """Route each row to its node below ``levels`` and average the nodes' ``votes`` across trees."""
    columns = _bin_features(_to_column_major(features.flatten(), len(features)), edges)
    total = np.zeros(len(features))
    for tree_votes, nodes in zip(
        votes, _route_rows_to_nodes(levels, len(votes), columns)
    ):
        total += tree_votes.take(nodes)
    return pa.array(total / len(votes))


def _to_column_major(elements: pa.Array, n_rows: int) -> np.ndarray:
    """Reshape flattened, equal-length row arrays into a matrix indexed by position and row."""
    return elements.to_numpy(zero_copy_only=False).reshape(n_rows, -1).T.copy()


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return twice the bin index of each value, indexed by feature and row."""
    bins = np.empty((len(edges), len(features[0])), np.uint8)
    for i, (column, feature_edges) in enumerate(zip(features, edges)):
        at_or_below = column <= feature_edges[:, None]
        bins[i] = len(feature_edges) - at_or_below.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return 2 * bins


def _route_rows_to_nodes(
    levels: Sequence[TreeLevel], n_trees: int, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree, yield the node that each row reaches below ``levels``.

    Trees share most of their splits, so each split is evaluated once. The rows that a split routes
    right, and the rows in a node, are stored as bitsets.
    """
    n_rows = columns.shape[1]
    split_masks = np.empty((len(columns), N_BINS + 1, math.ceil(n_rows / 8)), np.uint8)
    is_used = np.zeros(split_masks.shape[:2], bool)
    for feature, threshold in levels:
        is_used[feature, threshold // 2] = True
    for feature, last_bin in np.argwhere(is_used).tolist():
        split_masks[feature, last_bin] = np.packbits(
            columns[feature] > 2 * last_bin + 1
        )
    for tree in range(n_trees):
        nodes = np.zeros(n_rows, np.min_scalar_type(2 ** len(levels) - 1))
        node_masks = np.full((1, split_masks.shape[2]), 0xFF, np.uint8)
        for depth, (feature, threshold) in enumerate(levels, 1):
            right_masks = split_masks[feature[tree], threshold[tree] // 2]
            right_masks &= node_masks
            nodes += nodes
            nodes += np.unpackbits(np.bitwise_or.reduce(right_masks), count=n_rows)
            if depth < len(levels):
                node_masks ^= right_masks
                node_masks = np.concatenate([node_masks, right_masks], axis=1).reshape(
                    2**depth, -1
                )
        yield nodes
