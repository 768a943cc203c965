"""Executor-side training and scoring functions for ``models.bagged_forest``.

A *top tree* (the ``crown`` column) is the upper part of a tree, down to the nodes whose rows fit in
one task. Rows are shuffled to the subtrees (the ``branch`` column) below those nodes in blocks:
byte strings of whole rows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.functions.shipping import register_pickle_by_value
from tickerloom.functions.tree_growth import (
    NODE_DTYPE,
    Histogram,
    TreeParams,
    Sapling,
    build_histogram,
    find_leaves,
    find_node_positions,
)

register_pickle_by_value(__name__)

COUNT_COLUMNS = ("rows", "others", "gains")
HISTOGRAM_CELLS_DDL = (
    f"tree bigint, cell bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}"
)
TOP_TREES_DDL = "tree bigint, crown binary"
BLOCKS_DDL = "tree bigint, node bigint, block binary"
SUBTREES_DDL = "tree bigint, node bigint, branch binary, decreases array<double>"
VOTES_DDL = "_row bigint, vote bigint"
_BYTES_PER_TRAVERSAL = 2 << 20


class TopTrees(NamedTuple):
    """A forest's top trees (``saplings``), their class ``weights`` and the bin ``edges``."""

    saplings: Sequence[Sapling]
    weights: np.ndarray
    edges: Sequence[np.ndarray]
    limits: TreeParams
    task_rows: int

    def large_leaves(self, tree: int) -> np.ndarray:
        return self.saplings[tree].open_leaves(self.limits, self.task_rows)

    def count_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute partial histograms for the large leaves from batches of training examples."""
        for tree, rows, leaf_ids in self._samples(batches):
            top_tree = self.saplings[tree]
            nodes = self.large_leaves(tree)
            positions = find_node_positions(nodes, leaf_ids, len(top_tree.key))
            if (in_large_leaf := positions >= 0).any():
                features = top_tree.features_to_try(nodes, self.limits)
                cells, counts = build_histogram(
                    rows[in_large_leaf], positions[in_large_leaf], features
                )
                yield pa.record_batch(
                    [np.full(len(cells), tree), cells, *counts],
                    ["tree", "cell", *COUNT_COLUMNS],
                )

    def split_large_leaves(self, cells: pa.Table) -> pa.Table:
        """Split one top tree's large leaves using its aggregated histograms and return the tree."""
        tree, cells = cells["tree"][0].as_py(), cells.sort_by("cell")
        histogram = Histogram(
            cells["cell"].to_numpy(),
            np.array([cells[n].to_numpy() for n in COUNT_COLUMNS]),
        )
        top_tree = self.saplings[tree]
        nodes = self.large_leaves(tree)
        features = top_tree.features_to_try(nodes, self.limits)
        updated_tree = top_tree.split(
            nodes, features, histogram, self.weights[tree], self.limits
        )
        return pa.table({"tree": [tree], "crown": [updated_tree.to_bytes()]})

    def deal_examples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Group training examples into blocks for the leaves that can still be split."""
        for tree, rows, leaf_ids in self._samples(batches):
            in_open_leaf = np.isin(
                leaf_ids, self.saplings[tree].open_leaves(self.limits)
            )
            yield _pack_blocks(tree, leaf_ids[in_open_leaf], rows[in_open_leaf])

    def grow_branch(self, blocks: pa.Table) -> pa.Table:
        """Train the full subtree below one leaf from all of that leaf's blocks."""
        tree = blocks["tree"][0].as_py()
        node = blocks["node"][0].as_py()
        params = self.limits
        rows = _unpack_block(
            b"".join(blocks["block"].to_pylist()), params.n_features + 1
        )
        weights = self.weights[tree]
        subtree = self.saplings[tree].branch(node).fully_grown(rows, weights, params)
        values = subtree.finished(weights).tobytes(), subtree.decreases(
            weights, params.n_features
        )
        columns = [[value] for value in (tree, node, *values)]
        return pa.table(columns, ["tree", "node", "branch", "decreases"])

    def votes(self, features: pa.Array) -> pa.Array:
        """Sum each row's votes over the top trees in which it reaches a terminal leaf."""
        rows = self._binned(features)
        total = np.zeros(len(features), np.int64)
        for top_tree, weights in zip(self.saplings, self.weights):
            votes = top_tree.finished(weights).vote
            votes[top_tree.open_leaves(self.limits)] = 0
            total += votes[find_leaves(top_tree, rows)]
        return pa.array(total)

    def deal_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group rows to score into blocks by subtree. Each row holds its bins, then ``_row``."""
        for batch in filter(len, batches):
            row_id_bytes = (
                batch["_row"].to_numpy().astype("<i8")[:, None].view(np.uint8)
            )
            rows = np.hstack([self._binned(batch["features"]), row_id_bytes])
            for tree, top_tree in enumerate(self.saplings):
                leaf_ids = find_leaves(top_tree, rows)
                in_open_leaf = np.isin(leaf_ids, top_tree.open_leaves(self.limits))
                yield _pack_blocks(tree, leaf_ids[in_open_leaf], rows[in_open_leaf])

    def _binned(self, features: pa.Array) -> np.ndarray:
        values = (
            features.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.edges))
        )
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, values.T)
        ]
        return np.column_stack(bins).astype(np.uint8)

    def _samples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the tree index, bootstrap sample and leaf IDs for each batch and tree."""
        for batch in filter(len, batches):
            bins = self._binned(batch["features"])
            labels = batch["label"].to_numpy()
            sample_counts = batch["draws"].flatten().to_numpy().reshape(len(bins), -1)
            labeled_rows = np.c_[bins, labels.astype(np.uint8)]
            for tree, counts in enumerate(sample_counts.T.astype(np.uint8, order="C")):
                sampled_idx = np.flatnonzero(counts > 0)
                rows = labeled_rows.take(sampled_idx, axis=0)
                rows[:, -1] += 2 * counts.take(sampled_idx)
                yield tree, rows, find_leaves(self.saplings[tree], rows)


def vote(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[pa.RecordBatch]:
    """Score rows with their subtrees. Each ``branch`` must precede its blocks in the input."""
    for nodes, block in _merge_blocks_by_subtree(batches):
        rows = _unpack_block(block, n_features + 8)
        row_ids = rows[:, n_features:].copy().view("<i8").ravel()
        votes = nodes.vote[find_leaves(nodes, rows)].astype(np.int64)
        yield pa.record_batch({"_row": row_ids, "vote": votes})


def _merge_blocks_by_subtree(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.recarray, bytes]]:
    """Yield each subtree with its blocks concatenated, so one traversal scores many rows."""
    nodes, buffer = None, bytearray()
    for batch in batches:
        for subtree, block in zip(batch["branch"], batch["block"]):
            if buffer and (subtree.is_valid or len(buffer) >= _BYTES_PER_TRAVERSAL):
                yield nodes, bytes(buffer)
                buffer.clear()
            if subtree.is_valid:
                nodes = np.frombuffer(subtree.as_py(), NODE_DTYPE).view(np.recarray)
            else:
                buffer += block.as_py()
    if buffer:
        yield nodes, bytes(buffer)


def _pack_blocks(tree: int, leaf_ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    nodes, sizes = np.unique(leaf_ids, return_counts=True)
    offsets = np.append(0, sizes.cumsum() * rows.shape[1]).astype(np.int32)
    sorted_rows = rows.take(leaf_ids.argsort(kind="stable"), axis=0)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sorted_rows.tobytes())]
    blocks = pa.Array.from_buffers(pa.binary(), len(nodes), buffers)
    return pa.record_batch(
        {"tree": np.full(len(nodes), tree), "node": nodes, "block": blocks}
    )


def _unpack_block(block: bytes, width: int) -> np.ndarray:
    return np.frombuffer(block, np.uint8).reshape(-1, width)
