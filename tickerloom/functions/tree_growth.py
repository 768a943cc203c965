"""Growing a classification tree on binned rows a level at a time, inside tasks.

A step needs only a histogram of whole numbers, and the features that a node tries follow from its
place in the tree. So a tree is the same whether its histograms come from one task or from many.

A row is its bins, a byte for each feature, and then an outcome byte: twice its draws plus its
class.
"""

from typing import NamedTuple

import numpy as np

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

N_BINS = 256
# Votes are whole numbers, so that their sum does not depend on its order.
VOTE_SCALE = 1 << 30
# A node of a finished tree. Rows with a bin above the threshold go to ``left + 1``; a leaf has 0.
NODE_DTYPE = np.dtype(
    [("feature", "u1"), ("threshold", "u1"), ("left", "<i4"), ("vote", "<i4")]
)
# So few that they stay in the processor's cache through a step.
_BATCH_ROWS = 60_000


class TreeParams(NamedTuple):
    n_features: int
    max_depth: float
    min_leaf_rows: int

    @property
    def per_split(self) -> int:
        """How many features a node tries at a time; it goes on only if they cannot split it."""
        return int(self.n_features**0.5)


class Histogram(NamedTuple):
    """Ascending ``cells`` of node, tried feature and bin, and their three rows of ``counts``."""

    cells: np.ndarray
    counts: np.ndarray


class Sapling(NamedTuple):
    """A growing tree, with a column per node.

    A node counts its distinct ``rows``, and the draws of ``others`` and of ``gains`` among them.
    """

    key: np.ndarray
    depth: np.ndarray
    tried: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    others: np.ndarray
    gains: np.ndarray

    @classmethod
    def leaves(
        cls, keys: np.ndarray, depths: np.ndarray, counts: np.ndarray
    ) -> "Sapling":
        return cls(keys, depths, *np.zeros((4, len(keys)), np.int64), *counts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Sapling":
        return cls(*np.frombuffer(data, "<i8").reshape(len(cls._fields), -1))

    def to_bytes(self) -> bytes:
        return np.array(self, "<i8").tobytes()

    def branch(self, node: int) -> "Sapling":
        """A leaf, as the root of a tree of its own."""
        return Sapling(*(column[node : node + 1] for column in self))

    def take(self, nodes: np.ndarray) -> "Sapling":
        return Sapling(*(column.take(nodes) for column in self))

    def open_leaves(self, limits: TreeParams, more_rows_than: int = 0) -> np.ndarray:
        is_mixed = (self.left == 0) & (self.others > 0) & (self.gains > 0)
        has_room = (self.depth < limits.max_depth) & (self.tried < limits.n_features)
        is_large = self.rows > max(more_rows_than, 2 * limits.min_leaf_rows - 1)
        return np.flatnonzero(is_mixed & has_room & is_large)

    def features_to_try(self, nodes: np.ndarray, limits: TreeParams) -> np.ndarray:
        order = _splitmix64_hash(
            self.key[nodes, None], 2 + np.arange(limits.n_features)
        ).argsort(axis=1)
        places = self.tried[nodes, None] + np.arange(limits.per_split)
        return np.take_along_axis(
            order, np.minimum(places, limits.n_features - 1), axis=1
        )

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        found: Histogram,
        weights: np.ndarray,
        limits: TreeParams,
    ) -> "Sapling":
        """Split ``nodes`` where weighted Gini impurity falls most; the first cell wins ties."""
        places, feature, threshold, children = self.take(nodes)._cuts(
            features, found, weights, limits
        )
        grown = Sapling(*map(np.concatenate, zip(self, children)))
        parents = nodes[places]
        grown.tried[nodes] += limits.per_split
        grown.feature[parents], grown.threshold[parents] = feature, threshold
        grown.left[parents] = len(self.key) + 2 * np.arange(len(parents))
        return grown

    def _cuts(
        self,
        features: np.ndarray,
        found: Histogram,
        weights: np.ndarray,
        limits: TreeParams,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, "Sapling"]:
        """Which of these leaves can be split, by what feature and threshold, into what children."""
        lane = found.cells // N_BINS
        totals = self._counts(slice(None))
        node, (below, above) = lane // limits.per_split, np.empty(
            (2, 3, len(lane)), np.int64
        )
        for counts, total, own_below, own_above in zip(
            found.counts, totals, below, above
        ):
            up_to_lane_end = total.repeat(limits.per_split).cumsum().take(lane)
            np.subtract(up_to_lane_end, counts.cumsum(), out=own_above)
            np.subtract(total.take(node), own_above, out=own_below)
        is_allowed = np.minimum(below[0], above[0]) >= limits.min_leaf_rows
        merit = (
            _weighted_purity(below, weights) + _weighted_purity(above, weights)
        ) * is_allowed
        highest = np.zeros(len(self.key))
        np.maximum.at(highest, node, merit)
        best = np.flatnonzero(is_allowed & (merit == highest.take(node)))
        best = best[np.diff(node[best], prepend=-1) > 0]

        places = node[best]
        children = Sapling.leaves(
            _splitmix64_hash(self.key[places, None], np.arange(2)).ravel(),
            self.depth[places].repeat(2) + 1,
            np.stack(
                [below.take(best, axis=1), above.take(best, axis=1)], axis=2
            ).reshape(3, -1),
        )
        threshold = (found.cells[best] + found.cells[best + 1]) // 2 % N_BINS
        return places, features.ravel()[lane[best]], threshold, children

    def fully_grown(
        self, rows: np.ndarray, weights: np.ndarray, limits: TreeParams
    ) -> "Sapling":
        """Grow a root on all of its rows. A step touches only some open leaves and their rows."""
        made, cuts, n_nodes = [self], [], 1
        root = _Front(
            self.open_leaves(limits), self, rows, np.zeros(len(rows), np.int64)
        )
        fronts = [root] if len(root.numbers) else []
        while fronts:
            following = []
            for numbers, leaves, rows, at in fronts:
                features = leaves.features_to_try(np.arange(len(numbers)), limits)
                found = build_histogram(rows, at, features)
                places, feature, threshold, children = leaves._cuts(
                    features, found, weights, limits
                )
                new = n_nodes + np.arange(len(children.key))
                made.append(children)
                cuts.append((numbers, numbers[places], feature, threshold, new[::2]))
                n_nodes += len(new)

                both = Sapling(*map(np.concatenate, zip(leaves, children)))
                both.tried[: len(numbers)] += limits.per_split
                both.feature[places], both.left[places] = feature, new[::2]
                highest = np.full(len(numbers), N_BINS - 1, np.uint8)
                left = np.arange(len(numbers))
                highest[places], left[places] = threshold, len(numbers) + 2 * np.arange(
                    len(places)
                )
                bins = rows.take(
                    both.feature.take(at) + np.arange(0, rows.size, rows.shape[1])
                )
                at = left.take(at) + (bins > highest.take(at))
                following += _Front(np.append(numbers, new), both, rows, at).open_parts(
                    limits
                )
            fronts = _merge_frontiers(following)
        tree = Sapling(*map(np.concatenate, zip(*made)))
        for numbers, parents, *cut in cuts:
            tree.tried[numbers] += limits.per_split
            tree.feature[parents], tree.threshold[parents], tree.left[parents] = cut
        return tree

    def finished(self, weights: np.ndarray) -> np.ndarray:
        """The tree as ``NODE`` records. A vote is the weighted share of gains."""
        others = self.others * weights[0]
        gains = self.gains * weights[1]
        votes = np.rint(VOTE_SCALE * gains / np.maximum(others + gains, 1e-300))
        return np.rec.fromarrays(
            [self.feature, self.threshold, self.left, votes], dtype=NODE_DTYPE
        )

    def decreases(self, weights: np.ndarray, n_features: int) -> np.ndarray:
        """By how much the splits on each feature lower the weighted impurity."""
        inner = np.flatnonzero(self.left)
        purity = _weighted_purity(self._counts(slice(None)), weights)
        gained = purity[self.left[inner]] + purity[self.left[inner] + 1] - purity[inner]
        return np.bincount(self.feature[inner], gained, n_features).astype(float)

    def _counts(self, nodes: np.ndarray | slice) -> np.ndarray:
        return np.array([self.rows[nodes], self.others[nodes], self.gains[nodes]])


class _Front(NamedTuple):
    """Some ``leaves`` with their ``numbers`` in the tree, their rows, and where each is ``at``."""

    numbers: np.ndarray
    leaves: Sapling
    rows: np.ndarray
    at: np.ndarray

    def open_parts(self, limits: TreeParams) -> list["_Front"]:
        """The leaves that can still grow, in two halves if they have many rows."""
        nodes, parts = self.leaves.open_leaves(limits), []
        sizes, groups = self.leaves.rows[nodes], [nodes]
        if sizes.sum() > _BATCH_ROWS:
            is_early = 2 * sizes.cumsum() - sizes < sizes.sum()
            groups = [nodes[is_early], nodes[~is_early]]
        for own in filter(len, groups):
            places = find_node_positions(own, self.at, len(self.numbers))
            kept = np.flatnonzero(places >= 0)
            rows = self.rows.take(kept, axis=0)
            parts.append(
                _Front(
                    self.numbers[own], self.leaves.take(own), rows, places.take(kept)
                )
            )
        return parts

    def joined(self, other: "_Front") -> "_Front":
        return _Front(
            np.append(self.numbers, other.numbers),
            Sapling(*map(np.concatenate, zip(self.leaves, other.leaves))),
            np.concatenate([self.rows, other.rows]),
            np.append(self.at, other.at + len(self.numbers)),
        )


def _merge_frontiers(fronts: list[_Front]) -> list[_Front]:
    gathered = []
    for front in sorted(fronts, key=lambda one: len(one.rows)):
        if gathered and len(gathered[-1].rows) + len(front.rows) <= _BATCH_ROWS // 2:
            front = gathered.pop().joined(front)
        gathered.append(front)
    return gathered


def build_histogram(
    rows: np.ndarray, places: np.ndarray, features: np.ndarray
) -> Histogram:
    """Count each row in the bins that it has for the ``features`` at its place."""
    per_split = features.shape[1]
    firsts = np.arange(0, rows.size, rows.shape[1])
    bins = [rows.take(firsts + own.take(places)) for own in features.T]
    lanes = places * per_split
    outcomes = rows[:, -1].copy()
    n_cells = features.size * N_BINS
    count = (
        _histogram_by_counting if n_cells <= 2 * len(rows) else _histogram_by_sorting
    )
    return count(lanes, bins, outcomes, n_cells)


def _histogram_by_sorting(
    lanes: np.ndarray, bins: list[np.ndarray], outcomes: np.ndarray, n_cells: int
) -> Histogram:
    """Sorts cells with their outcome bytes. The classes' draws are summed in halves of a word."""
    kind = np.int32 if n_cells < 1 << 23 else np.int64
    packed = (
        np.array(bins, kind) + N_BINS * np.arange(len(bins), dtype=kind)[:, None]
    ) << 8
    packed = (packed + (lanes.astype(kind) * N_BINS << 8 | outcomes)).ravel()
    packed.sort()
    cells, draws = packed >> 8, (packed & 0xFF) >> 1
    ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]), len(cells) - 1)
    both = (draws.astype(np.int64) << ((packed & 1) << 5)).cumsum().take(ends)
    both = np.diff(both, prepend=0)
    counts = np.array([np.diff(ends, prepend=-1), both & 0xFFFFFFFF, both >> 32])
    return Histogram(cells.take(ends).astype(np.int64), counts)


def _histogram_by_counting(
    lanes: np.ndarray, bins: list[np.ndarray], outcomes: np.ndarray, n_cells: int
) -> Histogram:
    """Where cells are few for their rows, a counter for each cell and class spares the sort."""
    firsts = lanes * N_BINS
    tallies = np.zeros(2 * n_cells, np.int64)
    firsts += (outcomes & 1) * np.int64(n_cells)
    one_row_and_its_draws = (outcomes >> 1) + np.int64(1 << 32)
    for turn, own in enumerate(bins):
        np.add.at(tallies[turn * N_BINS :], firsts + own, one_row_and_its_draws)
    cells = np.flatnonzero((tallies[:n_cells] | tallies[n_cells:]) > 0)
    others, gains = tallies.reshape(2, -1).take(cells, axis=1)
    counts = [(others + gains) >> 32, others & 0xFFFFFFFF, gains & 0xFFFFFFFF]
    return Histogram(cells, np.array(counts))


def find_node_positions(nodes: np.ndarray, at: np.ndarray, n_nodes: int) -> np.ndarray:
    """The place in ``nodes`` of each node of ``at``, or -1."""
    places = np.full(n_nodes, -1)
    places[nodes] = np.arange(len(nodes))
    return places.take(at)


def find_leaves(tree: Sapling | np.recarray, rows: np.ndarray) -> np.ndarray:
    feature = tree.feature.astype(np.uint8)
    left = tree.left.astype(np.int64)
    # A leaf leads to itself, so rows that have arrived need not be sorted out after every step.
    is_inner = left > 0
    highest = np.where(is_inner, tree.threshold, N_BINS - 1).astype(np.uint8)
    left = np.where(is_inner, left, np.arange(len(left)))
    at = np.zeros(len(rows), np.int64)
    moving = np.arange(len(rows))
    nodes, steps = at, 1
    while len(going := np.flatnonzero(is_inner.take(nodes))):
        moving = moving.take(going)
        nodes = nodes.take(going)
        firsts = moving * rows.shape[1]
        for _ in range(steps):
            goes_right = rows.take(firsts + feature.take(nodes)) > highest.take(nodes)
            nodes = left.take(nodes) + goes_right
        at[moving], steps = nodes, min(steps + 1, 4)
    return at


def _weighted_purity(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A node's weight times one minus its Gini impurity."""
    others = counts[1] * weights[0]
    gains = counts[2] * weights[1]
    return (others * others + gains * gains) / np.maximum(others + gains, 1e-300)


def _splitmix64_hash(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """A hash of each key with each salt, by the steps and constants of SplitMix64."""
    state = keys.astype(np.uint64) + (salts + 1).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return (state ^ state >> np.uint64(31)).view(np.int64)
