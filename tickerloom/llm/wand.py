"""An inverted index with batched Block-Max WAND search (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np

from tickerloom.llm import ragged

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-6
_BLOCK_MAXIMA_PER_BATCH = 1 << 17

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index from term IDs to entry IDs, scored by summing positive ``impacts``.

    All posting lists share the same block boundaries, every ``block_size`` entries, so a block's
    maximum impacts give an upper bound on the score of every entry in it.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.n_blocks = int(entries.max()) // block_size + 1
        self.n_entries = self.n_blocks * block_size
        self.keys = terms.astype(np.int64) * self.n_entries + self.entries
        # A run is the segment of a posting list that falls within one block.
        self.runs = ragged.run_offsets(self.keys // block_size)
        self.run_block = self.entries[self.runs[:-1]] // block_size
        self.run_maximum = ragged.reduce_lists(np.maximum, self.impacts, self.runs)
        self.runs_of_term = ragged.sizes_to_offsets(np.bincount(terms[self.runs[:-1]]))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float | np.ndarray
    ) -> Iterator[Hits]:
        """Yield (query, entry, score) arrays for all matches scoring at least ``threshold``.

        Query ``queries[i]`` contains term ``terms[i]``; pairs must be distinct and sorted by query.
        The threshold must be positive, and is either a scalar or one value per entry.
        """
        thresholds = np.full(self.n_entries + 1, np.inf)
        thresholds[: self.entries.max() + 1] = threshold
        run_thresholds = (
            thresholds[:-1].reshape(self.n_blocks, -1).min(1)[self.run_block]
        )
        offsets = ragged.run_offsets(queries)
        first_runs = self.runs_of_term[terms]
        n_runs = self.runs_of_term[terms + 1] - first_runs
        runs_per_query = ragged.reduce_lists(np.add, n_runs, offsets)
        for batch in ragged.batch_slices(
            runs_per_query + self.n_blocks, _BLOCK_MAXIMA_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            runs = ragged.ranges(first_runs[term_slice], n_runs[term_slice])
            # A lane is a (query, block) pair. Most are pruned by their block maxima alone.
            lanes = np.repeat(
                np.arange(batch.stop - batch.start) * self.n_blocks,
                runs_per_query[batch],
            )
            lanes += self.run_block[runs]
            bounds = np.bincount(lanes, self.run_maximum[runs])
            active = np.flatnonzero(
                bounds[lanes] >= run_thresholds[runs] - _ROUNDING_TOLERANCE
            )
            for lane, entry, score in self._traverse(
                lanes[active], runs[active], thresholds, run_thresholds
            ):
                yield queries[
                    offsets[batch.start + lane // self.n_blocks]
                ], entry, score

    def _traverse(
        self,
        lanes: np.ndarray,
        runs: np.ndarray,
        thresholds: np.ndarray,
        run_thresholds: np.ndarray,
    ) -> Iterator[Hits]:
        """Run WAND vectorised across all lanes, with one posting cursor per run."""
        cursors = self.runs[runs]
        while len(cursors):
            order = np.argsort(lanes * self.n_entries + self.entries[cursors])
            lanes = lanes[order]
            runs = runs[order]
            cursors = cursors[order]
            offsets = ragged.run_offsets(lanes)
            entries = self.entries[cursors]
            lane_idx = ragged.parent_indices(offsets)
            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            bounds = np.append(0, np.cumsum(self.run_maximum[runs]))
            is_candidate = (
                bounds[1:] - bounds[offsets[lane_idx]]
                >= run_thresholds[runs] - _ROUNDING_TOLERANCE
            )
            pivots = ragged.reduce_lists(
                np.minimum, np.where(is_candidate, entries, self.n_entries), offsets
            )
            pivot_gaps = pivots[lane_idx] - entries
            has_pivot = pivots[lane_idx] < self.n_entries
            lagging = np.flatnonzero((pivot_gaps > 0) & has_pivot)
            cursors[lagging] = np.searchsorted(
                self.keys, self.keys[cursors[lagging]] + pivot_gaps[lagging]
            )
            ends = self.runs[runs + 1] * has_pivot
            on_pivot = np.flatnonzero(
                (cursors < ends)
                & (self.entries.take(cursors, mode="clip") == pivots[lane_idx])
            )
            impacts = self.impacts[cursors[on_pivot]]
            scores = np.bincount(lane_idx[on_pivot], impacts, len(pivots)).round(9)
            hits = np.flatnonzero(scores >= thresholds[pivots])
            yield lanes[offsets[hits]], pivots[hits], scores[hits]
            cursors[on_pivot] += 1
            remaining = np.flatnonzero(cursors < ends)
            lanes = lanes[remaining]
            runs = runs[remaining]
            cursors = cursors[remaining]
