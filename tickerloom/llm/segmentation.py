"""Subword segmentation lattices over a byte-level vocabulary, with forward-backward inference."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import ragged
from tickerloom.llm.words import utf8_bytes

# Finite substitute for log(0), so subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e30


class Vocabulary:
    """A trie of subword pieces. All single bytes are included, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
        children, node_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece[node] = piece_id
        self.size = len(pieces)
        # Edge n, keyed by its parent node and byte, leads to node n + 1.
        self.edges = pd.Index(list(children))
        self.piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(children) + 1)]
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line starts with a Base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls(
            [piece for line in lines if (piece := base64.b64decode(line.split()[0]))]
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, ends and ids of the pieces matched in ``data``, grouped by length.

        ``max_lengths`` gives the maximum length of a piece starting at each byte position.
        """
        starts = np.flatnonzero(max_lengths)
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = self.edges.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            pieces = self.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            yield starts[matched], starts[matched] + length, pieces[matched]
            active = np.flatnonzero((nodes > 0) & (max_lengths[starts] > length))
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """Segmentation lattice of space-prefixed words, with pieces as arcs between byte positions."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        # The trailing space is not part of the word; its position serves as the final node.
        data, offsets = utf8_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
        word_idx = ragged.parent_indices(offsets)
        positions = np.arange(len(data))
        self.n_nodes = len(data)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        arcs = vocabulary.occurrences(data, self.lasts[word_idx] - positions)
        starts, ends, pieces = map(np.concatenate, zip(*arcs))
        # Arcs with the same length and end depth share no nodes, so they can be processed in one
        # vectorised step. Arcs are already ordered by length, which the stable sort preserves.
        depth = (positions - self.firsts[word_idx])[ends]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = pieces[order]
        self.words = word_idx[self.starts]
        is_step_start = ragged.run_start_mask(depth[order]) | ragged.run_start_mask(
            self.ends - self.starts
        )
        self.steps = np.append(np.flatnonzero(is_step_start), len(order))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations.

        ``log_probs`` holds the log probability of each arc's piece, with one column per model.
        """
        return self._sweep(log_probs, forward=True)[self.lasts]

    def posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each arc is part of its word's segmentation."""
        log_alpha = self._sweep(log_probs, forward=True)
        log_beta = self._sweep(log_probs, forward=False)
        log_joint = log_alpha[self.starts] + log_probs + log_beta[self.ends]
        return np.exp(log_joint - log_alpha[self.lasts][self.words])

    def _sweep(self, log_probs: np.ndarray, forward: bool) -> np.ndarray:
        sources, targets = (
            (self.starts, self.ends) if forward else (self.ends, self.starts)
        )
        totals = np.full((self.n_nodes, *log_probs.shape[1:]), _LOG_ZERO)
        totals[self.firsts if forward else self.lasts] = 0
        direction = 1 if forward else -1
        for start, stop in zip(
            self.steps[:-1][::direction], self.steps[1:][::direction]
        ):
            current = totals.take(targets[start:stop], axis=0)
            incoming = totals.take(sources[start:stop], axis=0) + log_probs[start:stop]
            abs_diff = np.minimum(np.abs(current - incoming), 50)
            totals[targets[start:stop]] = np.maximum(current, incoming) + np.log1p(
                np.exp(-abs_diff)
            )
        return totals
