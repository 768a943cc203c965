"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import ragged

# The word index, subsequence hash and gap count are packed into one 64-bit sort key.
_WORD_BITS, _HASH_BITS, _GAP_BITS = 16, 44, 4
MAX_WORDS = 1 << _WORD_BITS


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared, possibly gapped subsequences of ``length`` characters.

    Word boundaries count as characters. An occurrence's weight is multiplied by ``decay`` for each
    skipped character, with at most ``max_gaps`` skipped in total. The kernel is the cosine
    similarity of two words' weight vectors, raised to ``degree``.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.6
    degree: int = 2

    def __post_init__(self):
        if not 0 <= self.max_gaps < 1 << _GAP_BITS:
            raise ValueError(f"max_gaps must be below {1 << _GAP_BITS}")

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode up to ``MAX_WORDS`` words as sparse unit vectors: word indices, hashes, weights."""
        encoded = "".join(f"\x02{word}\x03" for word in words.to_pylist()).encode(
            "utf-32-le"
        )
        code_points = np.frombuffer(encoded, "<u4").astype(np.uint64)
        offsets = ragged.sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        parent_idx = ragged.parent_indices(offsets)
        remaining_chars = offsets[parent_idx + 1] - np.arange(len(parent_idx))
        word_bits = parent_idx.astype(np.uint64) << np.uint64(_HASH_BITS)
        occurrences = []
        for steps in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            steps = (0, *steps)
            starts = np.flatnonzero(remaining_chars > steps[-1])
            hashes = reduce(
                ragged.stir,
                [code_points[step:][starts] for step in steps],
                np.uint64(0),
            )
            key = word_bits[starts] | hashes >> np.uint64(64 - _HASH_BITS)
            occurrences.append(
                key << np.uint64(_GAP_BITS) | np.uint64(steps[-1] + 1 - self.length)
            )
        packed = np.sort(np.concatenate(occurrences))
        keys = packed >> np.uint64(_GAP_BITS)
        gaps = packed.view(np.int64) & (1 << _GAP_BITS) - 1
        is_run_start = ragged.run_start_mask(keys)
        weights = np.bincount(
            is_run_start.cumsum() - 1,
            (self.decay ** np.arange(self.max_gaps + 1))[gaps],
        )
        word_idx, subsequences = np.divmod(
            keys[is_run_start].view(np.int64), 1 << _HASH_BITS
        )
        return (
            word_idx,
            subsequences,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """Landmark words for the Nystroem kernel approximation (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel = kernel
        self.words = pa.array(words, pa.string())
        landmark_idx, subsequences, weights = kernel.features(self.words)
        order = np.argsort(subsequences, kind="stable")
        self.holders = landmark_idx[order]
        self.weights = weights[order]
        self.offsets = ragged.run_offsets(subsequences[order])
        self.subsequences = pa.array(subsequences[order][self.offsets[:-1]])

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between words (rows) and landmarks (columns)."""
        word_idx, subsequences, weights = self.kernel.features(words)
        slots = pc.index_in(subsequences, self.subsequences).fill_null(-1).to_numpy()
        matched = np.flatnonzero(slots >= 0)
        counts = np.diff(self.offsets)[slots[matched]]
        postings = ragged.ranges(self.offsets[slots[matched]], counts)
        flat_idx = (
            np.repeat(word_idx[matched] * len(self.words), counts)
            + self.holders[postings]
        )
        products = np.repeat(weights[matched], counts) * self.weights[postings]
        cosines = np.bincount(flat_idx, products, len(words) * len(self.words)).astype(
            float, copy=False
        )
        return cosines.reshape(len(words), len(self.words)) ** self.kernel.degree

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection matrix.

        Multiplying ``similarities`` by it gives features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.words))
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
