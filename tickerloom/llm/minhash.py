"""Word shingles and their b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.llm import ragged
from tickerloom.llm.words import hash_words, split_words

SKETCH_DDL = (
    "n_shingles bigint, digest binary, buckets array<bigint>, signature array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows`` hash values per sketch, each truncated to its low ``bits``.

    Two texts with Jaccard similarity J share no LSH band with probability
    ``(1 - J**rows) ** bands``. With the defaults that is 5e-6 at J = 0.75 and 5e-8 at J = 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    bits: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.n_minima % 64:
            raise ValueError(
                "bands times rows must be a multiple of 64, to fill whole words"
            )

    @property
    def n_minima(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingles of each text as sorted 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than
        ``shingle_words`` yields a single shingle, and a text without words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = ragged.sizes_to_offsets(lengths + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[ragged.ranges(starts[:-1], lengths)] = hash_words(words.distinct)[
            words.codes
        ]
        shifted = [
            padded[shift : shift + starts[-1]] for shift in range(self.shingle_words)
        ]
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        hashes = reduce(ragged.stir, shifted, np.uint64(0))[
            ragged.ranges(starts[:-1], counts)
        ]
        offsets = ragged.sizes_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = ragged.run_start_mask(hashes) | ragged.run_start_mask(
            ragged.parent_indices(offsets)
        )
        return ragged.to_lists(
            hashes[is_first].view(np.int64), ragged.sizes_to_offsets(is_first)[offsets]
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute a ``SKETCH_DDL`` struct per text; equal digests mean equal shingle sets.

        ``signature`` is packed by bit plane into 64-bit words: bit 0 of every MinHash value, then
        bit 1, and so on.
        """
        sets = self.shingle_sets(texts)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy().astype(np.int64)
        hashes32 = (hashes >> 32).astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit hashes.
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, self.n_minima, np.uint32
        )
        min_hashes = np.stack(
            [
                ragged.reduce_lists(np.minimum, hashes32 * m, offsets)
                for m in multipliers | 1
            ],
            axis=1,
        )
        by_band = min_hashes.reshape(len(texts), self.bands, self.rows).astype(
            np.uint64
        )
        band_seeds = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        buckets = reduce(ragged.stir, np.moveaxis(by_band, 2, 0), band_seeds)
        bit_planes = np.hstack([min_hashes >> bit & 1 for bit in range(self.bits)])
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return ragged.to_structs(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            buckets=ragged.rows_to_lists(buckets.view(np.int64)),
            signature=ragged.rows_to_lists(
                np.packbits(bit_planes, axis=1).view(np.int64)
            ),
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random b-bit collisions."""
        plane_words = self.n_minima // 64

        def count_mismatches(word_idx: int) -> Column:
            diffs = [
                left[i].bitwiseXOR(right[i])
                for i in range(word_idx, self.bits * plane_words, plane_words)
            ]
            return F.bit_count(reduce(lambda acc, diff: acc.bitwiseOR(diff), diffs))

        match_rate = 1 - sum(map(count_mismatches, range(plane_words))) / self.n_minima
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def lowest_estimate(self, similarity: float, n_stddevs: float = 5.5) -> float:
        """Return a high-confidence lower bound on ``estimate`` for a pair with this similarity."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return similarity - n_stddevs * stddev
