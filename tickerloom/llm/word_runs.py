"""Encode texts as 64-bit word hashes and hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import ragged
from tickerloom.llm.words import hash_words, split_terms, utf8_bytes

WORD_BYTES = 8
# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def hashed_words(texts: pa.Array) -> pa.Array:
    """Return each text's word hashes packed into one binary value."""
    words = split_terms(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    buffers = (words.offsets * WORD_BYTES).astype(np.int32), hash_words(words.distinct)[
        words.codes
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


def unpack_word_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``hashed_words`` output into a flat array of hashes and per-text offsets."""
    data, offsets = utf8_bytes(packed)
    return data.view(np.uint64), offsets // WORD_BYTES


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start index and hash of every shingle of ``width`` words within each text."""
    starts = ragged.ranges(offsets[:-1], np.maximum(0, np.diff(offsets) - width + 1))
    hashes = np.full(len(starts), ragged.GOLDEN_RATIO_64)
    for position in range(width):
        hashes = ragged.stir(hashes, words[position:][starts])
    return starts, hashes.view(np.int64)


def shingle_lists(packed: pa.Array, width: int) -> pa.Array:
    """Return each text's shingle hashes; a non-empty text under ``width`` words is one shingle."""
    (words, offsets), starts, hashes = unpack_word_hashes(packed), [], []
    widths = np.minimum(np.diff(offsets), width)[ragged.parent_indices(offsets)]
    for shingle_width in range(1, width + 1):
        shingle_starts, shingle_hashes = hash_shingles(words, offsets, shingle_width)
        starts.append(shingle_starts[widths[shingle_starts] == shingle_width])
        hashes.append(shingle_hashes[widths[shingle_starts] == shingle_width])
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    order = np.argsort(starts)
    return ragged.to_lists(hashes[order], np.searchsorted(starts[order], offsets))
