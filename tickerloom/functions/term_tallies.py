"""Executor-side counting of lexicon term matches in a batch of texts.

Tokenization follows ``text.TOKEN_PATTERN``. Tokens are located as ranges of the batch's UTF-8 bytes,
so no text is decoded and no token is copied.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_HASH_BITS = 20


def sum_term_matches(
    texts: pa.Array, terms: pa.Array, term_weights: np.ndarray
) -> list[np.ndarray]:
    """For each row of ``term_weights`` (one weight per term), sum the matched weights per text.

    Texts and terms are bytes. Every term must be a token, and no text may be null or end mid-token.
    """
    data, offsets = _to_padded_buffer(texts)
    spans = _find_token_bounds(data).reshape(-1, 2)
    bounds = spans.compress(_prefilter_by_hash(data, spans, terms), axis=0).ravel()
    # Tokens and the gaps between them alternate, so every second range is marked as null.
    buffers = [
        np.full(len(bounds) // 8 + 1, 0x55, np.uint8),
        np.append(bounds, len(data)),
        data,
    ]
    ranges = pa.Array.from_buffers(
        pa.large_binary(), len(bounds), list(map(pa.py_buffer, buffers))
    )
    term_idx = (
        pc.index_in(ranges, terms.cast(pa.large_binary())).fill_null(-1).to_numpy()
    )
    text_idx = np.searchsorted(offsets[1:], bounds[term_idx >= 0], side="right")
    return [
        np.bincount(text_idx, weights, len(texts))
        for weights in term_weights[:, term_idx[term_idx >= 0]]
    ]


def _to_padded_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, zero-padded at both ends, and each value's offset in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    value_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.pad(value_bytes, (1, 3)), offsets - offsets[0] + 1


def _prefilter_by_hash(
    data: np.ndarray, spans: np.ndarray, terms: pa.Array
) -> np.ndarray:
    """Flag the spans whose hash matches a term's, so that most spans skip the exact lookup."""
    term_bytes, offsets = _to_padded_buffer(terms)
    is_term_hash = np.zeros(1 << _HASH_BITS, bool)
    is_term_hash[_hash_tokens(term_bytes, offsets[:-1], offsets[1:])] = True
    return is_term_hash.take(_hash_tokens(data, *spans.T))


def _hash_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = (ends - starts).astype(np.uint32)
    for positions in (starts + 1, ends - 2, ends - 1):
        hashes = (hashes << 6) ^ data.take(positions)
    return hashes & ((1 << _HASH_BITS) - 1)


def _find_token_bounds(data: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each run of token characters.

    In UTF-8, Hangul syllables range from EA B0 80 to ED 9E A3.
    """
    first = data[:-2]
    second = data[1:-1]
    third = data[2:]
    starts_syllable = (
        (first - 0xEA < 4) & (second - 0x80 < 0x40) & (third - 0x80 < 0x40)
    )
    starts_syllable &= (first != 0xEA) | (second >= 0xB0)
    starts_syllable &= (
        (first != 0xED) | (second < 0x9E) | ((second == 0x9E) & (third <= 0xA3))
    )
    in_token = (
        starts_syllable | ((first | 0x20) - ord("a") < 26) | (first - ord("0") < 10)
    )
    in_token[1:] |= starts_syllable[:-1]
    in_token[2:] |= starts_syllable[:-2]
    return np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
