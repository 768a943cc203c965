"""Line-level feature extraction: counts for the quality rules and features for line labelling."""

from string import ascii_uppercase, digits, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import ragged
from tickerloom.llm.words import hash_words, split_words, utf8_bytes

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

_N_BYTE_CLASSES = 8
_LETTER, _CAPITAL, _DIGIT, _MARK, _STOP, _SYMBOL, _SPACE, _CONTINUATION = range(
    _N_BYTE_CLASSES
)
_RATIO_EDGES = (1e-9, 0.01, 0.03, 0.07, 0.15, 0.3, 0.6, 0.95)
_COUNT_EDGES = (2, 3, 5, 8, 13, 21, 50, 120)
_WIDTH_EDGES = (2, 3, 4, 5, 7, 9, 12, 20)
# Each line has one active feature per binned measure and one per hashed string.
_N_MEASURES = 13
_N_BINS = 64
_N_HASHED = 2
_HASH_SLOTS = 1 << 16
FEATURES_PER_LINE = _N_MEASURES + _N_HASHED
N_FEATURES = _N_MEASURES * _N_BINS + _N_HASHED * _HASH_SLOTS


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.full(256, _LETTER, np.uint8)
    byte_classes[0x80:0xC0] = _CONTINUATION
    chars_by_class = {
        _CAPITAL: ascii_uppercase,
        _DIGIT: digits,
        _MARK: punctuation,
        _STOP: ".!?",
    }
    for byte_class, characters in {
        **chars_by_class,
        _SYMBOL: SYMBOLS,
        _SPACE: whitespace,
    }.items():
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


class Lines(NamedTuple):
    """Non-blank lines of a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.

    ``places`` holds their indices among all lines, including blank ones, and ``all_offsets`` holds
    the per-text offsets into all lines. ``counts`` and ``features`` have a row per non-blank line.
    """

    offsets: np.ndarray
    places: np.ndarray
    all_offsets: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def measure_lines(texts: pa.Array) -> Lines:
    """Compute counts and features for each non-blank line.

    Lines are split on line feeds and words on ASCII whitespace.
    """
    all_lines = pc.split_pattern(texts, "\n")
    all_offsets = ragged.sizes_to_offsets(all_lines.value_lengths().to_numpy())
    trimmed = pc.ascii_trim_whitespace(all_lines.flatten())
    nonblank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines, trimmed = all_lines.flatten().take(nonblank_indices), trimmed.take(
        nonblank_indices
    )
    offsets = np.searchsorted(nonblank_indices, all_offsets)
    words = split_words(trimmed)

    data, byte_offsets = utf8_bytes(trimmed)
    byte_classes = _BYTE_CLASSES[data]
    n_lines = len(nonblank_indices)
    cells = (
        np.repeat(np.arange(n_lines) * _N_BYTE_CLASSES, np.diff(byte_offsets))
        + byte_classes
    )
    class_counts = np.bincount(cells, minlength=n_lines * _N_BYTE_CLASSES).reshape(
        n_lines, _N_BYTE_CLASSES
    )
    is_repeated = _in_repeated_windows(words.codes, words.offsets[offsets]).astype(
        np.int64
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": class_counts[:, :_SPACE].sum(axis=1),
        "n_symbols": class_counts[:, _SYMBOL],
        "n_dup_lines": _is_duplicate_line(lines, ragged.parent_indices(offsets)),
        "n_repeat_words": ragged.reduce_lists(np.add, is_repeated, words.offsets),
    }

    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    line_ids, _, _ = ragged.count_distinct_pairs(
        ragged.parent_indices(words.offsets), words.codes
    )
    ratios = [
        *class_counts[:, _CAPITAL:_SPACE].T / n_chars,
        counts["n_repeat_words"] / n_words,
        1 - np.bincount(line_ids, minlength=n_lines) / n_words,
    ]
    size_bin = np.digitize(n_words, _COUNT_EDGES)
    is_boundary = np.isin(np.arange(n_lines + 1), offsets)
    measures = [
        *(np.digitize(ratio, _RATIO_EDGES) for ratio in ratios),
        size_bin,
        4 * size_bin + 2 * is_boundary[:-1] + is_boundary[1:],
        np.digitize(n_chars / n_words, _WIDTH_EDGES),
        byte_classes[byte_offsets[:-1]],
        byte_classes[byte_offsets[1:] - 1],
        counts["n_dup_lines"],
    ]
    first_words = words.distinct.take(words.codes[words.offsets[:-1]])
    hashed = [
        (hash_words(arr) % _HASH_SLOTS).astype(np.int64)
        for arr in (first_words, trimmed)
    ]
    feature_offsets = ragged.sizes_to_offsets(
        [_N_BINS] * _N_MEASURES + [_HASH_SLOTS] * _N_HASHED
    )[:-1]
    features = (np.column_stack(measures + hashed) + feature_offsets).astype(np.int32)
    return Lines(offsets, nonblank_indices, all_offsets, counts, features)


def _is_duplicate_line(lines: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), np.int64)
    is_duplicate[np.unique(text_ids << 32 | codes, return_index=True)[1]] = 0
    return is_duplicate


def _in_repeated_windows(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram of ``WINDOW_WORDS`` words that repeats within its text."""
    text_ids = ragged.parent_indices(offsets)
    n_windows = max(0, len(codes) - WINDOW_WORDS + 1)
    columns = [
        text_ids[:n_windows],
        *(codes[shift:][:n_windows] for shift in range(WINDOW_WORDS)),
    ]
    hashes = np.full(n_windows, ragged.GOLDEN_RATIO_64)
    for column in columns:
        hashes = ragged.stir(hashes, column.astype(np.uint64))
    starts = np.flatnonzero(columns[0] == text_ids[WINDOW_WORDS - 1 :])
    # Filter out most windows by hash, then compare the words to rule out hash collisions.
    starts = _find_adjacent_duplicates(starts[np.argsort(hashes[starts])], [hashes])
    starts = _find_adjacent_duplicates(
        starts[np.lexsort([column[starts] for column in columns])], columns
    )
    is_repeated = np.zeros(len(codes), bool)
    for shift in range(WINDOW_WORDS):
        is_repeated[starts + shift] = True
    return is_repeated


def _find_adjacent_duplicates(
    sorted_ids: np.ndarray, columns: list[np.ndarray]
) -> np.ndarray:
    """Return the entries of ``sorted_ids`` whose row equals an adjacent row in all columns."""
    is_run_start = np.any(
        [ragged.run_start_mask(column[sorted_ids]) for column in columns], axis=0
    )
    return sorted_ids[~(is_run_start & np.roll(is_run_start, -1))]
