"""Count words and candidate phrases within a partition."""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tickerloom.llm import ragged
from tickerloom.llm.double_array import DEAD, ROOT, Trie
from tickerloom.llm.tasks import chunks
from tickerloom.llm.words import Words, split_words, utf8_bytes

WORD_COUNTS_SCHEMA = "lang string, phrase string, n bigint"
CELL_COUNTS_SCHEMA = "id bigint, cell int, n bigint"
WINDOWS_SCHEMA = "lang string, phrase string, cell int"
# Sentinel cell for a phrase's total count, regardless of the next word.
ANY_CELL = -1

# Phrases never span these characters.
_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(_DELIMITERS, b"\n" * len(_DELIMITERS)).lower()
_CHUNK_BYTES = 4 << 20


class _Segments(NamedTuple):
    """The words of each delimited text segment, and each word's index into ``languages``."""

    words: Words
    languages: pa.Array
    language: np.ndarray


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Segments]:
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            data, offsets = utf8_bytes(batch["text"][chunk])
            buffers = offsets.astype(np.int32), data.tobytes().translate(
                _NORMALIZATION_TABLE
            )
            normalized = pa.StringArray.from_buffers(
                len(offsets) - 1, *map(pa.py_buffer, buffers)
            )
            segments = pc.split_pattern(normalized, "\n")
            words = split_words(segments.flatten())
            languages = batch["lang"][chunk].cast(pa.string()).dictionary_encode()
            n_words = np.diff(words.offsets[segments.offsets.to_numpy()])
            yield _Segments(
                words,
                languages.dictionary,
                languages.indices.to_numpy().repeat(n_words),
            )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts (``WORD_COUNTS_SCHEMA``) from batches of ``lang`` and ``text``."""
    for words, languages, lang_codes in _iter_segments(batches):
        lang_idx, word_idx, counts = ragged.count_distinct_pairs(
            lang_codes, words.codes
        )
        yield pa.record_batch(
            {
                "lang": languages.take(lang_idx),
                "phrase": words.distinct.take(word_idx),
                "n": counts,
            }
        )


def compile_candidates(candidates: pa.Table) -> tuple:
    """Compile equal-length phrases (``id``, ``lang``, ``words``) into a trie for ``tally``.

    Each trie path is a language followed by the phrase's words. All returned values are plain
    arrays, so workers can deserialize the broadcast without this package.
    """
    languages = candidates["lang"]
    words = pc.list_flatten(candidates["words"])
    symbols = pa.concat_arrays([*languages.chunks, *words.chunks]).cast(pa.string())
    encoded = symbols.dictionary_encode()
    n = len(candidates)
    codes = encoded.indices.to_numpy()
    trie = Trie.of(np.column_stack([codes[:n], codes[n:].reshape(n, -1)]))
    return candidates["id"].to_numpy(), encoded.dictionary, tuple(trie)


def tally(
    batches: Iterator[pa.RecordBatch], compiled: Broadcast, length: int, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial candidate counts (``CELL_COUNTS_SCHEMA``), in total and per next-word cell.

    A word's hash cell is its CRC-32 modulo ``n_cells``. If ``n_cells`` is 0, only totals are emitted.
    """
    ids, alphabet, trie_arrays = compiled.value
    trie = Trie(*trie_arrays)
    totals = np.zeros(len(ids), np.int64)
    for words, languages, lang_codes in _iter_segments(batches):
        alphabet_idx = pc.index_in(
            pa.concat_arrays([languages, words.distinct]), alphabet
        )
        lang_symbols, word_symbols = np.split(
            alphabet_idx.fill_null(-1).to_numpy(), [len(languages)]
        )
        symbols = word_symbols[words.codes]
        continues_segment = np.ones(len(symbols) + 1, bool)
        continues_segment[words.offsets] = False

        # Start a trie traversal at every word and advance them all in one vectorized step per word.
        states = trie.advance(np.full(len(languages), ROOT, np.int32), lang_symbols)[
            lang_codes
        ]
        positions = np.arange(len(symbols))
        for depth in range(1, length + 1):
            states = trie.advance(states, symbols[positions])
            positions = positions + 1
            active = np.flatnonzero(
                (states != DEAD) & (continues_segment[positions] | (depth == length))
            )
            states = states[active]
            positions = positions[active]
        matches = trie.accepted(states)
        totals += np.bincount(matches, minlength=len(ids))

        if n_cells:
            has_next_word = continues_segment[positions]
            cells = _assign_cells(words, positions[has_next_word], n_cells)
            yield _build_counts_batch(
                ids, *ragged.count_distinct_pairs(matches[has_next_word], cells)
            )
    matched_idx = np.flatnonzero(totals)
    yield _build_counts_batch(
        ids, matched_idx, np.full(len(matched_idx), ANY_CELL), totals[matched_idx]
    )


def list_windows(
    batches: Iterator[pa.RecordBatch], length: int, n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield a ``WINDOWS_SCHEMA`` row per occurrence ``tally`` would count if all were candidates."""
    for words, languages, lang_codes in _iter_segments(batches):
        starts = ragged.ranges(
            words.offsets[:-1], np.maximum(0, np.diff(words.offsets) - length + 1)
        )
        tokens = [
            words.distinct.take(words.codes[starts + shift]) for shift in range(length)
        ]
        phrases = pc.binary_join_element_wise(*tokens, " ")
        windows = pa.record_batch(
            {"lang": languages.take(lang_codes[starts]), "phrase": phrases}
        )
        yield windows.append_column(
            "cell", pa.array(np.full(len(starts), ANY_CELL, np.int32))
        )
        if n_cells:
            has_next_word = ~np.isin(starts + length, words.offsets)
            cells = _assign_cells(
                words, starts[has_next_word] + length, n_cells
            ).astype(np.int32)
            yield windows.filter(has_next_word).append_column("cell", pa.array(cells))


def _assign_cells(words: Words, at: np.ndarray, n_cells: int) -> np.ndarray:
    codes = words.codes[at]
    cells = np.zeros(len(words.distinct), np.int64)
    used_codes = np.flatnonzero(np.bincount(codes))
    word_bytes = (
        words.distinct.take(used_codes).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    cells[used_codes] = (
        np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(used_codes)) % n_cells
    )
    return cells[codes]


def _build_counts_batch(
    ids: np.ndarray, indices: np.ndarray, cells: np.ndarray, n: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"id": ids[indices], "cell": cells.astype(np.int32), "n": n})
