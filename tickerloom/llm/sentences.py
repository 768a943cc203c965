"""Sentence splitting and word normalisation that reverses common obfuscations."""

import re
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import ragged
from tickerloom.llm.words import Words, matches_regex, split_words

MAX_WORDS = 32
_LETTER_SPACED_PATTERN = r"(?:\S ){3,}\S"


class Sentences(NamedTuple):
    """Distinct words per sentence, encoded as in ``Words``, plus each text's sentence offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    of_text: np.ndarray


def split_sentences(texts: pa.Array, keywords: Collection[str] = ()) -> Sentences:
    """Split texts at line breaks, at sentence-ending punctuation and after ``MAX_WORDS`` words.

    Words are lowercased and stripped of punctuation and symbols, and four or more consecutive single
    characters are merged, so "W.o-r*d" and "w o r d" both become "word". A sentence containing
    "wo rd" also gets "word" if it is in ``keywords``. Sentences without words are dropped.
    """
    delimited = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[.!?]\s|[。！？]", "\n"
    )
    cleaned = pc.replace_substring_regex(delimited, r"[^\pL\pM\pN\s]+", "")
    lines = pc.split_pattern(cleaned, "\n")
    words = split_words(_collapse_letter_spacing(lines.flatten()))
    lengths = np.diff(words.offsets)
    first_sentence = ragged.sizes_to_offsets(-(-lengths // MAX_WORDS))
    sentence_idx = ragged.ranges(first_sentence[:-1] * MAX_WORDS, lengths) // MAX_WORDS
    positions, keyword_idx = _find_split_words(keywords, words)
    sentence_idx, codes, _ = ragged.count_distinct_pairs(
        np.append(sentence_idx, sentence_idx[positions]),
        np.append(words.codes, len(words.distinct) + keyword_idx),
    )
    distinct = pa.concat_arrays(
        [words.distinct, pa.array(keywords, words.distinct.type)]
    )
    text_offsets = first_sentence[
        ragged.sizes_to_offsets(lines.value_lengths().to_numpy())
    ]
    return Sentences(distinct, codes, ragged.run_offsets(sentence_idx), text_offsets)


def _find_split_words(
    keywords: Collection[str], words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Find keywords split across two adjacent words in a line; return positions and keyword indices."""
    splits = [
        (i, keyword[:pos], keyword[pos:])
        for i, keyword in enumerate(keywords)
        for pos in range(1, len(keyword))
    ]
    if not splits:
        return np.zeros((2, 0), np.int64)
    keyword_idx, prefixes, suffixes = zip(*splits)
    fragments = pa.array(prefixes + suffixes).dictionary_encode()
    prefix_codes, suffix_codes = (
        fragments.indices.to_numpy().astype(np.int64).reshape(2, -1)
    )
    codes = (
        pc.index_in(words.distinct, fragments.dictionary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    positions = np.setdiff1d(
        np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0)), words.offsets - 1
    )
    pairs = codes[positions].astype(np.int64) << 32 | codes[positions + 1]
    split_idx = (
        pc.index_in(pairs, pa.array(prefix_codes << 32 | suffix_codes))
        .fill_null(-1)
        .to_numpy()
    )
    return positions[split_idx >= 0], np.take(keyword_idx, split_idx[split_idx >= 0])


def _collapse_letter_spacing(lines: pa.Array) -> pa.Array:
    is_spaced = matches_regex(lines, rf"(^|\s){_LETTER_SPACED_PATTERN}(\s|$)")
    collapsed = [
        re.sub(
            rf"(?<!\S){_LETTER_SPACED_PATTERN}(?!\S)",
            lambda match: match[0].replace(" ", ""),
            line,
        )
        for line in lines.filter(is_spaced).to_pylist()
    ]
    return pc.replace_with_mask(lines, is_spaced, pa.array(collapsed, lines.type))
