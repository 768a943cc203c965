"""Encode texts as token ids using the ``tokenizers`` library."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerloom.llm.ragged import sizes_to_offsets, to_lists
from tickerloom.llm.tasks import ArrayFunction, cache_per_worker, memoize_by_word
from tickerloom.llm.words import matches_regex, split_words

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 64
_PROBE_TEXT = (
    " It's 12 WORDS. Words,  or\tso:\n\nÜber naïve ΟΔΟΣ (x) - - 한국어 .\r\nend "
)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    # A single-item batch skips offset tracking and leaves the remaining cores to other tasks.
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase alphabetic words and insert a space before a trailing period or comma."""
    lowercased = pc.ascii_lower(words)
    spaced = pc.replace_substring(
        pc.replace_substring(lowercased, ".", " ."), ",", " ,"
    )
    return pc.if_else(matches_regex(words, r"^\pL+[.,]?$"), spaced, words)


def _encode_by_word(of_words: ArrayFunction, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    ids = of_words(words.distinct).take(words.codes)
    return to_lists(ids.values, ids.offsets.to_numpy()[words.offsets])


class TextEncoder:
    """A tokenizer loaded from a JSON file on the driver, so executors do not need the file."""

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.definition = tokenizer.to_str()
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        suffix = json.loads(self.definition)["model"].get("end_of_word_suffix")
        words = " ".join(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        ).split()
        per_word_ids = [
            token for word in words for token in _encode_text(tokenizer, word)
        ]
        self.by_word = bool(suffix) and per_word_ids == _encode_text(
            tokenizer, _PROBE_TEXT
        )
        self.ends_word = np.zeros(self.vocabulary_size, bool)
        if self.by_word:
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def for_tasks(self) -> ArrayFunction:
        """Return an executor-side function mapping texts to id lists, adding no special tokens.

        If the tokenizer marks word ends, drops whitespace and ignores case, a word's ids do not
        depend on context. Each distinct word is then encoded only once, which is many times faster.
        """
        definition = self.definition
        ends_word = self.ends_word
        get_tokenizer = cache_per_worker(lambda: Tokenizer.from_str(definition))

        def encode_each(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_encode_text(get_tokenizer(), text) for text in texts.to_pylist()],
                _ID_LIST_TYPE,
            )

        def encode_batched(words: pa.Array) -> pa.Array:
            word_array = words.to_numpy(zero_copy_only=False)
            flat_ids = []
            for start in range(0, len(word_array), _WORDS_PER_CALL):
                flat_ids += _encode_text(
                    get_tokenizer(),
                    " ".join(word_array[start : start + _WORDS_PER_CALL]),
                )
            ids = np.array(flat_ids, np.int32)
            ends = np.append(0, np.flatnonzero(ends_word[ids]) + 1)
            expected_ends = sizes_to_offsets(1 + matches_regex(words, r"\PL"))
            if expected_ends[-1] != len(ends) - 1:
                return encode_each(words)
            return to_lists(ids, ends[expected_ends])

        def encode_words(words: pa.Array) -> pa.Array:
            # The letters produce one end-of-word token, and trailing punctuation produces another.
            is_simple = matches_regex(words, r"^\pL+[!#$%&*,.:;?]*$")
            encoded = [
                encode_batched(words.filter(is_simple)),
                encode_each(words.filter(~is_simple)),
            ]
            return pa.concat_arrays(encoded).take(
                np.argsort(np.argsort(~is_simple, kind="stable"))
            )

        if not self.by_word:
            return encode_each
        encode_cached = memoize_by_word(encode_words)
        return partial(
            _encode_by_word,
            lambda words: _encode_by_word(encode_cached, _normalize_words(words)),
        )
