"""Content and metadata feature views for document quality classification."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.llm import ragged, word_grams
from tickerloom.llm.tasks import map_texts
from tickerloom.llm.words import matches_regex, split_words

# Word types, in order: no letters, contains a digit, consecutive capitals, capitalised, contains a
# symbol, consecutive punctuation or symbols, ends a sentence, ends a clause, short, very long.
_WORD_TYPE_PATTERNS = (
    r"^\PL+$",
    r"\pN",
    r"\p{Lu}\p{Lu}",
    r"^\p{Lu}",
    r"[^\pL\pM\pN.,;:!?'\"()-]",
    r"[^\pL\pM\pN]{2}",
    r"[.!?]$",
    r"[,;:]$",
    r"^\pL\pL?\pL?$",
    r"^.{20}",
)
N_RATIO_FEATURES = len(_WORD_TYPE_PATTERNS) + 3
_VALUE_BUCKETS = 64


def content_view(text: Column | str) -> Column:
    """Extract word-type and repetition ratios (``content``) and hashed n-grams (``grams``)."""
    return map_texts(
        _extract_content_features, text, "content array<float>, grams binary"
    )


def _extract_content_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    parent_idx = ragged.parent_indices(words.offsets)
    n_texts = len(texts)
    text_idx, word_idx, term_freqs = ragged.count_distinct_pairs(
        parent_idx, words.codes
    )
    offsets = ragged.sizes_to_offsets(np.bincount(text_idx, minlength=n_texts))
    counts = [
        ragged.reduce_lists(
            np.add,
            term_freqs * matches_regex(words.distinct, pattern)[word_idx],
            offsets,
        )
        for pattern in _WORD_TYPE_PATTERNS
    ]
    repeats_previous = ~(
        ragged.run_start_mask(words.codes) | ragged.run_start_mask(parent_idx)
    )
    counts += [
        np.diff(offsets),
        ragged.reduce_lists(np.maximum, term_freqs, offsets),
        np.bincount(parent_idx[repeats_previous], minlength=n_texts),
    ]
    ratios = np.column_stack(counts) / np.maximum(np.diff(words.offsets), 1)[:, None]
    content = ragged.rows_to_lists(np.sqrt(ratios).astype(np.float32))
    return ragged.to_structs(content=content, grams=word_grams.hash_ngrams(words))


def metadata_view(text: Column | str, columns: Sequence[str]) -> Column:
    """Build metadata features from the text's byte size and line count and the hashed values of
    ``columns``, such as source or host. Null is treated as a regular category.
    """
    text = F.coalesce(text, F.lit(""))
    n_bytes = F.octet_length(text)
    n_lines = n_bytes - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    size_features = [F.log1p(n_bytes) / 4, F.log(n_lines) / 4]
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_VALUE_BUCKETS)) for name in columns
    ]
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(_VALUE_BUCKETS - 1)),
        lambda bucket: F.array_contains(
            F.array(*buckets).cast("array<int>"), bucket
        ).cast("int"),
    )
    return F.concat(F.array(*size_features), one_hot).cast("array<float>")
