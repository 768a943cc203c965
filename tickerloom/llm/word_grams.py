"""Hashed unigram and bigram features, scored with naive Bayes log-likelihood ratios."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.llm import ragged
from tickerloom.llm.tasks import chunks, in_chunks
from tickerloom.llm.words import Words, hash_words, utf8_bytes

_BUCKET_DTYPE = np.dtype("<u2")
_N_BUCKETS = 1 << 8 * _BUCKET_DTYPE.itemsize
# Smoothing pseudocount per bucket, split in proportion to class totals so unseen buckets score 0.
PRIOR_TEXTS = 4.0
_EDGE_PUNCTUATION = ".,;:!?\"'()"


def hash_ngrams(words: Words) -> pa.Array:
    """Return each text's distinct unigram and bigram hash buckets, packed into at most 128 KB.

    Case and leading or trailing punctuation are ignored.
    """
    unigrams = hash_words(
        pc.utf8_trim(pc.utf8_lower(words.distinct), _EDGE_PUNCTUATION)
    )[words.codes]
    text_ids = ragged.parent_indices(words.offsets)
    n_texts = len(words.offsets) - 1
    bigram_starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    bigrams = ragged.stir(
        unigrams[bigram_starts] * ragged.GOLDEN_RATIO_64, unigrams[bigram_starts + 1]
    )
    hashes = np.append(unigrams, bigrams).astype(_BUCKET_DTYPE)
    bucket_text_ids, buckets, _ = ragged.count_distinct_pairs(
        np.append(text_ids, text_ids[bigram_starts]), hashes
    )
    offsets = (
        ragged.sizes_to_offsets(np.bincount(bucket_text_ids, minlength=n_texts))
        * _BUCKET_DTYPE.itemsize
    )
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32), buckets.astype(_BUCKET_DTYPE))
    )
    return pa.Array.from_buffers(pa.binary(), n_texts, [None, *buffers])


def fit_log_ratios(
    ngrams: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-bucket log-likelihood ratios for label 1 and per-example leave-one-out scores.

    An example's own rare words would leak its label. Excluding it from the counts makes its score
    comparable to that of unseen text, so a downstream classifier can learn how to weight it.
    """
    ngrams_by_class = [ngrams.filter(labels == label) for label in (0, 1)]
    counts = np.zeros((2, _N_BUCKETS))
    for class_counts, class_ngrams in zip(counts, ngrams_by_class):
        for chunk in chunks(class_ngrams):
            class_counts += np.bincount(
                _unpack_buckets(class_ngrams[chunk])[0], minlength=_N_BUCKETS
            )
    prior = PRIOR_TEXTS * (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)

    def compute_log_ratios(bucket_counts: np.ndarray) -> np.ndarray:
        log_negative, log_positive = np.log1p(np.maximum(bucket_counts, 0) / prior)
        return log_positive - log_negative

    loo_scores = np.zeros(len(labels))
    for label, class_ngrams in enumerate(ngrams_by_class):
        loo_log_ratios = compute_log_ratios(counts - np.eye(2)[:, [label]])
        loo_scores[labels == label] = mean_log_ratios(
            loo_log_ratios, class_ngrams
        ).to_numpy()
    return compute_log_ratios(counts), loo_scores


def mean_log_ratios(log_ratios: np.ndarray, ngrams: pa.Array) -> pa.Array:
    """Return the mean of ``log_ratios`` over each text's buckets, or 0 if it has no words."""

    def score_chunk(chunk: pa.Array) -> pa.Array:
        buckets, offsets = _unpack_buckets(chunk)
        totals = ragged.reduce_lists(np.add, log_ratios[buckets], offsets)
        return pa.array(totals / np.maximum(np.diff(offsets), 1))

    return in_chunks(score_chunk, ngrams)


def evidence(log_ratios: np.ndarray, ngrams: Column) -> Column:
    """Apply ``mean_log_ratios`` to a column of packed n-grams using an Arrow UDF."""

    @F.arrow_udf("double")
    def mean_ratio(packed: pa.Array) -> pa.Array:
        return mean_log_ratios(log_ratios, packed)

    return mean_ratio(ngrams)


def _unpack_buckets(ngrams: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(ngrams)
    return data.view(_BUCKET_DTYPE), offsets // _BUCKET_DTYPE.itemsize
