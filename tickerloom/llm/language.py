"""Language identification with unigram models marginalised over segmentations.

All languages share a fixed vocabulary of subword pieces, and each has its own piece probabilities.
A text's likelihood in a language is summed over all segmentations with the forward algorithm.
Texts are split into lower-case words; pieces do not span words, so the likelihood factorises over
words. The probabilities are learned by expectation-maximisation on all labelled documents.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import ragged
from tickerloom.llm.segmentation import Lattice, Vocabulary
from tickerloom.llm.tasks import (
    chunks,
    in_chunks,
    map_texts,
    sanitize_text,
    memoize_by_word,
)
from tickerloom.llm.words import matches_regex, split_terms
from tickerloom.workspace import scratch_tables

UNDETERMINED = "und"
_PREDICTION_DDL = "struct<lang_pred string, score double, is_familiar boolean>"
# Fraction of each language's probability mass that is spread uniformly over the vocabulary.
_SMOOTHING = 1e-3
_CHUNK_BYTES = 4 << 20
# Size limit per lattice: word bytes multiplied by the number of languages scored.
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model whose ``log_probabilities`` has a row per piece and a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely language ``lang_pred`` and its posterior ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. The prior is uniform and ties are broken alphabetically. ``is_familiar``
        is true if the predicted language has a higher likelihood than a uniform piece distribution,
        which rules out unseen scripts and gibberish. Long texts are not truncated.
        """
        vocabulary = self.vocabulary
        background = np.ones((self.vocabulary.size, 1))
        log_probs = np.hstack([self.log_probabilities, _log_probabilities(background)])
        labels = pa.array([*self.languages, UNDETERMINED])
        n_languages = len(self.languages)
        if not n_languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(False)).cast(
                _PREDICTION_DDL
            )

        def score_words(words: pa.Array) -> pa.Array:
            lattice = Lattice(vocabulary, words)
            log_liks = lattice.log_likelihoods(log_probs.take(lattice.pieces, axis=0))
            scores = (log_liks * _has_letter(words)[:, None]).astype(np.float32)
            return pa.FixedSizeListArray.from_arrays(scores.ravel(), n_languages + 1)

        score_cached = memoize_by_word(
            lambda words: in_chunks(score_words, words, _LATTICE_CELLS // n_languages)
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = split_terms(texts)
            log_liks = np.zeros((n_languages + 1, len(texts)))
            if len(words.distinct):
                scores = (
                    score_cached(words.distinct)
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(log_liks))
                )
                for text_scores, word_scores in zip(log_liks, scores.T):
                    text_scores[:] = ragged.reduce_lists(
                        np.add, word_scores.astype(float)[words.codes], words.offsets
                    )
            has_letter, log_liks, baseline = (
                _has_letter(texts),
                log_liks[:-1],
                log_liks[-1],
            )
            return ragged.to_structs(
                lang_pred=labels.take(
                    np.where(has_letter, log_liks.argmax(axis=0), n_languages)
                ),
                score=has_letter / np.exp(log_liks - log_liks.max(axis=0)).sum(axis=0),
                is_familiar=log_liks.max(axis=0) > baseline,
            )

        return map_texts(predict_batch, text, _PREDICTION_DDL, _CHUNK_BYTES)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, without a shuffle."""
        return docs.select("doc_id", self.predict("text").alias("guess")).select(
            "doc_id", "guess.lang_pred", "guess.score"
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
        familiar_only: bool = False,
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` (default any) with at least ``min_score``."""
        prediction = self.predict("text")
        allowed = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        is_kept = prediction["lang_pred"].isin(sorted(allowed)) & (
            prediction["score"] >= min_score
        )
        return docs.filter(
            is_kept & prediction["is_familiar"] if familiar_only else is_kept
        )


def fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 4,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on the ``text`` of all rows with a ``lang``. Rows are not deduplicated.

    Texts are scanned once to build word counts, and only expected piece counts are collected to the
    driver. Each task receives four bytes per piece and language, so exceeding ``max_languages``
    raises ``ValueError``. An empty table yields a model with no languages.
    """
    labelled = docs.select("lang", "text").dropna()
    lang_rows = (
        docs.select("lang").dropna().distinct().limit(max_languages + 1).collect()
    )
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages"
        )
    languages = sorted(row.lang for row in lang_rows)
    counts = np.ones((vocabulary.size, len(languages)))
    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    texts = labelled.select(
        lang_id.alias("language"), sanitize_text("text").alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        word_counts = texts.mapInArrow(
            _count_words, "language bigint, word string, n bigint"
        )
        word_counts = store(
            word_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            counts = _expected_counts(
                word_counts, vocabulary, _log_probabilities(counts)
            )
    observed_ids = np.flatnonzero(counts.sum(axis=0))
    log_probs = _log_probabilities(counts[:, observed_ids])
    return LanguageModel(
        vocabulary, [languages[lang_id] for lang_id in observed_ids], log_probs
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return matches_regex(texts, r"\pL")


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1e-300)
    smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING / len(counts)
    return np.ascontiguousarray(np.log(smoothed), np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            words = split_terms(batch["text"][chunk])
            word_lang_ids = np.repeat(
                batch["language"][chunk].to_numpy(), np.diff(words.offsets)
            )
            lang_ids, word_codes, counts = ragged.count_distinct_pairs(
                word_lang_ids, words.codes
            )
            word_counts = pa.record_batch(
                {
                    "language": lang_ids,
                    "word": words.distinct.take(word_codes),
                    "n": counts,
                }
            )
            yield word_counts.filter(_has_letter(words.distinct)[word_codes])


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all word segmentations (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs.size)
        for batch in batches:
            for chunk in chunks(batch["word"], _LATTICE_CELLS):
                lang_ids, words, n = batch[chunk].columns
                lattice = Lattice(vocabulary, words.cast(pa.string()))
                cells = (
                    lattice.pieces * log_probs.shape[1]
                    + lang_ids.to_numpy()[lattice.words]
                )
                expected = (
                    lattice.posteriors(log_probs.take(cells))
                    * n.to_numpy()[lattice.words]
                )
                np.add.at(counts, cells, expected)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    totals = (
        word_counts.mapInArrow(count_partition, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return counts
