"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of the ``SubsequenceKernel`` over their word pairs, so an
insult with a letter added, dropped or swapped stays similar to the original. Nyström landmarks make
the SVM linear, so a sentence's margin is a sum of per-word scores. Two adjacent words are also
scored concatenated if they form a landmark that is toxic on its own.

Labels may apply to single sentences or to whole documents, whose sentences are then labelled as in
multiple-instance learning (Andrews et al., 2002). Positives are the sentences with the words most
indicative of toxic texts. Negatives come from hard negative mining on clean texts.
"""

import random
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import ragged
from tickerloom.llm.labels import resolve_labels
from tickerloom.llm.linear import (
    LinearModel,
    fit_linear,
    logistic_loss,
    sigmoid,
    squared_hinge_loss,
)
from tickerloom.llm.sentences import split_sentences
from tickerloom.llm.string_kernel import Landmarks, SubsequenceKernel
from tickerloom.llm.tasks import in_chunks, map_texts, memoize_by_word
from tickerloom.llm.words import Words, split_words
from tickerloom.operators.partitioning import top_n_per_group
from tickerloom.workspace import materialize, materialized_for_now

_WORD_BYTES_PER_BATCH = 1 << 12
_STEM_LENGTH = 5
_SIMILARITY_THRESHOLD = 0.7
# Margins in this range map linearly to points. Nearly clean sentences score 0, so never accumulate.
_MARGINS, _POINTS = (-0.6, 3.0), (0, 10)
# Texts of about this length or longer accumulate some evidence by chance.
_LONG_TEXT_WORDS = 500
_EXAMPLE_WORDS_PER_BATCH = 1024
# This character never occurs in a word, so it is a placeholder for any inserted character.
_STRAY_LETTER, _MOST_STRAY_LETTERS = "_", 2

WordScorer = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class SentenceSvm:
    """A linear SVM over a sentence's summed word similarities to the landmarks."""

    landmarks: Landmarks
    svm: LinearModel

    def word_scores(self) -> WordScorer:
        """Return an executor-side function computing each word's contribution to the margin."""
        landmarks = self.landmarks
        weights = self.svm.weights

        def score_batch(words: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum("wl,l->w", landmarks.similarities(words), weights)
            )

        score_cached = memoize_by_word(
            lambda words: in_chunks(score_batch, words, _WORD_BYTES_PER_BATCH)
        )
        return lambda words: score_cached(words).to_numpy()

    def evidence(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function computing each text's log-scaled points and length."""
        score_words = self.word_scores()
        intercept = self.svm.intercept
        landmark_words = self.landmarks.words
        toxic_words = landmark_words.filter(
            self.svm.margins(self.landmarks.similarities(landmark_words)) > 0
        ).to_pylist()

        def compute_evidence(texts: pa.Array) -> np.ndarray:
            parsed = split_sentences(texts, toxic_words)
            scores = score_words(parsed.distinct)[parsed.codes]
            margins = ragged.reduce_lists(np.add, scores, parsed.offsets) + intercept
            points = ragged.reduce_lists(
                np.add, np.interp(margins, _MARGINS, _POINTS), parsed.of_text
            )
            relative_length = np.diff(parsed.offsets[parsed.of_text]) / _LONG_TEXT_WORDS
            return np.log1p(np.column_stack([points, relative_length]))

        return compute_evidence


@dataclass(frozen=True)
class ToxicityModel:
    machine: SentenceSvm
    calibration: LinearModel

    def predict(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts have zero evidence."""
        compute_evidence = self.machine.evidence()
        calibration = self.calibration

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(calibration.margins(compute_evidence(texts))))

        return map_texts(predict_batch, text, "double", 4 << 20)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score`` >= 0.5) for each row.

        Empty input gives empty output. Very long texts are scored whole, using about twenty times
        their size in memory.
        """
        scored = docs.select("doc_id", self.predict("text").alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a toxicity model on a bounded sample of labelled sentences.

    At most ``max_texts`` texts per class are sampled by a seeded hash. In each round, a text
    contributes up to ``toxic_sentences`` or ``clean_sentences`` sentences, depending on its label.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 384
    rounds: int = 3
    penalty: float = 1.0
    max_texts: int = 2_000
    toxic_sentences: int = 8
    clean_sentences: int = 2
    seed: int = 42

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Fit a model on deduplicated rows and texts. See ``resolve_labels`` for ignored labels.

        If only one class is labelled, that class is predicted. With no labels, every score is 0.5.
        """
        with materialized_for_now(self._sample(docs, labels, label_col)) as sample:
            select_sentences = partial(
                _select_training_sentences, self.toxic_sentences, self.clean_sentences
            )
            examples = select_sentences(sample, _fit_cue_scorer(sample), np.maximum)
            clean_docs = sample.filter(F.col("label") == 0)
            for _ in range(1, self.rounds):
                hard_negatives = select_sentences(
                    clean_docs, self._fit_machine(examples).word_scores(), np.add
                )
                examples = pa.concat_tables([examples, hard_negatives])
            fold_models = [
                self._fit_machine(examples.filter(pc.field("half") != fold))
                for fold in (0, 1)
            ]
            return ToxicityModel(
                self._fit_machine(examples), _fit_calibration(sample, fold_models)
            )

    def _sample(self, docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
        resolved = resolve_labels(labels, "doc_id", label_col)
        sample_key = F.xxhash64(F.lit(self.seed), "doc_id")
        matched_labels = materialize(
            resolved.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        clean, toxic = (
            matched_labels.filter(F.col("label") == label)
            .orderBy(sample_key)
            .limit(self.max_texts)
            for label in (0, 1)
        )
        sampled = docs.select("doc_id", "text").join(
            F.broadcast(clean.union(toxic)), "doc_id"
        )
        content_hash = F.xxhash64("text", "label")
        sampled = sampled.withColumns(
            {"content": content_hash, "half": F.pmod(content_hash, F.lit(2))}
        )
        deduplicated = top_n_per_group(
            sampled, ["doc_id"], [F.col("content")], 1, "rank"
        )
        repartitioned = deduplicated.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "content"
        )
        return top_n_per_group(repartitioned, ["content"], [F.col("doc_id")], 1, "rank")

    def _with_disguises(self, examples: pa.Table) -> list[tuple[str, int]]:
        """Deduplicate examples and add each toxic one's top word with random character insertions."""
        distinct = sorted(
            set(zip(*(examples[name].to_pylist() for name in ("sentence", "label"))))
        )
        rng, augmented = random.Random(self.seed), []
        for word in [
            sentence.partition(" ")[0] for sentence, label in distinct if label
        ]:
            for _ in range(rng.randint(1, _MOST_STRAY_LETTERS)):
                position = rng.randint(1, max(1, len(word) - 1))
                word = word[:position] + _STRAY_LETTER + word[position:]
            augmented.append((word, 1))
        # Blank examples push the intercept toward the clean class. Otherwise harmless words would
        # need negative scores, and enough of them could outweigh an insult.
        n_blank = sum(not label for _, label in distinct) // 10
        return distinct + augmented + [(_STRAY_LETTER, 0)] * n_blank

    def _fit_machine(self, examples: pa.Table) -> SentenceSvm:
        augmented = self._with_disguises(examples)
        labels = np.array([label for _, label in augmented])
        words = split_words(
            pa.array([sentence for sentence, _ in augmented], pa.string())
        )
        landmarks = Landmarks(self.kernel, self._landmark_words(words, labels))
        whitening = landmarks.whitening()
        features = np.zeros((len(labels), whitening.shape[1]))
        for rows in ragged.batch_slices(
            np.diff(words.offsets), _EXAMPLE_WORDS_PER_BATCH
        ):
            offsets = words.offsets[rows.start : rows.stop + 1]
            unique_codes, inverse = np.unique(
                words.codes[offsets[0] : offsets[-1]], return_inverse=True
            )
            similarities = landmarks.similarities(words.distinct.take(unique_codes))[
                inverse
            ]
            features[rows] = (
                ragged.reduce_lists(np.add, similarities, offsets - offsets[0])
                @ whitening
            )
        weights, intercept = fit_linear(
            features, labels, squared_hinge_loss, self.penalty
        )
        return SentenceSvm(landmarks, LinearModel(whitening @ weights, intercept))

    def _landmark_words(self, words: Words, labels: np.ndarray) -> list[str]:
        """Select top words of toxic sentences (up to half), then of clean ones, then common words."""
        top_codes = words.codes[words.offsets[:-1]]
        selected = {}
        candidates = {
            0.5: top_codes[labels == 1],
            0.85: top_codes[labels == 0],
            1: words.codes,
        }
        for cumulative_fraction, codes in candidates.items():
            for code, _ in Counter(codes.tolist()).most_common():
                if len(selected) >= cumulative_fraction * self.n_landmarks:
                    break
                if _STRAY_LETTER not in (word := words.distinct[code].as_py()):
                    selected[code] = word
        return list(selected.values())


def _fit_calibration(sample: DataFrame, fold_models: list[SentenceSvm]) -> LinearModel:
    """Fit Platt scaling (Platt, 1999) on the evidence from each model's held-out fold."""

    def score_fold(fold: int) -> pa.Table:
        compute_evidence = fold_models[fold].evidence()
        evidence = map_texts(
            lambda texts: ragged.rows_to_lists(compute_evidence(texts)),
            "text",
            "array<double>",
        )
        held_out = sample.filter(F.col("half") == fold).select(
            "doc_id", "label", evidence.alias("evidence")
        )
        return held_out.toArrow().sort_by("doc_id")

    out_of_fold = pa.concat_tables([score_fold(0), score_fold(1)])
    features = pc.list_flatten(out_of_fold["evidence"]).to_numpy().reshape(-1, 2)
    return fit_linear(
        features, out_of_fold["label"].to_numpy(), logistic_loss, penalty=1.0
    )


def _extract_cues(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words and their hyphen-suffixed stems, which pool rare forms of the same word."""
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)
    return words, pc.binary_join_element_wise(stems, "-", "")


def _extract_cue_lists(texts: pa.Array) -> pa.Array:
    parsed = split_sentences(texts)
    cues = pa.concat_arrays(_extract_cues(parsed.distinct)).dictionary_encode()
    text_indices = ragged.parent_indices(parsed.offsets[parsed.of_text])
    cue_codes = cues.indices.to_numpy().reshape(2, -1)[:, parsed.codes]
    text_indices, codes, _ = ragged.count_distinct_pairs(
        np.tile(text_indices, 2), cue_codes.ravel()
    )
    offsets = ragged.sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return ragged.to_lists(cues.dictionary.take(codes), offsets)


def _fit_cue_scorer(sample: DataFrame) -> WordScorer:
    """Fit a word scorer: the Wilson lower bound on the toxic rate of texts with the word or stem."""
    n_toxic, n = F.sum("label"), F.count("*")
    lower_bound = (n_toxic + 2 - 2 * F.sqrt(n_toxic * (n - n_toxic) / n + 1)) / (n + 4)
    cue = F.explode_outer(map_texts(_extract_cue_lists, "text", "array<string>"))
    exploded = sample.select("label", cue.alias("cue"))
    cue_stats = exploded.groupBy("cue").agg(lower_bound.alias("bound")).toArrow()
    vocabulary = cue_stats["cue"].combine_chunks()
    bounds = np.append(cue_stats["bound"].to_numpy(), 0.0)

    def score_words(words: pa.Array) -> np.ndarray:
        indices = [
            pc.index_in(cue, vocabulary).fill_null(-1).to_numpy()
            for cue in _extract_cues(words)
        ]
        return bounds[indices].max(axis=0)

    return score_words


def _top_sentences(
    most: int, word_scores: WordScorer, pooling: np.ufunc, texts: pa.Array
) -> pa.Array:
    """Return each text's highest-scoring sentences, with their words sorted by descending score."""
    parsed = split_sentences(texts)
    scores = word_scores(parsed.distinct)[parsed.codes]
    pooled = ragged.reduce_lists(pooling, scores, parsed.offsets)
    counts = np.minimum(np.diff(parsed.of_text), most)
    ranked = np.lexsort((-pooled, ragged.parent_indices(parsed.of_text)))
    selected = ranked[ragged.ranges(parsed.of_text[:-1], counts)]
    lengths = np.diff(parsed.offsets)[selected]
    offsets = ragged.sizes_to_offsets(lengths)
    word_indices = ragged.ranges(parsed.offsets[selected], lengths)
    word_indices = word_indices[
        np.lexsort((-scores[word_indices], ragged.parent_indices(offsets)))
    ]
    sentences = pc.binary_join(
        ragged.to_lists(parsed.distinct.take(parsed.codes[word_indices]), offsets), " "
    )
    scored = ragged.to_structs(sentence=sentences, score=pooled[selected])
    return ragged.to_lists(scored, ragged.sizes_to_offsets(counts))


def _select_training_sentences(
    n_toxic: int,
    n_clean: int,
    sample: DataFrame,
    word_scores: WordScorer,
    pooling: np.ufunc,
) -> pa.Table:
    """Select training examples from each text's ``_top_sentences``, with the text's label."""
    get_top_sentences = partial(
        _top_sentences, max(n_toxic, n_clean), word_scores, pooling
    )
    top = map_texts(
        get_top_sentences, "text", "array<struct<sentence string, score double>>"
    )
    exploded = sample.select("label", "half", top.alias("top")).select(
        "*", F.posexplode_outer("top")
    )
    # A toxic text may have only one toxic sentence, so any others must score close to the top one.
    is_near_top = F.col("col.score") >= _SIMILARITY_THRESHOLD * F.get("top", 0)["score"]
    rank = F.col("pos")
    is_selected = F.when(
        F.col("label") == 1, (rank == 0) | is_near_top & (rank < n_toxic)
    ).otherwise(rank < n_clean)
    return (
        exploded.filter(is_selected)
        .select("label", "half", "col.sentence")
        .dropna()
        .toArrow()
    )
