"""A document quality classifier trained by co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and the other only its metadata. In every round, each
scores all unlabelled documents and passes its most confident predictions to the other as
pseudo-labels. Finally, both are calibrated on held-out true labels and combined.

Both are logistic regressions. One content feature is the naive Bayes evidence from unigrams and
bigrams, which is refitted every round, so metadata pseudo-labels can introduce new vocabulary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import word_grams
from tickerloom.llm.labels import resolve_labels
from tickerloom.llm.linear import LinearModel, fit_linear, logistic_loss
from tickerloom.llm.quality_features import (
    N_RATIO_FEATURES,
    content_view,
    metadata_view,
)
from tickerloom.operators.partitioning import (
    with_columns_no_pushdown,
    top_n_per_group,
    lookup_join,
)
from tickerloom.workspace import materialize, scratch_tables

VIEWS = ("content", "metadata")
_CALIBRATION_FOLDS = 4
_GRADES_PER_UNIT = 200


class Classifier(NamedTuple):
    """Linear model for one view. With a ``vocabulary``, the last weight is for n-gram evidence."""

    weights: np.ndarray
    intercept: float
    vocabulary: np.ndarray | None = None

    def log_odds(self, view: str) -> Column:
        features = F.col(view).cast("array<double>")
        if self.vocabulary is not None:
            ngram_evidence = word_grams.evidence(self.vocabulary, F.col("grams"))
            features = F.concat(features, F.array(ngram_evidence))
        return _margin(LinearModel(self.weights, self.intercept), features)

    def margins(self, view: str, sample: pa.Table) -> np.ndarray:
        """Compute ``log_odds`` locally for the rows of an Arrow table."""
        features = _to_matrix(sample[view])
        if self.vocabulary is not None:
            ngram_evidence = word_grams.mean_log_ratios(
                self.vocabulary, sample["grams"].combine_chunks()
            )
            features = np.column_stack([features, ngram_evidence])
        return features @ self.weights + self.intercept

    def score_texts(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Score each row's ``text`` with this content classifier, returning ``key`` and ``score``."""
        features = with_columns_no_pushdown(
            df.select(key, "text"), words=content_view("text")
        )
        score = _sigmoid(self.log_odds("content"))
        return with_columns_no_pushdown(
            features.select(key, "words.*"), score=score
        ).select(key, "score")


@dataclass(frozen=True)
class CoTraining:
    """Co-trains the content and metadata classifiers.

    Training uses at most ``max_labelled`` labelled rows, sampled by a seeded hash, plus the
    pseudo-labels. In each round, a view adds up to ``per_round`` pseudo-labels per class, from rows
    where its predicted probability for that class is at least ``confidence``. An example takes
    about four bytes per word, capped at roughly 128 KB.
    """

    metadata: Sequence[str] = ("source", "lang")
    rounds: int = 3
    per_round: int = 300
    confidence: float = 0.95
    max_labelled: int = 20_000
    penalty: float = 0.05
    seed: int = 42

    def score(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> DataFrame:
        """Return each row's ``doc_id``, calibrated ``content_score`` and ``metadata_score``,
        combined probability of label 1 (``score``), and ``kept`` flag (``score >= 0.5``).

        Null text is treated as empty. Duplicate rows get the same scores, and rows with a null id
        are unlabelled. If the labels have only one class, that class is predicted; with no labels,
        all scores are 0.5. Confidence ties are broken by the seeded hash. Empty input produces no
        scores. Long texts are processed in full, using memory proportional to their size.
        """
        views = content_view("text"), metadata_view("text", self.metadata)
        with scratch_tables(docs.sparkSession) as store:
            with_views = docs.select("doc_id", *views).toDF(
                "doc_id", "words", "metadata"
            )
            features = store(with_views.select("doc_id", "words.*", "metadata"))
            resolved_labels = materialize(resolve_labels(labels, "doc_id", label_col))
            examples = lookup_join(features, resolved_labels, ["doc_id"], "left")
            examples = examples.withColumn(
                "draw", F.xxhash64(F.lit(self.seed), "doc_id", *VIEWS)
            )
            sample = self._sample(examples.dropna(subset="label"))
            if len(sample):
                models, combiner = self.fit(
                    sample, examples.filter(F.col("label").isNull())
                )
                logits = {view: models[view].log_odds(view) for view in VIEWS}
            else:
                logits, combiner = dict.fromkeys(VIEWS, F.lit(0.0)), LinearModel(
                    np.zeros(2), 0.0
                )
            scored = features.withColumns(logits).select(
                "doc_id",
                *[_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS],
                _sigmoid(_margin(combiner, F.array(*VIEWS))).alias("score"),
            )
            return materialize(scored.withColumn("kept", F.col("score") >= 0.5))

    def fit_content(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> Classifier:
        """Fit the content classifier on true labels only, for texts that lack metadata.

        Only sampled documents are tokenized. With no labels, the classifier scores every text 0.5.
        """
        ids = docs.select("doc_id").hint("merge")
        resolved_labels = resolve_labels(labels, "doc_id", label_col).join(
            ids, "doc_id", "left_semi"
        )
        sample_hash = F.xxhash64(F.lit(self.seed), "doc_id")
        sampled_labels = F.broadcast(
            materialize(resolved_labels.orderBy(sample_hash).limit(self.max_labelled))
        )
        texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        features = texts.select(
            sample_hash.alias("draw"), "label", content_view("text").alias("words")
        )
        examples = materialize(features.select("draw", "label", "words.*"))
        sample = (
            examples.orderBy("draw", "grams", "content")
            .limit(self.max_labelled)
            .toArrow()
        )
        if not len(sample):
            return Classifier(np.zeros(N_RATIO_FEATURES), 0.0)
        return self._fit_view("content", sample)

    def _sample(self, labelled: DataFrame) -> pa.Table:
        """Collect the rows with the lowest ``draw``, prefiltering to avoid sorting every row."""
        fraction = (1.2 * self.max_labelled + 100) / max(1, labelled.count())
        candidates = labelled.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        return candidates.orderBy("draw").limit(self.max_labelled).toArrow()

    def fit(
        self, sample: pa.Table, unlabelled: DataFrame
    ) -> tuple[dict[str, Classifier], LinearModel]:
        """Fit a calibrated classifier for each view and a model that combines their log odds."""
        pseudo_labelled = dict.fromkeys(VIEWS, sample[:0])
        for round_idx in range(self.rounds):
            models = {
                view: self._fit_view(view, sample, pseudo_labelled[view])
                for view in VIEWS
            }
            pseudo_labelled = self._exchange(
                models, unlabelled, (round_idx + 1) * self.per_round
            )
        labels = sample["label"].to_numpy()
        fold_ids = np.arange(len(sample)) % _CALIBRATION_FOLDS
        calibrated, log_odds = {}, []
        for view in VIEWS:
            holdout_margins = np.zeros((len(sample), 1))
            for is_holdout in (fold_ids == fold for fold in np.unique(fold_ids)):
                if len(sample) > 1:
                    model = self._fit_view(
                        view, sample.filter(~is_holdout), pseudo_labelled[view]
                    )
                    holdout_margins[is_holdout, 0] = model.margins(
                        view, sample.filter(is_holdout)
                    )
            calibrator = fit_linear(holdout_margins, labels, logistic_loss, penalty=1.0)
            weights, intercept, vocabulary = self._fit_view(
                view, sample, pseudo_labelled[view]
            )
            slope = float(calibrator.weights[0])
            calibrated_intercept = intercept * slope + calibrator.intercept
            calibrated[view] = Classifier(
                weights * slope, calibrated_intercept, vocabulary
            )
            log_odds.append(calibrator.margins(holdout_margins))
        return calibrated, fit_linear(
            np.column_stack(log_odds), labels, logistic_loss, penalty=1.0
        )

    def _fit_view(self, view: str, *tables: pa.Table) -> Classifier:
        non_empty = [table for table in tables if len(table)]
        features = np.vstack([_to_matrix(table[view]) for table in non_empty])
        labels = np.concatenate([table["label"].to_numpy() for table in non_empty])
        vocabulary = None
        if view == "content":
            ngrams = pa.concat_arrays(
                [chunk for table in non_empty for chunk in table["grams"].chunks]
            )
            vocabulary, ngram_evidence = word_grams.fit_log_ratios(ngrams, labels)
            features = np.column_stack([features, ngram_evidence])
        return Classifier(
            *fit_linear(features, labels, logistic_loss, self.penalty), vocabulary
        )

    def _exchange(
        self, models: dict[str, Classifier], unlabelled: DataFrame, n_per_class: int
    ) -> dict[str, pa.Table]:
        """Return pseudo-labelled rows for each view from the other's most confident predictions."""
        predictions = [
            F.struct(
                F.lit(target_view).alias("pupil"),
                models[view].log_odds(view).alias("margin"),
            )
            for view, target_view in zip(VIEWS, reversed(VIEWS))
        ]
        confident = (
            unlabelled.select(*VIEWS, "grams", "draw", F.inline(F.array(*predictions)))
            .filter(_sigmoid(F.abs("margin")) >= self.confidence)
            .withColumn("label", (F.col("margin") > 0).cast("int"))
        )
        group_cols = ["pupil", "label"]
        abs_margin = F.abs("margin")
        # Prefilter with a confidence histogram so that tasks shuffle little beyond the top rows.
        binned = confident.withColumn(
            "grade", F.floor(F.log1p(abs_margin) * _GRADES_PER_UNIT)
        )
        running_count = F.sum("count").over(
            Window.partitionBy(*group_cols).orderBy(F.desc("grade"))
        )
        histogram = (
            binned.groupBy(*group_cols, "grade")
            .count()
            .withColumn("so_far", running_count)
        )
        top_bins = F.broadcast(
            histogram.filter(F.col("so_far") - F.col("count") < n_per_class)
        )
        candidates = binned.join(top_bins, [*group_cols, "grade"], "left_semi")
        selected = top_n_per_group(
            candidates,
            group_cols,
            [abs_margin.desc(), F.col("draw")],
            n_per_class,
            "rank",
        )
        selected = selected.toArrow().sort_by("draw")
        return {
            view: selected.filter(selected["pupil"].to_numpy() == view)
            for view in VIEWS
        }


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(float)
    )


def _margin(model: LinearModel, features: Column) -> Column:
    products = F.zip_with(
        features, F.lit(model.weights), lambda value, weight: value * weight
    )
    return F.aggregate(
        products, F.lit(model.intercept), lambda total, term: total + term
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
