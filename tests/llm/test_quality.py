"""Tests that co-training classifies unseen documents and exchanges pseudo-labels between views."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, collect_rows
from tickerloom.llm import linear, word_grams
from tickerloom.llm.quality import VIEWS, CoTraining
from tickerloom.llm.words import split_words
from tickerloom.workspace import create_local_df


def make_low_quality_text(seed):
    return "!! ".join(words(seed, 60)).upper()


def test_metadata_view_learns_unlabelled_source_from_pseudo_labels(spark):
    rows = [(n, generate_text(n, 60), "en", "press") for n in range(150)]
    rows += [
        (n, generate_text(n, 60).upper(), "en", "forum" if n < 200 else "farm")
        for n in range(150, 300)
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, "quality", [(n, int(n < 150)) for n in range(100, 200)])

    def score_unlabelled_source(rounds):
        scored_df = CoTraining(rounds=rounds).score(docs, labels_df)
        assert_rows_equal(
            scored_df.select("doc_id", "kept"), [(n, n < 150) for n in range(300)]
        )
        return np.mean(
            collect_rows(scored_df.filter("doc_id >= 200").select("metadata_score"))
        )

    assert (
        score_unlabelled_source(rounds=2)
        < 0.1
        < 0.3
        < score_unlabelled_source(rounds=0)
    )


def test_content_view_learns_unlabelled_vocabulary_from_pseudo_labels(spark):
    # The four vocabularies differ only in their letters, and only the first two are labelled.
    topics = ["ka lo mi", "nu pe ra", "si to vu", "be do fa"]
    rows = [
        (n, generate_text(n, 60, topics[n // 60]), "en", f"site {n // 60 % 2}")
        for n in range(240)
    ]
    rows += [
        (1000 + n, generate_text(-n, 60, topics[n % 4]), "en", "elsewhere")
        for n in range(40)
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, "quality", [(n, n // 60) for n in range(120)])

    def score_topics(rounds):
        scored_df = (
            CoTraining(rounds=rounds).score(docs, labels_df).filter("doc_id >= 1000")
        )
        scores = np.array(
            sorted(collect_rows(scored_df.select("doc_id", "content_score")))
        )[:, 1]
        return scores.reshape(-1, 4).mean(axis=0)

    assert score_topics(rounds=0) == pytest.approx([0, 1, 0.5, 0.5], abs=0.1)
    assert score_topics(rounds=1) == pytest.approx([0, 1, 0, 1], abs=0.1)


def extract_word_grams(texts):
    return word_grams.hash_ngrams(split_words(pa.array(texts, pa.string()))).to_pylist()


def test_ngrams_capture_word_order_and_ignore_case_and_punctuation():
    plain, punctuated, reordered, single, empty = extract_word_grams(
        ["ka lo", "Ka, LO!", "lo ka", "ka", ""]
    )
    assert plain == punctuated != reordered and [
        len(plain),
        len(single),
        len(empty),
    ] == [6, 2, 0]


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else make_low_quality_text(n))
        for n in range(60)
    ]
    label_rows = [(n, n % 2) for n in range(30)] * 2 + [
        (30, 0),
        (30, 1),
        (31, None),
        (None, 1),
        (32, 7),
    ]
    scored_df = CoTraining(rounds=1, max_labelled=24).score(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "quality", label_rows)
    )
    assert_rows_equal(
        scored_df.filter("doc_id >= 0").select("doc_id", "kept"),
        [(n, n % 2 == 1) for n in range(60)],
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == 60 + len(EDGE_CASE_ROWS)
    assert scored_df.filter("doc_id IN (-1, -2)").drop("doc_id").distinct().count() == 1


@pytest.mark.parametrize(
    "given, kept", [([], True), ([(-4, 1)], True), ([(-4, 0), (-8, 0)], False)]
)
def test_too_few_labels_give_constant_prediction(spark, given, kept):
    scored_df = CoTraining(rounds=1).score(
        documents(spark, EDGE_CASE_ROWS), labels(spark, "quality", given)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), [(*row, kept) for row in EDGE_CASE_IDS]
    )


def test_empty_input_has_no_scores(spark):
    assert (
        CoTraining()
        .score(documents(spark, []), labels(spark, "quality", [(1, 1)]))
        .isEmpty()
    )


@pytest.mark.parametrize("loss", [linear.logistic_loss, linear.squared_hinge_loss])
def test_solver_converges_to_minimum(loss):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + rng.normal(size=200) > 0).astype(int)
    model = linear.fit_linear(x, y, loss, penalty=2.0)

    def objective(weights):
        return (
            loss((2 * y - 1) * (x @ weights + model.intercept))[0].sum()
            + weights @ weights
        )

    perturbed_weights = model.weights + rng.normal(scale=0.01, size=(50, 3))
    assert objective(model.weights) < min(map(objective, perturbed_weights))


def test_fit_matches_reference_co_training(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(2, size=300)
    views = [rng.normal(size=(300, 2)) + 1.5 * y[:, None] for _ in VIEWS]
    trainer, labels_by_view = CoTraining(
        rounds=2, per_round=10, confidence=0.9, penalty=1.0
    ), [{}, {}]

    grams = extract_word_grams(
        [
            generate_text(n, 6, ["ka lo mi", "ka lo nu"][label])
            for n, label in enumerate(y)
        ]
    )
    gram_sets = [set(np.frombuffer(packed, "<u2")) for packed in grams]

    def mean_log_odds(i, examples, left_out=None):
        sizes = [
            1 + sum(len(gram_sets[n]) for n, label in examples if label == target)
            for target in (0, 1)
        ]
        priors = word_grams.PRIOR_TEXTS * np.array(sizes) / sum(sizes)
        training_set = [(gram_sets[n], label) for n, label in examples if n != left_out]
        labels_by_gram = [
            [label for doc_grams, label in training_set if gram in doc_grams]
            for gram in gram_sets[i]
        ]
        odds = [
            (np.bincount(gram_labels + [0, 1]) - 1 + priors) / priors
            for gram_labels in labels_by_gram
        ]
        return np.mean([np.log(positive / negative) for negative, positive in odds])

    def fit_view(x, pseudo_labels):
        examples = [*enumerate(y[:40]), *pseudo_labels.items()]
        indices, y_train = map(list, zip(*examples))
        x_train = x[indices]
        if x is views[0]:
            x_train = np.column_stack(
                [x_train, [mean_log_odds(i, examples, left_out=i) for i in indices]]
            )
            x = np.column_stack([x, [mean_log_odds(i, examples) for i in range(300)]])
        model = linear.fit_linear(x_train, np.array(y_train), linear.logistic_loss, 1.0)
        return model.weights, model.margins(x)

    def select_confident(margins, n):
        confident = [
            i
            for i in np.argsort(-abs(margins))
            if i >= 40 and abs(margins[i]) > np.log(9)
        ]
        by_class = [
            [i for i in confident if (margins[i] > 0) == label][:n] for label in (0, 1)
        ]
        return {i: label for label in (0, 1) for i in by_class[label]}

    for n in (10, 20):
        labels_by_view = [
            select_confident(fit_view(x, pseudo_labels)[1], n)
            for x, pseudo_labels in zip(views, labels_by_view)
        ][::-1]
    ddl = "content array<double>, metadata array<double>, grams binary, label int, draw bigint"
    columns = *(x.tolist() for x in views), grams, y.tolist(), range(300)
    features_df = create_local_df(spark, zip(*columns), ddl)
    models, _ = trainer.fit(
        features_df.filter("draw < 40").toArrow(), features_df.filter("draw >= 40")
    )
    for name, x, pseudo_labels in zip(VIEWS, views, labels_by_view):
        # Calibration only scales a view's weights.
        ratios = models[name].weights / fit_view(x, pseudo_labels)[0]
        assert len(pseudo_labels) == 40 and ratios == pytest.approx(ratios[0], rel=1e-6)
