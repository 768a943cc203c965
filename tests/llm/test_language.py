"""Test the forward algorithm against brute-force enumeration, and language ID on unseen texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan
from tickerloom.llm import jobs, language
from tickerloom.llm.segmentation import Lattice, Vocabulary

SYLLABLES = {
    "aa": "the ing and er on st",
    "bb": "der ung sch ei en er",
    "cc": "на ст ов то ни",
}


def enumerate_segmentations(data, pieces):
    if not data:
        yield []
    for piece_id, piece in enumerate(pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :], pieces)
            )


def test_likelihoods_and_posteriors_match_brute_force():
    pieces = [
        b" ",
        b"a",
        b"b",
        b"\xc3",
        b"\xa9",
        b" a",
        b"ab",
        b"aba",
        b"a ",
        "bé".encode(),
    ]
    vocabulary = Vocabulary(pieces)
    words = ["a", "ababa", "abéab", "b" * 300]
    probs = np.random.default_rng(0).uniform(0.2, 0.9, vocabulary.size)
    lattice = Lattice(vocabulary, pa.array(words))
    log_weights = np.log(probs)[lattice.pieces]
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word in words:
        paths = list(enumerate_segmentations(f" {word}".encode(), pieces))
        likelihoods.append(sum(math.prod(probs[path]) for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, math.prod(probs[path]) / likelihoods[-1])
    assert lattice.log_likelihoods(log_weights) == pytest.approx(np.log(likelihoods))
    assert np.bincount(
        lattice.pieces, lattice.posteriors(log_weights)
    ) == pytest.approx(expected_counts)


def make_corpus(start_id, n_words):
    languages = enumerate([*SYLLABLES] * 20, start_id)
    return [
        (n, generate_text(n, n_words, SYLLABLES[lang]), lang) for n, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "dd"), (901, "123", "ee"), (None, "the and", "aa")]
    return jobs.fit_language_model(
        documents(spark, make_corpus(0, 50) + invalid_rows + EDGE_CASE_ROWS)
    )


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(spark, model):
    rows = [
        (n, text.upper().replace(" ", "### "), lang)
        for n, text, lang in make_corpus(100, 8)
    ]
    predictions = model.identify(documents(spark, [row[:2] for row in rows]))
    assert model.languages == [*SYLLABLES]
    assert_rows_equal(
        predictions.filter("score > 0.9").drop("score"),
        [(n, lang) for n, _, lang in rows],
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = model.identify(docs)
    filtered_df = model.keep_identified(docs, min_score=0.3)
    assert_rows_equal(
        predictions.filter("score < 0.3"),
        [(n, "und", 0.0) for n in (-1, -2, -3, -4, None)],
    )
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 5
    )
    assert get_executed_plan(filtered_df).count("per_text(") == 1
    assert (
        model.keep_identified(
            documents(spark, make_corpus(0, 9)), languages=["cc"]
        ).count()
        == 20
    )


def test_handles_empty_tables(spark, model):
    assert model.identify(documents(spark, [])).isEmpty()
    untrained = jobs.fit_language_model(documents(spark, []))
    assert_rows_equal(
        untrained.identify(documents(spark, [(1, "the")])), [(1, "und", 0.0)]
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        language.fit(
            documents(spark, make_corpus(0, 3)), Vocabulary([b" "]), max_languages=2
        )


def test_familiar_only_drops_unseen_scripts_and_gibberish(spark, model):
    outlier_rows = [
        (900, "Η γρήγορη καφέ αλεπού"),
        (901, "qxzv kkjw pfft brrzk"),
        (902, "오늘 날씨"),
    ]
    docs = documents(spark, make_corpus(100, 8) + outlier_rows)
    assert_rows_equal(
        model.keep_identified(docs, 0, familiar_only=True), docs.filter("doc_id < 900")
    )


def test_fit_and_scores_match_reference_expectation_maximization(spark):
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"bb"]
    vocabulary = Vocabulary(pieces)
    texts = {"x": "abab ab a ab", "y": "bba bb ba ab"}

    def score_paths(word, probs):
        paths = list(enumerate_segmentations(f" {word}".encode(), pieces))
        return paths, np.array([math.prod(probs[path]) for path in paths])

    def fit_reference_em(text):
        probs = np.full(vocabulary.size, 1 / vocabulary.size)
        for _ in range(2):
            counts = np.zeros(vocabulary.size)
            for paths, weights in (score_paths(word, probs) for word in text.split()):
                for path, weight in zip(paths, weights / weights.sum()):
                    np.add.at(counts, path, weight)
            probs = 0.999 * counts / counts.sum() + 0.001 / vocabulary.size
        return probs

    expected_probs = [fit_reference_em(text) for text in texts.values()]
    fitted = language.fit(
        documents(spark, zip((1, 2), texts.values(), texts)), vocabulary, 2
    )
    assert np.exp(fitted.log_probabilities.T) == pytest.approx(
        np.array(expected_probs), rel=1e-4
    )
    x, y = (
        score_paths("aba", probs)[1].sum() * score_paths("ab", probs)[1].sum()
        for probs in expected_probs
    )
    (row,) = fitted.identify(documents(spark, [(1, "Aba, ab!")])).collect()
    assert row == (1, "xy"[int(y > x)], pytest.approx(max(x, y) / (x + y), rel=1e-4))
