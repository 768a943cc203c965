"""Tests that the string kernel matches its definition and obfuscated insults are detected.

All insulting sentences are synthetic.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    EDGE_CASE_ROWS,
    documents,
    labels,
    words,
)
from tests.support import assert_rows_equal
from tickerloom.llm.string_kernel import Landmarks, SubsequenceKernel
from tickerloom.llm.toxicity import ToxicityTrainer

INSULTS = ["blockhead", "dimwitted", "scoundrel", "nincompoop"]


def subsequences(word, kernel):
    padded, weights = f"^{word}$", Counter()
    for positions in combinations(range(len(padded)), kernel.length):
        if (
            gaps := positions[-1] - positions[0] + 1 - kernel.length
        ) <= kernel.max_gaps:
            weights["".join(padded[i] for i in positions)] += kernel.decay**gaps
    norm = np.linalg.norm(list(weights.values()))
    return Counter({key: weight / norm for key, weight in weights.items()})


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.5, 1)]
)
def test_kernel_and_nystroem_map_match_definitions(kernel):
    landmark_words = ["cat", "cart", "banana", "é"]
    queries = ["cat", "caat", "ananas", "x", "😀é"]
    features = {word: subsequences(word, kernel) for word in landmark_words + queries}
    expected = [
        [
            sum(features[a][key] * features[b][key] for key in features[a])
            for b in landmark_words
        ]
        for a in queries
    ]
    landmarks = Landmarks(kernel, landmark_words)
    similarities = landmarks.similarities(pa.array(queries))
    whitening = landmarks.whitening()
    assert similarities == pytest.approx(np.array(expected) ** kernel.degree)
    embeddings = landmarks.similarities(landmarks.words) @ whitening
    assert similarities @ whitening @ embeddings.T == pytest.approx(
        similarities, abs=1e-9
    )


def make_text_with_insult(seed, insult=""):
    rng = random.Random(seed)
    sentences = [words(f"{seed} {n}", 9) for n in range(rng.randint(1, 6))]
    rng.choice(sentences).insert(rng.randrange(9), insult)
    return " ".join(f"{' '.join(sentence)}." for sentence in sentences)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text_with_insult(n, INSULTS[n % 4] if n < 60 else ""))
        for n in range(200)
    ]
    label_rows = [(n, int(n < 60)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (-1, 1),
        (-7, 0),
        (-8, None),
    ]
    return ToxicityTrainer().fit(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "toxic", label_rows)
    )


def test_flags_unseen_and_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "BLOCKxHEAD",
        "dimwittted",
        "s.c.o.u.n.d.r.e.l",
        "n i n c o m p o o p",
        "scou-ndrel",
    ]
    toxic_texts = [
        make_text_with_insult(500 + n, insult)
        for n, insult in enumerate(INSULTS + obfuscated)
    ]
    toxic_texts.append(f"{LONG_TEXT} blockhead")
    scored_df = model.score(
        documents(
            spark,
            enumerate(
                toxic_texts + [make_text_with_insult(n) for n in range(600, 700)]
            ),
        )
    )
    assert_rows_equal(
        scored_df.filter("predicted = 1").select("doc_id"), zip(range(len(toxic_texts)))
    )


@pytest.mark.parametrize("inserted", [" ", "qz"])
def test_flags_insults_with_inserted_characters(spark, model, inserted):
    rng, obfuscated = random.Random(inserted), []
    for word in INSULTS * 10:
        for character in inserted:
            position = rng.randrange(1, len(word))
            word = word[:position] + character + word[position:]
        obfuscated.append(make_text_with_insult(rng.random(), word))
    assert (
        model.score(documents(spark, enumerate(obfuscated)))
        .filter("predicted = 1")
        .count()
        >= 36
    )


def test_does_not_flag_edge_case_rows_or_empty_input(spark, model):
    scored_df = model.score(documents(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        scored_df.filter("score >= 0 AND predicted = 0").select("doc_id"), EDGE_CASE_IDS
    )
    assert_rows_equal(
        model.score(documents(spark, [(1, None)])).select("predicted"), [(0,)]
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("given, predicted", [([], 1), ([(-8, 0)], 0), ([(-8, 1)], 1)])
def test_too_few_labels_give_constant_prediction(spark, given, predicted):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored_df = (
        ToxicityTrainer(rounds=2).fit(docs, labels(spark, "toxic", given)).score(docs)
    )
    assert_rows_equal(scored_df.select("predicted").distinct(), [(predicted,)])


def test_margins_match_exact_kernel_svm_when_all_words_are_landmarks(monkeypatch):
    labelled = [
        (" ".join(words(n, 3) + INSULTS[n : n + 1]), int(n < 4)) for n in range(14)
    ]
    monkeypatch.setattr(
        ToxicityTrainer, "_with_disguises", lambda _, examples: examples
    )
    classifier = ToxicityTrainer()._fit_machine(labelled)
    kernel = SubsequenceKernel()
    sentences = [text.split() for text, _ in labelled]
    signs = np.sign(3.5 - np.arange(14))
    features = {
        word: subsequences(word, kernel) for sentence in sentences for word in sentence
    }

    def sentence_kernel(left, right):
        return sum(
            sum(features[a][k] * features[b][k] for k in features[a]) ** 2
            for a in left
            for b in right
        )

    # Solve the squared-hinge dual by coordinate ascent; the added constant models the intercept.
    gram = (
        np.array(
            [
                [sentence_kernel(left, right) for right in sentences]
                for left in sentences
            ]
        )
        + 100
    )
    dual = gram * np.outer(signs, signs) + np.eye(14) / 2
    weights = np.zeros(14)
    for i in [*range(14)] * 3_000:
        weights[i] = max(0, weights[i] + (1 - dual[i] @ weights) / dual[i, i])
    similarity_sums = [
        classifier.landmarks.similarities(pa.array(sentence)).sum(axis=0)
        for sentence in sentences
    ]
    expected = gram @ (weights * signs)
    assert classifier.svm.margins(np.array(similarity_sums)) == pytest.approx(
        expected, abs=1e-4
    )
