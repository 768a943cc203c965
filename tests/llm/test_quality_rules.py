"""Tests for the quality rules and their line labeller. All texts, including junk, are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text, words
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tickerloom.llm import chain_crf, jobs, ragged
from tickerloom.llm.chain_crf import Chain
from tickerloom.llm.quality_rules import COUNT_COLUMNS, LabellerTrainer, QualityRules
from tickerloom.llm.tasks import CHUNK_BYTES
from tickerloom.workspace import create_local_df

EXAMPLES_DDL = "text string, is_content array<boolean>"
BOILERPLATE_LINE = "Sign up to get the best of our stories every week."


def expected_base_counts(doc_id, text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = list(zip(*(tokens[n:] for n in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


@pytest.fixture
def small_chain():
    rng = np.random.default_rng(1)
    offsets = ragged.sizes_to_offsets([3, 0, 1, 6, 2, 6, 0])
    features = rng.integers(7, size=(offsets[-1], 2))
    true_labels = rng.integers(3, size=offsets[-1])
    return (
        Chain(rng.normal(size=(7, 3)), 2 * rng.normal(size=(3, 3))),
        features,
        offsets,
        true_labels,
    )


def score_all_paths(chain, features):
    return {
        path: sum(
            chain.weights[feature_ids, label].sum()
            for feature_ids, label in zip(features, path)
        )
        + sum(chain.transitions[step] for step in zip(path, path[1:]))
        for path in product(range(3), repeat=len(features))
    }


def test_viterbi_and_likelihood_match_brute_force(small_chain):
    chain, features, offsets, true_labels = small_chain
    best_labels, loss = [], 0
    for start, stop in zip(offsets, offsets[1:]):
        scores = score_all_paths(chain, features[start:stop])
        best_labels += max(scores, key=scores.get)
        loss += (
            np.log(np.exp(list(scores.values())).sum())
            - scores[tuple(true_labels[start:stop])]
        )
    assert chain.decode(features, offsets).tolist() == best_labels
    assert best_labels != chain.weights[features].sum(axis=1).argmax(axis=1).tolist()
    assert chain.loss(features, offsets, true_labels)[0] == pytest.approx(loss)


def test_crf_fit_converges_to_minimum(small_chain):
    _, *data = small_chain

    def objective(params):
        return Chain(params[:7], params[7:]).loss(*data)[0] + (params**2).sum() / 4

    fitted_params = np.vstack(chain_crf.fit(*data, (7, 3), penalty=0.5))
    perturbations = np.concatenate([np.eye(30), -np.eye(30)]).reshape(-1, 10, 3) / 50
    assert all(
        objective(fitted_params + delta) > objective(fitted_params)
        for delta in perturbations
    )


def page(seed):
    """Return a page's text and line labels. Short menu and article lines differ only by context."""
    rng = random.Random(seed)

    def make_section(format_line, is_content, n):
        short_line = generate_text(rng.random(), 2).capitalize()
        long_lines = [
            format_line(words(rng.random(), rng.randint(8, 30))) for _ in range(n)
        ]
        return [
            (line, is_content) for line in (long_lines[0], short_line, *long_lines[1:])
        ]

    menu = make_section(" | ".join, False, rng.randint(2, 6))
    article = make_section(
        lambda tokens: f"{' '.join(tokens).capitalize()}.", True, rng.randint(2, 6)
    )
    first, second = rng.sample([menu, article], 2)
    lines, is_content = zip(*first, ("", None), *second, (BOILERPLATE_LINE, False))
    return "\n".join(lines), list(is_content)


@pytest.fixture(scope="module")
def rules(spark):
    examples_df = create_local_df(
        spark, [*map(page, range(300)), (None, None), ("a", [])], EXAMPLES_DDL
    )
    return QualityRules(LabellerTrainer().fit(examples_df))


def test_labels_unseen_lines_using_neighbouring_context(spark, rules):
    pages = {seed: page(seed) for seed in range(1_000, 1_100)}
    assessed_df = rules.assess(
        documents(spark, [(n, text) for n, (text, _) in pages.items()])
    )
    is_correct = []
    for row in assessed_df.collect():
        text, true_labels = pages[row.doc_id]
        sizes = [len(line.replace(" ", "")) for line in text.split("\n")]
        share = sum(
            size for size, is_content in zip(sizes, row.is_content) if is_content
        ) / sum(sizes)
        assert row.content_share == pytest.approx(share) and row.kept == (share >= 0.5)
        is_correct.append(row.is_content == true_labels)
    assert np.mean(is_correct) > 0.95 and 20 < assessed_df.filter("kept").count() < 80
    assert "Exchange" not in get_executed_plan(assessed_df)


def test_base_counts_match_reference(spark, rules):
    rng, alphabet = random.Random(2), [*"aab   \n\n\r\t\x0c#|<é😀 \x1c", "A"]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 400)))) for n in range(300)
    ]
    rows += [
        (300, "a " * 5),
        (301, "a " * 6),
        (302, generate_text(1, 40) + " v w x y z" * 2),
    ]
    rows += [
        (303, "\n".join([generate_text(n % 3_000, 100) for n in range(3_600)])),
        *EDGE_CASE_ROWS,
    ]
    assert len(rows[303][1]) > CHUNK_BYTES
    assessed_df = rules.assess(documents(spark, rows))
    expected = [expected_base_counts(*row) for row in rows]
    assert_rows_equal(
        assessed_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert assessed_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_keep_preserves_columns_and_optionally_strips_boilerplate(spark, rules):
    article = (
        f"{generate_text(1, 30).capitalize()}.\n\n{generate_text(2, 30).capitalize()}."
    )
    junk = " | ".join(words(3, 40))
    docs = documents(
        spark, [(1, f"{article}\n{BOILERPLATE_LINE}")] * 2 + [(2, junk), (3, None)]
    )
    assert_rows_equal(rules.keep(docs), docs.filter("doc_id = 1"))
    assert_rows_equal(
        rules.keep(docs, strip=True), documents(spark, [(1, article)] * 2)
    )
    assert get_executed_plan(rules.keep(docs, strip=True)).count("ArrowEvalPython") == 1
    assert rules.keep(docs.limit(0)).isEmpty()


def test_recurring_lines_are_boilerplate_but_duplicate_documents_are_not(spark):
    duplicate = f"{generate_text('copied', 50)}\n{generate_text('too', 9)}"
    rows = [(n, f"{generate_text(n, 50)}\n{BOILERPLATE_LINE}") for n in range(3)] + [
        (n, duplicate) for n in range(3, 7)
    ]
    docs = documents(
        spark, [*rows, rows[0], (7, "bad\ntext"), (8, None), (9, "no label")]
    )
    labels_df = labels(spark, "quality", [(n, int(n != 7)) for n in (*range(9), 99)])
    expected = [(text, [True, BOILERPLATE_LINE not in text]) for _, text in rows]
    examples_df = LabellerTrainer().examples_from_documents(docs, labels_df)
    assert_rows_equal(examples_df, [*expected, ("bad\ntext", [False, False])])
    assert (
        LabellerTrainer(max_sequences=2)
        .examples_from_documents(docs, labels_df)
        .count()
        <= 2
    )


def test_falls_back_to_base_rules_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    trainer = LabellerTrainer()
    untrained = trainer.fit(
        trainer.examples_from_documents(docs, labels(spark, "quality", []))
    )
    assert QualityRules(untrained).assess(docs).filter("kept = base_failed").isEmpty()


def test_filters_held_out_documents_by_quality(spark, data_dir):
    docs = jobs.documents(spark, data_dir)
    labels_df = jobs.read(spark, data_dir, "labels")
    trainer = LabellerTrainer()
    labeller = trainer.fit(
        trainer.examples_from_documents(docs, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = (
        QualityRules(labeller)
        .assess(docs)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    predictions_df = held_out_df.filter("NOT base_failed").selectExpr(
        "quality", "CAST(kept AS int)"
    )
    keep_rates = dict(collect_rows(predictions_df.groupBy("quality").avg("kept")))
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15
