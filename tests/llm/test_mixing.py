"""Tests that targets match reference water-filling and that sampled sizes approximate them."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tickerloom.llm.mixing import Mixture, cyclic_weights
from tickerloom.workspace import create_local_df

SOURCES = {"a": 300, "B": 1, "b": 12, "é": 150, "😀": 3, "ｚ": 40}
ROWS = [
    (1000 * source_index + n, generate_text(n, 5 + n % 90), None, source)
    for source_index, (source, n_documents) in enumerate(SOURCES.items())
    for n in range(n_documents)
]


def water_fill_allocation(sizes, weights, budget):
    capped = set()
    while True:
        level = (budget - sum(3 * sizes[name] for name in capped)) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        if not (
            over_cap := {
                name
                for name in sizes.keys() - capped
                if level * weights[name] > 3 * sizes[name]
            }
        ):
            return {name: min(3 * sizes[name], level * weights[name]) for name in sizes}
        capped |= over_cap


def test_mixture_meets_water_filling_targets(spark):
    rows = (
        ROWS
        + [(*row, None, None) for row in EDGE_CASE_ROWS]
        + [(9000, "", None, "void")]
    )
    docs = documents(spark, rows)
    sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, _, source in rows:
        size = len((text or "").encode().split())
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    weights = dict(zip(["B", "a", "b", "void", "é", "ｚ", "😀", None], [1, 2, 3] * 3))
    targets = water_fill_allocation(sizes, weights, sizes.total())
    mixture = Mixture(cyclic_weights(docs))
    plan_df = mixture.plan(docs)
    source_by_id = {row[0]: row[3] for row in rows}
    sampled_sizes = Counter()
    for doc_id, size, source_size, target, copies in collect_rows(plan_df):
        source = source_by_id[doc_id]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert copies <= 3 and abs(copies - target / (source_size or 1)) < 1
        sampled_sizes[source] += size * copies
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )
    assert plan_df.count() == len(rows) and not re.search(
        "Python|Arrow", get_executed_plan(plan_df)
    )

    mixed_df = mixture.apply(docs.repartition(5))
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [row[:1] for row in collect_rows(plan_df) for _ in range(row[4])],
    )


def select_first_fit(candidates, remaining):
    """Return the ids selected by a first-fit pass over sorted ``(sample_key, id, size)`` tuples.

    The best-fitting unselected document is added if it brings the total closer to the target.
    """
    selected_ids = set()
    for _, doc_id, size in sorted(candidates):
        if size <= remaining:
            selected_ids, remaining = selected_ids | {doc_id}, remaining - size
    unselected = [
        (abs(size - remaining), key, n)
        for key, n, size in candidates
        if n not in selected_ids
    ]
    return selected_ids | {
        doc_id for error, _, doc_id in sorted(unselected)[:1] if error < remaining
    }


def test_skips_oversized_documents_like_sequential_first_fit(spark):
    rows = [
        (n, generate_text(n, 3 + n * 7 % 60 if n % 7 else 2_000), None, str(n % 4))
        for n in range(160)
    ]
    docs = documents(spark, rows)
    plan_df = Mixture(cyclic_weights(docs), tolerance=0).plan(docs)
    sample_keys_df = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(42), "doc_id", "text").alias("draw")
    )
    for _, group in (
        plan_df.join(sample_keys_df, "doc_id").toArrow().to_pandas().groupby("source")
    ):
        epochs, remaining = divmod(group["target"].max(), group["source_size"].max())
        selected_ids = select_first_fit(
            list(zip(group["draw"], group["doc_id"], group["size"])), remaining
        )
        assert list(group["copies"]) == [
            epochs + (doc_id in selected_ids) for doc_id in group["doc_id"]
        ]


def test_caps_unreachable_budget_at_max_epochs_and_excludes_unweighted_sources(spark):
    weight_rows = [
        ("a", 1.0),
        ("b", 0.5),
        ("b", 0.5),
        ("B", float("nan")),
        ("é", -1.0),
        ("ｚ", None),
    ]
    weights_df = create_local_df(spark, weight_rows, "source string, weight double")
    mixed_df = Mixture(weights_df, budget=50, max_epochs=2).apply(
        documents(spark, ROWS)
    )
    assert_rows_equal(mixed_df.groupBy("source").count(), [("a", 600), ("b", 24)])


def test_empty_input_produces_empty_plan(spark):
    docs = documents(spark, [])
    assert Mixture(cyclic_weights(docs)).plan(docs).isEmpty()
