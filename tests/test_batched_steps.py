"""Test that batched and shared-scan steps exactly match their baseline implementations.

All articles and bars are synthetic, and some text is deliberately corrupt.
"""

import math
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.planted import FOLD_PLAN, make_synthetic_training_set
from tests.support import BARS_DDL, day, get_executed_plan, setting, table
from tickerloom.functions import shallow_trees
from tickerloom.models import forest, packed_forest
from tickerloom.models.inputs import TrainingSet
from tickerloom.models.walk_forward import WalkForward
from tickerloom.operators import indicators, sentiment
from tickerloom.operators.sentiment import Lexicon
from tickerloom.settings import ModelSettings, IndicatorPeriods
from tickerloom.storage import Location
from tickerloom.workspace import materialize, get_checkpoint_dir, create_local_df

TERMS = ["가힣", "수주", "수주가", "Az", "a9", "0Z가", "가", "a b"]


def collect_exact_rows(df):
    """Return sorted row reprs, which distinguish low-order float bits, signed zeros, null and NaN."""
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("terms", [TERMS, []])
def test_batched_sentiment_scores_match_native_scores(spark, monkeypatch, terms):
    rng = random.Random(5)
    entries = [
        (rng.choice(sentiment.POLARITIES), term, rng.uniform(-2, 2))
        for term in 2 * terms
    ]
    lexicon = Lexicon(
        table(spark, "lexicon", [(n, *entry) for n, entry in enumerate(entries)])
    )
    boundary_chars = "/:@[`{\uabff\ud7a4\ud7c0é📈\x00\n"
    fragments = [
        fragment.encode()
        for fragment in (*terms, *terms, *boundary_chars, *"AZaz09힣", *" " * 8)
    ]
    fragments += [b"\xea", b"\xea\xb0", b"\x80", b"\xed\xa0\x80", b"\xf0\x9f"]

    def make_text():
        return (
            b"".join(rng.choices(fragments, k=rng.randrange(12)))
            if rng.random() < 0.8
            else None
        )

    texts_df = create_local_df(
        spark, [(make_text(), make_text()) for _ in range(2000)], "a binary, b binary"
    )
    articles_df = materialize(
        texts_df.selectExpr("*", "string(a) AS title", "string(b) AS body")
    )
    native_df = sentiment.score(articles_df, lexicon)
    assert "Python" not in get_executed_plan(native_df)
    assert (native_df.filter("has_signal").count() > 500) == bool(terms)

    monkeypatch.setattr(sentiment, "BATCHED_FROM_BYTES", 0)
    batched_df = sentiment.score(articles_df, lexicon)
    plan = get_executed_plan(batched_df.filter("has_signal"))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "regexp" not in plan
        and "Exchange" not in plan
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert collect_exact_rows(batched_df) == collect_exact_rows(native_df)


@pytest.mark.parametrize(
    "periods", [IndicatorPeriods(), IndicatorPeriods(band=2, average_range=3)]
)
def test_price_features_match_windowed_results_without_sliding_aggregates(
    spark, periods
):
    rng = random.Random(7)

    def make_price():
        is_edge_case = rng.random() < 0.03
        return (
            rng.choice([None, None, math.nan, math.inf])
            if is_edge_case
            else rng.uniform(1, 1e6)
        )

    rows = [
        (
            ticker,
            day(n),
            make_price(),
            make_price(),
            make_price(),
            0.1 if ticker == "flat" else make_price(),
            n,
        )
        for ticker, n_days in {
            None: 25,
            "A": 200,
            "B": 1,
            "C": 19,
            "D": 90,
            "flat": 30,
        }.items()
        for n in range(n_days)
    ]
    bars_df = create_local_df(spark, rows, BARS_DDL)
    windowed_df = indicators.with_recursive_averages(
        indicators.with_lookbacks(bars_df, periods), periods
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        features_df = indicators.with_price_features(bars_df, periods)
        assert "stddev" not in get_executed_plan(
            features_df
        ) and "avg(" not in get_executed_plan(features_df)
        assert collect_exact_rows(features_df) == collect_exact_rows(
            indicators.to_price_features(windowed_df, periods)
        )


def test_folds_are_packed_in_one_scan_and_match_independent_fits(spark, monkeypatch):
    settings = ModelSettings(trees=3, max_depth=2)
    training_df = make_synthetic_training_set(spark, lambda a, b: a + b)
    mapped_funcs = []
    original_map_in_arrow = type(training_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        mapped_funcs.append(func.func if isinstance(func, partial) else func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(training_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(forest, "MOST_UNPACKED_ROWS", 1000)
    monkeypatch.setattr(shallow_trees, "_BLOCK_ROWS", 20)
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    with WalkForward(training_df, FOLD_PLAN) as walk_forward:
        names_before = set(checkpoint_dir.names())
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
            results = walk_forward.evaluate(settings).results
        assert len(results) == 2 and mapped_funcs.count(shallow_trees.pack) == 1
        assert set(checkpoint_dir.names()) == names_before
        for fold, (_, _, model, _) in zip(walk_forward.folds, results):
            fold_training_set = TrainingSet(
                training_df.filter(fold.trains_on()), model.profile, fold.fold
            )
            reference_model = packed_forest.fit(fold_training_set, settings)
            assert collect_exact_rows(model.score(training_df)) == collect_exact_rows(
                reference_model.score(training_df)
            )


@pytest.mark.parametrize("depth", [0, 3, 4, 9])
@pytest.mark.parametrize("turns", [3, 4])
def test_bootstrap_histograms_match_row_by_row_tree_traversal(depth, turns):
    rng = np.random.default_rng(depth)
    n_rows = 301
    quantiles = shallow_trees.poisson_quantiles()
    codes = (
        2 * rng.integers(32, size=(n_rows, 8)) + rng.integers(2, size=(n_rows, 1))
    ).tolist()
    seeds, keys = (rng.integers(2**64, size=n, dtype=np.uint64) for n in (n_rows, 2))
    thresholds = np.uint8([*range(1, 64, 2), 64])
    levels = [
        shallow_trees.TreeLevel(
            rng.integers(8, size=(2, 2**n)), rng.choice(thresholds, (2, 2**n))
        )
        for n in range(depth)
    ]
    candidate_features = rng.integers(8, size=(2, turns, 2**depth))
    expected = np.zeros((*candidate_features.shape, shallow_trees.N_CODES))
    for tree, key in enumerate(keys):
        for row, weight in zip(
            codes, shallow_trees.bootstrap_counts(seeds, key, quantiles)
        ):
            node = 0
            for feature, threshold in levels:
                node = 2 * node + int(row[feature[tree, node]] > threshold[tree, node])
            for candidate in range(turns):
                expected[
                    tree,
                    candidate,
                    node,
                    row[candidate_features[tree, candidate, node]],
                ] += weight
    block = shallow_trees.RowBlock(np.uint8(codes), seeds)
    counts = shallow_trees.count_draws(
        block, keys, quantiles, levels, candidate_features
    )
    assert np.array_equal(counts, expected.ravel())
