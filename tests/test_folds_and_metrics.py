"""Tests for walk-forward fold splitting and model evaluation metrics."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    make_bars,
    day,
    get_executed_plan,
    collect_rows,
    setting,
    table,
)
from tickerloom.operators import feature_reports, folds, metrics
from tickerloom.operators.folds import Fold
from tickerloom.settings import FoldConfig
from tickerloom.workspace import create_local_df

SCORED_DDL = "model int, date date, pred_prob double, y int, ret_net_t1 double"
TINY_PLAN = FoldConfig(first_train=3, gap=1, validation=2)


def dates(spark, n_dates):
    return create_local_df(spark, [(day(i),) for i in range(n_dates)], "date date")


@pytest.mark.parametrize(
    ("n_dates", "n_folds"), [(0, 0), (572, 0), (573, 1), (824, 4), (825, 5)]
)
def test_number_of_folds(spark, n_dates, n_folds):
    assert len(folds.plan_folds(dates(spark, n_dates))) == n_folds


def test_fold_bounds_and_max_folds(spark):
    assert len(folds.plan_folds(dates(spark, 1000))) == 5
    planned_folds = folds.plan_folds(dates(spark, 1000), FoldConfig(max_folds=None))
    assert len(planned_folds) == 7
    assert planned_folds[0] == Fold(1, day(0), day(503), day(509), day(571))
    assert planned_folds[1] == Fold(2, day(0), day(566), day(572), day(634))


def test_fold_assignment_excludes_gap_rows(spark):
    dates_df = dates(spark, 9)
    roles = {1: "ttt-vv", 2: "ttttt-vv"}
    expected = [
        (fold, {"t": "train", "v": "valid"}[role], day(i))
        for fold, pattern in roles.items()
        for i, role in enumerate(pattern)
        if role != "-"
    ]
    assert_rows_equal(
        folds.assign(dates_df, folds.plan_folds(dates_df, TINY_PLAN)), expected
    )
    assert_rows_equal(folds.assign(dates_df, []), [])


def test_scaling_and_class_weights_use_only_training_rows(spark):
    values = [(1, 0), (3, 0), (5, 1), (999, 1), (7, 1), (3, 1), (0, 0)]
    df = create_local_df(
        spark,
        [(day(i), x, 0.1 if i < 3 else 2.1, y) for i, (x, y) in enumerate(values)],
        "date date, x bigint, flat double, y int",
    )
    assigned_df = folds.assign(df, folds.plan_folds(df, TINY_PLAN))
    assert_rows_equal(
        folds.class_weights(assigned_df), [(1, 0, 2, 0.75), (1, 1, 1, 1.5)]
    )
    scale = (8 / 3) ** 0.5
    expected = [
        (-2 / scale, 0.0),
        (0.0, 0.0),
        (2 / scale, 0.0),
        (4 / scale, 2.0),
        (0.0, 2.0),
    ]
    assert_rows_equal(
        folds.standardize(assigned_df, ["x", "flat"]).select("x", "flat"), expected
    )


def test_correlation_is_null_for_constants_and_single_rows(spark):
    rows = [(day(i), float(i), 0.1, -2.0 * i) for i in range(5)] + [
        (day(40), 1.0, 2.0, 3.0)
    ]
    df = create_local_df(
        spark, rows, "date date, x double, flat double, ret_net_t1 double"
    )
    expected = [(day(0), "x", 5, -1.0), (day(0), "flat", 5, None)]
    expected += [(day(31), name, 1, None) for name in ("x", "flat")]
    assert_rows_equal(feature_reports.monthly_correlations(df, ["x", "flat"]), expected)


def test_scorecard_matches_hand_computed_values(spark):
    rows = [
        (1, day(0), 0.9, 1, 0.02),
        (1, day(0), 0.2, 0, -0.04),
        (1, day(1), 0.58, 1, 0.03),
        (1, day(1), 0.58, 0, None),
        (2, day(0), 0.1, 0, None),
    ]
    scored_df = create_local_df(spark, rows, SCORED_DDL)
    expected = [(1, 4, 0.875, 0.8, 0.75, 1.01 * 1.03 - 1), (2, 1, None, 0.0, 1.0, 0.0)]
    assert_rows_equal(metrics.scorecard(scored_df, ["model"]), expected)
    expected_daily = [
        (1, day(0), 1, 0.01, 0.01),
        (1, day(1), 2, 0.03, 0.0403),
        (2, day(0), 0, None, 0.0),
    ]
    assert_rows_equal(metrics.daily_returns(scored_df, ["model"]), expected_daily)


def test_with_outcomes_deduplicates_and_requires_probability_and_bar(spark):
    probabilities = [("A", 0.7), ("A", 0.7), ("B", NAN), ("C", None), ("D", 0.5)]
    rows = [(day(1), ticker, 1, p, 1.0, 1.0, 1.0) for ticker, p in probabilities]
    bars_df = make_bars(spark, dict.fromkeys("ABC", [1.0, 2.0, 3.0]))
    scored_df = metrics.with_outcomes(table(spark, "candidates", rows), bars_df)
    assert_rows_equal(
        scored_df.select("ticker", "date", "ret_net_t1", "y"),
        [("A", day(1), 0.4977, 1)],
    )


@pytest.fixture(scope="module")
def awkward_models(spark):
    """Return scored rows and exact AUCs for dispersed, clustered, heavily tied and single-class cases."""
    rng = random.Random(7)
    score_samplers = [
        lambda y: rng.betavariate(2 + y, 2),
        lambda y: 0.5 + 1e-9 * rng.gauss(y, 1),
        lambda y: rng.choice([0.0, 0.58, 0.58, 1.0, float(y)]),
        lambda y: rng.random(),
    ]
    rows, exact_auc = [], {}
    for model, (sample_score, positive_rate) in enumerate(
        zip(score_samplers, (0.5, 0.3, 0.02, 0.0))
    ):
        labels = [int(rng.random() < positive_rate) for _ in range(4_000)]
        scores = [sample_score(y) for y in labels]
        rows += [(model, day(0), p, y, 0.0) for p, y in zip(scores, labels)]
        exact_auc[model] = brute_force.auc(scores, labels)
    return create_local_df(spark, rows, SCORED_DDL), exact_auc


def test_auc_is_exact_across_partitions(spark, awkward_models):
    scored_df, exact_auc = awkward_models
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = metrics.auc(scored_df, ["model"])
        assert "SinglePartition" not in get_executed_plan(result_df)
        assert_rows_equal(result_df.select("model", "auc"), exact_auc.items())


def test_approximate_auc_is_within_tolerance_across_distributions(awkward_models):
    scored_df, exact_auc = awkward_models
    estimated_auc = dict(
        collect_rows(
            metrics.approximate_auc(scored_df, ["model"]).select("model", "auc")
        )
    )
    assert estimated_auc == pytest.approx(exact_auc, abs=0.005)


def test_threshold_sweep_matches_single_threshold_scorecards(spark):
    rng = random.Random(3)
    returns = [rng.choice([None, rng.gauss(0, 0.02)]) for _ in range(300)]
    rows = [
        (1, day(i % 40), rng.randrange(45, 62) / 100, int((ret or 0) > 0), ret)
        for i, ret in enumerate(returns)
    ]
    scored_df = create_local_df(spark, rows, SCORED_DDL)
    sweep_df = metrics.sweep_thresholds(scored_df, ["model"])
    for pct in (50, 57, 70):
        expected_df = metrics.scorecard(scored_df, ["model"], pct / 100).select(
            "f1", "acc", "cumret"
        )
        assert_rows_equal(
            sweep_df.filter(F.col("threshold_pct") == pct).select(*expected_df.columns),
            expected_df,
        )


def test_calibration_clamps_extreme_scores_to_edge_bins(spark):
    rows = [(1, day(0), p, 0, None) for p in (-0.5, 0.0, 0.3, 1.0, 1e300)]
    calibration_df = metrics.calibration(
        create_local_df(spark, rows, SCORED_DDL), ["model"]
    )
    expected = [(0, 2, None), (3, 1, None), (9, 2, None)]
    assert_rows_equal(calibration_df.select("band", "n_rows", "mean_ret"), expected)
