"""Tests that large runs use the packed forest and materialize only the columns needed downstream."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.planted import FOLD_PLAN, compute_auc, make_synthetic_training_set
from tests.support import assert_rows_equal, day
from tickerloom.models import forest, walk_forward
from tickerloom.operators import training_set
from tickerloom.plans import models
from tickerloom.plans.inputs import Tables
from tickerloom.settings import ModelSettings, PortfolioRules
from tickerloom.sinks.stores import SignalStore
from tickerloom.strategy import PanelResult, Strategy

SMALL_FOREST_SETTINGS = ModelSettings(trees=4, max_depth=2)
SINGLE_FOLD_PLAN = replace(FOLD_PLAN, first_train=50)
STRATEGY = Strategy(
    SMALL_FOREST_SETTINGS, PortfolioRules(top_k=12), folds=SINGLE_FOLD_PLAN
)
PICK_COLUMNS = ["date", "ticker", "pred_prob", "weight"]


@pytest.fixture(scope="module")
def rows(spark):
    """Yield a synthetic training set that also serves as the panel and exceeds the patched MLlib row limit."""
    close = 250.0 + 10 * F.col("ticker").cast("int")
    synthetic_df = make_synthetic_training_set(spark, lambda a, b: a + b).withColumns(
        {"close": close, "open": close}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "MOST_UNPACKED_ROWS", 1000)
        patch.delattr(forest, "RandomForestClassifier")
        patch.setattr(training_set, "build", lambda panel, *_, **__: panel)
        patch.setattr(Tables, "panel", lambda _: synthetic_df)
        yield synthetic_df


@pytest.fixture(scope="module")
def outcome(rows):
    return STRATEGY.run(rows)


@pytest.fixture
def stored(monkeypatch):
    """Record the prediction columns materialized during a test."""
    columns = set()
    original_materialize = walk_forward.materialize
    monkeypatch.setattr(
        walk_forward,
        "materialize",
        lambda df: columns.update(df.columns) or original_materialize(df),
    )
    return columns


def test_forest_job_materializes_only_output_columns(
    spark, outcome, stored, monkeypatch
):
    walk_forward_cls = walk_forward.WalkForward
    monkeypatch.setattr(
        models,
        "WalkForward",
        lambda rows, **kwargs: walk_forward_cls(rows, SINGLE_FOLD_PLAN, **kwargs),
    )
    predictions_df = models.walk_forward_forest(spark, "unread", SMALL_FOREST_SETTINGS)
    assert_rows_equal(
        predictions_df, outcome.predictions.select(models.PREDICTION_COLUMNS)
    )
    assert stored == set(models.PREDICTION_COLUMNS)


def test_packed_forest_run_returns_predictions_metrics_and_buy_list(rows, outcome):
    assert outcome.predictions.columns == [*rows.columns, "pred_prob", "fold", "pred"]
    metrics_df = outcome.metrics.select("fold", "n_train", "n_valid", "auc")
    assert_rows_equal(metrics_df, [(1, 1500, 450, compute_auc(outcome))])
    assert (
        outcome.buy_list.join(
            outcome.predictions, ["ticker", "date", "pred_prob"]
        ).count()
        == 12
    )


def test_column_pruning_preserves_backfill_signals(
    spark, rows, outcome, stored, tmp_path
):
    signal_store = SignalStore(spark, tmp_path / "signals")
    assert STRATEGY.backfill(rows, signal_store, "2024-10-01 06:00:00") == [1]
    assert_rows_equal(
        signal_store.read().select(PICK_COLUMNS),
        STRATEGY.buy_lists(outcome.predictions).select(PICK_COLUMNS),
    )
    assert stored & {"close", "open", "ret1"} == {"close"}


def test_column_pruning_preserves_scores_for_new_dates(rows):
    pruned_df = STRATEGY.score_after(rows, day(70), ["close"])
    assert pruned_df.columns == [
        "ticker",
        "date",
        "ret_net_t1",
        "y",
        "close",
        "pred_prob",
    ]
    assert_rows_equal(
        pruned_df, STRATEGY.score_after(rows, day(70)).select(pruned_df.columns)
    )


def test_column_pruning_preserves_daily_buy_list(
    rows, outcome, stored, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "tickerloom.strategy.build_panel", lambda *_: PanelResult(rows, None)
    )
    buy_list_df = STRATEGY.daily_buy_list(None, str(tmp_path / "list.csv"))
    assert_rows_equal(
        buy_list_df.select(PICK_COLUMNS), outcome.buy_list.select(PICK_COLUMNS)
    )
    assert stored & {"close", "open", "ret1"} == {"close"}
