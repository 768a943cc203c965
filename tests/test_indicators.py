"""Tests for technical indicators, labels and the training set."""

import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    BARS_DDL,
    assert_rows_equal,
    make_bars,
    collect_column,
    day,
    get_executed_plan,
    collect_rows,
    setting,
)
from tickerloom.operators import indicators, training_set
from tickerloom.operators.bars import restrict
from tickerloom.plans.inputs import Tables
from tickerloom.schemas import BAR_KEY_DDL, NEWS_FEATURES
from tickerloom.settings import TradingCosts, IndicatorPeriods
from tickerloom.workspace import create_local_df

SHORT_PERIODS = IndicatorPeriods(
    band=3, macd_fast=3, macd_slow=5, macd_signal=2, rsi=2, average_range=2
)
RISING_CLOSES = [float(close) for close in range(1, 23)]


def feature(spark, name, closes, volumes=None):
    return collect_column(
        indicators.price_features(make_bars(spark, {"A": closes}, volumes)), name
    )


def test_bollinger_percent_b_requires_twenty_closes_and_nonzero_variance(spark):
    expected = [None] * 19 + [pytest.approx(0.901448, abs=1e-6)]
    assert feature(spark, "bb_pct", RISING_CLOSES[:20]) == expected
    assert feature(spark, "bb_pct", [0.1] * 25) == [None] * 25


def test_macd_starts_at_zero(spark):
    for name, second_value in (
        ("macd", 1.037037),
        ("macd_sig", 0.207407),
        ("macd_hist", 0.829630),
    ):
        assert feature(spark, name, [100.0, 113.0]) == pytest.approx(
            [0, second_value], abs=1e-6
        )


def test_rsi(spark):
    assert feature(spark, "rsi14", [100.0, 114.0, 100.0]) == pytest.approx(
        [None, 100, 92.857143]
    )
    assert feature(spark, "rsi14", [5.0] * 3) == [None, 0.0, 0.0]


def test_average_range_ignores_price_gaps_between_bars(spark):
    assert feature(spark, "atr14", [10.0 * i for i in range(14)]) == [None] * 13 + [2.0]


def test_pct_changes_forward_fill_nulls_and_are_null_after_zero(spark):
    assert feature(spark, "ret1", [None, 10.0, None, 15.0]) == [None, None, 0.0, 0.5]
    assert feature(spark, "vol_chg", [1.0] * 3, [100, 0, 50]) == [None, -1.0, None]


_PRICE = st.sampled_from([None, 0.0, 10.0, 10.0, 10.5, 12.0, 250.0])
_HISTORY = st.lists(
    st.tuples(_PRICE, _PRICE, _PRICE, st.sampled_from([None, 0, 5, 70])),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, database=None)
@given(histories=st.lists(_HISTORY, min_size=8, max_size=12))
def test_features_match_brute_force_across_arrow_batches(spark, histories):
    rows, expected = [], []
    for ticker_id, history in enumerate(histories):
        features = brute_force.compute_price_features(history, SHORT_PERIODS)
        for i, (bar, values) in enumerate(zip(history, features)):
            rows.append((str(ticker_id), day(3 * i), None, *bar))
            expected.append((str(ticker_id), day(3 * i), *values))
    bars_df = create_local_df(spark, rows[::-1], BARS_DDL)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        assert_rows_equal(indicators.price_features(bars_df, SHORT_PERIODS), expected)


@pytest.mark.parametrize(
    "periods", [SHORT_PERIODS, IndicatorPeriods(band=2, average_range=5)]
)
def test_incremental_features_match_full_recompute(spark, periods):
    rng = random.Random(2)

    def sample_nullable(*choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    rows = [
        (
            str(ticker),
            day(i),
            None,
            *(sample_nullable(0.0, 9.5, 10.0, 14.0) for _ in "hlc"),
            sample_nullable(0, 4, 9),
        )
        for ticker in range(120)
        for i in range(30)
        if rng.random() < 0.9
    ]
    bars_df = create_local_df(spark, rows, BARS_DDL)
    start_dates_df = create_local_df(
        spark, [(str(i), day(i // 3)) for i in range(100)], BAR_KEY_DDL
    )
    full_df = indicators.with_resumable_features(
        bars_df.select(*indicators.INPUT_COLUMNS), periods
    )
    incremental_df = indicators.resume_features(
        partial(restrict, bars_df), start_dates_df, full_df, periods
    ).select(*full_df.columns)
    expected_df = full_df.join(start_dates_df.toDF("ticker", "since"), "ticker").filter(
        "date >= since"
    )
    assert_rows_equal(incremental_df, expected_df.drop("since"))


def test_incremental_features_require_only_lookback_window(spark):
    bars_df = make_bars(spark, {"A": [10.0 + i * i % 7 for i in range(70)]})
    full_df = indicators.with_resumable_features(
        bars_df.select(*indicators.INPUT_COLUMNS)
    )
    start_dates_df = create_local_df(spark, [("A", day(60))], BAR_KEY_DDL)
    read_recent_bars = partial(restrict, bars_df.filter(bars_df["date"] >= day(40)))
    incremental_df = indicators.resume_features(
        read_recent_bars, start_dates_df, full_df
    )
    assert_rows_equal(
        incremental_df.select(*full_df.columns),
        full_df.filter(full_df["date"] >= day(60)),
    )


def test_features_have_no_lookahead(spark, tiny_dir):
    bars_df = Tables(spark, tiny_dir).bars()
    cutoff_filter = "date <= '2023-03-15'"
    expected_df = indicators.price_features(bars_df).filter(cutoff_filter)
    assert set(
        collect_rows(indicators.price_features(bars_df.filter(cutoff_filter)))
    ) == set(collect_rows(expected_df))


def test_features_and_labels_share_one_shuffle_and_sort(spark, tiny_dir):
    plan = get_executed_plan(training_set.build(Tables(spark, tiny_dir).bar_rows()))
    assert plan.count("Exchange") == 1 and plan.count("- Sort") == 1


def test_periods_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        IndicatorPeriods(rsi=0)


def test_labels_deduct_trading_costs_and_do_not_skip_nulls(spark):
    bars_df = make_bars(spark, {"A": [100.0, 100.2, 101.0, None, 0.0, 5.0]})
    labels_df = training_set.labels(bars_df)
    expected = [-0.0003, 101 / 100.2 - 1.0023, None, None, None, None]
    assert collect_column(labels_df, "ret_net_t1") == pytest.approx(expected)
    assert collect_column(labels_df, "y") == [0, 1, 0, 0, 0, 0]
    assert collect_column(
        training_set.labels(bars_df, TradingCosts(sell_tax=0.0)), "y"
    )[:2] == [1, 1]


def test_training_set_drops_warmup_rows_and_zero_fills_missing_news(spark):
    bars_df = make_bars(spark, {"A": RISING_CLOSES})
    training_df = training_set.build(bars_df)
    assert_rows_equal(
        training_df.select("date", "y"), [(day(19), 1), (day(20), 1), (day(21), 0)]
    )
    assert set(collect_rows(training_df.select(*NEWS_FEATURES))) == {(0,) * 7}
    assert training_set.build(bars_df, drop_unlabeled=True).count() == 2


def test_null_news_rows_are_dropped_only_when_news_is_enabled(spark):
    panel_df = make_bars(spark, {"A": RISING_CLOSES}).selectExpr(
        "*", "double(NULL) AS sent_mean"
    )
    assert training_set.build(panel_df).isEmpty()
    assert training_set.build(panel_df, use_news=False).count() == 3


def test_training_labels_match_training_set(spark, data_dir):
    bars_df = Tables(spark, data_dir).bars()
    labels_df = training_set.build_training_labels(bars_df)
    assert_rows_equal(labels_df, training_set.build(bars_df).select(*labels_df.columns))
