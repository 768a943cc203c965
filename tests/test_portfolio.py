"""Tests for portfolio selection, weighting and reporting."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    NAN,
    assert_rows_equal,
    collect_column,
    day,
    get_executed_plan,
    collect_rows,
    table,
)
from tickerloom.errors import MissingColumnsError
from tickerloom.operators import portfolio
from tickerloom.plans.portfolio import construct_portfolio
from tickerloom.settings import PortfolioRules


def make_candidate(ticker, prob=0.5, atr=2.0, close=100.0, traded=1e9, on=0):
    return day(on), ticker, 1, prob, close, atr, traded


def compute_weights(spark, atr_values):
    rows = [make_candidate(f"{i:02d}", atr=atr) for i, atr in enumerate(atr_values)]
    return collect_column(
        portfolio.build_buy_lists(table(spark, "candidates", rows)), "weight", "ticker"
    )


@pytest.mark.parametrize(
    ("ranges", "expected"),
    [
        ([1.0, 2.0, 4.0], [1 / 3] * 3),
        ([1.0] + [4.0] * 11, [0.12] + [0.08] * 11),
        ([1.0, 0.0] + [4.0] * 10, [0.12] + [0.08] * 11),
        ([0.0] * 4, [0.25] * 4),
        ([2.0, -2.0], [0.5, 0.5]),
    ],
)
def test_weights(spark, ranges, expected):
    assert compute_weights(spark, ranges) == pytest.approx(expected)


_RANGES = st.lists(
    st.sampled_from([0.0, 0.1, 0.7, 2.0, 3.3, 8.0]), min_size=1, max_size=30
)


@settings(max_examples=5, deadline=None, database=None)
@given(lists=st.lists(_RANGES, min_size=10, max_size=20))
def test_soft_and_hard_caps_match_brute_force(spark, lists):
    rows, expected = [], []
    for day_offset, atr_values in enumerate(lists):
        soft_weights = hard_weights = brute_force.inverse_volatility_weights(
            [atr / 100 for atr in atr_values]
        )
        for _ in range(20_000):
            capped = [min(weight, 0.1) for weight in hard_weights]
            total = sum(capped)
            hard_weights = [weight / total for weight in capped]
        rows += [
            make_candidate(f"{i:02d}", atr=atr, on=day_offset)
            for i, atr in enumerate(atr_values)
        ]
        expected += [
            (day(day_offset), f"{i:02d}", *pair)
            for i, pair in enumerate(zip(soft_weights, hard_weights))
        ]
    capped = portfolio.enforce_weight_cap(
        portfolio.build_buy_lists(table(spark, "candidates", rows))
    )
    assert_rows_equal(
        capped.select("date", "ticker", "soft_weight", "weight"), expected
    )


@pytest.fixture
def field(spark):
    """Return duplicated candidates, sectors, and each ticker's expected sector rank and outcome for top_k=5."""
    outcomes = {
        make_candidate("bank1", 0.9): (1, "chosen"),
        make_candidate("bank2", 0.9, atr=8.0, traded=3e8): (2, "chosen"),
        make_candidate("bank3", 0.9, atr=-1.0): (3, "chosen"),
        make_candidate("bank4", 0.9): (4, "sector_full"),
        make_candidate("bank0", 1.0, traded=NAN, atr=99.0): (None, "illiquid"),
        make_candidate("wild", 1.0, atr=8.1): (None, "volatile"),
        make_candidate("zero", 1.0, close=0.0): (None, "volatile"),
        make_candidate("unknown", 1.0, atr=NAN): (None, "volatile"),
        make_candidate("loose1", 0.2): (1, "chosen"),
        make_candidate("loose2", 0.0): (2, "chosen"),
        make_candidate("loose0", NAN): (3, "below_top_k"),
        make_candidate("loose3", None): (4, "sector_full"),
    }
    sector_rows = [(f"bank{i}", "banks") for i in range(5)]
    sector_rows += [
        ("bank1", "banks"),
        ("bank2", "zoos"),
        ("bank3", None),
        ("loose1", None),
    ]
    expected = {row[1]: outcome for row, outcome in outcomes.items()}
    return (
        table(spark, "candidates", list(outcomes) * 2),
        table(spark, "sectors", sector_rows),
        expected,
    )


def test_applies_filters_then_sector_cap_then_top_k(field):
    candidates_df, sectors_df, expected = field
    rules = PortfolioRules(top_k=5)
    explanation_df = portfolio.explain_selection(candidates_df, sectors_df, rules)
    assert_rows_equal(
        explanation_df.select("ticker", "sector_rank", "outcome"),
        [(t, *o) for t, o in expected.items()],
    )
    selected_tickers = [
        (ticker,) for ticker, (_, outcome) in expected.items() if outcome == "chosen"
    ]
    assert_rows_equal(
        portfolio.build_buy_lists(candidates_df, sectors_df, rules).select("ticker"),
        selected_tickers,
    )


def test_skips_steps_when_optional_inputs_are_missing(field):
    candidates_df, sectors_df, _ = field
    assert portfolio.build_buy_lists(candidates_df).count() == 8
    assert portfolio.build_buy_lists(candidates_df, sectors_df.limit(0)).count() == 8
    assert (
        portfolio.explain_selection(candidates_df, sectors_df.limit(0))
        .filter("outcome = 'chosen'")
        .count()
        == 8
    )
    scores_df = candidates_df.select("ticker", "pred_prob")
    undated_df = portfolio.build_buy_lists(scores_df, None, PortfolioRules(top_k=2))
    assert_rows_equal(undated_df, [("bank0", 1.0, 0.5), ("unknown", 1.0, 0.5)])
    with pytest.raises(MissingColumnsError, match="pred_prob"):
        portfolio.build_buy_lists(candidates_df.drop("pred_prob"))


def test_empty_buy_list_preserves_columns(field):
    candidates_df, sectors_df, _ = field
    empty_df = portfolio.build_buy_lists(
        candidates_df, sectors_df, PortfolioRules(min_value_traded=1e20)
    )
    assert empty_df.isEmpty() and tuple(empty_df.columns) == portfolio.BUY_LIST_COLUMNS


def test_filter_latest_date_uses_global_max_date(spark):
    candidates_df = table(
        spark,
        "candidates",
        [make_candidate("A"), make_candidate("B"), make_candidate("B", on=1)],
    )
    assert collect_rows(
        portfolio.filter_latest_date(candidates_df).select("date", "ticker")
    ) == [(day(1), "B")]
    assert portfolio.filter_latest_date(candidates_df.limit(0)).isEmpty()


def test_sector_and_top_k_limits_are_applied_before_shuffles(spark, tiny_dir):
    plan = get_executed_plan(construct_portfolio(spark, tiny_dir))
    assert "row_number(), 3, Partial" in plan and "row_number(), 50, Partial" in plan
