"""Tests for portfolio volatility, checked against the covariance matrix. All bars are synthetic."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_bars, day
from tickerloom.operators.risk import scale_to_volatility
from tickerloom.workspace import create_local_df


def lists(spark, *rows):
    return create_local_df(spark, rows, "date date, ticker string, weight double")


def test_risk_contributions_and_target_weights_match_covariance_calculation(spark):
    returns = np.random.default_rng(4).normal(0, 0.02, size=(3, 30))
    returns[2] = -returns[0]
    closes = 100 * np.cumprod(1 + returns, axis=1)
    weights = np.array([0.6, 0.3, 0.1])
    bars_df = make_bars(spark, dict(zip("ABC", closes.tolist())))
    positions_df = lists(
        spark, *[(day(20), *position) for position in zip("ABC", weights.tolist())]
    )
    cov_with_portfolio = np.cov(returns[:, 11:21]) @ weights
    volatility = (weights @ cov_with_portfolio) ** 0.5
    risk_contributions = weights * cov_with_portfolio / volatility**2
    target_weights = weights * 0.05 / volatility
    expected = zip(
        [day(20)] * 3,
        "ABC",
        weights,
        [volatility] * 3,
        risk_contributions,
        target_weights,
    )
    assert risk_contributions[2] < 0 and target_weights.sum() > 1
    assert_rows_equal(
        scale_to_volatility(positions_df, bars_df.union(bars_df), 0.05, window_days=10),
        expected,
    )


def test_handles_short_windows_flat_prices_gaps_and_non_trading_days(spark):
    bars_df = make_bars(spark, {"A": [100.0, 110.0, None, 50.0], "flat": [7.0] * 4})
    positions = [
        (day(-1), "A", 1.0),
        (day(0), "A", 1.0),
        (day(2), "flat", 0.5),
        (day(2), "a", 0.5),
    ]
    positions += [(day(9), "A", 0.4), (day(9), "flat", 0.6)]
    # A returns 0, 0.1, 0 and 0 on the four trading days before the last portfolio date.
    expected_metrics = [(None, None, 1.0)] * 2 + [(0.0, None, 0.5)] * 2
    expected_metrics += [(0.02, 1.0, 0.2), (0.02, 0.0, 0.3)]
    scaled_df = scale_to_volatility(lists(spark, *positions), bars_df)
    assert_rows_equal(
        scaled_df,
        [position + metrics for position, metrics in zip(positions, expected_metrics)],
    )
    with pytest.raises(ValueError, match="must be positive"):
        scale_to_volatility(lists(spark), bars_df, target=0)
