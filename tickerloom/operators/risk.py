"""Portfolio volatility, per-pick risk contributions and volatility targeting for buy lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import snap_to_zero
from tickerloom.operators.bars import (
    market_days,
    market_returns,
    restrict,
    deduplicate_bars,
)
from tickerloom.workspace import materialize

TARGET_VOLATILITY = 0.01
WINDOW_DAYS = 63


def scale_to_volatility(
    buy_lists: DataFrame,
    bars: DataFrame,
    target: float = TARGET_VOLATILITY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return ``weight``, ``port_vol``, ``risk_share`` and ``target_weight`` for each pick.

    ``port_vol`` is the sample standard deviation of the portfolio's hypothetical daily returns over
    the last ``window_days`` trading days up to its date; missing returns count as 0. Risk shares
    sum to 1 and are negative for picks that hedge the others. Target weights are not capped. A
    portfolio with null or zero volatility gets null risk shares and keeps its weights.

    A pick's covariance with the portfolio equals the weighted sum of its covariances with all
    picks, so no pairwise self-join is needed. Only the bars of selected tickers are shuffled, and
    ``bars`` may contain duplicates.
    """
    if target <= 0 or window_days < 1:
        raise ValueError(
            f"the target and the window must be positive: {target}, {window_days}"
        )
    picks = materialize(buy_lists.select("date", "ticker", "weight"))
    calendar = materialize(market_days(bars).select("date", "day_index"))
    returns = market_returns(
        deduplicate_bars(restrict(bars, tickers=picks.select("ticker"))), calendar
    )

    # A buy list may fall on a non-trading day. The unpartitioned window only has one row per date.
    end_index = F.max("day_index").over(Window.orderBy("date"))
    lookback = F.sequence(
        F.greatest(end_index - window_days + 1, F.lit(0)), end_index
    ).alias("window")
    all_dates = picks.select("date").distinct().join(calendar, "date", "full")
    lookback_by_date = all_dates.select("date", lookback)
    weight = F.col("weight")
    volatility = F.col("port_vol")
    portfolio_return = F.sum(weight * F.col("ret")).over(
        Window.partitionBy("date", "day_index")
    )
    moments = (
        picks.join(F.broadcast(lookback_by_date), "date")
        .withColumn("day_index", F.explode_outer("window"))
        .join(returns.hint("merge"), ["ticker", "day_index"], "left")
        .fillna(0.0, ["ret"])
        .withColumn("list_ret", portfolio_return)
        .groupBy(*picks.columns)
        .agg(
            F.covar_samp("ret", "list_ret").alias("covariance"),
            F.stddev_samp("list_ret").alias("deviation"),
        )
    )
    # Floating-point summation order varies between picks, so use a single value per date.
    port_vol = snap_to_zero(F.max("deviation").over(Window.partitionBy("date")))
    scaled_weight = snap_to_zero(F.try_divide(weight * target, volatility))
    return moments.withColumn("port_vol", port_vol).select(
        *picks.columns,
        volatility,
        snap_to_zero(F.try_divide(weight * F.col("covariance"), volatility**2)).alias(
            "risk_share"
        ),
        F.coalesce(scaled_weight, weight).alias("target_weight"),
    )
