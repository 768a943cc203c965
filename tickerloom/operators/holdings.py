"""Simulate portfolios that hold stored picks from one rebalance to the next."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import floor_at_zero, nan_to_null, snap_to_zero
from tickerloom.operators.bars import ticker_window, restrict
from tickerloom.operators.partitioning import lookup_join
from tickerloom.schemas import BAR_KEY
from tickerloom.settings import TradingCosts
from tickerloom.workspace import materialize

_DAY_KEY = ["strategy", "date"]
_LIST_KEY = ["strategy", "listed"]


def simulate_wealth(
    signals: DataFrame, bars: DataFrame, costs: TradingCosts = TradingCosts()
) -> DataFrame:
    """Compute each strategy's ``wealth`` on every market day and rebalance date.

    A strategy starts with 1 in cash on its first rebalance date. Each rebalance allocates wealth to
    the priced tickers with positive weights, normalized to sum to 1, or to cash if there are none.
    Costs apply only to the fractions of wealth ``bought`` and ``sold``. Quantities stay fixed until
    the next rebalance and are valued at their latest positive close.

    A portfolio's growth is independent of the amount invested, so all holding periods are valued in
    parallel and only one row per strategy and date is compounded sequentially.
    """
    days = materialize(_valuation_days(signals, bars))
    positions = materialize(_positions(signals, bars, days))
    initial_total = F.first("total").over(
        Window.partitionBy(*_LIST_KEY).orderBy("date")
    )
    totals = materialize(
        positions.groupBy(*_LIST_KEY, "date")
        .agg(F.sum("value").alias("total"))
        .withColumn("growth", F.col("total") / initial_total)
    )
    is_entry_date = F.col("listed") == F.col("date")
    signed_weight = (
        F.when(is_entry_date, 1).otherwise(-1) * F.col("value") / F.col("total")
    )
    trades = (
        lookup_join(
            positions.filter("is_list"),
            totals,
            [*_LIST_KEY, "date"],
            "inner",
            ["ticker"],
        )
        .groupBy(*_DAY_KEY, "ticker")
        .agg(F.sum(signed_weight).alias("change"))
        .groupBy(*_DAY_KEY)
        .agg(
            _sum_increases(F.col("change")).alias("bought"),
            _sum_increases(-F.col("change")).alias("sold"),
        )
    )
    sell_cost_rate = costs.sell_fee + costs.sell_tax
    cost_factor = 1 - costs.buy_fee * F.col("bought") - sell_cost_rate * F.col("sold")
    invested = F.product(F.when(F.col("is_list"), F.col("growth") * cost_factor)).over(
        _cumulative_window()
    )
    wealth = invested * F.when(F.col("is_list"), 1).otherwise(F.col("growth"))
    return (
        days.join(
            totals.filter(~is_entry_date).select(*_DAY_KEY, "growth"), _DAY_KEY, "left"
        )
        .join(trades, _DAY_KEY, "left")
        .fillna({"growth": 1.0, "bought": 0.0, "sold": 0.0})
        .select(*_DAY_KEY, "bought", "sold", snap_to_zero(wealth).alias("wealth"))
    )


def _cumulative_window(frame_end: int = 0):
    return (
        Window.partitionBy("strategy")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _sum_increases(change: Column) -> Column:
    return snap_to_zero(F.sum(floor_at_zero(change)))


def _valuation_days(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each strategy's valuation dates.

    ``is_list`` flags rebalance dates, and ``held`` is the date of the previous rebalance.
    """
    rebalances = signals.select(*_DAY_KEY).dropna().distinct()
    calendar_json = bars.agg(F.to_json(F.collect_set("date"))).first()[0]
    market_dates = (
        rebalances.groupBy("strategy")
        .agg(F.min("date").alias("first"))
        .withColumn("date", F.explode(F.from_json(F.lit(calendar_json), "array<date>")))
        .filter(F.col("date") > F.col("first"))
    )
    all_dates = rebalances.withColumn("is_list", F.lit(True)).union(
        market_dates.select(*_DAY_KEY, F.lit(False))
    )
    prev_rebalance = F.max(F.when(F.col("is_list"), F.col("date"))).over(
        _cumulative_window(-1)
    )
    return (
        all_dates.groupBy(*_DAY_KEY)
        .agg(F.max("is_list").alias("is_list"))
        .withColumn("held", prev_rebalance)
    )


def _positions(signals: DataFrame, bars: DataFrame, days: DataFrame) -> DataFrame:
    """Compute each priced position's daily ``value``: its weight times price growth since entry."""
    picks = (
        signals.filter(nan_to_null("weight") > 0)
        .groupBy("strategy", F.col("date").alias("listed"), "ticker")
        .agg(F.sum("weight").alias("weight"))
    )
    entry_dates = F.explode(
        F.array("held", F.when(F.col("is_list"), F.col("date")))
    ).alias("listed")
    daily_picks = lookup_join(
        picks,
        days.select(*_DAY_KEY, "is_list", entry_dates),
        _LIST_KEY,
        "inner",
        ["ticker"],
    )
    closes = restrict(
        bars.filter(F.col("close") > 0),
        tickers=materialize(signals.select("ticker").distinct()),
    )
    prices = (
        closes.select(*BAR_KEY, "close")
        .dropna()
        .union(daily_picks.select(*BAR_KEY, F.lit(None)))
        .groupBy(*BAR_KEY)
        .agg(
            F.max("close").alias("close"),
            F.bool_or(F.isnull("close")).alias("is_needed"),
        )
        .withColumn("price", F.last("close", ignorenulls=True).over(ticker_window()))
        .filter("is_needed")
    )
    entry_price = F.first("price").over(
        Window.partitionBy(*_LIST_KEY, "ticker").orderBy("date")
    )
    value = (F.col("weight") * F.col("price") / entry_price).alias("value")
    priced_picks = lookup_join(
        daily_picks,
        materialize(prices.select(*BAR_KEY, "price")),
        BAR_KEY,
        "inner",
        ["strategy"],
    )
    return priced_picks.select(*_LIST_KEY, *BAR_KEY, "is_list", value).dropna()
