"""Build cost-aware labels and the model training set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import to_indicator, relative_change
from tickerloom.operators import indicators
from tickerloom.operators.bars import ticker_window
from tickerloom.schemas import BAR_KEY, FEATURES, NEWS_FEATURES, PRICE_FEATURES
from tickerloom.settings import TradingCosts, IndicatorPeriods

LABEL_COLUMNS = ["ret_net_t1", "y"]


def next_net_return(costs: TradingCosts = TradingCosts()) -> Column:
    """Compute the next-bar return net of costs, or null for a ticker's last bar."""
    return relative_change(F.lead("close").over(ticker_window()), "close") - costs.total


def positive_return_label() -> Column:
    """Return the class label: 1 for a positive net return, otherwise 0 (including nulls)."""
    return to_indicator(F.col("ret_net_t1") > 0)


def labels(bars: DataFrame, costs: TradingCosts = TradingCosts()) -> DataFrame:
    """Return ``ticker, date, ret_net_t1, y`` for each bar. Expects deduplicated bars."""
    returns = bars.select(*BAR_KEY, next_net_return(costs).alias("ret_net_t1"))
    return returns.withColumn("y", positive_return_label())


def build(
    panel: DataFrame,
    costs: TradingCosts = TradingCosts(),
    use_news: bool = True,
    periods: IndicatorPeriods = IndicatorPeriods(),
    drop_unlabeled: bool = False,
    measure_traded_value: bool = False,
) -> DataFrame:
    """Add price features and labels to a panel, then drop rows missing a required feature.

    Rows are dropped last so that lookbacks and labels use the full history. Missing news columns
    default to 0. Rows without a next close are kept with ``y = 0`` unless ``drop_unlabeled`` is
    set. ``measure_traded_value`` adds ``value_traded_ma20`` for the liquidity filter.
    """
    panel = panel.withColumns(
        {
            name: F.lit(0).cast("double" if name.startswith("sent_") else "bigint")
            for name in NEWS_FEATURES
            if name not in panel.columns
        }
    )
    extra_cols = {}
    if measure_traded_value:
        extra_cols["value_traded_ma20"] = indicators.average_traded_value(periods)
    rows = indicators.with_price_features(
        panel, periods, ret_net_t1=next_net_return(costs), **extra_cols
    )
    required_cols = list(FEATURES if use_news else PRICE_FEATURES)
    if drop_unlabeled:
        required_cols.append("ret_net_t1")
    return (
        rows.withColumn("y", positive_return_label())
        .dropna(subset=required_cols)
        .select(*panel.columns, *PRICE_FEATURES, *LABEL_COLUMNS, *extra_cols)
    )


def get_droppable_columns(df: DataFrame, carried: Sequence[str] | None) -> set[str]:
    """Return all columns except the key, labels and ``carried``; empty if ``carried`` is None."""
    return (
        set()
        if carried is None
        else set(df.columns) - {*BAR_KEY, *LABEL_COLUMNS, *carried}
    )


def build_training_labels(
    bars: DataFrame,
    costs: TradingCosts = TradingCosts(),
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Return ``labels`` for exactly the bars that ``build`` keeps, skipping unneeded features.

    A full Bollinger window implies that MACD and RSI are non-null, so smoothing is skipped.
    """
    features = indicators.lookback_features(periods)
    return (
        indicators.with_lookbacks(bars, periods)
        .withColumns({**features, "ret_net_t1": next_net_return(costs)})
        .dropna(subset=list(features))
        .select(*BAR_KEY, "ret_net_t1", positive_return_label().alias("y"))
    )
