"""Daily bar transformations: schema conformance, deduplication, market days and gap detection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.errors import InvalidKeyError
from tickerloom.functions.numbers import relative_change, replace_nan_with_null
from tickerloom.functions.times import DateLike, in_date_range
from tickerloom.operators.partitioning import lookup_join
from tickerloom.schemas import BAR_KEY, BAR_TYPES, require_columns


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date.

    After ``deduplicate_bars`` a ticker has at most one row per day, so partition size is bounded by
    the number of dates, regardless of table size or source skew.
    """
    return Window.partitionBy("ticker").orderBy("date")


def conform_schema(
    df: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the seven bar columns with canonical names and types, replacing NaN with null.

    ``column_map`` maps canonical names to source column names where they differ.
    """
    source_cols = {name: (column_map or {}).get(name, name) for name in BAR_TYPES}
    require_columns(df, source_cols.values(), "price source")
    renamed = df.select(
        *[F.col(f"`{source}`").alias(name) for name, source in source_cols.items()]
    )
    return replace_nan_with_null(renamed).select(
        *[F.col(n).cast(dtype) for n, dtype in BAR_TYPES.items()]
    )


def restrict(
    bars: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    tickers: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """Filter to an inclusive date range and a ticker universe given as a list or DataFrame."""
    bars = bars.filter(in_date_range(F.col("date"), start, end))
    if tickers is None:
        return bars
    if not isinstance(tickers, DataFrame):
        return bars.filter(F.col("ticker").isin(*tickers))
    universe = tickers.select("ticker")
    filtered = lookup_join(bars, universe, ["ticker"], "left_semi", spread_by=["date"])
    return filtered.select(*bars.columns)


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort bars read from storage by ticker and date.

    The input partition ID breaks ties, so a heavily duplicated key is not sorted by a single task.
    """
    with_split = bars.withColumn("_split", F.spark_partition_id())
    return with_split.orderBy(*BAR_KEY, "_split").drop("_split")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, assuming rows with the same key are identical.

    Partial aggregation means each bar is shuffled once per task, however often it is duplicated.
    Rows with a null ticker or date are dropped.
    """
    return bars.filter(F.isnotnull("ticker") & F.isnotnull("date")).dropDuplicates(
        BAR_KEY
    )


def require_identical_duplicates(bars: DataFrame) -> None:
    """Raise if rows with the same key differ, as ``deduplicate_bars`` would pick one arbitrarily."""
    version_counts = bars.dropna(subset=BAR_KEY).distinct().groupBy(*BAR_KEY).count()
    if conflict := version_counts.filter(F.col("count") > 1).first():
        raise InvalidKeyError(
            "ticker {!r} on {} has {} different bars".format(*conflict)
        )


def join_ticker_days(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two large tables on ticker and date, forcing a sort-merge join.

    Both sides are usually already partitioned by the join key, so no shuffle is needed. Without the
    hint, Spark would estimate size from highly compressed files and broadcast millions of rows.
    """
    return left.join(right.hint("merge"), BAR_KEY, how)


def market_days(bars: DataFrame) -> DataFrame:
    """Return distinct bar dates with a zero-based ``day_index``, ``previous_day`` and ``next_day``.

    The unpartitioned window processes only one row per date.
    """
    date_window = Window.orderBy("date")
    return (
        bars.select("date")
        .distinct()
        .withColumns(
            {
                "day_index": F.row_number().over(date_window) - 1,
                "previous_day": F.lag("date").over(date_window),
                "next_day": F.lead("date").over(date_window),
            }
        )
    )


def market_returns(bars: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute daily returns from deduplicated bars, as ``ticker, day_index, ret``.

    A return requires positive closes on two consecutive dates in ``calendar_df``.
    """
    day = F.col("day_index")
    previous = F.lag(F.struct("day_index", "close")).over(ticker_window())
    daily_return = F.when(
        previous["day_index"] == day - 1, relative_change("close", previous["close"])
    )
    valid_bars = bars.filter(F.col("close") > 0).join(F.broadcast(calendar_df), "date")
    return valid_bars.select("ticker", day, daily_return.alias("ret")).dropna()


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of missing market days between each ticker's consecutive non-null closes.

    Lookbacks and labels use row offsets, so a gap silently extends the period they cover.
    """
    closes = bars.filter(F.col("close").isNotNull()).select(*BAR_KEY).distinct()
    calendar_df = F.broadcast(market_days(bars))
    gap_length = F.col("day_index") - F.lag("day_index").over(ticker_window()) - 1
    return (
        closes.join(calendar_df, "date")
        .select(
            "ticker",
            F.lag("next_day").over(ticker_window()).alias("gap_start"),
            F.col("previous_day").alias("gap_end"),
            gap_length.cast("bigint").alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )
