"""Technical indicators over deduplicated daily bars.

Lookback windows count a ticker's rows, not calendar days, and never look ahead. The ``with_``
functions preserve their input columns.
"""

from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.functions.moving import ROLLING_COLUMNS, with_moving_figures
from tickerloom.functions.numbers import floor_at_zero, relative_change, snap_to_zero
from tickerloom.functions.read_ahead import prefetch_batches
from tickerloom.functions.smoothing import EMA_COLUMNS, SEEDS_COLUMN, smooth_partition
from tickerloom.operators.bars import ticker_window, restrict
from tickerloom.operators.partitioning import lookup_join
from tickerloom.schemas import BAR_KEY, BAR_KEY_DDL, PRICE_FEATURES
from tickerloom.settings import IndicatorPeriods, PortfolioRules
from tickerloom.workspace import materialize

# Added to the average loss so that RSI is defined when there are no losses; a flat series gives 0.
RSI_EPSILON = 1e-12
INPUT_COLUMNS = (*BAR_KEY, "high", "low", "close", "volume")
LOOKBACK_COLUMNS = ("ma20", "std20", "atr14", "previous_close", "previous_volume")
_LEVEL_FIELDS_DDL = ", ".join(f"{name}: double" for name in EMA_COLUMNS)
RESUME_TYPE = f"struct<window_start: date, {_LEVEL_FIELDS_DDL}>"
TAIL_DDL = (
    f"{BAR_KEY_DDL}, high double, low double, close double, volume bigint, "
    f"{SEEDS_COLUMN} struct<{_LEVEL_FIELDS_DDL}>"
)

# Returns the deduplicated bars between two optional dates, like ``PriceStore.read``.
BarReader = Callable[[date | None, date | None], DataFrame]


def _rolling_aggregate(agg_func, value: Column, window_size: int) -> Column:
    """Aggregate the last ``window_size`` values, or return null if any is missing."""
    frame = ticker_window().rowsBetween(1 - window_size, 0)
    return F.when(
        F.count(value).over(frame) == window_size, agg_func(value).over(frame)
    )


def average_range(periods: IndicatorPeriods = IndicatorPeriods()) -> Column:
    """Return the rolling mean of high - low. Unlike true range, this ignores gaps between bars."""
    return _rolling_aggregate(
        F.avg, F.col("high") - F.col("low"), periods.average_range
    )


def average_traded_value(periods: IndicatorPeriods = IndicatorPeriods()) -> Column:
    return _rolling_aggregate(
        F.avg, F.col("close") * F.col("volume"), periods.traded_value
    )


def smoothing_centres_of_mass(periods: IndicatorPeriods) -> dict[str, float]:
    """Return each EMA's centre of mass: span-based for MACD, Wilder's smoothing for RSI."""
    return {
        "ema12": (periods.macd_fast - 1) / 2,
        "ema26": (periods.macd_slow - 1) / 2,
        "macd_sig": (periods.macd_signal - 1) / 2,
        "avg_gain": periods.rsi - 1,
        "avg_loss": periods.rsi - 1,
    }


def _previous_values() -> dict[str, Column]:
    preceding_rows = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    return {
        f"previous_{n}": F.last(n, ignorenulls=True).over(preceding_rows)
        for n in ("close", "volume")
    }


def with_lookbacks(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Add ``LOOKBACK_COLUMNS``. The previous close and volume are the last non-null values."""
    return bars.withColumns(
        {
            "ma20": _rolling_aggregate(F.avg, F.col("close"), periods.band),
            "std20": _rolling_aggregate(F.stddev_samp, F.col("close"), periods.band),
            "atr14": average_range(periods),
            **_previous_values(),
        }
    )


def with_bollinger_bands(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Add ``ma20`` and sample ``std20`` of the close, plus ``band_low`` and ``band_high``."""
    half_width = periods.band_width * F.col("std20")
    return with_lookbacks(bars, periods).select(
        *bars.columns,
        "ma20",
        "std20",
        (F.col("ma20") - half_width).alias("band_low"),
        (F.col("ma20") + half_width).alias("band_high"),
    )


def with_recursive_averages(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Add ``EMA_COLUMNS``, computed over each ticker's full history starting at its first close."""
    return _smoothed(bars.repartition("ticker"), periods)


def _smoothed(by_ticker: DataFrame, periods: IndicatorPeriods) -> DataFrame:
    smooth = partial(smooth_partition, masses=smoothing_centres_of_mass(periods))
    return _append_arrow_columns(by_ticker, smooth, EMA_COLUMNS)


def _append_arrow_columns(
    by_ticker: DataFrame, append_columns: Callable, names: tuple[str, ...]
) -> DataFrame:
    new_fields = [StructField(name, DoubleType()) for name in names]
    return by_ticker.sortWithinPartitions("ticker", "date").mapInArrow(
        lambda batches: append_columns(prefetch_batches(batches)),
        StructType([*by_ticker.schema.fields, *new_fields]),
    )


def lookback_features(
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> dict[str, Column]:
    """Return the four features derived from a bar and its ``LOOKBACK_COLUMNS``."""
    half_width = periods.band_width * F.col("std20")

    def pct_change(name: str) -> Column:
        return relative_change(F.coalesce(name, f"previous_{name}"), f"previous_{name}")

    return {
        "bb_pct": F.try_divide(
            F.col("close") - F.col("ma20") + half_width, 2 * half_width
        ),
        "ret1": pct_change("close"),
        "atr14": F.col("atr14"),
        "vol_chg": pct_change("volume"),
    }


def to_price_features(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Replace ``LOOKBACK_COLUMNS`` and ``EMA_COLUMNS`` with the eight price features."""
    macd = F.col("ema12") - F.col("ema26")
    relative_strength = F.col("avg_gain") / (F.col("avg_loss") + RSI_EPSILON)
    features = {
        **lookback_features(periods),
        "macd": macd,
        "macd_sig": F.col("macd_sig"),
        "macd_hist": macd - F.col("macd_sig"),
        "rsi14": 100 - 100 / (1 + relative_strength),
    }
    temp_columns = [
        name for name in (*LOOKBACK_COLUMNS, *EMA_COLUMNS) if name not in features
    ]
    return bars.withColumns(
        {n: snap_to_zero(value) for n, value in features.items()}
    ).drop(*temp_columns)


def with_price_features(
    bars: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
    **window_columns: Column,
) -> DataFrame:
    """Add band position, MACD with signal and histogram, RSI, return, range and volume change.

    The window functions, the EMAs and any extra ``window_columns`` share one shuffle and one sort.
    Rolling statistics are computed batch by batch in the same pass as the EMAs.
    """
    add_rolling_stats = partial(
        with_moving_figures, band=periods.band, average_range=periods.average_range
    )
    centres_of_mass = smoothing_centres_of_mass(periods)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return smooth_partition(add_rolling_stats(batches), centres_of_mass)

    by_ticker = bars.repartition("ticker").withColumns(
        {**window_columns, **_previous_values()}
    )
    smoothed = _append_arrow_columns(
        by_ticker.drop(*ROLLING_COLUMNS),
        append_columns,
        (*ROLLING_COLUMNS, *EMA_COLUMNS),
    )
    return to_price_features(smoothed, periods)


def price_features(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Return only the key and the eight features. Spark cannot prune columns through ``mapInArrow``."""
    return with_price_features(bars.select(*INPUT_COLUMNS), periods).select(
        *BAR_KEY, *PRICE_FEATURES
    )


def with_resumable_features(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Add the price features and ``resume``, the state needed to continue from each row.

    The state holds the EMA values and the start date of the row's longest window. It is null if that
    window lacks any close or volume, since nulls make the features depend on older bars.
    """
    max_window_size = max(periods.band, periods.average_range)
    complete_bar_date = F.when(
        F.isnotnull("close") & F.isnotnull("volume"), F.col("date")
    )
    windowed = with_lookbacks(bars.repartition("ticker"), periods).withColumn(
        "window_start", _rolling_aggregate(F.min, complete_bar_date, max_window_size)
    )
    resume_state = F.when(
        F.isnotnull("window_start"), F.struct("window_start", *EMA_COLUMNS)
    )
    bars_with_state = (
        _smoothed(windowed, periods)
        .withColumn("resume", resume_state)
        .drop("window_start")
    )
    return to_price_features(bars_with_state, periods)


def resume_features(
    read_bars: BarReader,
    start_dates: DataFrame,
    existing: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Compute ``with_resumable_features`` incrementally from each ticker's date in ``start_dates``.

    Each ticker resumes from its last resumable row in ``existing`` before that date, so only recent
    bars are read and smoothed. Older bars are read only if some ticker has no such row.
    """
    start_dates = start_dates.select("ticker", F.col("date").alias("_since"))
    latest_states = (
        lookup_join(existing, start_dates, ["ticker"], "inner")
        .filter((F.col("date") < F.col("_since")) & F.isnotnull("resume"))
        .groupBy("ticker")
        .agg(F.max("date").alias("_on"), F.max_by("resume", "date").alias("_from"))
    )
    resume_points = materialize(start_dates.join(latest_states, "ticker", "left"))
    agg_exprs = F.min("_from.window_start"), F.count_if(F.isnull("_on"))
    first_day, n_unresumable = resume_points.agg(*agg_exprs).first()
    bars = read_bars(first_day, None)
    if first_day and n_unresumable:
        older_bars = read_bars(None, first_day - timedelta(days=1))
        bars = bars.unionByName(
            restrict(older_bars, tickers=resume_points.filter(F.isnull("_on")))
        )
    required_bars = (
        lookup_join(bars, resume_points, ["ticker"], "inner")
        .filter(F.isnull("_on") | (F.col("date") >= F.col("_from.window_start")))
        .select(*INPUT_COLUMNS, "_since", _seeds())
    )
    recomputed = with_resumable_features(required_bars, periods).filter(
        F.col("date") >= F.col("_since")
    )
    return recomputed.drop("_since", SEEDS_COLUMN)


def _seeds() -> Column:
    """Build the seed column that resumes the EMAs from state ``_from``, saved on date ``_on``."""
    ema_values = [
        F.when(F.col("date") == F.col("_on"), F.col("_from")[n]).alias(n)
        for n in EMA_COLUMNS
    ]
    return F.when(F.col("date") <= F.col("_on"), F.struct(*ema_values)).alias(
        SEEDS_COLUMN
    )


def extract_tails(features: DataFrame) -> DataFrame:
    """Extract the bars that later features depend on from ``with_resumable_features`` output.

    The result has schema ``TAIL_DDL``. It holds one window per ticker, plus any later bars whose
    windows are incomplete because of nulls.
    """
    per_ticker = Window.partitionBy("ticker")
    resumable_date = F.when(F.isnotnull("resume"), F.col("date"))
    latest_state = {
        "_on": F.max(resumable_date),
        "_from": F.max_by("resume", resumable_date),
    }
    return (
        features.withColumns(
            {name: value.over(per_ticker) for name, value in latest_state.items()}
        )
        .filter(F.isnull("_on") | (F.col("date") >= F.col("_from.window_start")))
        .select(*INPUT_COLUMNS, _seeds())
    )


def extend_features(
    tails: DataFrame, bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Apply ``with_resumable_features`` to ``tails`` plus any later bars, which are flagged ``is_new``."""
    combined = tails.withColumn("is_new", F.lit(False)).unionByName(
        bars.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    last_tail_date = F.max(F.when(~F.col("is_new"), F.col("date"))).over(
        Window.partitionBy("ticker")
    )
    is_stale = F.coalesce(
        F.col("is_new") & (F.col("date") <= last_tail_date), F.lit(False)
    )
    filtered = combined.withColumn("_is_repeat", is_stale).filter(~F.col("_is_repeat"))
    return with_resumable_features(filtered.drop("_is_repeat"), periods).drop(
        SEEDS_COLUMN
    )


def with_tradability(
    bars: DataFrame,
    rules: PortfolioRules = PortfolioRules(),
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Add ``value_traded_ma20``, ``atr_pct`` and the ``liquid`` and ``calm`` (low volatility) flags."""
    bars_with_metrics = bars.withColumns(
        {
            "value_traded_ma20": average_traded_value(periods),
            "atr_pct": floor_at_zero(F.try_divide(average_range(periods), "close")),
        }
    )
    checks = {
        "liquid": F.col("value_traded_ma20") >= rules.min_value_traded,
        "calm": F.col("atr_pct") <= rules.max_atr_pct,
    }
    return bars_with_metrics.withColumns(
        {n: F.coalesce(check, F.lit(False)) for n, check in checks.items()}
    )
