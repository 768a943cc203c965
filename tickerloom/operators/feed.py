"""Validation of the broker feed, which contains intraday, final, corrected and invalid bars."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import replace_nan_with_null
from tickerloom.schemas import BAR_KEY, BAR_PRICES, BAR_VALUES, require_columns
from tickerloom.workspace import materialize

FEED_COLUMNS = [*BAR_KEY, *BAR_VALUES, "fetch_id"]


def _any_null(columns: list[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def with_validation_errors(feed: DataFrame) -> DataFrame:
    """Add ``problem``, the row-level validation error, or null if the row is valid."""
    require_columns(feed, FEED_COLUMNS, "price feed")
    outside_range = (F.least("open", "close") < F.col("low")) | (
        F.greatest("open", "close") > F.col("high")
    )
    error_code = (
        F.when(_any_null(BAR_KEY), "missing_key")
        .when(_any_null(BAR_VALUES), "missing_value")
        .when((F.least(*BAR_PRICES) <= 0) | (F.col("volume") < 0), "bad_sign")
        .when(outside_range, "bad_range")
    )
    return replace_nan_with_null(feed).withColumn("problem", error_code)


def latest_valid_bars(feed: DataFrame) -> DataFrame:
    """Return the latest valid fetch for each ticker and date, ignoring any later invalid ones."""
    return (
        with_validation_errors(feed)
        .filter(F.col("problem").isNull())
        .groupBy(*BAR_KEY)
        .agg(
            *[F.max_by(name, "fetch_id").alias(name) for name in BAR_VALUES],
            F.max("fetch_id").alias("fetch_id"),
        )
    )


def validate(feed: DataFrame) -> DataFrame:
    """Deduplicate fetches and add ``problem``, marking older valid versions as superseded.

    Accepted rows are joined back on the unique ``fetch_id``, which avoids skew from bars with many
    versions and from rows with null keys.
    """
    accepted_ids = latest_valid_bars(feed).select(
        "fetch_id", F.lit(True).alias("_accepted")
    )
    error_code = F.coalesce(
        "problem", F.when(F.col("_accepted").isNull(), "superseded")
    )
    return (
        with_validation_errors(feed.distinct())
        .join(accepted_ids.hint("merge"), "fetch_id", "left")
        .withColumn("problem", error_code)
        .drop("_accepted")
    )


def reconcile(database_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Return mismatches between two deduplicated bar tables, on dates present in both.

    ``status`` is ``only_feed``, ``only_database`` or ``differs``, and ``differing`` lists the
    mismatched columns.
    """
    feed_bars = materialize(feed_bars)

    def prepare_join_side(bars: DataFrame, other: DataFrame, alias: str) -> DataFrame:
        other_dates = F.broadcast(other.select("date").distinct())
        overlapping = bars.join(other_dates, "date", "left_semi")
        return overlapping.select(*BAR_KEY, F.struct(*BAR_VALUES).alias(alias))

    # The feed spans weeks and the database years, so the feed's date range prunes most of the scan.
    min_date, max_date = feed_bars.agg(F.min("date"), F.max("date")).first()
    database_bars = database_bars.filter(
        F.col("date").between(F.lit(min_date), F.lit(max_date))
    )
    stored = F.col("stored")
    fetched = F.col("fetched")
    mismatched_cols = F.array_compact(
        F.array(*[F.when(~stored[n].eqNullSafe(fetched[n]), n) for n in BAR_VALUES])
    )
    status = (
        F.when(stored.isNull(), "only_feed")
        .when(fetched.isNull(), "only_database")
        .when(F.size(mismatched_cols) > 0, "differs")
    )
    return (
        prepare_join_side(database_bars, feed_bars, "stored")
        .join(prepare_join_side(feed_bars, database_bars, "fetched"), BAR_KEY, "full")
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            *BAR_KEY,
            "status",
            F.when(F.col("status") == "differs", mismatched_cols)
            .otherwise(F.array())
            .alias("differing"),
        )
    )
