"""Join the manually maintained sector mapping without duplicating rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_SECTOR = "UNKNOWN"


def deduplicate_sectors(sectors: DataFrame) -> DataFrame:
    """Return one row per ticker, keeping the sector that sorts first for deterministic results."""
    return sectors.groupBy("ticker").agg(F.min("sector").alias("sector"))


def join_sector(ticker_days: DataFrame, sectors: DataFrame) -> DataFrame:
    """Left-join ``sector`` (null if unmatched) onto a table with one row per ticker and date.

    Such a table cannot be skewed by ticker, so the join strategy is left to Spark.
    """
    return ticker_days.join(deduplicate_sectors(sectors), "ticker", "left")
