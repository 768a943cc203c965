"""Load, validate and reconcile daily bars."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.times import DateLike
from tickerloom.operators import bars, feed
from tickerloom.plans.inputs import SPLIT_BYTES, Tables
from tickerloom.sinks import landing
from tickerloom.sinks.stores import PriceStore, QuarantineStore
from tickerloom.sources import config_files, price_exports, prices
from tickerloom.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

LOAD_START = "2021-07-01"
LOAD_END = "2024-09-13"


def load_prices_csv(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = LOAD_START,
    end: DateLike | None = LOAD_END,
    report: str | None = None,
    tree: str | None = None,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Load bars from each export's preferred CSV file, sorted by ticker and date.

    Exports are read from the directory ``tree`` if given, otherwise from the ``price_files`` table.
    Exports with no price file and files with missing columns are recorded in the ``report`` table.
    """
    if tree:
        exports = price_exports.load_from_directory(
            spark, tree, start, end, piece_bytes
        )
    else:
        files_df = Tables(spark, data_dir)["price_files"]
        exports = price_exports.load_from_table(files_df, start, end, piece_bytes)
    report = report or new_scratch_path(spark, "refused-exports")
    exports.problems.write.parquet(report)
    log.info("refused price exports are listed in %s", report)
    # Materialize first: a global sort scans its input twice, and parsing is expensive.
    return bars.sort_bars(materialize(exports.bars))


def load_prices_in_pieces(
    spark: SparkSession, data_dir: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Run ``load_prices_csv``, splitting large exports across tasks to handle file size skew."""
    return load_prices_csv(spark, data_dir, piece_bytes=piece_bytes)


def load_prices_database(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = LOAD_START,
    end: DateLike | None = LOAD_END,
    config: str | None = None,
    jdbc_url: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the price table with canonical column names, sorted by ticker and date.

    The YAML file ``config`` defines the table name and column mapping. The table is read from the
    database at ``jdbc_url`` if given, otherwise from its extract in ``data_dir``.
    """
    table, columns = config_files.read_price_table_config(spark, config)
    if jdbc_url:
        source = prices.JdbcPriceSource(jdbc_url, table, columns, jdbc_options or {})
    else:
        source = prices.StoredPrices(Tables(spark, data_dir).path(table), columns)
    return bars.sort_bars(source.read(spark, start, end))


def collect_prices(
    spark: SparkSession, data_dir: str, start: DateLike = "2024-08-01"
) -> DataFrame:
    """Simulate failover by fetching the listed tickers' bars with the feed up, then down.

    Both requests prefer the feed. ``source`` shows which source served each ``request``.
    """
    tables = Tables(spark, data_dir)

    def fetch_bars(name: str, feed_path: str) -> DataFrame:
        sources = {
            "feed": prices.StoredPrices(feed_path),
            "database": tables.database(),
        }
        source, bars_df = prices.collect(
            spark, sources, "feed", start, tickers=tables["sectors"]
        )
        return bars_df.select(
            F.lit(name).alias("request"), F.lit(source).alias("source"), "*"
        )

    feed_df = fetch_bars("feed_up", tables.path("feed_bars"))
    return feed_df.unionByName(
        fetch_bars("feed_down", new_scratch_path(spark, "unreachable-feed"))
    )


def validate_price_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's accepted and quarantined bars, and return each fetch's ``problem``."""
    feed_df = spark.read.parquet(Tables(spark, data_dir).path("feed_bars"))
    written = landing.write_feed(
        feed.validate(feed_df), output or new_scratch_path(spark, "feed")
    )
    return written.select("fetch_id", "date", "ticker", "problem")


def merge_feed_into_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the database bars, upsert the accepted feed bars, and return the merged history."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "price-history")
    price_store = PriceStore(spark, f"{output}/prices")
    price_store.load(tables.bar_rows(), "database")
    price_store.merge_feed(
        tables["feed_bars"], QuarantineStore(spark, f"{output}/quarantine")
    )
    return price_store.read()


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed/database mismatches, to review before using one as the other's fallback."""
    tables = Tables(spark, data_dir)
    return feed.reconcile(tables.bars(), feed.latest_valid_bars(tables["feed_bars"]))


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive trading days missing from each ticker's history."""
    return bars.find_history_gaps(Tables(spark, data_dir).bar_rows())
