"""Daily bar sources (JDBC, files or catalog tables, and the broker feed) with failover."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickerloom.errors import MissingColumnsError, NoPriceSourceError
from tickerloom.functions.times import DateLike, as_date
from tickerloom.operators.bars import conform_schema, restrict
from tickerloom.operators.feed import latest_valid_bars
from tickerloom.schemas import BAR_TYPES, require_columns

log = logging.getLogger(__name__)

# Default price table, and the mapping from canonical to database column names where they differ.
DATABASE_TABLE = "ohlcv_daily"
DATABASE_COLUMNS = {"date": "trade_date", "ticker": "code"}


class PriceSource(Protocol):
    def read(
        self, spark: SparkSession, start: DateLike | None, end: DateLike | None
    ) -> DataFrame:
        """Return bars in the date range with canonical column names, or raise if unreadable."""


@dataclass(frozen=True)
class StoredPrices:
    """Reads bars from self-describing files, or from a catalog table if ``format="table"``."""

    location: str
    columns: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"

    def read(
        self,
        spark: SparkSession,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        if self.format == "table":
            df = spark.table(self.location)
        else:
            df = spark.read.format(self.format).load(str(self.location))
        return restrict(conform_schema(df, self.columns), start, end)


@dataclass(frozen=True)
class FeedPriceSource:
    """Reads the latest valid bar per ticker and date from the broker feed's Parquet files."""

    location: str

    def read(
        self,
        spark: SparkSession,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        return restrict(
            conform_schema(latest_valid_bars(spark.read.parquet(str(self.location)))),
            start,
            end,
        )


@dataclass(frozen=True)
class JdbcPriceSource:
    """Reads bars from a database table in up to ``connections`` date-range partitions.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. The date column must
    have a date or timestamp type.
    """

    url: str = field(repr=False)
    table: str = DATABASE_TABLE
    columns: Mapping[str, str] = field(default_factory=lambda: DATABASE_COLUMNS)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self,
        spark: SparkSession,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        return restrict(
            conform_schema(self.scan(spark, start, end), self.columns), start, end
        )

    def scan(
        self, spark: SparkSession, start: DateLike | None, end: DateLike | None
    ) -> DataFrame:
        """Read the table with its source column names, partitioned evenly over the date range."""
        table_df = self._load(spark, self.table)
        required_columns = [self.columns.get(name, name) for name in BAR_TYPES]
        require_columns(table_df, required_columns, f"table {self.table}")
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        date_col = dialect.quoteIdentifier(self.columns.get("date", "date"))
        bounds_query = f"(SELECT MIN({date_col}) AS earliest, MAX({date_col}) AS latest FROM {self.table}) extent"
        min_date, max_date = self._load(spark, bounds_query).first()
        if min_date is None:
            return table_df
        lower_bound = max(as_date(min_date), as_date(start or min_date))
        n_days = (
            min(as_date(max_date), as_date(end or max_date)) - lower_bound
        ).days + 1
        if n_days < 1:
            return table_df.limit(0)
        n_partitions = min(self.connections, n_days)
        time_suffix = " 00:00:00" if isinstance(min_date, datetime) else ""
        offsets = [
            timedelta(i * n_days // n_partitions) for i in range(n_partitions + 1)
        ]
        boundaries = [f"{lower_bound + offset}{time_suffix}" for offset in offsets]
        predicates = [
            f"{date_col} >= '{lower}' AND {date_col} < '{upper}'"
            for lower, upper in pairwise(boundaries)
        ]
        return self._load(
            spark,
            self.table,
            [f"({predicates[0]} OR {date_col} IS NULL)", *predicates[1:]],
        )

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


class CollectedPrices(NamedTuple):
    source: str
    bars: DataFrame


def collect(
    spark: SparkSession,
    sources: Mapping[str, PriceSource],
    preferred_source: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
    tickers: DataFrame | Iterable[str] | None = None,
) -> CollectedPrices:
    """Read bars from the preferred source, falling back to the first readable alternative.

    A source is readable if it can be opened and has the required columns. Only that source is
    used, even if it has no matching rows. Failures during the scan are left to task retries.
    """
    if preferred_source is not None and preferred_source not in sources:
        raise ValueError(
            f"unknown price source {preferred_source!r}; configured are {list(sources)}"
        )
    failures = {}
    for name in sorted(sources, key=lambda name: name != preferred_source):
        try:
            bars = sources[name].read(spark, start, end)
        except (PySparkException, Py4JJavaError, MissingColumnsError, OSError) as error:
            failures[name] = str(getattr(error, "java_exception", error)).partition(
                "\n"
            )[0]
            log.warning("price source %r cannot be read: %s", name, failures[name])
        else:
            return CollectedPrices(name, restrict(bars, tickers=tickers))
    raise NoPriceSourceError(f"no price source can be read: {failures}")
