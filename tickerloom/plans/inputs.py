"""Shared job inputs, read from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import metrics, news_features, training_set
from tickerloom.operators.bars import conform_schema, deduplicate_bars
from tickerloom.operators.sentiment import Lexicon
from tickerloom.settings import MARKET_CLOSE, TradingCosts
from tickerloom.sources.prices import (
    DATABASE_COLUMNS,
    DATABASE_TABLE,
    FeedPriceSource,
    StoredPrices,
)
from tickerloom.sources.tables import read_table, get_table_path
from tickerloom.strategy import Inputs

# Ingestion date of the archive; the fallback date for articles from files with no timestamp.
INGEST_DATE = "2024-09-30"
# About twice the typical file size in the tables. For archives of larger files, pass a few MB.
SPLIT_BYTES = 2 << 10


class Tables:
    """Access to the tables in ``data_dir`` and to common derived datasets."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return get_table_path(self.data_dir, name)

    def database(self) -> StoredPrices:
        return StoredPrices(self.path(DATABASE_TABLE), DATABASE_COLUMNS)

    def bar_rows(self) -> DataFrame:
        """Return the price database rows in the standard schema, including duplicates."""
        return conform_schema(self[DATABASE_TABLE], DATABASE_COLUMNS)

    def bars(self) -> DataFrame:
        return deduplicate_bars(self.bar_rows())

    def labels(self, costs: TradingCosts = TradingCosts()) -> DataFrame:
        return training_set.labels(self.bars(), costs)

    def lexicon(self) -> Lexicon:
        return Lexicon(self["lexicon"])

    def scored_articles(self) -> DataFrame:
        return news_features.score_session_articles(
            self["news_articles"], self.lexicon()
        )

    def daily_news(self, market_close: str = MARKET_CLOSE) -> DataFrame:
        return news_features.daily_features(
            self["news_articles"], self.lexicon(), market_close
        )

    def panel(self) -> DataFrame:
        """Join the bars with the daily news features of the crawled articles."""
        return news_features.attach_news(self.bars(), self.daily_news())

    def training_set(self) -> DataFrame:
        return training_set.build(self.panel())

    def scored_candidates(self, costs: TradingCosts = TradingCosts()) -> DataFrame:
        return metrics.with_outcomes(self["candidates"], self.bars(), costs)

    def raw_inputs(self) -> Inputs:
        """Return the strategy inputs: the price database, its fallback feed and the news archive."""
        return Inputs(
            {
                "database": self.database(),
                "feed": FeedPriceSource(self.path("feed_bars")),
            },
            self["news_files"],
            self["folder_map"],
            self["lexicon"],
            INGEST_DATE,
        )
