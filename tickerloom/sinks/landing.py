"""Batch loads that write valid and rejected rows to the same dataset in a single pass."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources import news_archive
from tickerloom.storage import Location

_NEWS_SCHEMA = (
    "status string, path string, row_no bigint, date_time timestamp_ntz, ticker string, "
    "title string, body string, kind string"
)


class NewsTables(NamedTuple):
    articles: DataFrame
    rejects: DataFrame
    paths: DataFrame


def classify_records(parsed: DataFrame) -> DataFrame:
    """Keep the articles and rejects from ``news_archive.parse_archive``, labeled by ``kind``.

    Each file also gets one ``file`` row, so ingested files can be listed without reading articles.
    """
    is_reject = news_archive.is_reject()
    is_article = news_archive.is_article()
    kinds = F.array(
        F.when(is_reject, "reject").when(is_article, "article"),
        F.when(F.col("row_no").isNull() | (F.col("row_no") == 1), "file"),
    )
    text_cols = {
        name: F.when(F.col("kind") == "article", F.col(name))
        for name in ("title", "body")
    }
    rows = parsed.select(
        "status", *news_archive.ARTICLE_COLUMNS, F.explode(kinds).alias("kind")
    )
    return rows.dropna(subset="kind").withColumns(text_cols)


def write_news(parsed: DataFrame, path: str) -> NewsTables:
    """Write an archive's articles and rejects to ``path``, which must not exist yet."""
    classify_records(parsed).write.partitionBy("kind").parquet(str(path))
    return read_news(parsed.sparkSession, path)


def read_news(spark: SparkSession, path: str) -> NewsTables:
    """Read the tables written by ``write_news`` or by the news file stream."""
    stored = spark.read.schema(_NEWS_SCHEMA).parquet(Location(spark, path).pattern)
    return NewsTables(
        news_archive.articles(stored.filter(F.col("kind") == "article")),
        news_archive.rejects(stored.filter(F.col("kind") == "reject")),
        stored.filter(F.col("kind") == "file").select("path"),
    )


def write_feed(validated: DataFrame, path: str) -> DataFrame:
    """Store checked bars under ``verdict=accepted`` or ``verdict=quarantined``; gives all."""
    verdict = F.when(F.col("problem").isNull(), "accepted").otherwise("quarantined")
    rows = validated.withColumn("verdict", verdict)
    rows.write.partitionBy("verdict").parquet(str(path))
    spark = validated.sparkSession
    return spark.read.schema(rows.schema).parquet(Location(spark, path).pattern)
