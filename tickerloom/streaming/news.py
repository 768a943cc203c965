"""Streaming news jobs that parse files into articles and derive signals and daily features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.times import DateLike
from tickerloom.operators import news_features
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import BAR_KEY, BAR_KEY_DDL, NEWS_FEATURES_DDL
from tickerloom.settings import MARKET_CLOSE
from tickerloom.sinks import landing
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.sources import discovery, news_archive, news_pieces
from tickerloom.sources.trees import FileTree
from tickerloom.storage import Location
from tickerloom.streaming import running
from tickerloom.workspace import materialized_for_now

_SIGNAL_TYPES = {
    "article_id": "bigint",
    "ticker": "string",
    "date_time": "timestamp_ntz",
    "date": "date",
    "pos_hits": "bigint",
    "neg_hits": "bigint",
    "sent_score": "double",
}


class LiveNewsFeatureStore(KeyedTable):
    """Daily news features, with the article count needed to merge in later articles."""

    schema = f"{BAR_KEY_DDL}, {NEWS_FEATURES_DDL}, n_articles bigint"
    key = BAR_KEY

    def features(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        return self.read(start, end).drop("n_articles")


def start_file_ingest_stream(
    files: DataFrame,
    folder_map: DataFrame,
    path: str,
    checkpoint: str,
    ingest_date: DateLike | None = None,
    trigger_interval: str | None = None,
    time_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Append each new file's articles or reject record; ``landing.read_news`` reads both."""
    records = landing.classify_records(
        news_archive.parse_archive(files, folder_map, ingest_date, time_formats)
    )
    return running.start_append_stream(
        records, path, checkpoint, trigger_interval, "kind"
    )


def load_new_files(
    root: str, folder_map: DataFrame, path: str, **parse_options
) -> None:
    """Ingest the files under ``root`` that are not yet in the table at ``path``.

    Batch counterpart of ``start_file_ingest_stream``. Each load commits its file paths and folder
    digests with the articles, so it is safe to interrupt and rerun, and never rereads an article.
    ``parse_options`` are passed to ``news_archive.parse_archive``. For modified or deleted files,
    see ``ArchiveMirror``.
    """
    spark = folder_map.sparkSession
    tree = FileTree(spark, root)
    table_dir = Location(spark, path)
    files = news_archive.list_archive_files(tree, folder_map)

    def read_partition(kind: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(f"{table_dir.pattern}/batch=*/kind={kind}")

    if n_batches := sum(name.startswith("batch=") for name in table_dir.names()):
        stored_digests = read_partition("folder", "path string, digest bigint")
        files = discovery.find_new_files(
            files, stored_digests, read_partition("file", "path string")
        )
    with materialized_for_now(files) as new_files:
        if not new_files.isEmpty():
            contents = news_pieces.read_files(tree, new_files)
            records = landing.classify_records(
                news_archive.parse_archive(contents, folder_map, **parse_options)
            )
            new_digests = discovery.compute_folder_digests(new_files).withColumn(
                "kind", F.lit("folder")
            )
            output_df = records.unionByName(new_digests, allowMissingColumns=True)
            running.write_if_absent(output_df, table_dir / f"batch={n_batches}", "kind")


def start_directory_polling(
    root: str,
    folder_map: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str,
    **parse_options,
) -> StreamingQuery:
    """Run ``load_new_files`` periodically. Spark's built-in file source would skip some files."""
    rate_stream = folder_map.sparkSession.readStream.format("rate").load()
    return running.start_foreach_batch(
        rate_stream,
        lambda *_: load_new_files(root, folder_map, path, **parse_options),
        checkpoint,
        trigger_interval,
    )


def start_signal_stream(
    articles: DataFrame,
    lexicon: Lexicon,
    path: str,
    checkpoint: str,
    market_close: str = MARKET_CLOSE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append articles that match the lexicon, with their sentiment score and trading session.

    The query can be restarted with a different lexicon of any size, which applies only to
    articles processed after the restart.
    """

    def extract_signals(batch_df: DataFrame) -> DataFrame:
        scored_df = news_features.score_session_articles(
            batch_df, lexicon, market_close
        )
        return scored_df.filter("has_signal").select(*_SIGNAL_TYPES)

    return running.start_batch_append_stream(
        articles, extract_signals, path, checkpoint, trigger_interval
    )


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """Read the signals written by ``start_signal_stream``."""
    schema = ", ".join(map(" ".join, _SIGNAL_TYPES.items()))
    return running.read_batches(spark, path, schema)


def start_feature_stream(
    articles: DataFrame,
    lexicon: Lexicon,
    table: LiveNewsFeatureStore,
    checkpoint: str,
    market_close: str = MARKET_CLOSE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of articles into daily per-ticker features, with no lateness limit."""
    return running.start_merge_stream(
        articles,
        lambda batch_df: news_features.mergeable_features(
            batch_df, lexicon, market_close
        ),
        table,
        news_features.pooled,
        checkpoint,
        trigger_interval,
    )
