"""Ingestion jobs for the news file archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import strategy
from tickerloom.functions.times import DateLike
from tickerloom.operators import news_features
from tickerloom.plans.inputs import INGEST_DATE, SPLIT_BYTES, Tables
from tickerloom.sinks import landing
from tickerloom.sources import news_archive, news_pieces
from tickerloom.sources.pieces import InTableFiles
from tickerloom.workspace import materialize, new_scratch_path


def _read_archive_files(
    tables: Tables, tree: str | None, piece_bytes: int | None
) -> DataFrame:
    if tree:
        return news_archive.read_archive_files(
            tables.spark, tree, tables["folder_map"], piece_bytes
        )
    if not piece_bytes:
        return tables["news_files"]
    file_source = InTableFiles(news_archive.filter_archive_files(tables["news_files"]))
    return news_pieces.read_files(
        file_source, materialize(file_source.listing()), piece_bytes
    )


def _decode_archive_files(
    tables: Tables, tree: str | None, piece_bytes: int | None
) -> DataFrame:
    files = news_archive.select_first_splits(
        _read_archive_files(tables, tree, piece_bytes)
    )
    return news_archive.decode(files, tables["folder_map"])


def decode_news_files(
    spark: SparkSession,
    data_dir: str,
    tree: str | None = None,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Return each mapped news file's encoding, header and record count, or its rejection reason."""
    decoded = _decode_archive_files(Tables(spark, data_dir), tree, piece_bytes)
    return decoded.select("path", "ticker", "encoding", "status", "header", "n_records")


def detect_news_layout(
    spark: SparkSession,
    data_dir: str,
    tree: str | None = None,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Detect each readable news file's layout and its time, title and body columns."""
    decoded = _decode_archive_files(Tables(spark, data_dir), tree, piece_bytes)
    layouts = news_archive.detect_layout(decoded.filter(~news_archive.is_reject()))
    return layouts.select("path", "layout", "time_col", "title_col", "body_col")


def load_news_corpus(
    spark: SparkSession,
    data_dir: str,
    ingest_date: DateLike = INGEST_DATE,
    output: str | None = None,
    tree: str | None = None,
    time_formats: Sequence[str] = (),
    piece_bytes: int | None = None,
) -> DataFrame:
    """Write the archive's articles and rejected files, and return the articles sorted by time.

    Reads the directory ``tree`` if given, otherwise the ``news_files`` table. ``time_formats`` are
    additional timestamp patterns. Files larger than ``piece_bytes`` are split across tasks; if it
    is not set, only large files under ``tree`` are split.
    """
    tables = Tables(spark, data_dir)
    files = _read_archive_files(tables, tree, piece_bytes)
    parsed = news_archive.parse_archive(
        files, tables["folder_map"], ingest_date, time_formats
    )
    written = landing.write_news(
        parsed, output or new_scratch_path(spark, "news-corpus")
    )
    return written.articles.orderBy("date_time", "path", "row_no")


def load_news_in_pieces(
    spark: SparkSession, data_dir: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Run ``load_news_corpus``, splitting large files across tasks to handle file size skew."""
    return load_news_corpus(spark, data_dir, piece_bytes=piece_bytes)


def news_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files found, files skipped and records loaded as articles per archive folder."""
    tables = Tables(spark, data_dir)
    return news_archive.audit_folders(tables["news_files"], tables["folder_map"])


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily bar to that day's features from the news archive."""
    return strategy.build_panel(Tables(spark, data_dir).raw_inputs(), "database").rows


def combined_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived and crawled articles into daily features, including ``n_from_files``."""
    tables = Tables(spark, data_dir)
    archived = news_archive.parse_archive(
        tables["news_files"], tables["folder_map"], INGEST_DATE
    )
    sources = [
        articles.select(
            "date_time", "ticker", "title", "body", F.lit(is_file).alias("from_file")
        )
        for articles, is_file in ((tables["news_articles"], False), (archived, True))
    ]
    scored = news_features.score_session_articles(
        sources[0].unionByName(sources[1]), tables.lexicon()
    )
    return news_features.aggregate_daily(
        scored, F.count_if("from_file").alias("n_from_files")
    )
