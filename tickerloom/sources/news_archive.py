"""Parse an archive of news CSV files in mixed encodings and layouts into one table of articles.

The archive is a table of ``path`` (``data/FOLDER/...``) and binary ``content``;
``read_archive_files`` builds one from a directory. Decoding, layout detection and parsing run in
the task that read the file, so they need no shuffle and also work on streams. A large file may
arrive as several splits, one row each, with metadata from ``news_pieces`` in the ``piece`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.csv_bytes import SPLIT_DDL, split_files
from tickerloom.functions.csv_text import cell_at, position_of, empty_to_null
from tickerloom.functions.times import DateLike, as_date, parse_timestamp
from tickerloom.operators.partitioning import with_columns_no_pushdown, lookup_join
from tickerloom.sources.news_pieces import SPLIT_TYPE, count_date_cells, read_files
from tickerloom.sources.trees import FileTree

# Lowercase header aliases for the title and body columns.
TITLE_ALIASES = ("title", "제목", "0")
BODY_ALIASES = ("body", "본문", "content", "0.1")
# The hour assigned to date-only articles, and the title assigned to daily score rows.
OPENING_HOUR = 9
DAILY_SCORE_TITLE = "Daily score"

ARTICLE_COLUMNS = ["path", "row_no", "date_time", "ticker", "title", "body"]


def list_archive_files(
    tree: FileTree, folder_map: DataFrame | None = None
) -> DataFrame:
    """List CSV files under ``data/``, if it exists. Given a map, scan only the mapped folders."""
    folders = tree.entries("data").filter("is_folder")
    if folder_map is not None:
        mapped = folder_map.filter(F.col("ticker").isNotNull())
        mapped_paths = mapped.select(F.concat(F.lit("data/"), "folder").alias("path"))
        folders = lookup_join(folders, mapped_paths, ["path"], "left_semi")
    return tree.files_below(folders).filter(F.col("path").endswith(".csv"))


def read_archive_files(
    spark: SparkSession,
    root: str,
    folder_map: DataFrame | None = None,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Read the files from ``list_archive_files``, splitting any over ``piece_bytes`` across tasks."""
    tree = FileTree(spark, root)
    return read_files(tree, list_archive_files(tree, folder_map), piece_bytes)


def filter_archive_files(files: DataFrame) -> DataFrame:
    """Keep the ``.csv`` files under ``data/FOLDER/`` and add their ``folder``."""
    folder = F.regexp_extract("path", r"(?s)\Adata/([^/]+)/.*\.csv\z", 1)
    return files.withColumn("folder", folder).filter(F.col("folder") != "")


def join_folder_map(files: DataFrame, folder_map: DataFrame) -> DataFrame:
    """Add each archive file's ``ticker`` from ``folder_map``, dropping unmapped files."""
    tickers = folder_map.filter(F.col("ticker").isNotNull()).select("folder", "ticker")
    rows = filter_archive_files(_with_split_column(files))
    return lookup_join(
        rows, tickers, ["folder"], "inner", spread_by=["path", "piece.start"]
    )


def select_first_splits(files: DataFrame) -> DataFrame:
    """Return unsplit files and the first split of every other file."""
    return _with_split_column(files).filter(_record_offset() == 0)


def _with_split_column(files: DataFrame) -> DataFrame:
    if "piece" in files.columns:
        return files
    return files.withColumn("piece", F.lit(None).cast(SPLIT_TYPE))


def _record_offset() -> Column:
    return F.zeroifnull("piece.records_before")


def decode(files: DataFrame, folder_map: DataFrame) -> DataFrame:
    """Decode and tokenize the files in folders that ``folder_map`` maps to a ticker.

    ``status`` is ``ok``, ``undecodable``, ``empty`` or ``malformed`` (an unclosed quote, or a record
    with more fields than the header). Only ``ok`` files have a ``header``, ``records`` and
    ``n_records``. For a split, ``records`` covers only that split; the rest describe the whole file.
    """
    passthrough_ddl = f"path string, folder string, ticker string, piece {SPLIT_TYPE}"
    n_records = F.coalesce("piece.n_records", F.array_size("records"))
    return (
        join_folder_map(files, folder_map)
        .select("path", "folder", "ticker", "piece", "content")
        .mapInArrow(split_files, f"{passthrough_ddl}, {SPLIT_DDL}")
        .withColumn("n_records", F.when(~is_reject(), n_records))
    )


def _detect_date_columns() -> Column:
    """Return the column positions where more than half of the file's records are date-only."""

    def is_date_column(position: Column) -> Column:
        return count_date_cells("records", position) > F.col("n_records") / 2

    date_positions = F.filter(F.sequence(F.lit(1), F.size("header")), is_date_column)
    return F.coalesce("piece.day_columns", date_positions)


def _find_column_by_alias(aliases: tuple[str, ...]) -> Column:
    # DataFrames exported with unnamed columns label both "0"; treat the second as "0.1".
    first_zero = F.array_position("header", "0")

    def is_alias(name: Column, i: Column) -> Column:
        is_duplicate = (name == "0") & (i >= first_zero)
        return F.when(is_duplicate, "0.1").otherwise(F.lower(name)).isin(*aliases)

    return position_of(F.transform("header", is_alias), True)


def detect_layout(decoded: DataFrame) -> DataFrame:
    """Add each file's ``layout`` and its ``time_col, ticker_col, title_col, body_col``.

    The first matching layout is used: ``canonical`` (date_time, ticker, title), ``aliased`` (a
    title alias and a date column), ``daily_score`` (date, score), ``positional`` (any two
    columns), otherwise ``none``. Column positions are 1-based.
    """

    def find_column(name: str) -> Column:
        return position_of(F.col("header"), name)

    def has_columns(*names: str) -> Column:
        return F.least(*[F.array_contains("header", name) for name in names])

    def make_layout(name: str, time=None, ticker=None, title=None, body=None) -> Column:
        positions = {
            "time_col": time,
            "ticker_col": ticker,
            "title_col": title,
            "body_col": body,
        }
        fields = [
            F.lit(position).cast("int").alias(field)
            for field, position in positions.items()
        ]
        return F.struct(F.lit(name).alias("layout"), *fields)

    title = _find_column_by_alias(TITLE_ALIASES)
    body = _find_column_by_alias(BODY_ALIASES)
    canonical = make_layout(
        "canonical", *map(find_column, ("date_time", "ticker", "title", "body"))
    )
    aliased = F.transform(
        _detect_date_columns(),
        lambda pos: make_layout("aliased", pos, None, title, body),
    )
    matched_layout = F.coalesce(
        F.when(has_columns("date_time", "ticker", "title"), canonical),
        F.when(title.isNotNull(), F.get(aliased, 0)),
        F.when(
            has_columns("date", "score"),
            make_layout("daily_score", find_column("date"), body=find_column("score")),
        ),
        F.when(F.size("header") >= 2, make_layout("positional", title=1, body=2)),
        make_layout("none"),
    )
    return decoded.select("*", F.inline(F.array(matched_layout)))


def parse_archive(
    files: DataFrame,
    folder_map: DataFrame,
    ingest_date: DateLike | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse mapped files into one row per record, or one with null ``row_no`` if a file has none.

    A single pass yields both the ``articles`` and the ``rejects``. ``date_time`` is null for
    records that are not valid articles. Files with no time column use ``ingest_date``, which
    defaults to today. Timestamps that fail default parsing fall back to ``time_formats``, in order.
    """
    with_layout = detect_layout(decode(files, folder_map))
    layout = F.col("layout")

    def get_cell(position_col: str) -> Column:
        return cell_at("cells", F.col(position_col))

    parsed_time = parse_timestamp(get_cell("time_col"), time_formats)
    market_open = F.timestamp_add(
        "HOUR", F.lit(OPENING_HOUR), parsed_time.cast("date").cast("timestamp_ntz")
    )
    default_date = (
        F.current_date() if ingest_date is None else F.lit(as_date(ingest_date))
    )
    date_time = (
        F.when(F.col("cells").isNull(), None)
        .when(layout == "canonical", parsed_time)
        .when(layout == "positional", default_date.cast("timestamp_ntz"))
        .otherwise(market_open)
    )
    title = F.when(layout == "daily_score", DAILY_SCORE_TITLE).otherwise(
        get_cell("title_col")
    )
    records = with_layout.select(
        "*", F.posexplode_outer("records").alias("index", "cells")
    )
    return with_columns_no_pushdown(records, date_time=date_time).select(
        "folder",
        "status",
        "path",
        (_record_offset() + F.col("index") + 1).alias("row_no"),
        "date_time",
        F.coalesce(empty_to_null(get_cell("ticker_col")), "ticker").alias("ticker"),
        F.coalesce(title, F.lit("")).alias("title"),
        F.coalesce(get_cell("body_col"), F.lit("")).alias("body"),
    )


def try_time_formats(df: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Parse ``time_text`` as ``parse_archive`` would, to show what fallback formats recover.

    Adds ``parsed_time`` and a ``status``: ``default``, ``recovered`` by a fallback, or ``dropped``.
    """
    text = F.col("time_text")
    status = (
        F.when(F.col("parsed_time").isNull(), "dropped")
        .when(parse_timestamp(text).isNull(), "recovered")
        .otherwise("default")
    )
    parsed = df.withColumn("parsed_time", parse_timestamp(text, time_formats))
    return parsed.withColumn("status", status)


def is_article() -> Column:
    return F.col("date_time").isNotNull()


def is_reject() -> Column:
    return F.col("status") != "ok"


def articles(parsed: DataFrame) -> DataFrame:
    """Select the articles from the output of ``parse_archive``, without deduplicating."""
    return parsed.filter(is_article()).select(*ARTICLE_COLUMNS)


def rejects(parsed: DataFrame) -> DataFrame:
    """Return ``path, ticker, reason`` for the files that ``parse_archive`` rejected."""
    return parsed.filter(is_reject()).select(
        "path", "ticker", F.col("status").alias("reason")
    )


def audit_folders(files: DataFrame, folder_map: DataFrame) -> DataFrame:
    """Count files, rejected files, records and articles per folder that has files or is mapped."""
    file_counts = (
        filter_archive_files(select_first_splits(files))
        .groupBy("folder")
        .agg(F.count("*").alias("n_files"))
    )
    parse_counts = (
        parse_archive(files, folder_map)
        .groupBy("folder")
        .agg(
            F.count_if(is_reject()).alias("n_rejected"),
            F.count("row_no").alias("n_records"),
            F.count_if(is_article()).alias("n_articles"),
        )
    )
    return (
        folder_map.select("folder", "ticker")
        .join(file_counts, "folder", "full")
        .join(parse_counts, "folder", "left")
        .fillna(0)
    )
