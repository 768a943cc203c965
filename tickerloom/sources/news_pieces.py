"""Read a large news file in parallel splits, with the same result as reading it whole.

A file's encoding, header, layout and validity depend on its entire content. Its record ranges are
therefore first profiled in parallel, and their statistics are aggregated per file. Each range is
then read together with the file-level metadata and its record offset. Only the small per-range
statistics are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.csv_bytes import ENCODINGS, split_ranges
from tickerloom.functions.csv_text import cell_at
from tickerloom.functions.times import is_date_string
from tickerloom.operators.partitioning import with_columns_no_pushdown
from tickerloom.sources.pieces import FileReader, compute_record_ranges
from tickerloom.workspace import materialize, split_bytes

SPLIT_TYPE = (
    "struct<encoding string, status string, header array<string>, n_records bigint,"
    " day_columns array<int>, start bigint, holds_header boolean, records_before bigint>"
)
# Once parsed into cells, a split takes roughly ten times its raw size in task memory.
_MAX_SPLIT_BYTES = 16 << 20


def read_files(
    reader: FileReader, files: DataFrame, piece_bytes: int | None = None
) -> DataFrame:
    """Read ``files`` as ``path, modified_at, content, piece`` for ``news_archive.parse_archive``.

    A file of up to ``piece_bytes`` yields one row with a null ``piece``. A larger file yields one
    row per range that has records, or a single empty row if it has no records or is rejected.
    """
    piece_bytes = piece_bytes or min(split_bytes(files.sparkSession), _MAX_SPLIT_BYTES)
    is_large = F.col("size") > piece_bytes
    columns = ["path", "modified_at", "content", "piece"]
    unsplit = reader.read(files.filter(~is_large)).withColumn(
        "piece", F.lit(None).cast(SPLIT_TYPE)
    )
    large_files = files.filter(is_large)
    if large_files.isEmpty():
        return unsplit.select(columns)
    range_stats = _profile_ranges(
        reader, compute_record_ranges(reader, large_files, piece_bytes, ENCODINGS)
    )
    splits = materialize(
        _plan_splits(range_stats).join(
            large_files.select("path", "modified_at"), "path"
        )
    )
    return unsplit.select(columns).union(reader.read_ranges(splits).select(columns))


def count_date_cells(rows: Column | str, position: Column) -> Column:
    """Count the rows with a date-only value at ``position``."""
    return F.size(F.filter(rows, lambda row: is_date_string(cell_at(row, position))))


def _profile_ranges(reader: FileReader, ranges: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``first_row``, ``widest`` (max field count) and ``days`` (dates per column)."""
    # An unclosed quote turns the rest of the file into a single range, so skip reading the file.
    is_readable = F.col("encoding").isNotNull() & ~F.col("ends_in_quotes")
    ranges = ranges.withColumn(
        "stop", F.when(is_readable, F.col("stop")).otherwise(F.col("start"))
    )
    schema = ranges.withColumn("rows", F.lit(None).cast("array<array<string>>")).schema
    parsed = reader.read_ranges(ranges).mapInArrow(split_ranges, schema)
    max_fields = F.coalesce(
        F.array_max(F.transform("rows", lambda row: F.size(row))), F.lit(1)
    )
    date_counts = F.transform(
        F.sequence(F.lit(1), "widest"), lambda pos: count_date_cells("rows", pos)
    )
    stats = {
        "n_rows": F.size("rows"),
        "first_row": F.get("rows", 0),
        "days": date_counts,
    }
    return materialize(
        with_columns_no_pushdown(parsed, widest=max_fields)
        .withColumns(stats)
        .drop("rows")
    )


def _aggregate_file_stats(range_stats: DataFrame) -> DataFrame:
    """Aggregate range statistics into ``status, header, n_records, day_columns`` per ``path``."""
    files = range_stats.groupBy("path", "encoding", "ends_in_quotes").agg(
        F.min_by("first_row", F.when(F.col("n_rows") > 0, F.col("start"))).alias(
            "header"
        ),
        (F.sum("n_rows") - 1).alias("n_records"),
        F.max("widest").alias("widest"),
        F.collect_list("days").alias("days_per_range"),
    )
    status = (
        F.when(F.col("encoding").isNull(), "undecodable")
        .when(
            F.col("ends_in_quotes") | (F.col("widest") > F.array_size("header")),
            "malformed",
        )
        .when(F.col("header").isNull(), "empty")
        .otherwise("ok")
    )

    def is_date_column(pos: Column) -> Column:
        header_count = count_date_cells(F.array("header"), pos).cast("bigint")
        date_count = F.aggregate(
            "days_per_range",
            -header_count,
            lambda acc, counts: acc + F.zeroifnull(cell_at(counts, pos)),
        )
        return date_count > F.col("n_records") / 2

    date_positions = F.filter(
        F.sequence(F.lit(1), F.array_size("header")), is_date_column
    )
    return files.select(
        "path",
        status.alias("status"),
        "header",
        "n_records",
        date_positions.alias("day_columns"),
    )


def _plan_splits(range_stats: DataFrame) -> DataFrame:
    """Select the ranges to read and attach their split metadata as ``piece``."""
    n_rows = F.col("n_rows")
    row_offset = F.col("rows_before")
    cumulative_rows = F.sum(n_rows).over(
        Window.partitionBy("path").orderBy("start", "stop")
    )
    has_records = (F.col("status") == "ok") & (F.col("n_records") > 0)
    should_read = F.when(
        has_records, (n_rows > 0) & (row_offset + n_rows > 1)
    ).otherwise(F.col("is_first"))
    metadata = F.struct(
        *("encoding", "status", "header", "n_records", "day_columns", "start"),
        row_offset == 0,
        F.greatest(row_offset - 1, F.lit(0)),
    )
    stop = F.when(has_records, F.col("stop")).otherwise(F.col("start"))
    return (
        range_stats.withColumn("rows_before", cumulative_rows - n_rows)
        .join(_aggregate_file_stats(range_stats), "path")
        .filter(should_read)
        .select(
            "path",
            "start",
            stop.alias("stop"),
            metadata.cast(SPLIT_TYPE).alias("piece"),
        )
    )
