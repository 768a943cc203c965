"""Split large CSV files into record-aligned byte ranges so that one file can be read in parallel.

Whether a line break falls inside a quoted cell depends on all preceding bytes. Each task therefore
summarizes its split as a transition function from the starting quote state (inside or outside
quotes) to the ending state. A prefix scan over these summaries, one per split, then resolves the
actual starting state of every split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.byte_ranges import SCAN_DDL, cut_ranges, scan_quotes
from tickerloom.operators.partitioning import lookup_join
from tickerloom.workspace import materialize, split_bytes

_RANGES_PER_TASK = 2_000


class FileReader(Protocol):
    def read(self, files: DataFrame) -> DataFrame:
        """Add the binary ``content`` of each file, given its ``path`` and ``size`` in bytes."""

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Add ``content`` with the lines of ``path`` that begin in byte range ``[start, stop)``."""


@dataclass(frozen=True)
class InTableFiles:
    """Reader over a ``path, content`` table. One task splits each file before repartitioning."""

    table: DataFrame

    def listing(self) -> DataFrame:
        return self.table.withColumn("size", F.octet_length("content")).drop("content")

    def read(self, files: DataFrame) -> DataFrame:
        contents = self.table.select("path", F.col("content").cast("binary"))
        return lookup_join(contents, files, ["path"], "inner")

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        ranges_by_file = ranges.groupBy("path").agg(
            F.collect_list(F.struct("*")).alias("ranges")
        )
        schema = ranges.withColumn("content", F.lit(b"")).schema
        splits = self.read(ranges_by_file).mapInArrow(cut_ranges, schema)
        return splits.repartition(estimate_num_tasks(ranges), "path", "start")


def estimate_num_tasks(ranges: DataFrame) -> int:
    """Estimate the number of tasks needed from the total size and count of ``ranges``."""
    spark = ranges.sparkSession
    task_fraction = (F.col("stop") - F.col("start")) / split_bytes(
        spark
    ) + 1 / _RANGES_PER_TASK
    num_tasks = ranges.agg(F.sum(task_fraction)).first()[0]
    return max(spark.sparkContext.defaultParallelism, int(num_tasks or 0))


def compute_record_ranges(
    reader: FileReader,
    files: DataFrame,
    piece_bytes: int,
    encodings: Sequence[str] = (),
) -> DataFrame:
    """Compute record-aligned ranges of about ``piece_bytes``, as ``path, start, stop, is_first``.

    Every file has at least one range, and only blank lines precede the first. A record longer than
    a split stays in one range. Each range also carries its file's ``encoding`` (the first of
    ``encodings`` that decodes the whole file) and whether the file ``ends_in_quotes``. Files of up
    to ``piece_bytes`` are not opened, so both are null for them.
    """
    size = F.col("size").cast("bigint")
    start = F.col("start")
    unsplit = files.filter(size <= piece_bytes).select(
        "path",
        F.lit(0).alias("start"),
        size.alias("stop"),
        F.lit(True).alias("is_first"),
    )
    start_offsets = F.explode(F.sequence(F.lit(0), size - 1, F.lit(piece_bytes))).alias(
        "start"
    )
    splits = files.filter(size > piece_bytes).select("path", start_offsets)
    lines = reader.read_ranges(splits.withColumn("stop", start + piece_bytes))
    summaries = lines.mapInArrow(partial(scan_quotes, encodings=encodings), SCAN_DDL)
    quote_states = _with_quote_states(summaries)

    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    valid_encodings = [
        F.when(F.bool_and(F.array_contains("valid_in", e)).over(file_window), e)
        for e in encodings
    ]
    offset = F.sum("length").over(ordered_window) - F.col("length")
    has_range = ~F.col("is_blank") | F.lead("start").over(ordered_window).isNull()
    record_start = F.when(
        F.col("starts_in_quotes"), offset + F.col("next_record")
    ).when(has_range, offset)
    boundaries = quote_states.withColumns(
        {
            "record": record_start,
            "size": F.sum("length").over(file_window),
            "encoding": F.coalesce(*valid_encodings, F.lit(None).cast("string")),
            "ends_in_quotes": F.max_by("ends_in_quotes", "start").over(file_window),
        }
    ).dropna(subset="record")
    ranges = boundaries.select(
        "path",
        F.col("record").alias("first_byte"),
        F.coalesce(F.lead("record").over(ordered_window), "size").alias("stop"),
        (F.row_number().over(ordered_window) == 1).alias("is_first"),
        "encoding",
        "ends_in_quotes",
    ).withColumnRenamed("first_byte", "start")
    filtered_ranges = ranges.filter((start < F.col("stop")) | F.col("is_first"))
    return materialize(filtered_ranges.unionByName(unsplit, allowMissingColumns=True))


def _with_quote_states(summaries: DataFrame) -> DataFrame:
    """Add the ``starts_in_quotes`` and ``ends_in_quotes`` flags to each split.

    A split preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is therefore the value of the last reset, toggled once for each toggling split since.
    """
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    odd_flips = F.col("odd_flips")
    base_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != odd_flips), ignorenulls=True
    ).over(preceding)
    return (
        summaries.withColumn(
            "odd_flips",
            F.count_if(opens_quote & ~stays_quoted).over(preceding) % 2 == 1,
        )
        .withColumn(
            "starts_in_quotes", F.coalesce(base_state, F.lit(False)) != odd_flips
        )
        .withColumn(
            "ends_in_quotes",
            F.when(F.col("starts_in_quotes"), stays_quoted).otherwise(opens_quote),
        )
    )
