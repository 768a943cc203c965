"""Load daily bars from CSV exports, using one preferred file per export folder (its root)."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.errors import MissingColumnsError
from tickerloom.functions import csv_text
from tickerloom.functions.times import DateLike, parse_date, in_date_range
from tickerloom.operators.partitioning import with_columns_no_pushdown, lookup_join
from tickerloom.schemas import BAR_PRICES, BAR_TYPES
from tickerloom.sources.pieces import FileReader, InTableFiles, compute_record_ranges
from tickerloom.sources.trees import FileTree
from tickerloom.workspace import materialize, split_bytes

# Candidate price files within an export, in order of preference.
PRICE_FILES = ("data/prices.csv", "data/daily_prices.csv", "prices.csv")


class PriceExports(NamedTuple):
    """``bars`` with their ``root``, and ``problems``: ``root, path, problem, missing_columns``.

    ``problem`` is ``no_price_file`` or ``missing_columns``. A root whose preferred file is rejected
    yields no bars, since its other files may be stale.
    """

    bars: DataFrame
    problems: DataFrame


def load_from_table(
    files: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    piece_bytes: int | None = None,
) -> PriceExports:
    """Load exports from a table of ``path`` (``ROOT/...``) and text ``content``.

    Each file is parsed in the task that reads it, or in parallel splits if ``piece_bytes`` is set.
    """
    if piece_bytes:
        reader = InTableFiles(files)
        return _load_in_splits(
            reader, materialize(reader.listing()), start, end, piece_bytes
        )
    header = csv_text.cells(csv_text.parse_header(F.col("content")))
    preferred = _select_preferred_files(files.select("path", header.alias("header")))
    valid_files = lookup_join(files, _accepted(preferred), ["path"], "inner")
    return PriceExports(
        _parse_bars(valid_files, start, end), _find_export_problems(preferred)
    )


def load_from_directory(
    spark: SparkSession,
    folder: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    piece_bytes: int | None = None,
) -> PriceExports:
    """Load the exports directly under ``folder``, opening only their preferred files.

    Large exports are split across tasks, even if quoted cells contain line breaks.
    """
    tree = FileTree(spark, folder)
    files = tree.files_below(tree.entries("").filter("is_folder"))
    return _load_in_splits(tree, files, start, end, piece_bytes or split_bytes(spark))


def _load_in_splits(
    reader: FileReader,
    files: DataFrame,
    start: DateLike | None,
    end: DateLike | None,
    piece_bytes: int,
) -> PriceExports:
    candidates = _select_preferred_files(
        files.withColumn("header", F.lit(None).cast("array<string>"))
    )
    ranges = compute_record_ranges(
        reader, files.join(candidates, "path", "left_semi"), piece_bytes
    )
    preferred = _select_preferred_files(
        files.join(_read_headers(reader, ranges), "path", "left")
    )
    valid_ranges = materialize(ranges.join(_accepted(preferred), "path"))
    return PriceExports(
        _parse_bars(_read_text_ranges(reader, valid_ranges), start, end),
        _find_export_problems(preferred),
    )


@dataclass(frozen=True)
class ExportPriceSource:
    """Price source backed by one export folder. Reading fails if it has no valid price file."""

    root: str
    piece_bytes: int | None = None

    def read(
        self,
        spark: SparkSession,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        tree = FileTree(spark, self.root)
        preference = F.array_position(F.lit(list(PRICE_FILES)), F.col("path"))
        files = tree.entries("", "data").filter(~F.col("is_folder") & (preference > 0))
        preferred = files.orderBy(preference).limit(1)
        ranges = compute_record_ranges(
            tree, preferred, self.piece_bytes or split_bytes(spark)
        )
        file = _read_headers(tree, ranges).first()
        if file is None:
            raise FileNotFoundError(f"{self.root} holds none of {PRICE_FILES}")
        if missing := [
            name for name in BAR_TYPES if name not in (file["header"] or ())
        ]:
            raise MissingColumnsError(f"{self.root}/{file['path']}", missing)
        metadata_cols = {
            "root": F.lit(str(self.root)),
            "positions": _column_positions(F.lit(file["header"])),
        }
        return _parse_bars(
            _read_text_ranges(tree, ranges.withColumns(metadata_cols)), start, end
        ).drop("root")


def _read_text_ranges(reader: FileReader, ranges: DataFrame) -> DataFrame:
    # Prepend a newline to later ranges so their first character is not read as a byte-order mark.
    prefix = F.when(F.col("start") > 0, "\n").otherwise("")
    text = F.concat(prefix, F.col("content").cast("string"))
    return reader.read_ranges(ranges).withColumn("content", text)


def _read_headers(reader: FileReader, ranges: DataFrame) -> DataFrame:
    header = csv_text.parse_header(F.col("content"))
    records = with_columns_no_pushdown(
        _read_text_ranges(reader, ranges.filter("is_first")), first=header
    )
    return records.select("path", csv_text.cells(F.col("first")).alias("header"))


def _select_preferred_files(files: DataFrame) -> DataFrame:
    """Return the ``path``, ``header`` and ``missing_columns`` of each root's preferred file."""
    parts = F.split("path", "/", 2)
    preference = F.array_position(F.lit(list(PRICE_FILES)), F.get(parts, 1))
    header = F.coalesce("header", F.array()).alias("header")
    preferred = F.min(F.when(preference > 0, F.struct(preference, "path", header)))
    missing = F.array_except(F.lit(list(BAR_TYPES)), "best.header").alias(
        "missing_columns"
    )
    return materialize(
        files.filter(F.size(parts) == 2)
        .groupBy(F.get(parts, 0).alias("root"))
        .agg(preferred.alias("best"))
        .select("root", "best.path", "best.header", missing)
    )


def _column_positions(header: Column) -> Column:
    return F.struct(
        *[csv_text.position_of(header, name).alias(name) for name in BAR_TYPES]
    )


def _accepted(preferred: DataFrame) -> DataFrame:
    valid_files = preferred.filter(F.array_size("missing_columns") == 0)
    return valid_files.select(
        "root", "path", _column_positions(F.col("header")).alias("positions")
    )


def _find_export_problems(preferred: DataFrame) -> DataFrame:
    problem = F.when(F.col("path").isNull(), "no_price_file").when(
        F.array_size("missing_columns") > 0, "missing_columns"
    )
    return preferred.select(
        "root", "path", problem.alias("problem"), "missing_columns"
    ).filter(F.col("problem").isNotNull())


def _parse_bars(
    raw_csv: DataFrame, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Parse CSV into typed bars, dropping records without a valid date, including the header."""

    def get_cell(name: str) -> Column:
        return csv_text.cell_at("cells", F.col("positions")[name])

    record = F.explode(csv_text.records(F.col("content"))).alias("record")
    records = raw_csv.select("root", "positions", record)
    parsed = with_columns_no_pushdown(records, cells=csv_text.cells(F.col("record")))
    return (
        with_columns_no_pushdown(parsed, date=parse_date(get_cell("date")))
        .filter(F.col("date").isNotNull() & in_date_range(F.col("date"), start, end))
        .select(
            "root",
            "date",
            csv_text.empty_to_null(get_cell("ticker")).alias("ticker"),
            *[
                csv_text.parse_decimal(get_cell(name)).alias(name)
                for name in BAR_PRICES
            ],
            csv_text.parse_integer(get_cell("volume")).alias("volume"),
        )
    )
