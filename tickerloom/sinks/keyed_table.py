"""Keyed upserts on plain Parquet, partitioned by date.

An upsert joins the batch with the affected partitions and rewrites them to new directories
(copy-on-write). A small manifest then maps each partition to its current directory. Existing files
are never overwritten, so an interrupted run leaves the table unchanged and concurrent readers are
unaffected. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.errors import InvalidKeyError
from tickerloom.functions.times import DateLike, is_on_dates, as_date, in_date_range
from tickerloom.operators.partitioning import BROADCAST_BYTES, estimate_row_bytes
from tickerloom.schemas import require_columns
from tickerloom.storage import Location
from tickerloom.workspace import (
    get_advisory_partition_bytes,
    get_checkpoint_bytes,
    estimate_size_bytes,
    materialized_for_now,
    create_local_df,
)

# Both callables take structs of a key's stored and incoming values. A merge function returns the
# columns that override the incoming values; a merge condition decides whether to update the row.
MergeFunction = Callable[[Column, Column], Mapping[str, Column]]
MergeCondition = Callable[[Column, Column], Column]
CommitMarkers = Mapping[str, int | str]
# Length of the ISO date prefix used as the partition value.
_PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}
# Sentinel partition value for rows with a null key column.
_NULL_PARTITION = "none"


def is_different(stored: Column, incoming: Column) -> Column:
    """Check whether any value has changed, for use as a ``MergeCondition``."""
    return stored != incoming


@dataclass
class _Manifest:
    period: str
    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)

    def period_of(self, day: DateLike) -> str:
        return str(as_date(day))[: _PERIOD_LENGTHS[self.period]]


class _StagedBatch(NamedTuple):
    """A validated batch, its partitions, and any rows already stored in them.

    ``is_small`` is true if the batch's keys are small enough to broadcast.
    """

    rows: DataFrame
    periods: set[str]
    stored: DataFrame | None
    is_small: bool

    @property
    def size(self) -> int:
        stored_bytes = 0 if self.stored is None else estimate_size_bytes(self.stored)
        return get_checkpoint_bytes(self.rows) + stored_bytes


class KeyedTable:
    """A Parquet table with one row per ``key``; subclasses declare ``schema`` and ``key``.

    ``period`` sets the partition granularity, which is the unit of reads and rewrites: ``day``, or
    ``month`` or ``year`` if daily partitions would produce small files. The key must uniquely
    determine ``date_column``.
    """

    schema: str
    key: Sequence[str]
    date_column = "date"

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        if period not in _PERIOD_LENGTHS:
            raise ValueError(
                f"unknown period {period!r}; use one of {list(_PERIOD_LENGTHS)}"
            )
        self.spark = spark
        self._root = Location(spark, path)
        self._period = period
        self._fields = StructType.fromDDL(self.schema)
        self._values = [name for name in self._fields.names if name not in self.key]
        self._casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self._fields
        ]

    def read(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        """Read the current snapshot, pruning partitions by date before listing any files."""
        manifest = self._manifest()
        periods = [
            period
            for period in manifest.folders
            if (start is None or period >= manifest.period_of(start))
            and (end is None or period <= manifest.period_of(end))
        ]
        return self._read(manifest, periods).filter(
            in_date_range(self._day(), start, end)
        )

    def read_dates(self, days: Collection[DateLike]) -> DataFrame:
        """Read only the rows for the given dates."""
        manifest = self._manifest()
        df = self._read(manifest, set(map(manifest.period_of, days)))
        return df.filter(is_on_dates(self.date_column, days))

    def upsert(
        self,
        batch: DataFrame,
        merge_fn: MergeFunction | None = None,
        only_if: MergeCondition | None = None,
        marks: CommitMarkers | None = None,
        known_unique: bool = False,
    ) -> None:
        """Insert new rows, and replace existing ones or merge them with ``merge_fn``.

        Null and duplicate keys are rejected. Stored rows that fail ``only_if`` are not updated, and
        partitions with no changes are not rewritten. ``marks`` record progress, such as a batch
        number, and are committed atomically with the rows. Set ``known_unique`` (e.g. after
        aggregating by key) to skip the duplicate check and its shuffle.
        """
        manifest = self._manifest()
        if known_unique and not manifest.folders:
            # With nothing to check or merge, an initial load is read once and needs no checkpoint.
            self._commit(manifest, self._typed(batch), (), marks)
            return
        with ExitStack() as stack:
            staged = stack.enter_context(self._staged(batch, manifest, known_unique))
            if staged.stored is not None and only_if:
                changes = self._changes(self._split(staged)[0], staged.rows, only_if)
                staged = stack.enter_context(self._staged(changes, manifest, True))
            df = staged.rows
            if staged.stored is not None:
                to_merge, unchanged = self._split(staged)
                df = self._merged(to_merge, df, merge_fn).unionByName(unchanged)
            if staged.periods or marks:
                self._commit(manifest, df, staged.periods, marks, staged.size)

    def rewrite_dates(
        self,
        days: Collection[DateLike],
        transform: Callable[[DataFrame], DataFrame],
        marks: CommitMarkers | None = None,
    ) -> None:
        """Rewrite the rows for the given dates with ``transform``. Use this to delete rows.

        The result must contain only these dates and have unique, non-null keys.
        """
        manifest = self._manifest()
        date_filter = is_on_dates(self.date_column, days)
        periods = set(map(manifest.period_of, days))
        stored = self._read(manifest, periods)
        df = self._typed(transform(stored.filter(date_filter))).union(
            stored.filter(~date_filter)
        )
        self._commit(manifest, df, periods, marks)

    def replace_dates(self, batch: DataFrame, known_unique: bool = False) -> None:
        """Overwrite all rows for the dates present in the batch."""
        manifest = self._manifest()
        with self._staged(batch, manifest, known_unique) as staged:
            df = staged.rows
            if staged.stored is not None and manifest.period != "day":
                batch_dates = F.broadcast(df.select(self.date_column).distinct())
                unchanged = staged.stored.join(
                    batch_dates, self.date_column, "left_anti"
                )
                df = df.unionByName(unchanged)
            self._commit(manifest, df, staged.periods, None, staged.size)

    def marks(self) -> CommitMarkers:
        """Return the progress markers recorded by previous commits."""
        return self._manifest().marks

    def superseded(self) -> list[str]:
        """List unreferenced directories and old manifests for a retention job to delete.

        Call this only when no writer is running, since uncommitted writes are listed too.
        """
        write_dirs = [name for name in self._root.names() if name.startswith("write-")]
        partition_dirs = {
            path for name in write_dirs for path in self._folders_of(name).values()
        }
        unreferenced = sorted(
            partition_dirs.difference(self._manifest().folders.values())
        )
        return [
            str(self._root / name)
            for name in (*unreferenced, *self._manifest_names()[:-1])
        ]

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        names = [
            name
            for name in (self._root / write_dir).names()
            if name.startswith("period=")
        ]
        return {name.removeprefix("period="): f"{write_dir}/{name}" for name in names}

    def _manifest_names(self) -> list[str]:
        names = (self._root / "manifests").names()
        return sorted(f"manifests/{name}" for name in names if name.endswith(".json"))

    def _manifest(self) -> _Manifest:
        names = self._manifest_names()
        if not names:
            return _Manifest(self._period)
        return _Manifest(**json.loads((self._root / names[-1]).read_text()))

    def _day(self) -> Column:
        return F.col(self.date_column).cast("date")

    def _period_of_row(self, manifest: _Manifest) -> Column:
        period = self._day().cast("string").substr(1, _PERIOD_LENGTHS[manifest.period])
        has_null_key = F.greatest(*map(F.isnull, (*self.key, self.date_column)))
        return F.when(has_null_key, _NULL_PARTITION).otherwise(period).alias("period")

    def _read(self, manifest: _Manifest, periods: Collection[str]) -> DataFrame:
        partition_dirs = [
            manifest.folders[p] for p in sorted(periods) if p in manifest.folders
        ]
        if not partition_dirs:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        root = self._root.pattern
        return reader.parquet(*[f"{root}/{path}" for path in partition_dirs])

    @contextmanager
    def _staged(
        self, batch: DataFrame, manifest: _Manifest, unique: bool
    ) -> Iterator[_StagedBatch]:
        """Materialize the batch, validate its keys, and yield it as a ``_StagedBatch``."""
        with materialized_for_now(self._typed(batch)) as df:
            keys = df.select(*self.key, self._period_of_row(manifest))
            if not unique:
                keys = keys.groupBy(keys.columns).count()
            max_count = F.lit(1) if unique else F.max("count")
            stats = (
                keys.groupBy("period")
                .agg(max_count, F.sum(estimate_row_bytes(*self.key)))
                .collect()
            )
            if any(
                period == _NULL_PARTITION or count > 1 for period, count, _ in stats
            ):
                raise self._refusal()
            periods = {period for period, _, _ in stats}
            stored = (
                self._read(manifest, periods)
                if periods & manifest.folders.keys()
                else None
            )
            yield _StagedBatch(
                df, periods, stored, sum(n for *_, n in stats) <= BROADCAST_BYTES
            )

    def _split(self, staged: _StagedBatch) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into those to merge with the batch and those to copy unchanged."""
        if not staged.is_small:
            return staged.stored, staged.stored.limit(0)
        keys = F.broadcast(staged.rows.select(*self.key))
        on = list(self.key)
        return staged.stored.join(keys, on, "left_semi"), staged.stored.join(
            keys, on, "left_anti"
        )

    def _refusal(self) -> InvalidKeyError:
        return InvalidKeyError(
            f"batch for {self._root} has a null or repeated key {list(self.key)}"
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        require_columns(df, self._fields.names, f"batch for {self._root}")
        return df.selectExpr(*self._casts)

    def _paired(self, stored: DataFrame, batch: DataFrame, how: str) -> DataFrame:
        """Join on the key, with each side's values in the ``_incoming`` and ``_stored`` structs."""
        incoming = batch.select(*self.key, F.struct(*self._values).alias("_incoming"))
        existing = stored.select(*self.key, F.struct(*self._values).alias("_stored"))
        return incoming.join(existing.hint("merge"), list(self.key), how)

    def _changes(
        self, stored: DataFrame, batch: DataFrame, only_if: MergeCondition
    ) -> DataFrame:
        old, new = F.col("_stored"), F.col("_incoming")
        changed = self._paired(stored, batch, "left").filter(
            old.isNull() | only_if(old, new)
        )
        return changed.select(*self.key, "_incoming.*")

    def _merged(
        self, stored: DataFrame, batch: DataFrame, merge_fn: MergeFunction | None
    ) -> DataFrame:
        old, new = F.col("_stored"), F.col("_incoming")
        resolved = F.coalesce(new, old)
        if merge_fn:
            updates = merge_fn(old, new)
            merged = F.struct(
                *[updates.get(name, new[name]).alias(name) for name in self._values]
            )
            resolved = F.when(old.isNotNull() & new.isNotNull(), merged).otherwise(
                resolved
            )
        df = self._paired(stored, batch, "full").withColumn("_row", resolved)
        return self._typed(df.select(*self.key, "_row.*"))

    def _commit(
        self,
        manifest: _Manifest,
        df: DataFrame,
        replaced_periods: Collection[str],
        marks: CommitMarkers | None,
        size: int | None = None,
    ) -> None:
        """Write ``df`` to replace ``replaced_periods`` or add partitions, and commit a manifest."""
        write_dir = f"write-{uuid.uuid4().hex[:12]}"
        with_period = df.select("*", self._period_of_row(manifest))
        if (size or estimate_size_bytes(df)) <= get_advisory_partition_bytes(
            self.spark
        ):
            # File creation dominates small writes, and rebalancing would run it all in one task.
            shuffled = with_period.repartition(
                self.spark.sparkContext.defaultParallelism, "period"
            )
        else:
            # Rebalancing splits a large partition across tasks and coalesces a small one to one file.
            shuffled = with_period.hint("rebalance", "period")
        sorted_df = shuffled.sortWithinPartitions("period", self.date_column, *self.key)
        sorted_df.write.partitionBy("period").parquet(str(self._root / write_dir))
        written = self._folders_of(write_dir)
        retained = {
            p: path for p, path in manifest.folders.items() if p not in replaced_periods
        }
        if _NULL_PARTITION in written:
            raise self._refusal()
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"rows for {self._root} lie outside the dates given: {conflicts}"
            )
        manifest.version += 1
        manifest.folders = retained | written
        manifest.marks.update(marks or {})
        manifest_path = self._root / f"manifests/{manifest.version:012d}.json"
        manifest_path.create_text(
            json.dumps(asdict(manifest), indent=1, sort_keys=True)
        )
