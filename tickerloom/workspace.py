"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.storage import Location

Materializer = Callable[[DataFrame], DataFrame]
_MIN_BYTES_PER_TASK = 1 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tickerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the output of one run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into a reliable checkpoint, for results that are read repeatedly."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_coalesced(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and coalesce small partitions, much as a scan combines small files."""
    spark = frame.sparkSession
    checkpointed_df = materialize(frame)
    total_bytes = get_checkpoint_bytes(checkpointed_df)
    bytes_per_core = max(
        total_bytes / spark.sparkContext.defaultParallelism, _MIN_BYTES_PER_TASK
    )
    return checkpointed_df.coalesce(
        int(total_bytes / min(bytes_per_core, split_bytes(spark))) + 1
    )


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the AQE advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def get_checkpoint_bytes(checkpointed_df: DataFrame) -> int:
    return _get_checkpoint_location(checkpointed_df).size()


def get_stored_bytes(frame: DataFrame) -> int | None:
    """Return the size on disk if ``frame`` is a full checkpoint or file-based table, else None."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Repartition":
        plan = plan.child()
    if (
        plan.nodeName() == "LogicalRDD"
        and (path := plan.rdd().getCheckpointFile()).isDefined()
    ):
        return Location(frame.sparkSession, path.get()).size()
    if (
        plan.nodeName() == "LogicalRelation"
        and not frame.isStreaming
        and frame.inputFiles()
    ):
        return estimate_size_bytes(frame)
    return None


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, derived from its source files."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_checkpoint_location(checkpointed_df: DataFrame) -> Location:
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return Location(checkpointed_df.sparkSession, path)


@contextmanager
def materialized_for_now(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint of ``frame`` and delete it on exit."""
    checkpointed_df = materialize(frame)
    try:
        yield checkpointed_df
    finally:
        _get_checkpoint_location(checkpointed_df).discard()


def write_and_reread(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, enabling column and row group pruning."""
    spark = frame.sparkSession
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(Location(spark, path).pattern)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet tables.

    The tables are written under the checkpoint directory and deleted on exit.
    """
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark)) / "tables"
    ).scratch_sibling()
    try:
        yield lambda frame: write_and_reread(frame, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        scratch_dir.discard()


@contextmanager
def partitioned_for_now(
    frame: DataFrame, by: str, rows_per_file: int
) -> Iterator[DataFrame]:
    """Yield ``frame`` as a temporary Parquet table partitioned on the ``by`` column.

    Intended for large binary rows. The table is deleted on exit.
    """
    spark = frame.sparkSession
    scratch_dir = (
        Location(spark, get_checkpoint_dir(spark)) / "tables"
    ).scratch_sibling()
    try:
        writer = frame.write.option("parquet.enable.dictionary", False)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{scratch_dir}/rows", partitionBy=by
        )
        yield spark.read.schema(frame.schema).parquet((scratch_dir / "rows").pattern)
    finally:
        scratch_dir.discard()


def materialize_with_stats(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` with fresh size statistics, for use between loop iterations.

    A checkpoint inherits Spark's size estimate, and a join's estimate is the product of its input
    sizes. The number of digits therefore grows exponentially across iterations, until the estimate
    alone exhausts the planner's memory. A round trip through Parquet resets it to the file size.
    Partitioning is not preserved.
    """
    with scratch_tables(frame.sparkSession) as write_scratch_table:
        return materialize(write_scratch_table(frame))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local relation from a few rows (e.g. coefficients), so reading it runs no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
