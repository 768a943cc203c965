"""Helpers for starting streaming queries and awaiting their completion."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerloom.sinks.keyed_table import KeyedTable, MergeFunction
from tickerloom.storage import Location


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def start_append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None,
    *partition_by: str,
) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
    writer = stream_df.writeStream.format("parquet").option("path", str(path))
    return _start_query(writer.partitionBy(*partition_by), checkpoint, trigger_interval)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. A restart may replay the last batch."""
    return _start_query(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, trigger_interval
    )


def start_batch_append_stream(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like ``start_append_stream``, but with a batch-only ``transform``; see ``read_batches``."""
    output_dir = Location(stream_df.sparkSession, path)
    if (output_dir / "_spark_metadata").exists():
        raise FileExistsError(
            f"{output_dir} has the log of a file sink, which would hide new batches"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_if_absent(transform(batch_df), output_dir / f"batch={batch_id}")

    return start_foreach_batch(stream_df, process_batch, checkpoint, trigger_interval)


def write_if_absent(df: DataFrame, output_dir: Location, *partition_by: str) -> None:
    """Write to ``output_dir`` unless it exists. Output is staged and renamed once complete."""
    if not output_dir.exists():
        staging_dir = output_dir.scratch_sibling()
        df.write.partitionBy(*partition_by).parquet(str(staging_dir))
        staging_dir.rename_to(output_dir)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed ``batch=`` partitions."""
    return (
        spark.read.schema(schema).parquet(Location(spark, path).pattern).drop("batch")
    )


def start_merge_stream(
    stream_df: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    merge: MergeFunction,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Reduce each micro-batch to one row per key, and merge it into ``table`` exactly once.

    The table is the only state, so no watermark drops late rows and no state store grows with
    history. The query ID and batch ID are committed with the rows. Writes from any other query
    are rejected, since they would double-count the same input.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            (Location(table.spark, checkpoint) / "metadata").read_text()
        )["id"]
        markers = table.marks()
        if markers.get("stream", query_id) != query_id:
            raise RuntimeError(
                f"the table was built from another checkpoint than {checkpoint}"
            )
        if batch_id > markers.get("batch", -1):
            progress = {"stream": query_id, "batch": batch_id}
            table.upsert(
                reduce_batch(batch_df), merge, marks=progress, known_unique=True
            )

    return start_foreach_batch(stream_df, process_batch, checkpoint, trigger_interval)


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query started without a trigger interval to finish; raises if it failed."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
