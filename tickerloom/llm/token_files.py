"""Read and write a corpus as range-coded token ids.

A token directory holds two Parquet tables, so Spark's commit protocol excludes the output of
failed tasks on any file system:

- ``blocks``: one row per block, with its partition id (``part``), its token ``offset`` within the
  partition, its documents' ``doc_ids`` and ``lengths``, and the ``range_coder`` bytes (``coded``);
- ``parts``: each partition's global token offset (``part_start``), which defines their order. This
  table is written last.

Each block holds whole documents and can be decoded independently. Documents are sorted by
``doc_id`` ascending, nulls first, with ties broken by a hash of the text. Rows are not
deduplicated. A null text is treated as empty and produces only the end-of-document id.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.llm.ragged import sizes_to_offsets, to_lists
from tickerloom.llm.range_coder import checksum, decode_block, encode_block
from tickerloom.llm.tasks import chunks, sanitize_text, release_memory
from tickerloom.llm.tokenizing import TextEncoder
from tickerloom.operators.partitioning import lookup_join
from tickerloom.storage import Location

BLOCKS_SCHEMA = "part int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"
PARTS_SCHEMA = "part int, part_start bigint"
_CHUNK_BYTES = 6 << 20
# Blocks are megabytes each, so files are written and read a few rows at a time.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def is_range_partitioned_by_id(docs: DataFrame) -> bool:
    """Check whether partitions have disjoint id ranges and are numerous enough to use the cores."""
    id_ranges = docs.groupBy(F.spark_partition_id().alias("part")).agg(
        *_id_range_aggregates("doc_id", "doc_id")
    )
    n_partitions, n_overlaps = (
        _with_overlap_flag(id_ranges).agg(F.count("*"), F.count_if("overlaps")).first()
    )
    return (
        not n_overlaps
        and n_partitions > docs.sparkSession.sparkContext.defaultParallelism // 2
    )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_id: int,
    tokens_per_block: int = 1 << 22,
    in_id_ranges: bool = False,
) -> None:
    """Tokenize each text, append ``eos_id`` and write the ids to a new directory at ``path``.

    A block ends with the document that brings it to ``tokens_per_block``, regardless of its length.
    Set ``in_id_ranges`` to skip the shuffle for input that is already range-partitioned (see
    ``is_range_partitioned_by_id``). If the ranges turn out to overlap, this raises ``ValueError``
    and leaves the directory without its ``parts`` table.
    """
    encoder = TextEncoder(tokenizer_path)
    encode = encoder.for_tasks()
    vocabulary_size = max(encoder.vocabulary_size, eos_id + 1)

    def tokenize_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                ids = encode(batch["text"][chunk].cast(pa.string()))
                sizes = ids.value_lengths().to_numpy().astype(np.int64) + 1
                keys = {name: batch[name][chunk] for name in ("part", "doc_id")}
                buffer = pa.concat_tables(
                    [*pending, pa.table({**keys, "ids": ids, "size": sizes})]
                )
                while (
                    len(buffer)
                    and (cumulative_sizes := buffer["size"].to_numpy().cumsum())[-1]
                    >= tokens_per_block
                ):
                    split_index = (
                        int(np.searchsorted(cumulative_sizes, tokens_per_block)) + 1
                    )
                    yield buffer[:split_index]
                    buffer = buffer[split_index:]
                pending = [buffer] if len(buffer) else []
        yield from pending

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block in tokenize_into_blocks(batches):
            lengths = block["size"].to_numpy()
            text_ids = block["ids"].combine_chunks().flatten().to_numpy()
            ids = np.insert(text_ids, np.cumsum(lengths - 1), eos_id)
            yield pa.record_batch(
                {
                    "part": block["part"][:1].combine_chunks(),
                    "offset": pa.array([offset], pa.int64()),
                    "doc_ids": to_lists(
                        block["doc_id"].combine_chunks(), [0, len(block)]
                    ),
                    "lengths": to_lists(lengths, [0, len(block)]),
                    "coded": [encode_block(ids, vocabulary_size)],
                }
            )
            offset += len(ids)
            del block, text_ids, ids
            release_memory()

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    partitioned = texts if in_id_ranges else texts.repartitionByRange(*sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    with_partition_id = ordered.select(
        F.spark_partition_id(), "doc_id", sanitize_text("text")
    )
    blocks = with_partition_id.toDF("part", "doc_id", "text").mapInArrow(
        encode_partition, BLOCKS_SCHEMA
    )
    blocks.write.options(**_ROW_GROUP_OPTIONS).parquet(
        f"{path}/blocks", compression="uncompressed"
    )

    n_tokens = F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda total, size: total + size
    )
    range_aggs = _id_range_aggregates(
        F.element_at("doc_ids", 1), F.element_at("doc_ids", -1)
    )
    written_blocks = _read(docs.sparkSession, path, "blocks", BLOCKS_SCHEMA)
    parts = _with_overlap_flag(
        written_blocks.groupBy("part").agg(F.sum(n_tokens).alias("size"), *range_aggs)
    )
    if in_id_ranges and not parts.filter("overlaps").isEmpty():
        raise ValueError(
            "the partitions of the documents are not disjoint ranges of ids"
        )
    part_start = F.sum("size").over(Window.orderBy("first", "part")) - F.col("size")
    parts.select("part", part_start.alias("part_start")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode and verify every block; a corrupt block fails the job.

    Returns one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens``,
    ``ids_crc32`` (over its ids as little-endian 32-bit integers) and, if ``with_ids``, the ``ids``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, coded in zip(*batch.columns):
                ids = decode_block(coded.as_py())
                offsets = sizes_to_offsets(lengths.values.to_numpy())
                columns = {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids_crc32": pa.array(
                        map(checksum, np.split(ids, offsets[1:-1])), pa.int64()
                    ),
                }
                yield pa.record_batch(
                    columns | ({"ids": to_lists(ids, offsets)} if with_ids else {})
                )

    blocks = _read(spark, path, "blocks", BLOCKS_SCHEMA)
    parts = _read(spark, path, "parts", PARTS_SCHEMA)
    blocks_with_start = lookup_join(blocks, parts, ["part"], "inner").select(
        (F.col("part_start") + F.col("offset")).alias("start"),
        "doc_ids",
        "lengths",
        "coded",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return blocks_with_start.mapInArrow(
        decode_partition, schema + (", ids array<int>" if with_ids else "")
    )


def _id_range_aggregates(
    first_id: Column | str, last_id: Column | str
) -> tuple[Column, Column]:
    # Wrap ids in arrays so that min and max treat null as the lowest value instead of skipping it.
    return F.min(F.array(first_id)).alias("first"), F.max(F.array(last_id)).alias(
        "last"
    )


def _with_overlap_flag(id_ranges: DataFrame) -> DataFrame:
    """Flag each range that ``overlaps`` the previous one. The window has one row per partition."""
    previous_last = F.lag("last").over(Window.orderBy("first", "part"))
    return id_ranges.withColumn("overlaps", previous_last >= F.col("first"))


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet((Location(spark, path) / table).pattern)
