"""List and read directory trees on the executors.

Spark's built-in file sources list in a single process, and skip empty files and names that start
with ``_`` or ``.``. Archives contain such files, so tasks use Arrow's file systems instead: a
directory mounted on every executor, HDFS, S3, Google Cloud Storage or Azure.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.byte_ranges import read_lines_in_range
from tickerloom.functions.shipping import register_pickle_by_value
from tickerloom.sources.pieces import estimate_num_tasks
from tickerloom.storage import Location
from tickerloom.workspace import materialize, create_local_df

register_pickle_by_value(__name__)

_ENTRY_SCHEMA = "path string, is_folder boolean, size bigint, modified_at timestamp_ntz"
_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class FileTree:
    """A directory tree in which every ``path`` is relative to ``root``."""

    spark: SparkSession
    root: str

    def entries(self, *directories: str) -> DataFrame:
        """List ``path, is_folder, size, modified_at`` for each existing directory's children."""
        return self._children(
            create_local_df(self.spark, zip(directories), "path string")
        )

    def files_below(self, directories: DataFrame) -> DataFrame:
        """List files recursively with the ``entries`` schema, repartitioning at each level."""
        levels = []
        while not levels or not directories.isEmpty():
            n_partitions = self.spark.sparkContext.defaultParallelism
            levels.append(
                self._children(
                    directories.select("path").repartition(n_partitions, "path")
                )
            )
            directories = levels[-1].filter("is_folder")
        return reduce(DataFrame.union, levels).filter(~F.col("is_folder"))

    def read(self, files: DataFrame) -> DataFrame:
        """Read each file into a binary ``content`` column."""
        full_ranges = files.withColumns({"start": F.lit(0), "stop": F.col("size")})
        return self.read_ranges(full_ranges).drop("start", "stop")

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read the lines of ``path`` starting in byte range ``[start, stop)`` into ``content``."""
        schema = ranges.withColumn("content", F.lit(b"")).schema
        repartitioned_df = ranges.repartition(
            estimate_num_tasks(ranges), "path", "start"
        )
        return repartitioned_df.mapInArrow(partial(_read, self._uri()), schema)

    def _children(self, directories: DataFrame) -> DataFrame:
        return materialize(
            directories.mapInArrow(
                partial(_list_directories, self._uri()), _ENTRY_SCHEMA
            )
        )

    def _uri(self) -> str:
        scheme, _, path = str(Location(self.spark, self.root)).partition(":")
        if scheme == "file":
            return path
        return (
            f"{'s3' if scheme.startswith('s3') else scheme}:{quote(path, safe='/:@')}"
        )


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, root = (
        (fs.LocalFileSystem(), uri) if uri[0] == "/" else fs.FileSystem.from_uri(uri)
    )
    return filesystem, f"{root.rstrip('/')}/"


def _list_directories(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open(uri)
    for batch in batches:
        for directory in batch["path"].to_pylist():
            if filesystem.get_file_info(root + directory).type != fs.FileType.Directory:
                continue
            entries = [
                (
                    info.path[len(root) :],
                    not info.is_file,
                    info.size,
                    (info.mtime_ns or 0) // 1000,
                )
                for info in filesystem.get_file_info(fs.FileSelector(root + directory))
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            fields = {"path": "string", "is_folder": "bool", "size": "int64"}
            entry_type = pa.struct({**fields, "modified_at": pa.timestamp("us")})
            yield pa.RecordBatch.from_struct_array(pa.array(entries, entry_type))


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, byte_range in enumerate(
            batch.select(["path", "start", "stop"]).to_pylist(), 1
        ):
            with filesystem.open_input_file(root + byte_range["path"]) as file:
                contents.append(
                    read_lines_in_range(file, byte_range["start"], byte_range["stop"])
                )
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                batch_slice = batch[rows_read - len(contents) : rows_read]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
