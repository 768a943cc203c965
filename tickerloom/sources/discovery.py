"""Incremental file discovery that avoids joining a full directory listing to all ingested paths.

A folder's digest is the XOR of its file path hashes. The digests stored by successive loads thus
combine into the digest of everything ingested, and only folders whose digest differs are checked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import lookup_join
from tickerloom.workspace import materialize


def _parent_path() -> Column:
    return F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("parent")


def compute_folder_digests(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``digest`` of each immediate parent folder of ``files``."""
    digest = F.bit_xor(F.xxhash64("path"))
    return files.groupBy(_parent_path()).agg(digest).toDF("path", "digest")


def find_new_files(
    files: DataFrame, seen_digests: DataFrame, seen_paths: DataFrame
) -> DataFrame:
    """Return the ``files`` not in ``seen_paths``, which is scanned only if a folder has changed."""
    changed = materialize(
        compute_folder_digests(files)
        .union(seen_digests)
        .groupBy(F.col("path").alias("parent"))
        .agg(F.bit_xor("digest").alias("difference"))
        .filter(F.col("difference") != 0)
    )
    if changed.isEmpty():
        return files.limit(0)
    candidates, seen = (
        lookup_join(
            paths.select("*", _parent_path()),
            changed,
            ["parent"],
            "left_semi",
            ["path"],
        )
        for paths in (files, seen_paths)
    )
    return candidates.join(seen, "path", "left_anti").select(files.columns)
