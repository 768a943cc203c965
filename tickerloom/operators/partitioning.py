"""Skew-resistant joins, ranking and running sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.workspace import materialize, materialize_coalesced, get_stored_bytes

BROADCAST_BYTES = 32 * 1024 * 1024
# Key frequencies are not known up front for a stream, so every key gets this many salts.
STREAM_SALTS = 32
# Salts hash to arbitrary tasks, so several small buckets balance better than one task-sized bucket.
_SALTS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the per-row broadcast size of the given columns, in bytes."""
    return F.octet_length(F.to_csv(F.struct(*columns))) + _ROW_OVERHEAD_BYTES


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df`` from its rows rather than its file sizes."""
    return df.agg(F.sum(estimate_row_bytes("*"))).first()[0] or 0


def fits_size_limit(df: DataFrame, limit: int) -> bool:
    """Check whether ``df`` is at most ``limit`` bytes, skipping the scan if its files are larger."""
    return (get_stored_bytes(df) or 0) <= limit and measure_size_bytes(df) <= limit


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table of any size (inner, left, semi or anti).

    The lookup is broadcast if its size is at most ``broadcast_bytes``. Otherwise this falls back
    to ``salted_join``. Omit ``spread_by`` to fall back to a plain join if keys cannot be skewed.
    """
    if fits_size_limit(lookup, broadcast_bytes):
        return rows.join(F.broadcast(lookup), list(on), how)
    if not spread_by:
        return rows.join(lookup, list(on), how)
    return salted_join(rows, lookup, on, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join, salting hot keys with a hash of ``spread_by``.

    Only the lookup rows for hot keys are replicated, once per salt.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in on]
    ).alias("_key")
    hot_keys = None if rows.isStreaming else _find_hot_keys(rows, key_hash)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_salts", F.lit(STREAM_SALTS).cast("bigint"))
        joined = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        return joined.fillna(1, ["_salts"]).drop("_key")

    row_salt = F.pmod(F.xxhash64(*spread_by), "_salts")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_rows = with_salt_count(rows).withColumn("_salt", row_salt).drop("_salts")
    replicated_lookup = (
        with_salt_count(lookup).withColumn("_salt", exploded_salts).drop("_salts")
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def adaptive_skew_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Materialize a shuffle join, letting AQE split the skewed partitions of ``rows``.

    AQE only does so if both sides are shuffled solely for the join and nothing downstream relies on
    the partitioning. The lookup and the result are therefore checkpointed, and ``rows`` must not
    already be partitioned by the join key. Neither side is measured or broadcast.
    """
    return materialize_coalesced(
        rows.join(materialize_coalesced(lookup).hint("merge"), on, how)
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of each key with more rows than the average partition.

    There are fewer such keys than shuffle partitions, so the result is safe to broadcast.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(rows.groupBy(key_hash).count())
    skew_ratio = (
        F.col("count") * n_partitions / (key_counts.agg(F.sum("count")).first()[0] or 1)
    )
    return key_counts.filter(skew_ratio > 1).select(
        "_key", F.ceil(skew_ratio * _SALTS_PER_TASK).alias("_salts")
    )


def with_running_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add inclusive running sums per group, without requiring a group to fit in one partition.

    Rows are range-partitioned into slices of similar size. Each slice is summed independently, then
    offset by the totals of the preceding slices in its group. ``order_by`` must not produce ties.
    """
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.struct(*group_by, F.spark_partition_id().alias("_number"))
        )
    )
    offset_window = (
        Window.partitionBy(*[F.col("_slice")[name] for name in group_by])
        .orderBy("_slice._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = partitioned.groupBy("_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    offset = F.struct(*[F.sum(name).over(offset_window).alias(name) for name in sums])
    offsets = slice_totals.select("_slice", offset.alias("_offset"))
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(expr).over(running_window)
        + F.coalesce(F.col("_offset")[name], F.lit(0))
        for name, expr in sums.items()
    }
    return (
        partitioned.join(offsets, "_slice")
        .withColumns(running_sums)
        .drop("_slice", "_offset")
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each partition before the
    shuffle. Larger limits are ranked with ``with_running_sums`` instead.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        ranked = rows.withColumn(rank_col, row_number)
    else:
        ranked = with_running_sums(rows, group_by, order_by, {rank_col: F.lit(1)})
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    After ``withColumns``, Spark pushes a filter below the projection by duplicating the expression.
    Using a generator blocks that predicate pushdown.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))
