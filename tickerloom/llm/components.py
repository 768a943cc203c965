"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import adaptive_skew_join
from tickerloom.workspace import materialize_with_stats, materialize_coalesced

_BATCHES_PER_CHUNK = 50


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable id, omitting the root itself.

    ``links`` is an edge list with two id columns. The number of iterations grows with the logarithm
    of the component size, and each iteration is checkpointed. After each one, every task contracts
    its own partition of the edges; no task needs all the neighbors of a node.
    """
    endpoints = [fn(*links.columns).cast("bigint") for fn in (F.greatest, F.least)]
    edges = materialize_coalesced(links.select(*endpoints).toDF("node", "component"))
    n_tasks = edges.count() // links_per_task + 1
    for step in cycle((_large_star, _small_star)):
        unique_edges = (
            edges.filter(F.col("node") != F.col("component"))
            .distinct()
            .coalesce(n_tasks)
        )
        stars = unique_edges.mapInArrow(
            _contract_local_components, "node bigint, component bigint"
        )
        edges = materialize_with_stats(stars)
        if _is_star_forest(edges):
            return edges
        edges = step(edges)


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edge batches with a star forest that has the same connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (
            (edge_roots := roots[endpoints.reshape(2, -1)])[0] != edge_roots[1]
        ).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while ((next_roots := roots[roots]) != roots).any():
                roots = next_roots
        stars = pa.record_batch({"node": nodes, "component": nodes[roots]})
        yield stars.filter(nodes != nodes[roots])


def _with_min_neighbor(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``, the minimum id among each edge's ``join_key`` endpoint and its neighbors."""
    min_ids = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("component").alias("lowest")
    )
    joined = adaptive_skew_join(edges, min_ids, join_key, "left")
    return joined.withColumn("lowest", F.coalesce("lowest", join_key))


def _large_star(edges: DataFrame) -> DataFrame:
    edges_with_min = _with_min_neighbor(edges, "component")
    return edges_with_min.select("node", F.col("lowest").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("node", "component")).alias("node")
    return (
        _with_min_neighbor(edges, "node")
        .select(endpoints, "lowest")
        .toDF(*edges.columns)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "component")))
    degrees = endpoints.groupBy("col").agg(
        F.min("pos").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
