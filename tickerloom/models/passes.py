"""Run multiple iterative solvers on one DataFrame, sharing each pass over the data.

A solver is a generator that yields an aggregation request, receives the sums over all rows, and
eventually returns its result. Each pass is a single Spark job that returns only sums, so it is safe
to retry. The total number of passes is determined by the slowest solver.
"""

from collections.abc import Generator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.sums import (
    BLOCKS_DDL,
    BatchPreprocessor,
    TermFunction,
    added_up,
    task_sums,
)

# Above this many values, partial sums are pre-aggregated on the executors before being collected.
MAX_COLLECTED_VALUES = 4 << 20

T = TypeVar("T")


class AggregationRequest(NamedTuple):
    """Vectors to sum: ``term`` returns a batch's concatenated partial sums, of lengths ``sizes``."""

    term: TermFunction
    sizes: Sequence[int]


Solver = Generator[AggregationRequest, list[np.ndarray], T]


def run_solvers(
    df: DataFrame,
    solvers: Sequence[Solver[T]],
    prepare: BatchPreprocessor | None = None,
) -> list[T]:
    """Return each solver's result. ``df`` is scanned on every pass, so it should be materialized."""
    n_partitions = df.rdd.getNumPartitions()
    results = [None] * len(solvers)
    responses = dict.fromkeys(range(len(solvers)))
    while True:
        requests = {}
        for index, response in responses.items():
            try:
                requests[index] = solvers[index].send(response)
            except StopIteration as stop:
                results[index] = stop.value
        if not requests:
            return results
        responses = dict(
            zip(requests, _run_pass(df, n_partitions, list(requests.values()), prepare))
        )


def _run_pass(
    df: DataFrame,
    n_partitions: int,
    requests: Sequence[AggregationRequest],
    prepare: BatchPreprocessor | None,
) -> list[list[np.ndarray]]:
    end_offsets = np.cumsum([size for request in requests for size in request.sizes])
    terms = [request.term for request in requests]
    blocks = df.mapInArrow(partial(task_sums, terms=terms, prepare=prepare), BLOCKS_DDL)
    if (n_salts := max(1, MAX_COLLECTED_VALUES // int(end_offsets[-1]))) < n_partitions:
        salted = blocks.withColumn("copy", F.spark_partition_id() % n_salts)
        blocks = salted.repartition("start", "copy").mapInArrow(added_up, BLOCKS_DDL)
    total = np.zeros(end_offsets[-1])
    for batch in added_up(blocks.toArrow().to_batches()):
        total += batch["sums"].flatten().to_numpy()
    vectors = iter(np.split(total, end_offsets[:-1]))
    return [[next(vectors) for _ in request.sizes] for request in requests]
