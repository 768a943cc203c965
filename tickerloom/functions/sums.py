"""Executor-side aggregation of long vectors of per-batch partial sums."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Vectors are split into blocks so that many tasks can aggregate them in parallel.
BLOCKS_DDL = "start bigint, sums array<double>"
_BLOCK_LENGTH = 4096

# A term function takes either a batch or each chunk from a preprocessor shared by all terms.
TermFunction = Callable[[Any], np.ndarray]
BatchPreprocessor = Callable[[pa.RecordBatch], Iterable]


def task_sums(
    batches: Iterator[pa.RecordBatch],
    terms: Sequence[TermFunction],
    prepare: BatchPreprocessor | None = None,
) -> Iterator[pa.RecordBatch]:
    """Concatenate the vectors from ``terms``, sum across batches and yield the result in blocks."""
    non_empty = filter(len, batches)
    chunks = chain.from_iterable(map(prepare, non_empty)) if prepare else non_empty
    total = sum(np.concatenate([term(chunk) for term in terms]) for chunk in chunks)
    if np.ndim(total):
        starts = range(0, len(total), _BLOCK_LENGTH)
        yield pa.record_batch({"start": starts, "sums": np.split(total, starts[1:])})


def added_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum blocks grouped by ``start`` offset and yield them in ascending order."""
    totals = {}
    for batch in batches:
        for start, block in zip(batch["start"].to_pylist(), batch["sums"]):
            totals[start] = totals.get(start, 0) + block.values.to_numpy()
    if starts := sorted(totals):
        yield pa.record_batch(
            {"start": starts, "sums": [totals[start] for start in starts]}
        )
