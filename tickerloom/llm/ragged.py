"""Ragged array utilities: variable-length lists stored as a flat array plus start offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd 64-bit multiplier used in Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_lists(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value=0
) -> np.ndarray:
    """Reduce each list to a single value, using ``fill_value`` for empty lists."""
    non_empty = np.diff(offsets) > 0
    result = np.full((len(non_empty), *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = reducer.reduceat(values, offsets[:-1][non_empty])
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct pairs in ascending order with their counts. Values must be below 2**31."""
    packed = np.sort(first.astype(np.int64, copy=False) << 32 | second)
    offsets = run_offsets(packed)
    pairs = packed[offsets[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF, np.diff(offsets)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def stir(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix the next value of each sequence into its 64-bit hash state."""
    state = (state ^ values) * GOLDEN_RATIO_64
    return state ^ state >> np.uint64(29)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
