"""Rolling means and standard deviations, computed on executors over partitioned, sorted bars.

Spark re-aggregates a sliding window frame for every row. This module applies the same operations in
the same order, vectorized over a batch, so results match Spark's window functions bit for bit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ROLLING_COLUMNS = ("ma20", "std20", "atr14")


def with_moving_figures(
    batches: Iterator[pa.RecordBatch], band: int, average_range: int
) -> Iterator[pa.RecordBatch]:
    """Append ``ROLLING_COLUMNS`` to bars sorted by ticker and date.

    Only one batch and one lookback window are held in memory.
    """
    lookback = []
    for bars in filter(len, batches):
        prices = bars.select(["ticker", "high", "low", "close"])
        (combined,) = (
            pa.Table.from_batches([*lookback, prices]).combine_chunks().to_batches()
        )
        lookback = [combined[-max(band, average_range) :]]
        for name, values in zip(
            ROLLING_COLUMNS, _compute_rolling_stats(combined, band, average_range)
        ):
            bars = bars.append_column(name, values[-len(bars) :])
        yield bars


def _compute_rolling_stats(
    bars: pa.RecordBatch, band: int, average_range: int
) -> list[pa.Array]:
    ticker_ids = bars["ticker"].dictionary_encode("encode").indices.to_numpy()
    closes, missing_close = _sliding_windows(bars["close"], ticker_ids, band)
    ranges, missing_range = _sliding_windows(
        pc.subtract(bars["high"], bars["low"]), ticker_ids, average_range
    )
    with np.errstate(all="ignore"):
        return [
            pa.array(sum(closes) / band, mask=missing_close),
            pa.array(_sample_stddev(closes), mask=missing_close),
            pa.array(sum(ranges) / average_range, mask=missing_range),
        ]


def _sliding_windows(
    values: pa.Array, ticker_ids: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's last ``size`` values as a column, and a mask of incomplete windows.

    A window is incomplete if it contains a null or extends before the ticker's first row.
    """

    def build_windows(column: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            np.pad(column, (size - 1, 0), constant_values=-1), len(column)
        )

    masked_ticker_ids = np.where(values.is_valid(), ticker_ids, -1)
    float_values = values.to_numpy(zero_copy_only=False).astype(float)
    return build_windows(float_values), (
        build_windows(masked_ticker_ids) != ticker_ids
    ).any(axis=0)


def _sample_stddev(windows: np.ndarray) -> np.ndarray:
    """Compute the sample standard deviation with Welford's algorithm (exactly 0 for equal values)."""
    means, sum_squares = np.zeros((2, windows.shape[1]))
    for n, values in enumerate(windows, 1):
        delta = values - means
        step = delta / n
        means += step
        sum_squares += delta * (delta - step)
    return np.sqrt(sum_squares / (len(windows) - 1))
