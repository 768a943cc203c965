"""Exponential smoothing, the only indicator step that a window frame cannot express exactly.

This code runs on executors, on bars that Spark has partitioned by ticker and sorted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

EMA_COLUMNS = ("ema12", "ema26", "avg_gain", "avg_loss", "macd_sig")
# An optional struct column with one field per EMA; see ``ExponentialSmoother.extend``.
SEEDS_COLUMN = "_seeds"


@dataclass
class ExponentialSmoother:
    """Incrementally computes the EMAs for MACD and RSI, with ``alpha = 1 / (1 + mass)``.

    The only state between batches is the last close and, per series, the last EMA value and the
    number of trailing null inputs, over which that value's weight continues to decay.
    """

    masses: Mapping[str, float]
    last_close: float = np.nan
    levels: list[float] = field(default_factory=lambda: [np.nan] * len(EMA_COLUMNS))
    nulls_since: list[int] = field(default_factory=lambda: [0] * len(EMA_COLUMNS))

    def extend(
        self,
        close: np.ndarray,
        ticker_ids: np.ndarray,
        seeds: pa.StructArray | None = None,
    ) -> dict[str, np.ndarray]:
        """Compute ``EMA_COLUMNS`` for the next batch of closing prices.

        ``ticker_ids`` must be ascending, with 0 denoting the last ticker of the previous batch.

        Where a row has ``seeds``, they replace the series' inputs. A series starts at its first
        non-null input, so seeding a stored EMA value, with nulls before it, resumes from that value.
        """
        is_same_ticker = np.diff(ticker_ids, prepend=0) == 0
        change = np.where(
            is_same_ticker, np.diff(close, prepend=self.last_close), np.nan
        )
        self.last_close = float(close[-1])

        def smooth(name: str, values: np.ndarray) -> np.ndarray:
            if seeds is not None:
                values = np.where(seeds.is_valid(), seeds.field(name), values)
            return self._continued(name, values, ticker_ids)

        fast = smooth("ema12", close)
        slow = smooth("ema26", close)
        gain = smooth("avg_gain", np.maximum(change, 0))
        loss = smooth("avg_loss", np.abs(np.minimum(change, 0)))
        return dict(
            zip(EMA_COLUMNS, (fast, slow, gain, loss, smooth("macd_sig", fast - slow)))
        )

    def _continued(
        self, name: str, values: np.ndarray, ticker_ids: np.ndarray
    ) -> np.ndarray:
        i = EMA_COLUMNS.index(name)
        # Prepend the last EMA value and the trailing nulls to resume the recurrence exactly.
        inputs = np.concatenate(
            [[self.levels[i]], np.full(self.nulls_since[i], np.nan), values]
        )
        series = pd.Series(inputs)
        if ticker_ids[-1] > 0:
            series = series.groupby(np.pad(ticker_ids, (len(inputs) - len(values), 0)))
        smoothed = series.ewm(com=self.masses[name], adjust=False).mean().to_numpy()
        self.levels[i] = float(smoothed[-1])
        self.nulls_since[i] = int(np.argmax(~np.isnan(inputs[::-1])))
        return smoothed[-len(values) :]


def smooth_partition(
    batches: Iterator[pa.RecordBatch], masses: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Append ``EMA_COLUMNS`` to bars sorted by ticker and date, one Arrow batch at a time."""
    smoother = ExponentialSmoother(masses)
    last_ticker = None
    for bars in filter(len, batches):
        tickers = bars["ticker"]
        ticker_ids = tickers.dictionary_encode("encode").indices.to_numpy()
        ticker_ids = ticker_ids + (tickers[0].as_py() != last_ticker)
        last_ticker = tickers[-1].as_py()
        close = bars["close"].to_numpy(zero_copy_only=False).astype(float)
        seeds = bars[SEEDS_COLUMN] if SEEDS_COLUMN in bars.column_names else None
        for name, values in smoother.extend(close, ticker_ids, seeds).items():
            bars = bars.append_column(name, pa.array(values, from_pandas=True))
        yield bars
