"""Compute indicators incrementally, keeping each ticker's most recent bars (its tail) as state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators import indicators
from tickerloom.operators.bars import deduplicate_bars
from tickerloom.schemas import BAR_KEY, BAR_KEY_DDL, PRICE_FEATURES, PRICE_FEATURES_DDL
from tickerloom.settings import IndicatorPeriods
from tickerloom.storage import Location
from tickerloom.streaming import running
from tickerloom.workspace import materialized_for_now, create_local_df


def start_indicator_stream(
    bars: DataFrame,
    path: str,
    checkpoint: str,
    periods: IndicatorPeriods = IndicatorPeriods(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the eight price features for incoming bars, matching the batch operator's output.

    A ticker's bars must arrive in date order across batches. A bar on or before the ticker's last
    date is dropped as a duplicate, so written rows are immutable; use ``IndicatorStore.refresh``
    for corrections. State never expires, so a halted ticker can resume after a gap of any length.

    Each batch writes its tails to ``checkpoint/tails``. Only the last two snapshots are needed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        prev_state_dir, next_state_dir = (
            Location(spark, checkpoint) / f"tails/{n}" for n in (batch_id - 1, batch_id)
        )
        if batch_id == 0:
            tails = create_local_df(spark, [], indicators.TAIL_DDL)
        else:
            tails = spark.read.schema(indicators.TAIL_DDL).parquet(
                prev_state_dir.pattern
            )
        extended_df = indicators.extend_features(
            tails, deduplicate_bars(batch_df), periods
        )
        with materialized_for_now(extended_df) as materialized_df:
            features = materialized_df.filter("is_new").select(
                *BAR_KEY, *PRICE_FEATURES
            )
            running.write_if_absent(
                features, Location(spark, path) / f"batch={batch_id}"
            )
            running.write_if_absent(
                indicators.extract_tails(materialized_df), next_state_dir
            )

    return running.start_foreach_batch(
        bars.select(*indicators.INPUT_COLUMNS),
        process_batch,
        checkpoint,
        trigger_interval,
    )


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Read the indicators written by ``start_indicator_stream``."""
    return running.read_batches(spark, path, f"{BAR_KEY_DDL}, {PRICE_FEATURES_DDL}")
