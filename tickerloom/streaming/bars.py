"""Maintain the latest bar per ticker and date from a feed whose updates may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators import feed
from tickerloom.schemas import BAR_KEY, BAR_KEY_DDL, BAR_VALUES, BAR_VALUES_DDL
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.sinks.stores import QuarantineStore
from tickerloom.streaming import running


class LatestBarStore(KeyedTable):
    """The latest valid bars, each with its source ``fetch_id``."""

    schema = f"{BAR_KEY_DDL}, {BAR_VALUES_DDL}, fetch_id bigint"
    key = BAR_KEY


def later_fetch(stored: Column, incoming: Column) -> dict[str, Column]:
    """Return the bar columns of the row with the higher ``fetch_id``; a null ID means no bar."""
    is_newer = stored["fetch_id"].isNull() | (incoming["fetch_id"] > stored["fetch_id"])
    latest = F.when(is_newer, incoming).otherwise(stored)
    return {name: latest[name] for name in (*BAR_VALUES, "fetch_id")}


def start_latest_bars_stream(
    feed_df: DataFrame,
    table: LatestBarStore,
    quarantine: QuarantineStore,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Quarantine invalid rows and upsert valid ones per micro-batch. Both steps are idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = feed.with_validation_errors(batch_df).filter(
            F.col("problem").isNotNull()
        )
        quarantine.upsert(invalid_df.dropDuplicates(["fetch_id"]), known_unique=True)
        table.upsert(feed.latest_valid_bars(batch_df), later_fetch, known_unique=True)

    return running.start_foreach_batch(
        feed_df, process_batch, checkpoint, trigger_interval
    )
