"""Maintain a live panel from bar and article streams, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.times import DateLike
from tickerloom.operators import feed, news_features
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import (
    BAR_KEY,
    BAR_KEY_DDL,
    BAR_VALUES_DDL,
    NEWS_FEATURES,
    NEWS_FEATURES_DDL,
)
from tickerloom.settings import MARKET_CLOSE
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.streaming import running
from tickerloom.streaming.bars import later_fetch


class LivePanelStore(KeyedTable):
    """The latest bar and aggregated news features per ticker and date.

    News-only rows are stored, but excluded from ``panel`` until their bar arrives.
    """

    schema = f"{BAR_KEY_DDL}, {BAR_VALUES_DDL}, {NEWS_FEATURES_DDL}, fetch_id bigint, n_articles bigint"
    key = BAR_KEY

    def panel(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        rows_with_bar = self.read(start, end).filter(F.col("fetch_id").isNotNull())
        return rows_with_bar.drop("fetch_id", "n_articles")


def start_panel_stream(
    feed_df: DataFrame,
    articles: DataFrame,
    lexicon: Lexicon,
    table: LivePanelStore,
    checkpoint: str,
    market_close: str = MARKET_CLOSE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of bars and articles into the panel.

    A stream-stream outer join would require a watermark and could not update emitted rows, so the
    two streams are unioned in a single query and merged in the table.
    """
    article_texts = articles.select("ticker", "date_time", "title", "body")
    combined_df = feed_df.select(*feed.FEED_COLUMNS).unionByName(
        article_texts, allowMissingColumns=True
    )

    def reduce_batch(batch_df: DataFrame) -> DataFrame:
        # Bars have a null date_time and articles a null date, so each step skips the other's rows.
        daily_features = news_features.mergeable_features(
            batch_df, lexicon, market_close
        )
        joined_df = feed.latest_valid_bars(batch_df).join(
            daily_features, BAR_KEY, "full"
        )
        return joined_df.fillna(0, [*NEWS_FEATURES, "n_articles"])

    def merge(stored: Column, incoming: Column) -> dict[str, Column]:
        return later_fetch(stored, incoming) | news_features.pooled(stored, incoming)

    return running.start_merge_stream(
        combined_df, reduce_batch, table, merge, checkpoint, trigger_interval
    )
