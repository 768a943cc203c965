"""Persisted tables and their merge logic.

All updates are idempotent: reapplying the same batch leaves the table unchanged.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import differs
from tickerloom.functions.times import DateLike, timestamp_ntz_literal
from tickerloom.operators import feed, indicators, news_features
from tickerloom.operators.bars import join_ticker_days, deduplicate_bars
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import (
    BAR_KEY,
    BAR_KEY_DDL,
    BAR_VALUES_DDL,
    NEWS_FEATURES,
    NEWS_FEATURES_DDL,
    PRICE_FEATURES_DDL,
    TABLE_SCHEMAS,
)
from tickerloom.settings import MARKET_CLOSE, STRATEGY, IndicatorPeriods
from tickerloom.sinks.keyed_table import KeyedTable, CommitMarkers, is_different
from tickerloom.workspace import materialize

SENTIMENT_FEATURES = ("sent_mean", "sent_pos_ratio", "sent_std")
# How far before a change to search for stored state to resume from. Affects performance only.
_RESUME_LOOKBACK = timedelta(days=45)


def _any_column_differs(left: Column, right: Column, names: Sequence[str]) -> Column:
    return reduce(or_, (differs(left[name], right[name]) for name in names))


def _find_changed_rows(existing: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    """Return ticker-days whose features differ, with the values in ``old`` and ``new`` structs."""
    join_sides = [
        df.select(*BAR_KEY, F.struct(*NEWS_FEATURES).alias(side))
        for df, side in ((existing, "old"), (incoming, "new"))
    ]
    is_changed = _any_column_differs(F.col("old"), F.col("new"), NEWS_FEATURES)
    return materialize(join_ticker_days(*join_sides, how).filter(is_changed))


def _with_updated_at(changed: DataFrame, run_time: datetime | str) -> DataFrame:
    return changed.select(
        *BAR_KEY, "new.*", timestamp_ntz_literal(run_time).alias("updated_at")
    )


class NewsFeatureStore(KeyedTable):
    """Daily news features, with a last-updated timestamp per row."""

    schema = f"{BAR_KEY_DDL}, {NEWS_FEATURES_DDL}, updated_at timestamp_ntz"
    key = BAR_KEY

    def update(
        self,
        features: DataFrame,
        run_time: datetime | str,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Upsert new and changed rows, setting ``updated_at``. Missing feature columns become 0."""
        defaults = {
            name: F.lit(0) for name in NEWS_FEATURES if name not in features.columns
        }
        updates = features.withColumns(
            {**defaults, "updated_at": timestamp_ntz_literal(run_time)}
        )
        self.upsert(
            updates,
            only_if=lambda old, new: _any_column_differs(old, new, NEWS_FEATURES),
            marks=marks,
        )

    def revise(
        self, keys: DataFrame, features: DataFrame, run_time: datetime | str
    ) -> DataFrame:
        """Replace the ticker-days in ``keys`` with ``features``, deleting any with no replacement.

        Returns the modified keys, with ``change`` set to ``added``, ``removed`` or ``changed``.
        """
        dates = [day for (day,) in keys.select("date").distinct().collect()]
        existing = join_ticker_days(self.read_dates(dates), keys, "left_semi")
        changed = _find_changed_rows(existing, features, "full")
        old = F.col("old")
        new = F.col("new")
        updates = _with_updated_at(changed.filter(new.isNotNull()), run_time)
        if dates := [day for (day,) in changed.select("date").distinct().collect()]:
            self.rewrite_dates(
                dates,
                lambda rows: join_ticker_days(rows, changed, "left_anti").union(
                    updates
                ),
            )
        change = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
        )
        return changed.select(*BAR_KEY, change.alias("change"))

    def rescore(
        self,
        articles: DataFrame,
        lexicon: Lexicon,
        run_time: datetime | str,
        market_close: str = MARKET_CLOSE,
    ) -> DataFrame:
        """Apply a revised lexicon to the stored ticker-days, upserting only those that change.

        Returns the ticker-days whose sentiment changed, with their ``old_`` and ``new_`` values.
        """
        rescored = news_features.daily_features(articles, lexicon, market_close)
        changed = _find_changed_rows(self.read(), rescored, "inner")
        old = F.col("old")
        new = F.col("new")
        self.upsert(_with_updated_at(changed, run_time), known_unique=True)
        diff_cols = [
            F.col(side)[n].alias(f"{side}_{n}")
            for n in SENTIMENT_FEATURES
            for side in ("old", "new")
        ]
        return changed.filter(_any_column_differs(old, new, SENTIMENT_FEATURES)).select(
            *BAR_KEY, *diff_cols
        )


class SignalStore(KeyedTable):
    """Stock picks per strategy and date, with the time each was first inserted."""

    schema = TABLE_SCHEMAS["signals"]
    key = ("date", "strategy", "ticker")

    def publish(
        self,
        buy_lists: DataFrame,
        run_time: datetime | str,
        strategy: str = STRATEGY,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Upsert new and changed picks. Existing picks absent from the batch are retained."""
        metadata_cols = {
            "strategy": F.lit(strategy),
            "created_at": timestamp_ntz_literal(run_time),
        }
        if "model_id" not in buy_lists.columns:
            metadata_cols["model_id"] = F.lit(None)
        self.upsert(
            buy_lists.withColumns(metadata_cols),
            lambda existing, incoming: {"created_at": existing["created_at"]},
            lambda *versions: is_different(
                *(row.dropFields("created_at") for row in versions)
            ),
            marks,
        )

    def picks(self, day: DateLike, strategy: str = STRATEGY) -> DataFrame:
        """Read one buy list. Scans one partition, whose files are sorted by date and strategy."""
        return self.read(day, day).filter(F.col("strategy") == strategy)


class ScoreStore(KeyedTable):
    """Each strategy's predicted probability per ticker, whether or not it was picked."""

    schema = f"{BAR_KEY_DDL}, strategy string, y int, pred_prob double"
    key = ("date", "strategy", "ticker")


class QuarantineStore(KeyedTable):
    """Feed rows that failed validation, with the reason in ``problem``."""

    schema = f"{TABLE_SCHEMAS['feed_bars']}, problem string"
    key = ("fetch_id",)
    date_column = "fetched_at"


class PriceStore(KeyedTable):
    """The price history, with the ``source`` of each bar."""

    schema = f"{BAR_KEY_DDL}, {BAR_VALUES_DDL}, source string"
    key = BAR_KEY

    def load(self, bars: DataFrame, source: str) -> None:
        """Deduplicate and upsert bars. Rows with the same ticker and date must be identical."""
        rows = deduplicate_bars(bars).withColumn("source", F.lit(source))
        self.upsert(
            rows, only_if=is_different, marks={f"loaded {source}": 1}, known_unique=True
        )

    def has_loaded(self, source: str) -> bool:
        return f"loaded {source}" in self.marks()

    def merge_feed(
        self, feed_bars: DataFrame, quarantine: QuarantineStore
    ) -> DataFrame:
        """Upsert the bars that pass validation and quarantine all other rows.

        Returns the accepted bars, for ``IndicatorStore.refresh``.
        """
        validated = materialize(feed.validate(feed_bars))
        accepted = validated.filter(F.col("problem").isNull())
        for store, rows in (
            (quarantine, validated.filter(F.col("problem").isNotNull())),
            (self, accepted.withColumn("source", F.lit("feed"))),
        ):
            store.upsert(rows, only_if=is_different, known_unique=True)
        return accepted


class IndicatorStore(KeyedTable):
    """The eight price features of every bar, with the state needed for incremental updates."""

    schema = f"{BAR_KEY_DDL}, {PRICE_FEATURES_DDL}, resume {indicators.RESUME_TYPE}"
    key = BAR_KEY

    def features(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        return self.read(start, end).drop("resume")

    def rebuild(
        self, bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
    ) -> None:
        """Compute and upsert features for all ``bars``, which must be unique by ticker and date."""
        rows = indicators.with_resumable_features(
            bars.select(*indicators.INPUT_COLUMNS), periods
        )
        self.upsert(rows, known_unique=True)

    def refresh(
        self,
        prices: PriceStore,
        changed: DataFrame,
        periods: IndicatorPeriods = IndicatorPeriods(),
    ) -> None:
        """Incrementally update features for the ``changed`` (new or corrected) bars in ``prices``.

        Only rows from each ticker's earliest change onward are upserted. Computation resumes from
        stored state, so ``periods`` must match the last rebuild.
        """
        start_dates = materialize(
            changed.groupBy("ticker").agg(F.min("date").alias("date"))
        )
        min_date, max_date = start_dates.agg(F.min("date"), F.max("date")).first()
        if min_date is not None:
            prior_state = self.read(min_date - _RESUME_LOOKBACK, max_date)
            updates = indicators.resume_features(
                prices.read, start_dates, prior_state, periods
            )
            self.upsert(updates, known_unique=True)
