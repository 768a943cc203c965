"""End-to-end strategy pipeline: load prices and raw news, fit a classifier and build a buy list."""

import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.errors import ShortHistoryError
from tickerloom.functions.times import DateLike, as_date, in_date_range
from tickerloom.models import release
from tickerloom.models.walk_forward import FoldResult, WalkForward, fit_model
from tickerloom.operators import (
    news_features,
    portfolio,
    portfolio_reports,
    sentiment,
    training_set,
)
from tickerloom.operators.bars import require_identical_duplicates, deduplicate_bars
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import FEATURES
from tickerloom.settings import (
    MARKET_CLOSE,
    STRATEGY,
    TradingCosts,
    FoldConfig,
    ModelSettings,
    IndicatorPeriods,
    PortfolioRules,
)
from tickerloom.sinks import buy_list_file
from tickerloom.sinks.stores import SignalStore
from tickerloom.sources import news_archive, prices
from tickerloom.sources.prices import PriceSource
from tickerloom.workspace import materialize, scratch_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Input data for a strategy run. Price sources are tried in the order given.

    ``check_bars`` adds a pass to validate that no ticker has conflicting bars on the same date.
    The optional ``start`` and ``tickers`` filters apply regardless of which source is used.
    """

    price_sources: Mapping[str, PriceSource]
    news_files: DataFrame
    folder_map: DataFrame
    lexicon: DataFrame
    ingest_date: DateLike | None = None
    market_close: str = MARKET_CLOSE
    check_bars: bool = False
    start: DateLike | None = None
    tickers: DataFrame | Collection[str] | None = None
    time_formats: Sequence[str] = ()


class PanelResult(NamedTuple):
    rows: DataFrame
    rejected_files: DataFrame


class StrategyResult(NamedTuple):
    metrics: DataFrame
    predictions: DataFrame
    buy_list: DataFrame


def build_panel(
    inputs: Inputs, preferred_source: str | None = None, until: DateLike | None = None
) -> PanelResult:
    """Return bars up to ``until`` joined with daily news features, plus the rejected news files.

    Prices come from ``preferred_source``, with failover if it is unreadable. The archive is read
    once: articles are scored immediately, and only the scores and rejects are materialized.
    """
    spark = inputs.news_files.sparkSession
    _, bars = prices.collect(
        spark,
        inputs.price_sources,
        preferred_source,
        inputs.start,
        until,
        inputs.tickers,
    )
    if inputs.check_bars:
        require_identical_duplicates(bars)
    parsed_news = news_archive.parse_archive(
        inputs.news_files, inputs.folder_map, inputs.ingest_date, inputs.time_formats
    )
    scored_news = materialize(
        sentiment.score(
            parsed_news.drop("folder", "row_no"), Lexicon(inputs.lexicon)
        ).withColumn("path", F.when(news_archive.is_reject(), F.col("path")))
    )
    rejected_files = news_archive.rejects(scored_news)
    _log_rejected_files(rejected_files)
    daily_features = news_features.aggregate_daily(
        news_features.assign_sessions(scored_news, inputs.market_close)
    )
    return PanelResult(
        news_features.attach_news(deduplicate_bars(bars), daily_features),
        rejected_files,
    )


def _log_rejected_files(rejected_files: DataFrame) -> None:
    counts_by_reason = rejected_files.groupBy("reason").agg(F.count("*"), F.min("path"))
    for reason, count, example_path in counts_by_reason.collect():
        log.warning("skipped %d %s news files, such as %s", count, reason, example_path)


@dataclass(frozen=True)
class Strategy:
    """Configuration and entry points for a strategy run.

    By default, liquidity is estimated from the close, assuming a daily volume of a million shares;
    ``measure_traded_value`` uses the actual average. The sector cap applies if ``sectors`` is set.
    """

    model: ModelSettings = ModelSettings()
    rules: PortfolioRules = PortfolioRules()
    costs: TradingCosts = TradingCosts()
    folds: FoldConfig = FoldConfig()
    periods: IndicatorPeriods = IndicatorPeriods()
    sectors: DataFrame | None = None
    measure_traded_value: bool = False
    name: str = STRATEGY

    def training_set(self, panel: DataFrame) -> DataFrame:
        return training_set.build(
            panel,
            self.costs,
            self.model.use_news,
            self.periods,
            measure_traded_value=self.measure_traded_value,
        )

    def buy_lists(self, predictions: DataFrame) -> DataFrame:
        """Build a buy list for each date in ``predictions``."""
        if not self.measure_traded_value:
            predictions = portfolio.with_assumed_traded_value(predictions)
        return portfolio.build_buy_lists(predictions, self.sectors, self.rules)

    def run(self, panel: DataFrame) -> StrategyResult:
        """Return fold metrics, all validation predictions and the last validation date's buy list.

        All three come from the same fitted models. Folds begin at the start of the history, so if
        their number is capped, that date is not the latest available; see ``buy_list_as_of``.
        """
        with WalkForward(self.training_set(panel), self.folds) as walk_forward:
            evaluation = walk_forward.evaluate(self.model)
        buy_list = self._closing_list(walk_forward, evaluation.results[-1])
        return StrategyResult(evaluation.metrics, evaluation.predictions, buy_list)

    def _study_for_lists(
        self, panel: DataFrame, fold_config: FoldConfig
    ) -> WalkForward:
        return WalkForward(
            self.training_set(panel),
            fold_config,
            carried=portfolio.BUY_LIST_INPUT_COLUMNS,
        )

    def _closing_list(
        self, walk_forward: WalkForward, last_result: FoldResult
    ) -> DataFrame:
        last_val_date = F.lit(walk_forward.folds[-1].val_end)
        return self.buy_lists(
            last_result.predictions.filter(F.col("date") == last_val_date)
        )

    def backtest(self, panel: DataFrame) -> DataFrame:
        """Compute the weighted buy lists' returns, net of costs, for each validation date.

        The fold metrics instead evaluate thresholded signals, without filters or weights.
        ``market_ret`` is a benchmark: the mean net return of all scored tickers.
        """
        with self._study_for_lists(panel, self.folds) as walk_forward:
            predictions = walk_forward.evaluate(self.model).predictions
        market_returns = predictions.groupBy("date").agg(
            F.avg("ret_net_t1").alias("market_ret")
        )
        portfolio_returns = portfolio_reports.earnings(
            self.buy_lists(predictions), predictions
        )
        return portfolio_returns.join(market_returns, "date")

    def daily_buy_list(
        self, inputs: Inputs, output_path: str, preferred_source: str | None = None
    ) -> DataFrame:
        """Write the buy list that ``run`` produces to a CSV file, then read it back and return it.

        Only the last fold is fitted, since folds are independent and the list comes from that one.
        """
        with self._study_for_lists(
            build_panel(inputs, preferred_source).rows, self.folds
        ) as walk_forward:
            last_result = walk_forward.fit(self.model, walk_forward.folds[-1])
        return buy_list_file.publish(
            self._closing_list(walk_forward, last_result), output_path
        )

    def buy_list_as_of(
        self,
        inputs: Inputs,
        as_of: DateLike | None = None,
        preferred_source: str | None = None,
    ) -> DataFrame:
        """Build the point-in-time buy list for the last usable date up to ``as_of``.

        History is truncated before anything is derived, so labels cannot leak future bars.
        """
        return self.buy_lists(
            self.score_after(build_panel(inputs, preferred_source, until=as_of).rows)
        )

    def score_after(
        self,
        panel: DataFrame,
        cutoff_date: DateLike | None = None,
        passthrough_columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return usable rows after ``cutoff_date`` (default: last date only) with ``pred_prob``.

        A single model is trained on all earlier dates, excluding the gap. The result has all
        training set columns, or only the key, the labels and ``passthrough_columns`` if given.
        """
        dataset = self.training_set(panel)
        droppable_columns = training_set.get_droppable_columns(
            dataset, passthrough_columns
        )
        with scratch_tables(panel.sparkSession) as write_temp_table:
            staged_df = write_temp_table(
                dataset.drop(
                    *droppable_columns.difference(FEATURES)
                ).sortWithinPartitions("date")
            )
            max_date = staged_df.agg(F.max("date")).first()[0]
            if max_date is None:
                raise ShortHistoryError("there is no usable bar")
            scoring_start = (
                as_date(cutoff_date) + timedelta(days=1) if cutoff_date else max_date
            )
            train_df, _ = release.rows_before(staged_df, scoring_start, self.folds)
            scoring_df = staged_df.filter(in_date_range(F.col("date"), scoring_start))
            return materialize(
                fit_model(train_df, self.model)
                .score(scoring_df)
                .drop(*droppable_columns)
            )

    def backfill(
        self, panel: DataFrame, store: SignalStore, run_time: datetime | str
    ) -> list[int]:
        """Store the buy list for each validation date, with the fold number as ``model_id``.

        Each fold is committed with a progress marker, so a rerun after an interruption or with new
        history fits only the missing folds. Returns their numbers. Raises if the backfill was
        started with different settings, since its lists would come from different models.
        """
        fold_config = replace(self.folds, max_folds=None)
        options = {
            "sectors": self.sectors is not None,
            "measured": self.measure_traded_value,
        }
        settings = repr(
            (self.model, self.rules, self.costs, fold_config, self.periods, options)
        )
        progress_key = f"backfill {self.name}"
        settings_key = f"settings {self.name}"
        markers = store.marks()
        if markers.get(settings_key, settings) != settings:
            raise ValueError(
                f"{self.name} was begun with other settings: {markers[settings_key]}"
            )
        with self._study_for_lists(panel, fold_config) as walk_forward:
            pending_folds = [
                fold
                for fold in walk_forward.folds
                if fold.fold > markers.get(progress_key, 0)
            ]
            with closing(
                walk_forward.fit_each([(self.model, fold) for fold in pending_folds])
            ) as results:
                for fold, _, _, predictions in results:
                    buy_lists = self.buy_lists(predictions).withColumn(
                        "model_id", F.lit(fold)
                    )
                    store.publish(
                        buy_lists,
                        run_time,
                        self.name,
                        {progress_key: fold, settings_key: settings},
                    )
        return [fold.fold for fold in pending_folds]
