"""Jobs that train and evaluate the classifiers and generate buy lists.

The default forest has 300 trees with no depth limit; see ``light_models`` for faster variants.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.times import DateLike, in_date_range
from tickerloom.models import release, studies
from tickerloom.models.walk_forward import WalkForward
from tickerloom.operators.bars import restrict
from tickerloom.operators.news_features import attach_news
from tickerloom.operators.portfolio import BUY_LIST_INPUT_COLUMNS
from tickerloom.plans.inputs import Tables
from tickerloom.schemas import BAR_KEY
from tickerloom.settings import TradingCosts, FoldConfig, ModelSettings, PortfolioRules
from tickerloom.sinks import buy_list_file
from tickerloom.sinks.keyed_table import is_different
from tickerloom.sinks.stores import PriceStore, QuarantineStore, ScoreStore, SignalStore
from tickerloom.strategy import Strategy
from tickerloom.workspace import materialize, new_scratch_path, scratch_tables

BAGGED_FOREST_SETTINGS = ModelSettings(balance_per_tree=True)
SVM_SETTINGS = ModelSettings(algorithm="svm")
LOGIT_SETTINGS = ModelSettings(algorithm="logit")
SVM_PARAM_GRID = studies.grid(
    SVM_SETTINGS, svm_c=(0.5, 2.0), svm_gamma=(1 / 60, 1 / 15)
)
PARAM_GRID = (
    *studies.grid(ModelSettings(), trees=(100, 300), max_depth=(7, 14, None)),
    *SVM_PARAM_GRID,
)
PREDICTION_COLUMNS = [*BAR_KEY, "fold", "y", "ret_net_t1", "pred_prob", "pred"]


def _build_walk_forward(
    spark: SparkSession, data_dir: str, carried: Sequence[str] | None = None
) -> WalkForward:
    return WalkForward(Tables(spark, data_dir).training_set(), carried=carried)


def _predict(tables: Tables, settings: ModelSettings, costs: TradingCosts) -> DataFrame:
    training_df = Strategy(settings, costs=costs).training_set(tables.panel())
    with WalkForward(training_df, carried=()) as walk_forward:
        return walk_forward.evaluate(settings).predictions.select(*PREDICTION_COLUMNS)


def walk_forward_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    costs: TradingCosts = TradingCosts(),
) -> DataFrame:
    """Predict out-of-sample probabilities of a net gain, training one random forest per fold."""
    return _predict(Tables(spark, data_dir), replace(settings, algorithm="rf"), costs)


def walk_forward_bagged_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = BAGGED_FOREST_SETTINGS,
    costs: TradingCosts = TradingCosts(),
) -> DataFrame:
    """Predict out-of-sample probabilities with fully grown trees and per-tree class balancing."""
    return walk_forward_forest(
        spark, data_dir, replace(settings, balance_per_tree=True), costs
    )


def walk_forward_svm(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = SVM_SETTINGS,
    costs: TradingCosts = TradingCosts(),
) -> DataFrame:
    """Predict out-of-sample probabilities with one calibrated kernel SVM per fold."""
    return _predict(Tables(spark, data_dir), replace(settings, algorithm="svm"), costs)


def svm_held_out_calibration(
    spark: SparkSession, data_dir: str, settings: ModelSettings = SVM_SETTINGS
) -> DataFrame:
    """Return each fold's held-out SVM margins and their calibrated probabilities."""
    with _build_walk_forward(spark, data_dir) as walk_forward:
        return studies.svm_margins(walk_forward, settings)


def walk_forward_logit(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = LOGIT_SETTINGS,
    costs: TradingCosts = TradingCosts(),
) -> DataFrame:
    """Predict out-of-sample probabilities with one elastic-net logistic regression per fold."""
    return _predict(
        Tables(spark, data_dir), replace(settings, algorithm="logit"), costs
    )


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's logistic regression coefficients on the standardized features."""
    with _build_walk_forward(spark, data_dir) as walk_forward:
        return studies.logit_coefficients(walk_forward)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Rank the 15 features by random forest importance in each fold."""
    with _build_walk_forward(spark, data_dir) as walk_forward:
        return studies.forest_importances(walk_forward, settings)


def news_ablation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = LOGIT_SETTINGS
) -> DataFrame:
    """Compare each fold's AUC with and without the news features."""
    with _build_walk_forward(spark, data_dir) as walk_forward:
        return studies.news_ablation(walk_forward, settings)


def compare_algorithms(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Return the three algorithms' metrics on the same folds; write predictions to ``output``."""
    with _build_walk_forward(spark, data_dir, carried=()) as walk_forward:
        comparison = studies.compare_algorithms(walk_forward, settings)
    predictions = comparison.predictions.select("algo", *PREDICTION_COLUMNS)
    predictions.hint("rebalance").write.parquet(
        output or new_scratch_path(spark, "comparison")
    )
    return comparison.metrics


def tune_model_settings(
    spark: SparkSession, data_dir: str, candidates: Sequence[ModelSettings] = PARAM_GRID
) -> DataFrame:
    """Rank tree count, depth, SVM C and gamma settings by AUC, each with its best threshold."""
    with _build_walk_forward(spark, data_dir) as walk_forward:
        return studies.tune(walk_forward, candidates)


def run_strategy(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    rules: PortfolioRules = PortfolioRules(),
    output: str | None = None,
) -> DataFrame:
    """Run the strategy and return its per-fold metrics.

    The predictions and the latest buy list are written under ``output``.
    """
    result = Strategy(settings, rules).run(Tables(spark, data_dir).panel())
    output = output or new_scratch_path(spark, "strategy")
    num_partitions = spark.sparkContext.defaultParallelism
    result.predictions.coalesce(num_partitions).write.parquet(f"{output}/predictions")
    buy_list_file.write(result.buy_list, f"{output}/buy_list.csv")
    return result.metrics


def model_buy_list_returns(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    rules: PortfolioRules = PortfolioRules(),
) -> DataFrame:
    """Backtest the model's weighted buy lists against the market on each validation date."""
    return Strategy(settings, rules).backtest(Tables(spark, data_dir).panel())


def daily_buy_list(
    spark: SparkSession,
    data_dir: str,
    source: str = "database",
    settings: ModelSettings = ModelSettings(),
    rules: PortfolioRules = PortfolioRules(),
    output: str | None = None,
) -> DataFrame:
    """Run the main pipeline: write a weighted buy list CSV from stored prices and raw news files."""
    output = output or f"{new_scratch_path(spark, 'daily')}/buy_list.csv"
    inputs = Tables(spark, data_dir).raw_inputs()
    return Strategy(settings, rules).daily_buy_list(inputs, output, source)


def buy_list_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = "2024-09-15",
    source: str = "database",
    settings: ModelSettings = ModelSettings(),
    rules: PortfolioRules = PortfolioRules(),
) -> DataFrame:
    """Return tickers and weights for a trading system, using only data available by ``as_of``."""
    inputs = Tables(spark, data_dir).raw_inputs()
    buy_list = Strategy(settings, rules).buy_list_as_of(inputs, as_of, source)
    return buy_list.select("ticker", "weight")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    first_day: DateLike = "2024-07-01",
    settings: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Train and save a forest, then reload it to score the rows from ``first_day`` onward."""
    labeled_df = (
        Tables(spark, data_dir).training_set().select(*BAR_KEY, "y", *settings.features)
    )
    output = output or new_scratch_path(spark, "model")
    with scratch_tables(spark) as stage_table:
        staged_df = stage_table(labeled_df.sortWithinPartitions("date"))
        release.train_before(
            staged_df, first_day, settings, FoldConfig(first_train=1)
        ).save(spark, output)
        inference_df = staged_df.filter(in_date_range(F.col("date"), first_day))
        scored_df = release.Release.load(spark, output).score(
            inference_df, settings.threshold
        )
        return materialize(scored_df.select(*BAR_KEY, "y", "pred_prob", "pred"))


def backfill_model_signals(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Store an out-of-sample buy list for every validation date.

    Rerunning with the same ``output`` resumes the backfill.
    """
    store = SignalStore(spark, output or new_scratch_path(spark, "backfill"))
    Strategy(settings).backfill(Tables(spark, data_dir).panel(), store, datetime.now())
    return store.read().drop("created_at")


def end_of_day_signals(
    spark: SparkSession,
    data_dir: str,
    start: DateLike | None = "2021-07-01",
    tickers: DataFrame | Collection[str] | None = None,
    settings: ModelSettings = ModelSettings(),
    output: str | None = None,
) -> DataFrame:
    """Run the nightly job: ingest the feed, retrain, and store picks after the last signal date.

    Bars are filtered to dates from ``start`` onward and to ``tickers`` (by default, those in
    ``sectors``). Prices, quarantined rows, scores and a copy of ``signals`` are stored under
    ``output``. History is loaded once, and later runs rewrite only the dates that change, so the
    job is safe to rerun. Returns each new row's probability and, if selected, its weight.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "end-of-day")
    price_store = PriceStore(spark, f"{output}/prices")
    strategy = Strategy(settings)
    if not price_store.has_loaded("database"):
        price_store.load(tables.bar_rows(), "database")
    price_store.merge_feed(
        tables["feed_bars"], QuarantineStore(spark, f"{output}/quarantine")
    )
    universe = tables["sectors"] if tickers is None else tickers
    bars = restrict(price_store.read(start).drop("source"), tickers=universe)
    matches_strategy = F.col("strategy") == strategy.name
    last_signal_date = (
        tables["signals"].filter(matches_strategy).agg(F.max("date")).first()[0]
    )
    panel = attach_news(bars, tables.daily_news())
    scored_df = strategy.score_after(panel, last_signal_date, BUY_LIST_INPUT_COLUMNS)

    score_store = ScoreStore(spark, f"{output}/scores")
    signal_store = SignalStore(spark, f"{output}/signals")
    strategy_scores = scored_df.withColumn("strategy", F.lit(strategy.name))
    score_store.upsert(strategy_scores, only_if=is_different, known_unique=True)
    if "copied" not in signal_store.marks():
        signal_store.upsert(tables["signals"], marks={"copied": 1})
    signal_store.publish(strategy.buy_lists(scored_df), datetime.now(), strategy.name)
    weights = (
        signal_store.read(last_signal_date)
        .filter(matches_strategy)
        .select(*BAR_KEY, "weight")
    )
    return scored_df.join(weights, BAR_KEY, "left").select(
        "date", "ticker", "y", "pred_prob", "weight"
    )
