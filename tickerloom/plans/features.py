"""Jobs that build indicators, labels, the training set and walk-forward folds."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import (
    bootstrap,
    feature_reports,
    folds,
    indicators,
    training_set,
)
from tickerloom.plans.inputs import Tables
from tickerloom.schemas import BAR_KEY, FEATURES
from tickerloom.settings import (
    TradingCosts,
    FoldConfig,
    ModelSettings,
    IndicatorPeriods,
)
from tickerloom.sinks.stores import IndicatorStore, PriceStore, QuarantineStore
from tickerloom.workspace import materialize, new_scratch_path


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling mean, standard deviation and Bollinger bands of the close."""
    bands = indicators.with_bollinger_bands(Tables(spark, data_dir).bars())
    return bands.select(*BAR_KEY, "ma20", "std20", "band_low", "band_high")


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages for MACD and RSI over each ticker's full history."""
    closes = Tables(spark, data_dir).bars().select(*BAR_KEY, "close")
    averages = indicators.with_recursive_averages(closes)
    return averages.select(*BAR_KEY, "ema12", "ema26", "avg_gain", "avg_loss")


def technical_indicators(
    spark: SparkSession, data_dir: str, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Compute the eight price features for each bar."""
    return indicators.price_features(Tables(spark, data_dir).bars(), periods)


def refresh_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write prices and indicators, merge in the feed, and return the refreshed indicators."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "indicators")
    price_store = PriceStore(spark, f"{output}/prices")
    indicator_store = IndicatorStore(spark, f"{output}/indicators")
    price_store.load(tables.bar_rows(), "database")
    indicator_store.rebuild(price_store.read())
    changes = price_store.merge_feed(
        tables["feed_bars"], QuarantineStore(spark, f"{output}/quarantine")
    )
    indicator_store.refresh(price_store, changes)
    return indicator_store.features()


def label_net_return(
    spark: SparkSession, data_dir: str, costs: TradingCosts = TradingCosts()
) -> DataFrame:
    """Label each bar with its next-bar return after fees and tax, and whether it is positive."""
    return Tables(spark, data_dir).labels(costs)


def tradability_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that pass the liquidity and volatility filters, using actual 20-day traded value."""
    screened = indicators.with_tradability(Tables(spark, data_dir).bars())
    return screened.select(*BAR_KEY, "value_traded_ma20", "atr_pct", "liquid", "calm")


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    costs: TradingCosts = TradingCosts(),
    use_news: bool = True,
) -> DataFrame:
    """Build the training set: bars, 15 features and the cost-aware label."""
    return training_set.build(Tables(spark, data_dir).panel(), costs, use_news)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set.build_training_labels(Tables(spark, data_dir).bars())


def _assign_folds(df: DataFrame) -> DataFrame:
    df = materialize(df)
    return folds.assign(df, folds.plan_folds(df))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with at least one usable training row, indexed from 0."""
    return folds.build_calendar(_load_training_labels(spark, data_dir))


def walk_forward_splits(
    spark: SparkSession, data_dir: str, plan: FoldConfig = FoldConfig()
) -> DataFrame:
    """Return each fold's training and validation date ranges."""
    return folds.split_calendar(trading_calendar(spark, data_dir), plan)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable bar to every fold that uses it for training or validation."""
    assigned = _assign_folds(_load_training_labels(spark, data_dir).select(*BAR_KEY))
    return assigned.select("fold", *BAR_KEY, "role")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for each fold's training rows."""
    return folds.class_weights(
        _assign_folds(_load_training_labels(spark, data_dir).select("date", "y"))
    )


def tree_bootstrap_samples(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = ModelSettings.trees,
    seed: int = ModelSettings.seed,
) -> DataFrame:
    """Return the bootstrap class counts and balanced class weights per fold and tree."""
    train_df = folds.training_rows(
        _assign_folds(_load_training_labels(spark, data_dir).select(*BAR_KEY, "y"))
    )
    return bootstrap.class_weights(
        bootstrap.bootstrap_samples(train_df, range(1, n_trees + 1), seed)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 15 features per fold, using statistics from that fold's training rows."""
    features_df = Tables(spark, data_dir).training_set().select(*BAR_KEY, *FEATURES)
    return folds.standardize(_assign_folds(features_df), FEATURES).select(
        "fold", *BAR_KEY, "role", *FEATURES
    )


def feature_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly correlation with the next-bar net return."""
    return feature_reports.monthly_correlations(Tables(spark, data_dir).training_set())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per feature and quarter, to monitor drift and outliers."""
    return feature_reports.quarterly_quantiles(Tables(spark, data_dir).training_set())
