"""Evaluate each external model version's predictions against realized returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import metrics
from tickerloom.plans.inputs import Tables
from tickerloom.settings import TradingCosts

_MODEL_KEY = ["model_id"]


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    return metrics.auc(Tables(spark, data_dir).scored_candidates(), _MODEL_KEY)


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model version and month, to within 0.005."""
    scored = Tables(spark, data_dir).scored_candidates()
    monthly = scored.withColumn("month_start", F.trunc("date", "month"))
    return metrics.approximate_auc(monthly, [*_MODEL_KEY, "month_start"])


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix, F1 and accuracy at the signal threshold."""
    return metrics.confusion_metrics(
        Tables(spark, data_dir).scored_candidates(), _MODEL_KEY
    )


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and compounded net returns from buying on each model version's signals."""
    return metrics.daily_returns(
        Tables(spark, data_dir).scored_candidates(), _MODEL_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1, accuracy and return at thresholds from 0.50 to 0.70, for threshold tuning."""
    return metrics.sweep_thresholds(
        Tables(spark, data_dir).scored_candidates(), _MODEL_KEY
    )


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how fees and tax affect the positive label rate and each model version's return."""
    zero_cost_candidates = Tables(spark, data_dir).scored_candidates(
        TradingCosts(0.0, 0.0, 0.0)
    )
    return metrics.sweep_costs(zero_cost_candidates, _MODEL_KEY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted probability, observed positive rate and mean return per score bin."""
    return metrics.calibration(Tables(spark, data_dir).scored_candidates(), _MODEL_KEY)
