"""Ranking, classification and return metrics for predicted probabilities.

The input is scored rows: ``date, pred_prob, y, ret_net_t1``, plus the ``by`` columns that identify a
model, such as a version or a fold. Windows run over dates or sketches, never over scored rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import (
    clamp,
    compound_returns,
    to_indicator,
    nan_to_null,
)
from tickerloom.operators.bars import join_ticker_days, restrict
from tickerloom.operators.training_set import positive_return_label, next_net_return
from tickerloom.schemas import BAR_KEY
from tickerloom.settings import SIGNAL_THRESHOLD, TradingCosts

SWEEP_PERCENTS = tuple(range(50, 71))
# Total costs in basis points: zero, fees only, the default, and twice the default.
COST_LEVELS_BP = (0, 3, 23, 46)
_OUTCOMES = ("tp", "fp", "fn", "tn")


def with_outcomes(
    candidates: DataFrame, bars: DataFrame, costs: TradingCosts = TradingCosts()
) -> DataFrame:
    """Return deduplicated candidates that have a probability and a bar, with that bar's labels.

    Labels only look ahead, so bars before the first candidate are not read. Candidates are joined to
    the deduplicated bars before the shuffle by ticker, while both sides are still co-partitioned.
    """
    first_day = candidates.agg(F.min("date")).first()[0]
    closes = restrict(bars, start=first_day).select(*BAR_KEY, "close")
    scored = candidates.filter(nan_to_null("pred_prob").isNotNull()).dropDuplicates(
        BAR_KEY
    )
    return (
        join_ticker_days(closes, scored.drop("close"), "left")
        .withColumn("ret_net_t1", next_net_return(costs))
        .filter(F.col("pred_prob").isNotNull())
        .withColumn("y", positive_return_label())
    )


def signal(threshold: float | Column = SIGNAL_THRESHOLD) -> Column:
    """Return 1 where the probability is at or above the threshold, else 0."""
    return to_indicator(F.col("pred_prob") >= threshold)


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("y") == 1).alias("n_pos"),
        F.count_if(F.col("y") == 0).alias("n_neg"),
    ]


def _merge_pair_counts(
    partial_counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial ``n_pos, n_neg, wins``, adding a win for each positive over each preceding negative."""
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(F.sum("n_neg").over(preceding_rows), F.lit(0)).cast(
        "double"
    )
    return (
        partial_counts.withColumn(
            "wins", F.col("wins") + F.col("n_pos") * negatives_below
        )
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in ("n_pos", "n_neg", "wins")])
    )


def _count_ties(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = scored.groupBy(*by, "pred_prob").agg(*_class_counts())
    return counts.withColumn("wins", 0.5 * F.col("n_pos") * F.col("n_neg"))


def _auc_from_wins() -> Column:
    return F.try_divide("wins", F.col("n_pos").cast("double") * F.col("n_neg")).alias(
        "auc"
    )


def auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_pos, n_neg`` and the exact ROC AUC, which is null if a class is absent.

    Distinct probabilities are range-partitioned. Pairs are counted within each range and then
    across ranges, so the work is spread over all tasks even if the rows are skewed towards one model.
    """
    range_partitioned = (
        _count_ties(scored, by)
        .repartitionByRange(*by, "pred_prob")
        .withColumn("_range", F.spark_partition_id())
    )
    range_counts = _merge_pair_counts(range_partitioned, [*by, "_range"], "pred_prob")
    return _merge_pair_counts(range_counts, by, "_range").select(
        *by, "n_pos", "n_neg", _auc_from_wins()
    )


def approximate_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate ``auc`` to within ``tolerance``, in one pass that shuffles only quantile sketches.

    Each class is represented by evenly spaced quantiles. The error in its CDF is at most half a step
    plus the sketch's rank error, regardless of how the probabilities are distributed.
    """
    n_quantiles = int(2 / tolerance) + 1
    accuracy = int(20 / tolerance)
    quantile_levels = F.lit([(i + 0.5) / n_quantiles for i in range(n_quantiles)])

    def class_quantiles(label: int) -> Column:
        class_prob = F.when(F.col("y") == label, F.col("pred_prob"))
        points = F.transform(
            F.percentile_approx(class_prob, quantile_levels, accuracy),
            lambda point: F.struct(point.alias("pred_prob"), F.lit(label).alias("y")),
        )
        return F.coalesce(points, F.array())

    sketches = scored.groupBy(*by).agg(
        F.struct(*_class_counts()).alias("_exact"),
        F.concat(class_quantiles(0), class_quantiles(1)).alias("_points"),
    )
    group_cols = [*by, "_exact"]
    points = sketches.select(*group_cols, F.inline("_points"))
    pair_counts = _merge_pair_counts(
        _count_ties(points, group_cols), group_cols, "pred_prob"
    )
    return pair_counts.select(*by, "_exact.*", _auc_from_wins())


def _outcome_counts(threshold: float) -> list[Column]:
    predicted = signal(threshold) == 1
    actual = F.col("y") == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(_OUTCOMES, conditions)
    ]


def _f1_and_accuracy() -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(name) for name in _OUTCOMES)
    return {
        "f1": F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)),
        "acc": F.try_divide(tp + tn, tp + fp + fn + tn),
    }


def confusion_metrics(
    scored: DataFrame, by: Sequence[str], threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute ``tp, fp, fn, tn, f1, acc`` for the signals. F1 is 0 where it is undefined."""
    return (
        scored.groupBy(*by)
        .agg(*_outcome_counts(threshold))
        .withColumns(_f1_and_accuracy())
    )


def _aggregate_by_day(
    scored: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    daily_ret = F.avg(F.col("ret_net_t1") * signal(threshold)).alias("daily_ret")
    return scored.groupBy(*by, "date").agg(*_outcome_counts(threshold), daily_ret)


def _aggregate_across_days(daily_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in _OUTCOMES]
    cumret = (compound_returns("daily_ret") - 1).alias("cumret")
    return (
        daily_metrics.groupBy(*by).agg(*totals, cumret).withColumns(_f1_and_accuracy())
    )


def daily_returns(
    scored: DataFrame, by: Sequence[str], threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute ``n_signals``, ``daily_ret`` and the cumulative return ``cumret`` for each date.

    Each day's capital is split equally across all scored tickers; those without a signal return 0.
    """
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _aggregate_by_day(scored, by, threshold).select(
        *by,
        "date",
        (F.col("tp") + F.col("fp")).alias("n_signals"),
        "daily_ret",
        (compound_returns("daily_ret").over(cumulative_window) - 1).alias("cumret"),
    )


def scorecard(
    scored: DataFrame, by: Sequence[str], threshold: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Compute ``n_valid, auc, f1, acc, cumret`` per model. Scans ``scored`` twice."""
    signal_metrics = _aggregate_across_days(
        _aggregate_by_day(scored, by, threshold), by
    )
    n_valid = (F.col("n_pos") + F.col("n_neg")).alias("n_valid")
    all_metrics = auc(scored, by).join(signal_metrics, list(by))
    return all_metrics.select(*by, n_valid, "auc", "f1", "acc", "cumret")


def sweep_thresholds(
    scored: DataFrame, by: Sequence[str], thresholds_pct: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute ``n_signals, f1, acc, cumret`` for each ``threshold_pct``.

    Rows are pre-aggregated by the highest threshold they meet, so only the aggregates are exploded
    per threshold.
    """
    max_threshold_met = F.greatest(
        F.lit(-1),
        *[F.when(F.col("pred_prob") >= pct / 100, pct) for pct in thresholds_pct],
    )
    buckets = scored.groupBy(*by, "date", max_threshold_met.alias("_reached")).agg(
        *_class_counts(),
        F.sum("ret_net_t1").alias("_sum"),
        F.count("ret_net_t1").alias("_known"),
    )
    predicted = to_indicator(F.col("_reached") >= F.col("threshold_pct"))
    daily_metrics = (
        buckets.withColumn(
            "threshold_pct", F.explode(F.lit(sorted(set(thresholds_pct))))
        )
        .groupBy(*by, "threshold_pct", "date")
        .agg(
            F.sum(predicted * F.col("n_pos")).alias("tp"),
            F.sum(predicted * F.col("n_neg")).alias("fp"),
            F.sum((1 - predicted) * F.col("n_pos")).alias("fn"),
            F.sum((1 - predicted) * F.col("n_neg")).alias("tn"),
            F.try_divide(F.sum(predicted * F.col("_sum")), F.sum("_known")).alias(
                "daily_ret"
            ),
        )
    )
    return _aggregate_across_days(daily_metrics, [*by, "threshold_pct"]).select(
        *by,
        "threshold_pct",
        (F.col("tp") + F.col("fp")).alias("n_signals"),
        "f1",
        "acc",
        "cumret",
    )


def sweep_costs(
    scored_before_costs: DataFrame,
    by: Sequence[str],
    levels_bp: Sequence[int] = COST_LEVELS_BP,
    threshold: float = SIGNAL_THRESHOLD,
) -> DataFrame:
    """Compute ``gain_share`` and ``cumret`` for each ``cost_bp``, from rows labelled without costs."""
    relabelled = (
        scored_before_costs.withColumn(
            "cost_bp", F.explode(F.lit(sorted(set(levels_bp))))
        )
        .withColumn("ret_net_t1", F.col("ret_net_t1") - F.col("cost_bp") / 10_000)
        .withColumn("y", positive_return_label())
    )
    group_cols = [*by, "cost_bp"]
    tp, fp, fn, tn = (F.col(name) for name in _OUTCOMES)
    return _aggregate_across_days(
        _aggregate_by_day(relabelled, group_cols, threshold), group_cols
    ).select(
        *group_cols, ((tp + fn) / (tp + fp + fn + tn)).alias("gain_share"), "cumret"
    )


def calibration(scored: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute the observed positive rate and mean return for each probability bin."""
    bin_index = (
        F.floor(clamp(n_bins * F.col("pred_prob"), 0, n_bins - 1))
        .cast("int")
        .alias("band")
    )
    return scored.groupBy(*by, bin_index).agg(
        F.count("*").alias("n_rows"),
        F.avg("pred_prob").alias("mean_prob"),
        F.avg("y").alias("gain_share"),
        F.avg("ret_net_t1").alias("mean_ret"),
    )
