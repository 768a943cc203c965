"""Reports for monitoring model features over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import clamp
from tickerloom.schemas import FEATURES

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def monthly_correlations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's monthly Pearson correlation with the next-bar net return.

    The result is null if either variable is constant. This is detected by comparing min and max,
    since a variance merged across tasks may not be exactly 0.
    """
    unpivoted = (
        df.filter(F.col("ret_net_t1").isNotNull())
        .withColumn("month_start", F.trunc("date", "month"))
        .unpivot(["month_start", "ret_net_t1"], list(features), "feature", "value")
    )
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("ret_net_t1") < F.max("ret_net_t1")
    )
    pearson = F.try_divide(
        F.covar_pop("value", "ret_net_t1"),
        F.stddev_pop("value") * F.stddev_pop("ret_net_t1"),
    )
    return unpivoted.groupBy("month_start", "feature").agg(
        F.count("*").alias("n_rows"),
        F.when(both_vary, clamp(pearson, -1.0, 1.0)).alias("correlation"),
    )


def quarterly_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles per quarter and feature.

    Each estimate is an observed value within ``rank_error`` of the rank given by ``pct``. Sketches
    use four times the requested accuracy to allow for merge error.
    """
    probabilities = F.lit([pct / 100 for pct in percentiles])
    accuracy = int(4 / rank_error)
    sketches = [
        F.percentile_approx(F.col(n).cast("double"), probabilities, accuracy)
        for n in features
    ]
    return (
        df.groupBy(F.trunc("date", "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_rows"),
            *[s.alias(n) for n, s in zip(features, sketches)]
        )
        .unpivot(["quarter_start", "n_rows"], list(features), "feature", "estimate")
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "quarter_start",
            "feature",
            "n_rows",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("quarter_start", "feature", "pct", "n_rows", "estimate")
    )
