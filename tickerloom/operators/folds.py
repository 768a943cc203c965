"""Walk-forward folds: expanding training windows, each followed by a gap and a validation window."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import snap_to_zero
from tickerloom.functions.times import in_date_range
from tickerloom.settings import FoldConfig


class Fold(NamedTuple):
    """A fold's number and inclusive date bounds."""

    fold: int
    train_start: date
    train_end: date
    val_start: date
    val_end: date

    def trains_on(self) -> Column:
        return in_date_range(F.col("date"), self.train_start, self.train_end)

    def validates_on(self) -> Column:
        return in_date_range(F.col("date"), self.val_start, self.val_end)


def build_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct dates in ``df`` with a zero-based ``day_index`` and ``n_tickers``.

    Here and in ``split_calendar``, the unpartitioned window processes only one row per date.
    """
    day_index = (F.row_number().over(Window.orderBy("date")) - 1).alias("day_index")
    daily_counts = df.groupBy("date").agg(F.count("*").alias("n_tickers"))
    return daily_counts.select("date", day_index, "n_tickers")


def split_calendar(
    calendar_df: DataFrame, fold_config: FoldConfig = FoldConfig()
) -> DataFrame:
    """Split a calendar into folds from its first date. Return no rows if it is too short."""
    date_window = Window.orderBy("date")

    def lead_date(offset: int) -> Column:
        return F.lead("date", offset).over(date_window)

    extra_train_days = F.col("day_index") + 1 - fold_config.first_train
    folds = calendar_df.select(
        extra_train_days.alias("_grown_by"),
        lead_date(fold_config.gap + fold_config.validation + 1).alias("_following"),
        (F.floor(extra_train_days / fold_config.validation) + 1)
        .cast("int")
        .alias("fold"),
        F.first("date").over(date_window).alias("train_start"),
        F.col("date").alias("train_end"),
        lead_date(fold_config.gap + 1).alias("val_start"),
        lead_date(fold_config.gap + fold_config.validation).alias("val_end"),
    ).filter(
        (F.col("fold") >= 1)
        & (F.col("_grown_by") % fold_config.validation == 0)
        & F.col("_following").isNotNull()
    )
    if fold_config.max_folds is not None:
        folds = folds.filter(F.col("fold") <= fold_config.max_folds)
    return folds.select(*Fold._fields)


def plan_folds(df: DataFrame, fold_config: FoldConfig = FoldConfig()) -> list[Fold]:
    """Collect the folds for ``df`` in order. Their count depends on history length, not row count."""
    return sorted(
        Fold(*bounds)
        for bounds in split_calendar(build_calendar(df), fold_config).collect()
    )


def assign(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row across the folds that use it, adding ``fold`` and ``role`` without a join."""
    roles = [
        F.struct(
            F.lit(fold.fold).alias("fold"),
            F.when(fold.trains_on(), "train")
            .when(fold.validates_on(), "valid")
            .alias("role"),
        )
        for fold in folds
    ]
    exploded_roles = F.inline(
        F.array(*roles).cast("array<struct<fold: int, role: string>>")
    )
    return df.select(exploded_roles, "*").filter(F.col("role").isNotNull())


def training_rows(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.filter(F.col("role") == "train")


def class_weights(assigned_df: DataFrame) -> DataFrame:
    """Compute the training ``n_rows`` and balanced class ``weight`` for each fold and class."""
    n_train = F.sum("n_rows").over(Window.partitionBy("fold"))
    return (
        training_rows(assigned_df)
        .groupBy("fold", "y")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("weight", n_train / (2 * F.col("n_rows")))
    )


def feature_statistics(
    grouped: GroupedData, features: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and arrays of feature ``means`` and population ``deviations`` per group.

    Constant features are detected by comparing min and max, since a standard deviation merged
    across tasks may not be exactly 0.
    """
    metrics = ("mean", "variance", "min", "max")
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    summaries = grouped.agg(
        F.count("*").alias("n_rows"),
        Summarizer.metrics(*metrics).summary(vector).alias("summary"),
        *extra_aggs,
    )
    feature_stats = F.arrays_zip(
        *[vector_to_array(F.col("summary")[name]).alias(name) for name in metrics]
    )
    population_factor = (F.col("n_rows") - 1) / F.col("n_rows")

    def mean(stats: Column) -> Column:
        return F.when(stats["min"] < stats["max"], stats["mean"]).otherwise(
            stats["min"]
        )

    def stddev(stats: Column) -> Column:
        return F.when(
            stats["min"] < stats["max"], F.sqrt(stats["variance"] * population_factor)
        ).otherwise(0)

    return summaries.withColumns(
        {
            "means": F.transform(feature_stats, mean),
            "deviations": F.transform(feature_stats, stddev),
        }
    ).drop("summary")


def standardize(assigned_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Z-score features using each fold's training statistics. Constant features are only centred."""
    statistics = feature_statistics(
        training_rows(assigned_df).groupBy("fold"), features
    )
    scaling_by_fold = statistics.selectExpr(
        "fold",
        *[f"means[{i}] AS _mean{i}" for i in range(len(features))],
        *[
            f"coalesce(nullif(deviations[{i}], 0), 1) AS _scale{i}"
            for i in range(len(features))
        ],
    )
    return (
        assigned_df.join(F.broadcast(scaling_by_fold), "fold")
        .withColumns(
            {n: F.expr(f"({n} - _mean{i}) / _scale{i}") for i, n in enumerate(features)}
        )
        .select(*assigned_df.columns)
        .withColumns({name: snap_to_zero(F.col(name)) for name in features})
    )
