"""Prepare training data for MLlib and compute feature scaling statistics."""

import math
from collections.abc import Hashable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from tickerloom.operators.folds import Fold, assign, feature_statistics, training_rows
from tickerloom.schemas import BAR_KEY
from tickerloom.workspace import materialized_for_now

# Solvers make hundreds of passes, so each task needs enough rows to justify its startup overhead.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 250_000
_MIN_TASKS = 3
_DEFAULT_TASKS = 16
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Profile:
    """Row count, class balance and feature scaling statistics for a model's training data."""

    n_rows: int
    n_gains: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame, scaled_cols: Sequence[str] = ()) -> "Profile":
        """Profile ``df`` in one pass, including scaling statistics for ``scaled_cols``."""
        return cls._from(
            _aggregate_profile_stats(df.groupBy(), scaled_cols, F.lit(1)).first(),
            scaled_cols,
        )

    @classmethod
    def per_fold(
        cls, df: DataFrame, folds: Sequence[Fold], scaled_cols: Sequence[str] = ()
    ) -> dict[int, "Profile"]:
        """Profile the training rows of every fold in one pass."""
        df = df.filter(max(folds).trains_on())
        row_count = F.lit(1)
        if not scaled_cols:
            # Folds contain whole dates, so pre-aggregate and replicate only the counts per fold.
            df = df.groupBy("date", "y").count()
            row_count = F.col("count")
        stats_df = _aggregate_profile_stats(
            training_rows(assign(df, folds)).groupBy("fold"), scaled_cols, row_count
        )
        return {row["fold"]: cls._from(row, scaled_cols) for row in stats_df.collect()}

    @classmethod
    def _from(cls, row: Row, scaled_cols: Sequence[str]) -> "Profile":
        scaling_stats = [
            dict(zip(scaled_cols, row[name])) if scaled_cols else {}
            for name in ("means", "deviations")
        ]
        return cls(row["n_rows"], row["n_gains"], *scaling_stats)

    @property
    def n_others(self) -> int:
        return self.n_rows - self.n_gains

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_gains < self.n_rows

    @property
    def tasks(self) -> int:
        preferred_tasks = min(
            _DEFAULT_TASKS, math.ceil(self.n_rows / _MIN_ROWS_PER_TASK)
        )
        return max(
            _MIN_TASKS, preferred_tasks, math.ceil(self.n_rows / _MAX_ROWS_PER_TASK)
        )

    def class_weight(self) -> Column:
        """Return a row weight that gives each class half of the total weight."""
        class_size = F.when(F.col("y") == 1, self.n_gains).otherwise(
            self.n_rows - self.n_gains
        )
        return self.n_rows / (2.0 * class_size)

    def z_scores(self, features: Sequence[str]) -> list[Column]:
        return [
            (F.col(n) - self.means[n]) / (self.deviations[n] or 1.0) for n in features
        ]


def _aggregate_profile_stats(
    groups: GroupedData, scaled_cols: Sequence[str], row_count: Column
) -> DataFrame:
    def sum_or_zero(counts: Column) -> Column:
        return F.coalesce(F.sum(counts), F.lit(0))

    n_gains = sum_or_zero(F.when(F.col("y") == 1, row_count)).alias("n_gains")
    if scaled_cols:
        return feature_statistics(groups, scaled_cols, n_gains)
    return groups.agg(sum_or_zero(row_count).alias("n_rows"), n_gains)


class TrainingSet(ExitStack):
    """Training data shared by one or more models. Closing it deletes the materialized examples."""

    def __init__(self, df: DataFrame, profile: Profile, fold: int = 0):
        super().__init__()
        self.rows = df
        self.profile = profile
        self.fold = fold
        self._examples: dict[Hashable, DataFrame] = {}
        self._lock = Lock()

    def examples(
        self,
        values: Column,
        key: Hashable,
        as_vector: bool = True,
        **extra_cols: Column,
    ) -> DataFrame:
        """Return ``features`` (from ``values``), ``label``, class ``weight`` and any extra columns.

        The result is materialized once per ``key`` and shared between models. MLlib's random
        sampling depends on row position, so rows are partitioned and sorted by ticker and date,
        with a partition count derived only from the row count. This keeps a fit independent of
        cluster size and of rows outside the training set.
        """
        values = values.cast("array<double>")
        with self._lock:
            if key not in self._examples:
                partitioned_df = self.rows.repartition(self.profile.tasks, *BAR_KEY)
                examples_df = partitioned_df.sortWithinPartitions(*BAR_KEY).select(
                    (array_to_vector(values) if as_vector else values).alias(
                        "features"
                    ),
                    F.col("y")
                    .cast("double")
                    .alias("label", metadata=_BINARY_LABEL_METADATA),
                    self.profile.class_weight().alias("weight"),
                    *[column.alias(name) for name, column in extra_cols.items()],
                )
                self._examples[key] = self.enter_context(
                    materialized_for_now(examples_df)
                )
            return self._examples[key]
