"""Preparation of binary label tables for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(labels: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Return one ``label`` per key, dropping keys with conflicting labels.

    Null keys, null labels and values other than 0 and 1 are ignored.
    """
    label = F.col(label_col).cast("int")
    grouped = labels.filter(label.isin(0, 1) & F.col(key_col).isNotNull()).groupBy(
        key_col
    )
    label_bounds = grouped.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_bounds.filter(F.col("label") == F.col("highest")).drop("highest")
