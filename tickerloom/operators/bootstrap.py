"""Poisson bootstrap sampling for random forests, with class weights computed per tree sample.

Each row's draw count follows a Poisson distribution with mean 1 (Oza and Russell, 2001). Conditional
on sample size, this is uniform sampling with replacement. The count is derived from a hash of the
seed, fold, tree and row key, so sampling needs no shuffle and is deterministic regardless of row
order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.schemas import BAR_KEY

# The probability of exceeding this draw count is below 1e-13.
MAX_DRAWS = 15


def row_seed(fold: Column, seed: int) -> Column:
    """Derive a per-row sampling seed from the global seed, fold, ticker and date."""
    return F.xxhash64(F.lit(seed).cast("bigint"), fold.cast("int"), *BAR_KEY)


def draw_count(seed_col: Column, tree: Column) -> Column:
    """Return how many times a row appears in a tree's sample, given its ``row_seed``."""
    uniform = F.xxhash64(seed_col, tree.cast("int"))
    cdf = accumulate(1 / math.e / math.factorial(n) for n in range(MAX_DRAWS))
    first_bound, *other_bounds = [
        int((probability - 0.5) * 2**64) for probability in cdf
    ]
    n_draws = F.when(uniform < first_bound, 0)
    for n, bound in enumerate(other_bounds, 1):
        n_draws = n_draws.when(uniform < bound, n)
    return n_draws.otherwise(MAX_DRAWS)


def bootstrap_samples(df: DataFrame, trees: Sequence[int], seed: int) -> DataFrame:
    """Emit each row of a ``fold`` once per ``tree`` that samples it, with its count in ``n_draws``."""
    return (
        df.withColumn("_seed", row_seed(F.col("fold"), seed))
        .withColumn(
            "tree", F.explode(F.from_json(F.lit(str(list(trees))), "array<int>"))
        )
        .select(
            *df.columns,
            "tree",
            draw_count(F.col("_seed"), F.col("tree")).alias("n_draws")
        )
        .filter(F.col("n_draws") > 0)
    )


def class_weights(samples: DataFrame) -> DataFrame:
    """Compute ``n_draws``, ``n_distinct`` and the per-draw ``weight`` by fold, tree and class.

    Expects the output of ``bootstrap_samples``. Within a sample, each class has the same total
    weight, and the weights sum to the sample size.
    """
    sample_window = Window.partitionBy("fold", "tree")
    return (
        samples.groupBy("fold", "tree", "y")
        .agg(F.sum("n_draws").alias("n_draws"), F.count("*").alias("n_distinct"))
        .withColumn("weight", F.avg("n_draws").over(sample_window) / F.col("n_draws"))
    )
