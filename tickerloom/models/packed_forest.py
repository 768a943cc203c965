"""A class-balanced forest of shallow trees for datasets too large for MLlib to keep in memory.

MLlib needs rows shuffled and materialized as vectors, and then caches several objects per row. Here
each row is packed map-side into one byte per feature plus a seed. A single pass aggregates the
histograms for one level of all trees, and only those aggregates are collected. Forests with
overlapping training data, such as expanding-window folds, share the scan and packing step.

The algorithm matches MLlib's: Poisson sampling, 32 bins, sqrt(n_features) candidates per node,
weighted Gini impurity, and merging of leaves that predict the same class. The random draws differ:
they are derived from the seed and the row key, so the forest does not depend on partitioning.
"""

import json
import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import shallow_trees as tasks
from tickerloom.functions.read_ahead import prefetch_batches
from tickerloom.functions.shallow_trees import N_BINS, N_CODES, TreeLevel
from tickerloom.models.inputs import Profile, TrainingSet
from tickerloom.models.passes import AggregationRequest, Solver, run_solvers
from tickerloom.operators import bootstrap
from tickerloom.schemas import BAR_KEY, require_columns
from tickerloom.settings import ModelSettings
from tickerloom.storage import Location
from tickerloom.workspace import materialized_for_now, partitioned_for_now

# A level with more histogram cells than this is aggregated in batches of trees, one per pass.
MOST_CELLS = 6 << 20
# Approximate number of rows sampled to compute quantile bin edges.
_BIN_SAMPLE_ROWS = 20_000
# Every task returns full histograms, so it needs many rows to amortise that cost.
_ROWS_PER_TASK = 1_000_000
# A task holds one file's blocks in memory at a time.
_BLOCKS_PER_FILE = 4
# An impurity decrease below this fraction of a node's weight is treated as rounding error.
_MIN_IMPURITY_DECREASE = 1e-14


@dataclass(frozen=True)
class PackedForest:
    """``votes`` has one column per leaf below ``levels``; ``shares`` holds feature importances."""

    profile: Profile
    features: Sequence[str]
    edges: Sequence[np.ndarray]
    levels: Sequence[TreeLevel]
    votes: np.ndarray
    shares: Sequence[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_prob``, the probability of a gain averaged over all trees."""
        require_columns(df, self.features, "rows to score")
        predict_batch = partial(
            tasks.mean_votes, edges=self.edges, levels=self.levels, votes=self.votes
        )

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(predict_batch, filter(len, prefetch_batches(batches)))

        return df.withColumn(
            "pred_prob", F.arrow_udf(predict_proba, "double")(_values(self.features))
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease."""
        return dict(zip(self.features, self.shares))

    def save(self, folder: Location) -> None:
        model_data = [self.edges, self.levels, self.votes, self.shares]
        (folder / "trees.json").create_text(
            json.dumps(model_data, default=np.ndarray.tolist)
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: Location,
        profile: Profile,
        features: Sequence[str],
    ) -> "PackedForest":
        edges, levels, votes, importances = json.loads(
            (folder / "trees.json").read_text()
        )
        levels = [
            TreeLevel(np.array(feature), np.array(threshold, np.uint8))
            for feature, threshold in levels
        ]
        return cls(
            profile,
            features,
            list(map(np.array, edges)),
            levels,
            np.array(votes),
            importances,
        )


def _values(features: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("double") for name in features])


class _Splits(NamedTuple):
    """One level's splits by tree and node, with weighted class counts for nodes and children."""

    level: TreeLevel
    decrease: np.ndarray
    masses: np.ndarray
    children: np.ndarray


class Subset(NamedTuple):
    """The training rows for one forest, selected by ``condition``."""

    condition: Column
    profile: Profile
    fold: int

    @property
    def class_weights(self) -> np.ndarray:
        class_sizes = [self.profile.n_others, self.profile.n_gains]
        return self.profile.n_rows / (2 * np.maximum(class_sizes, 1))


def fit(training: TrainingSet, settings: ModelSettings) -> PackedForest:
    all_rows = Subset(F.lit(True), training.profile, training.fold)
    return fit_together(training.rows, [all_rows], settings)[0]


def fit_together(
    df: DataFrame, subsets: Sequence[Subset], settings: ModelSettings
) -> list[PackedForest]:
    """Fit one forest per subset, matching ``fit`` but scanning ``df`` only twice in total."""
    edges = [
        _compute_bin_edges(sample, subset.class_weights)
        for sample, subset in zip(_samples(df, subsets, settings), subsets)
    ]
    seeds = [
        F.when(condition, bootstrap.row_seed(F.lit(fold), settings.seed))
        for condition, _, fold in subsets
    ]
    blocks = df.select(
        _values(settings.features).alias("features"),
        F.col("y").cast("tinyint"),
        F.array(*seeds).alias("seeds"),
    ).mapInArrow(partial(tasks.pack, edges=edges), tasks.BLOCKS_DDL)
    with _persist_per_forest(blocks, len(subsets)) as forest_blocks, ThreadPoolExecutor(
        len(subsets)
    ) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(_grow),
                *forest_args,
                settings,
            )
            for forest_args in zip(forest_blocks, subsets, edges)
        ]
        return [future.result() for future in futures]


@contextmanager
def _persist_per_forest(blocks: DataFrame, n_forests: int) -> Iterator[list[DataFrame]]:
    """Temporarily materialize blocks partitioned by forest, so each forest scans only its own."""
    if n_forests == 1:
        with materialized_for_now(blocks.drop("forest")) as persisted_df:
            yield [persisted_df]
    else:
        with partitioned_for_now(blocks, "forest", _BLOCKS_PER_FILE) as persisted_df:
            yield [
                persisted_df.filter(F.col("forest") == i).drop("forest")
                for i in range(n_forests)
            ]


def _grow(
    blocks: DataFrame,
    subset: Subset,
    edges: Sequence[np.ndarray],
    settings: ModelSettings,
) -> PackedForest:
    profile = subset.profile
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(max(1, profile.n_rows) / (n_cores * _ROWS_PER_TASK))
    solver = _make_solver(settings, subset.class_weights)
    (level_splits,) = run_solvers(blocks.coalesce(n_tasks), [solver], tasks.unpack)
    votes, importances = _prune_trees(level_splits, len(edges))
    levels = [splits.level for splits in level_splits]
    return PackedForest(
        profile, settings.features, edges, levels, votes, importances.tolist()
    )


def _samples(
    df: DataFrame, subsets: Sequence[Subset], settings: ModelSettings
) -> list[pa.Table]:
    """Sample the label and features of about ``_BIN_SAMPLE_ROWS`` rows from each subset."""
    row_hash = F.xxhash64(F.lit(f"edges {settings.seed}"), *BAR_KEY)
    sample_flags = {
        f"_drawn{i}": condition
        & (F.pmod(row_hash, F.lit(max(1, profile.n_rows))) < _BIN_SAMPLE_ROWS)
        for i, (condition, profile, _) in enumerate(subsets)
    }
    sample_df = df.withColumns(sample_flags).filter(
        reduce(or_, map(F.col, sample_flags))
    )
    sample = sample_df.select("y", *settings.features, *sample_flags).toArrow()
    return [
        sample.filter(sample[name]).drop_columns(list(sample_flags))
        for name in sample_flags
    ]


def _compute_bin_edges(sample: pa.Table, weights: np.ndarray) -> list[np.ndarray]:
    """Return each feature's bin edges: the value midpoints closest to its weighted quantiles."""
    y, *columns = sample.columns
    row_weights = weights[y.to_numpy().astype(int)]
    edges = []
    for column in columns:
        values, inverse = np.unique(
            column.to_numpy().astype(float), return_inverse=True
        )
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > N_BINS:
            cdf = np.bincount(inverse, row_weights).cumsum()[:-1] / row_weights.sum()
            positions = np.interp(
                np.arange(1, N_BINS) / N_BINS, cdf, np.arange(len(cdf))
            )
            midpoints = midpoints[np.unique(np.rint(positions).astype(int))]
        edges.append(midpoints)
    return edges


def _make_solver(settings: ModelSettings, weights: np.ndarray) -> Solver[list[_Splits]]:
    n_features = len(settings.features)
    rng = np.random.default_rng(settings.seed % 2**64)
    keys = rng.integers(2**64, size=settings.trees, dtype=np.uint64) | np.uint64(1)
    build_histograms = partial(tasks.count_draws, quantiles=tasks.poisson_quantiles())
    level_splits = []
    for depth in range(settings.max_depth):
        feature_orders = rng.random((settings.trees, n_features, 2**depth)).argsort(
            axis=1
        )
        candidates, tree_splits = feature_orders[:, : math.ceil(n_features**0.5)], []
        trees_per_pass = max(1, MOST_CELLS // (candidates[0].size * N_CODES))
        for start in range(0, settings.trees, trees_per_pass):
            batch = slice(start, start + trees_per_pass)
            levels = [
                TreeLevel(*(column[batch] for column in splits.level))
                for splits in level_splits
            ]
            agg_fn = partial(
                build_histograms,
                keys=keys[batch],
                levels=levels,
                tried=candidates[batch],
            )
            (histograms,) = yield AggregationRequest(
                agg_fn, [candidates[batch].size * N_CODES]
            )
            histograms = histograms.reshape(*candidates[batch].shape, N_BINS, 2)
            tree_splits += [
                _find_best_splits(*tree_args, weights, settings.min_leaf_rows)
                for tree_args in zip(histograms, candidates[batch])
            ]
        feature, threshold, *split_stats = map(np.array, zip(*tree_splits))
        splits = _Splits(TreeLevel(feature, threshold), *split_stats)
        parent_is_split = (
            level_splits[-1].decrease.repeat(2, axis=1) > 0 if level_splits else True
        )
        level_splits.append(
            _with_leaves(splits, ~(parent_is_split & (splits.decrease > 0)))
        )
    return level_splits


def _find_best_splits(
    draws: np.ndarray, tried: np.ndarray, weights: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, ...]:
    """Return one tree's ``_Splits`` arrays from counts by (candidate feature, node, bin, class)."""
    left_counts = draws.cumsum(axis=2).swapaxes(0, 1).reshape(tried.shape[1], -1, 2)
    child_counts = np.stack([left_counts, left_counts[:, -1:] - left_counts], axis=2)
    scores = _weighted_purity(child_counts * weights).sum(axis=2) * (
        child_counts.sum(axis=3).min(axis=2) >= min_leaf_rows
    )
    nodes = np.arange(len(scores))
    best = scores.argmax(axis=1)
    weighted_counts = left_counts[:, -1] * weights
    decrease = scores[nodes, best] - _weighted_purity(weighted_counts)
    decrease[decrease <= _MIN_IMPURITY_DECREASE * weighted_counts.sum(axis=1)] = 0
    threshold = (2 * (best % N_BINS) + 1).astype(np.uint8)
    return (
        tried[best // N_BINS, nodes],
        threshold,
        decrease,
        weighted_counts,
        child_counts[nodes, best] * weights,
    )


def _with_leaves(splits: _Splits, is_leaf: np.ndarray) -> _Splits:
    splits.level.highest[is_leaf] = N_CODES
    splits.decrease[is_leaf] = 0
    splits.children[is_leaf] = splits.masses[is_leaf][:, None]
    return splits


def _prune_trees(
    level_splits: Sequence[_Splits], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse subtrees whose leaves predict one class; return votes and feature importances."""
    n_trees = len(level_splits[0].masses)
    votes = _normalize(level_splits[-1].children)[..., 1].reshape(n_trees, -1)
    predicts_gain = votes > 0.5
    decreases = np.zeros((n_trees, n_features))
    for (feature, _), decrease, weighted_counts, _ in reversed(level_splits):
        leaf_predictions = predicts_gain.reshape(*feature.shape, -1)
        is_split = leaf_predictions.any(axis=2) != leaf_predictions.all(axis=2)
        votes.reshape(leaf_predictions.shape)[~is_split] = _normalize(weighted_counts)[
            ~is_split
        ][:, 1:]
        np.add.at(
            decreases, (np.arange(n_trees)[:, None], feature), decrease * is_split
        )
    return votes, _normalize(_normalize(decreases).sum(axis=0))


def _weighted_purity(masses: np.ndarray) -> np.ndarray:
    """Return node weight * (1 - Gini impurity), given weighted class counts."""
    negatives = masses[..., 0]
    positives = masses[..., 1]
    return (negatives * negatives + positives * positives) / np.maximum(
        negatives + positives, 1e-300
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(values.sum(axis=-1, keepdims=True), 1e-300)
