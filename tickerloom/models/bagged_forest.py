"""A random forest with class weights balanced within each tree's bootstrap sample.

MLlib shares row weights across trees, caps depth at 30 and holds the whole forest in one process.
This implementation follows PLANET (Panda et al., 2009). While any node has too many rows for one
task, a single pass aggregates histograms for all such nodes across all trees. The rows of each
smaller node are then shuffled to one task, which builds its subtree. Subtrees stay in a
materialized table and rows are shuffled to them for scoring, so only the top levels of the trees
are ever collected or broadcast.

The forest is deterministic given the rows and seed, regardless of partitioning or ``branch_rows``.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import forest_tasks as tasks
from tickerloom.functions.forest_tasks import TopTrees
from tickerloom.functions.tree_growth import VOTE_SCALE, N_BINS, TreeParams, Sapling
from tickerloom.models.inputs import Profile, TrainingSet
from tickerloom.operators import bootstrap
from tickerloom.schemas import BAR_KEY, require_columns
from tickerloom.settings import ModelSettings
from tickerloom.storage import Location
from tickerloom.workspace import materialize, materialize_coalesced, create_local_df

# The top levels of the trees are sent to every task, at 72 bytes per node.
MAX_TREE_TOP_NODES = 4_000_000
# Number of rows sampled to compute quantile bin edges.
_BIN_SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class BaggedForest:
    profile: Profile
    features: Sequence[str]
    crowns: TopTrees
    branches: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_prob``, the probability of a gain averaged over all trees."""
        require_columns(df, self.features, "rows to score")
        feature_array = F.array(*self.features).cast("array<double>")
        # Generated IDs are only stable once materialized.
        indexed_df = materialize_coalesced(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        blocks_df = indexed_df.select(
            "_row", feature_array.alias("features")
        ).mapInArrow(self.crowns.deal_rows, tasks.BLOCKS_DDL)
        votes_df = (
            blocks_df.unionByName(
                self.branches.drop("decreases"), allowMissingColumns=True
            )
            .repartition("tree", "node")
            .sortWithinPartitions("tree", "node", F.isnull("branch"))
            .mapInArrow(
                partial(tasks.vote, n_features=len(self.features)), tasks.VOTES_DDL
            )
            .groupBy("_row")
            .agg(F.sum("vote").alias("_votes"))
        )
        total_votes = F.zeroifnull("_votes") + F.arrow_udf(self.crowns.votes, "bigint")(
            feature_array
        )
        probability = total_votes / (VOTE_SCALE * len(self.crowns.saplings))
        joined_df = indexed_df.join(votes_df.hint("merge"), "_row", "left")
        return joined_df.withColumn("pred_prob", probability).drop("_row", "_votes")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease."""
        top_trees = self.crowns
        n_features = len(self.features)
        sums = [F.zeroifnull(F.sum(F.col("decreases")[i])) for i in range(n_features)]
        decreases = np.array(self.branches.agg(*sums).first())
        for tree, weights in zip(top_trees.saplings, top_trees.weights):
            decreases += tree.decreases(weights, n_features)
        return dict(zip(self.features, (decreases / (decreases.sum() or 1)).tolist()))

    def save(self, folder: Location) -> None:
        trees, weights, edges, tree_params, task_rows = self.crowns
        serialized = enumerate(tree.to_bytes() for tree in trees)
        top_trees_df = create_local_df(
            self.branches.sparkSession, serialized, tasks.TOP_TREES_DDL
        )
        top_trees_df.write.parquet(str(folder / "crowns"))
        self.branches.write.parquet(str(folder / "branches"))
        metadata = [
            weights.tolist(),
            [feature_edges.tolist() for feature_edges in edges],
            tree_params,
            task_rows,
        ]
        (folder / "bins.json").create_text(json.dumps(metadata))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: Location,
        profile: Profile,
        features: Sequence[str],
    ) -> "BaggedForest":
        weights, edges, tree_params, task_rows = json.loads(
            (folder / "bins.json").read_text()
        )
        serialized = sorted(spark.read.parquet((folder / "crowns").pattern).collect())
        trees = [Sapling.from_bytes(row["crown"]) for row in serialized]
        edges = [np.array(feature_edges) for feature_edges in edges]
        top_trees = TopTrees(
            trees, np.array(weights), edges, TreeParams(*tree_params), task_rows
        )
        subtrees_df = spark.read.schema(tasks.SUBTREES_DDL).parquet(
            (folder / "branches").pattern
        )
        return cls(profile, features, top_trees, subtrees_df)


def fit(training: TrainingSet, settings: ModelSettings) -> BaggedForest:
    seeds = F.array_repeat(
        bootstrap.row_seed(F.lit(training.fold), settings.seed), settings.trees
    )
    draw_counts = F.transform(
        seeds, lambda seed, index: bootstrap.draw_count(seed, index + 1)
    )
    examples_df = training.examples(
        F.array(*settings.features),
        ("bagged", settings.trees, settings.seed, *settings.features),
        as_vector=False,
        draws=draw_counts.cast("array<tinyint>"),
    )
    top_trees = _grow_tree_tops(_init_tree_tops(training, settings), examples_df)
    blocks_df = examples_df.mapInArrow(top_trees.deal_examples, tasks.BLOCKS_DDL)
    subtrees_df = blocks_df.groupBy("tree", "node").applyInArrow(
        lambda node_blocks: top_trees.grow_branch(node_blocks), tasks.SUBTREES_DDL
    )
    return BaggedForest(
        training.profile, settings.features, top_trees, materialize(subtrees_df)
    )


def _init_tree_tops(training: TrainingSet, settings: ModelSettings) -> TopTrees:
    labels_df = training.rows.select(F.lit(training.fold).alias("fold"), *BAR_KEY, "y")
    samples_df = bootstrap.bootstrap_samples(
        labels_df, range(1, settings.trees + 1), settings.seed
    )
    counts = np.zeros((3, settings.trees), np.int64)
    weights = np.zeros((settings.trees, 2))
    for _, tree_id, y, n_draws, n_distinct, weight in bootstrap.class_weights(
        samples_df
    ).collect():
        counts[0, tree_id - 1] += n_distinct
        counts[1 + y, tree_id - 1], weights[tree_id - 1, y] = n_draws, weight
    rng = np.random.default_rng([settings.seed % 2**64, training.fold])
    keys = rng.integers(2**63, size=settings.trees)
    roots = Sapling.leaves(keys, np.zeros_like(keys), counts)
    max_depth = math.inf if settings.max_depth is None else settings.max_depth
    return TopTrees(
        [roots.branch(tree_idx) for tree_idx in range(settings.trees)],
        weights,
        _compute_bin_edges(training.rows, settings),
        TreeParams(len(settings.features), max_depth, settings.min_leaf_rows),
        settings.branch_rows,
    )


def _compute_bin_edges(df: DataFrame, settings: ModelSettings) -> list[np.ndarray]:
    """Return each feature's upper bin edges; low-cardinality features get one bin per value."""
    sample_df = df.orderBy(F.xxhash64(*BAR_KEY, F.lit(settings.seed))).limit(
        _BIN_SAMPLE_ROWS
    )
    edges = []
    for column in sample_df.select(*settings.features).toArrow().columns:
        values = np.sort(column.to_numpy().astype(float))
        if len(np.unique(values)) >= N_BINS:
            values = values[np.arange(1, N_BINS) * len(values) // N_BINS]
        edges.append(np.unique(values))
    return edges


def _grow_tree_tops(top_trees: TopTrees, examples_df: DataFrame) -> TopTrees:
    while any(
        len(top_trees.large_leaves(tree_idx))
        for tree_idx in range(len(top_trees.saplings))
    ):
        if sum(len(tree.key) for tree in top_trees.saplings) > MAX_TREE_TOP_NODES / 2:
            raise ValueError(
                "the trees' tops grow too large; raise branch_rows or set max_depth"
            )
        updated_trees_df = (
            examples_df.mapInArrow(top_trees.count_cells, tasks.HISTOGRAM_CELLS_DDL)
            .groupBy("tree", "cell")
            .agg(*[F.sum(name).alias(name) for name in tasks.COUNT_COLUMNS])
            .groupBy("tree")
            .applyInArrow(
                lambda cells: top_trees.split_large_leaves(cells), tasks.TOP_TREES_DDL
            )
        )
        trees = list(top_trees.saplings)
        for tree_idx, serialized in updated_trees_df.collect():
            trees[tree_idx] = Sapling.from_bytes(serialized)
        top_trees = top_trees._replace(saplings=trees)
    return top_trees
