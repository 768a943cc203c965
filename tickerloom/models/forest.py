"""A class-balanced random forest trained on unscaled features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models import bagged_forest, packed_forest
from tickerloom.models.inputs import Profile, TrainingSet
from tickerloom.schemas import require_columns
from tickerloom.settings import ModelSettings
from tickerloom.storage import Location

# MLlib's depth limit, used when max_depth is unlimited.
MAX_DEPTH = 30
# Beyond this depth, cache each row's node ID instead of sending the partial trees to every task.
_SHALLOW_DEPTH = 10
# MLlib caches hundreds of bytes per row. Above this row count, shallow trees use packed_forest.
MOST_UNPACKED_ROWS = 500_000


@dataclass(frozen=True)
class Forest:
    profile: Profile
    features: Sequence[str]
    trees: RandomForestClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_prob``, the probability of a gain averaged over all trees."""
        require_columns(df, self.features, "rows to score")
        vector = array_to_vector(F.array(*self.features).cast("array<double>"))
        scored_df = self.trees.transform(df.withColumn("features", vector))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("pred_prob")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total impurity decrease."""
        return dict(
            zip(self.features, self.trees.featureImportances.toArray().tolist())
        )

    def save(self, folder: Location) -> None:
        self.trees.write().save(str(folder))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: Location,
        profile: Profile,
        features: Sequence[str],
    ) -> "Forest":
        model = RandomForestClassificationModel.read().session(spark).load(str(folder))
        return cls(profile, features, model)


AnyForest = Forest | bagged_forest.BaggedForest | packed_forest.PackedForest


def uses_packed_forest(profile: Profile, settings: ModelSettings) -> bool:
    """Return whether the forest is trained with ``packed_forest`` instead of MLlib."""
    is_shallow = 0 < (settings.max_depth or 0) <= _SHALLOW_DEPTH
    return (
        is_shallow
        and not settings.balance_per_tree
        and profile.n_rows > MOST_UNPACKED_ROWS
    )


def fit(training: TrainingSet, settings: ModelSettings) -> AnyForest:
    if settings.balance_per_tree:
        return bagged_forest.fit(training, settings)
    if uses_packed_forest(training.profile, settings):
        return packed_forest.fit(training, settings)
    max_depth = MAX_DEPTH if settings.max_depth is None else settings.max_depth
    estimator = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        seed=settings.seed,
        cacheNodeIds=max_depth > _SHALLOW_DEPTH,
    )
    examples_df = training.examples(
        F.array(*settings.features), ("raw", *settings.features)
    )
    return Forest(training.profile, settings.features, estimator.fit(examples_df))
