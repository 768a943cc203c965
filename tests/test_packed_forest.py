"""Tests for the packed forest used on large inputs: bootstrapping, splits, MLlib parity and storage."""

import math
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.planted import FOLD_PLAN, compute_auc, make_synthetic_training_set
from tests.support import assert_rows_equal, day
from tickerloom import workspace
from tickerloom.functions import shallow_trees
from tickerloom.models import forest, inputs, packed_forest
from tickerloom.models.walk_forward import WalkForward, fit_model
from tickerloom.schemas import FEATURES
from tickerloom.settings import ModelSettings

FOREST_SETTINGS = ModelSettings(trees=60, max_depth=4)
SMALL_FOREST_SETTINGS = ModelSettings(trees=4, max_depth=2)


@pytest.fixture(scope="module")
def study(spark):
    training_df = make_synthetic_training_set(spark, lambda a, b: 0.5 * a + b - 0.5)
    return WalkForward(training_df, replace(FOLD_PLAN, max_folds=1))


@pytest.fixture(autouse=True)
def packed(monkeypatch):
    monkeypatch.setattr(forest, "MOST_UNPACKED_ROWS", 1000)


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    rng = np.random.default_rng(1)
    quantiles = shallow_trees.poisson_quantiles()
    seeds, keys = (rng.integers(2**64, size=n, dtype=np.uint64) for n in (200_000, 8))
    counts = np.array(
        [shallow_trees.bootstrap_counts(seeds, key, quantiles) for key in keys | 1]
    )
    poisson_pmf = [1 / math.e / math.factorial(n) for n in range(6)]
    assert np.bincount(counts.ravel())[:6] / counts.size == pytest.approx(
        poisson_pmf, abs=0.002
    )
    assert np.abs(np.corrcoef(counts) - np.eye(8)).max() < 0.01


@pytest.mark.parametrize("min_leaf_rows", [1, 40])
def test_trees_match_recursive_split_search(min_leaf_rows):
    rng = np.random.default_rng(3)
    class_weights = np.array([0.7, 1.9])
    bins = rng.integers([1, 2, 4, *[32] * 12], size=(900, 15))
    y = rng.integers(4, size=900) // 3
    seeds = rng.integers(2**64, size=900, dtype=np.uint64)
    block = shallow_trees.RowBlock((2 * bins + y[:, None]).astype(np.uint8), seeds)
    solver = packed_forest._make_solver(
        replace(FOREST_SETTINGS, trees=3, min_leaf_rows=min_leaf_rows), class_weights
    )
    terms = [next(solver).term]
    with pytest.raises(StopIteration) as exc_info:
        while True:
            terms.append(solver.send([terms[-1](block)]).term)
    fitted_levels = exc_info.value.value
    term_kwargs = terms[0].keywords
    leaf_probs, _ = packed_forest._prune_trees(fitted_levels, 15)

    def compute_impurity(indices):
        positive_rate = np.average(y[indices], weights=class_weights[y[indices]])
        return 2 * positive_rate * (1 - positive_rate) * class_weights[y[indices]].sum()

    def compute_leaf_probs(tree, depth, node, indices):
        unsplit_probs = [
            np.average(y[indices], weights=class_weights[y[indices]])
        ] * 2 ** (4 - depth)
        if depth == 4:
            return unsplit_probs
        candidate_features = terms[depth].keywords["tried"][tree, :, node]
        split_masks = [
            bins[indices, feature] <= n
            for feature in candidate_features
            for n in range(32)
        ]
        valid_masks = [
            mask
            for mask in split_masks
            if min(mask.sum(), (~mask).sum()) >= min_leaf_rows
        ]
        min_impurity = min(
            (
                compute_impurity(indices[mask]) + compute_impurity(indices[~mask])
                for mask in valid_masks
            ),
            default=math.inf,
        )
        if min_impurity > compute_impurity(indices) - 1e-9:
            return unsplit_probs
        feature, threshold = (
            column[tree, node] for column in fitted_levels[depth].level
        )
        is_left = block.codes[indices, feature] <= threshold
        child_indices = indices[is_left], indices[~is_left]
        assert len(set(candidate_features)) == 4 and sum(
            map(compute_impurity, child_indices)
        ) == pytest.approx(min_impurity)
        child_probs = [
            p
            for n in (0, 1)
            for p in compute_leaf_probs(tree, depth + 1, 2 * node + n, child_indices[n])
        ]
        return (
            child_probs if min(child_probs) <= 0.5 < max(child_probs) else unsplit_probs
        )

    for tree, key in enumerate(term_kwargs["keys"]):
        sample = np.arange(900).repeat(
            shallow_trees.bootstrap_counts(seeds, key, term_kwargs["quantiles"])
        )
        assert leaf_probs[tree] == pytest.approx(compute_leaf_probs(tree, 0, 0, sample))


def test_packed_forest_matches_mllib_with_smaller_checkpoint(study, monkeypatch):
    checkpoint_sizes = []

    @contextmanager
    def materialize_spy(df):
        with workspace.materialized_for_now(df) as materialized_df:
            checkpoint_sizes.append(workspace.get_checkpoint_bytes(materialized_df))
            yield materialized_df

    for module in (inputs, packed_forest):
        monkeypatch.setattr(module, "materialized_for_now", materialize_spy)
    packed_eval = study.evaluate(FOREST_SETTINGS)
    monkeypatch.setattr(forest, "MOST_UNPACKED_ROWS", math.inf)
    mllib_eval = study.evaluate(FOREST_SETTINGS)
    assert (
        checkpoint_sizes[0]
        < 24 * packed_eval.results[0].n_train
        < checkpoint_sizes[1] / 2
    )
    assert compute_auc(packed_eval) == pytest.approx(compute_auc(mllib_eval), abs=0.01)
    mllib_importances = mllib_eval.results[0].model.importances()
    assert packed_eval.results[0].model.importances() == pytest.approx(
        mllib_importances, abs=0.15
    )


def test_model_is_independent_of_partitioning_and_trees_per_pass(study, monkeypatch):
    baseline_model = fit_model(study.rows, SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(packed_forest, "MOST_CELLS", 1024)
    monkeypatch.setattr(shallow_trees, "_BLOCK_ROWS", 100)
    repartitioned_model = fit_model(study.rows.repartition(3), SMALL_FOREST_SETTINGS)
    assert_rows_equal(
        repartitioned_model.score(study.rows), baseline_model.score(study.rows)
    )


def test_single_class_or_constant_features_yield_constant_probability(study):
    for label in (0, 1):
        scored_df = fit_model(
            study.rows.withColumn("y", F.lit(label)), SMALL_FOREST_SETTINGS
        ).score(study.rows)
        assert_rows_equal(scored_df.select("pred_prob").distinct(), [(float(label),)])
    constant_model = fit_model(
        study.rows.withColumns(dict.fromkeys(FEATURES, F.lit(0.0))),
        SMALL_FOREST_SETTINGS,
    )
    ((probability,),) = (
        constant_model.score(study.rows).select("pred_prob").distinct().collect()
    )
    assert probability == pytest.approx(0.5, abs=0.03) and not any(
        constant_model.importances().values()
    )


def test_column_pruning_preserves_predictions(study):
    pruned_eval = WalkForward(
        study.rows, replace(FOLD_PLAN, max_folds=1), carried=["macd"]
    ).evaluate(SMALL_FOREST_SETTINGS)
    columns = ["ticker", "date", "macd", "ret_net_t1", "y", "pred_prob", "fold", "pred"]
    assert pruned_eval.predictions.columns == columns
    assert_rows_equal(
        pruned_eval.predictions,
        study.evaluate(SMALL_FOREST_SETTINGS).predictions.select(columns),
    )
