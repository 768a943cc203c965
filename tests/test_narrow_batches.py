"""Tests that forest profiling, packing and histograms use few rows and columns. All data is synthetic."""

import numpy as np
import pytest

from tests.planted import FOLD_PLAN, make_synthetic_training_set
from tickerloom.functions import shallow_trees
from tickerloom.models import forest, inputs
from tickerloom.models.walk_forward import fit_model
from tickerloom.operators import folds
from tickerloom.settings import ModelSettings


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_training_set(spark, lambda a, b: a + b)


@pytest.fixture
def widths(rows, monkeypatch):
    """Record the input column count of each mapInArrow call during a test."""
    column_counts = []
    map_in_arrow = type(rows).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        column_counts.append(len(df.columns))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", map_in_arrow_spy)
    return column_counts


def test_forest_packing_uses_three_columns(rows, widths, monkeypatch):
    monkeypatch.setattr(forest, "MOST_UNPACKED_ROWS", 1000)
    fit_model(rows, ModelSettings(trees=1, max_depth=1))
    assert max(widths) == 3


def test_fold_profiles_use_counts_aggregated_by_date(rows, monkeypatch):
    planned_folds = folds.plan_folds(rows, FOLD_PLAN)
    input_row_counts = []

    def assign_spy(df, selected_folds):
        input_row_counts.append(df.count())
        return folds.assign(df, selected_folds)

    monkeypatch.setattr(inputs, "assign", assign_spy)
    profiles = inputs.Profile.per_fold(rows, planned_folds)
    for fold in planned_folds:
        training_df = rows.filter(fold.trains_on())
        n_positives = training_df.filter("y = 1").count()
        assert profiles[fold.fold] == inputs.Profile(
            training_df.count(), n_positives, {}, {}
        )
    assert input_row_counts == [2 * (FOLD_PLAN.first_train + FOLD_PLAN.validation)]


def test_deep_level_histogram_of_large_block_matches_sum_of_chunks():
    rng, n_rows = np.random.default_rng(2), 45_000
    codes = rng.integers(64, size=(n_rows, 15), dtype=np.uint8)
    seeds, keys = (rng.integers(2**64, size=n, dtype=np.uint64) for n in (n_rows, 2))
    levels = [
        shallow_trees.TreeLevel(
            rng.integers(15, size=(2, 2**n)), np.full((2, 2**n), 31, np.uint8)
        )
        for n in range(5)
    ]
    args = (
        keys,
        shallow_trees.poisson_quantiles(),
        levels,
        rng.integers(15, size=(2, 4, 32)),
    )
    chunks = map(shallow_trees.RowBlock, np.split(codes, 9), np.split(seeds, 9))
    full_histogram = shallow_trees.count_draws(
        shallow_trees.RowBlock(codes, seeds), *args
    )
    assert np.array_equal(
        full_histogram, sum(shallow_trees.count_draws(chunk, *args) for chunk in chunks)
    )
