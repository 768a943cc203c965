"""Walk-forward evaluation: train a model per fold and score it out of sample, after the gap."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.errors import ShortHistoryError
from tickerloom.models import forest, logit, packed_forest, svm
from tickerloom.models.inputs import Profile, TrainingSet
from tickerloom.operators import folds, metrics
from tickerloom.operators.folds import Fold
from tickerloom.operators.training_set import get_droppable_columns
from tickerloom.schemas import FEATURES
from tickerloom.settings import FoldConfig, ModelSettings
from tickerloom.workspace import materialize, scratch_tables

# Each fit is a long sequence of short jobs, so concurrent fits keep the executors busy.
CONCURRENT_FITS = 8
# Forests cache their training rows. Above this limit, more concurrency only causes cache eviction.
FOREST_ROWS_PER_CORE = 500_000
# This many packed rows use less memory than a single row cached by MLlib.
_PACKED_PER_ROW = 8


class Model(Protocol):
    profile: Profile

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_prob``, the probability of a net gain. Labels are not required."""


TRAINERS: Mapping[str, Callable[[TrainingSet, ModelSettings], Model]] = {
    "rf": forest.fit,
    "svm": svm.fit,
    "logit": logit.fit,
}


def _features_to_scale(choices: Iterable[ModelSettings]) -> list[str]:
    """Return the features that at least one of these models standardises."""
    return sorted(
        {
            name
            for settings in choices
            if settings.algorithm != "rf"
            for name in settings.features
        }
    )


def fit_model(df: DataFrame, settings: ModelSettings) -> Model:
    """Train a single model on all of ``df``."""
    with TrainingSet(df, Profile.of(df, _features_to_scale([settings]))) as training:
        return TRAINERS[settings.algorithm](training, settings)


class FoldResult(NamedTuple):
    """A fold's model and its validation rows with ``fold``, ``pred_prob`` and ``pred`` added."""

    fold: int
    n_train: int
    model: Model
    predictions: DataFrame


@dataclass(frozen=True)
class Evaluation:
    """Results for one model configuration across all folds."""

    settings: ModelSettings
    results: Sequence[FoldResult]

    @property
    def predictions(self) -> DataFrame:
        return _union(result.predictions for result in self.results)

    @property
    def metrics(self) -> DataFrame:
        """Per-fold metrics with columns ``fold, n_train, n_valid, auc, f1, acc, cumret``."""
        sizes = [
            F.lit(value)
            for result in self.results
            for value in (result.fold, result.n_train)
        ]
        n_train = F.create_map(*sizes)[F.col("fold")].cast("bigint").alias("n_train")
        scores = metrics.scorecard(self.predictions, ["fold"], self.settings.threshold)
        return scores.select("fold", n_train, *scores.columns[1:])


class WalkForward(ExitStack):
    """Split a training set into folds once and evaluate any number of model configurations.

    The data is materialized to files sorted by date, so each fold reads only the dates and columns
    it needs. Closing the context deletes those files; the results remain usable.

    Predictions include all input columns by default. If ``carried`` is given, only the key, the
    labels and those columns are passed through.
    """

    def __init__(
        self,
        training_set: DataFrame,
        fold_config: FoldConfig = FoldConfig(),
        concurrent_fits: int = CONCURRENT_FITS,
        carried: Sequence[str] | None = None,
    ):
        super().__init__()
        self._spare = get_droppable_columns(training_set, carried)
        training_set = training_set.drop(*self._spare.difference(FEATURES))
        with ExitStack() as cleanup_on_error:
            materialize_scratch = cleanup_on_error.enter_context(
                scratch_tables(training_set.sparkSession)
            )
            self.rows = materialize_scratch(training_set.sortWithinPartitions("date"))
            self.folds = folds.plan_folds(self.rows, fold_config)
            if not self.folds:
                raise ShortHistoryError(
                    f"one fold needs {fold_config.dates_needed} dates with a usable row, "
                    f"but there are {folds.build_calendar(self.rows).count()}"
                )
            self.push(cleanup_on_error.pop_all())
        self._concurrent_fits = concurrent_fits

    def evaluate(self, settings: ModelSettings = ModelSettings()) -> Evaluation:
        return self.evaluate_all([settings])[0]

    def evaluate_all(self, choices: Sequence[ModelSettings]) -> list[Evaluation]:
        results = list(
            self.fit_each(
                [(settings, fold) for fold in self.folds for settings in choices]
            )
        )
        return [
            Evaluation(settings, results[i :: len(choices)])
            for i, settings in enumerate(choices)
        ]

    def fit(self, settings: ModelSettings, fold: Fold) -> FoldResult:
        """Fit one fold's model on its training rows, and score its validation rows."""
        (result,) = self.fit_each([(settings, fold)])
        return result

    def fit_each(
        self, requests: Sequence[tuple[ModelSettings, Fold]]
    ) -> Iterator[FoldResult]:
        """Fit models concurrently, each using the whole cluster, and yield results in input order."""
        fold_indices = {
            fold: n
            for n, fold in enumerate(dict.fromkeys(fold for _, fold in requests))
        }
        if not fold_indices:
            return
        profiles = Profile.per_fold(
            self.rows, list(fold_indices), _features_to_scale(s for s, _ in requests)
        )
        logit_models = self._fit_logits(requests, profiles)
        # Batch the folds to cap how many have packed rows stored at once, whatever the history length.
        for _, group in groupby(
            requests, lambda request: fold_indices[request[1]] // self._concurrent_fits
        ):
            batch = list(group)
            yield from self._fit_rest(
                batch, profiles, logit_models | self._fit_packed(batch, profiles)
            )

    def _fit_rest(
        self,
        requests: Sequence[tuple[ModelSettings, Fold]],
        profiles: Mapping[int, Profile],
        fitted: Mapping[tuple[ModelSettings, Fold], Model],
    ) -> Iterator[FoldResult]:
        """Fit any models missing from ``fitted``, and score the validation rows for each request."""
        remaining_fits = Counter(fold for _, fold in requests)
        with ExitStack() as cleanup:
            training_sets = {
                fold: cleanup.push(
                    TrainingSet(
                        self.rows.filter(fold.trains_on()),
                        profiles[fold.fold],
                        fold.fold,
                    )
                )
                for fold in remaining_fits
            }
            pool = ThreadPoolExecutor(self._fits_at_once(requests, profiles))
            cleanup.callback(pool.shutdown, cancel_futures=True)
            pending = []
            for settings, fold in requests:
                # Each fit gets its own copy of the caller's job group and other local properties.
                fit = inheritable_thread_target(self.rows.sparkSession)(self._fit)
                fitted_model = fitted.get((settings, fold))
                pending.append(
                    (
                        fold,
                        pool.submit(
                            fit, settings, fold, training_sets[fold], fitted_model
                        ),
                    )
                )
            for fold, future in pending:
                yield future.result()
                remaining_fits[fold] -= 1
                if not remaining_fits[fold]:
                    training_sets[fold].close()

    def _fits_at_once(
        self,
        requests: Sequence[tuple[ModelSettings, Fold]],
        profiles: Mapping[int, Profile],
    ) -> int:
        """Return the concurrency limit, reduced for large forests that already saturate all cores."""
        forests = [
            (profiles[fold.fold], settings)
            for settings, fold in requests
            if settings.algorithm == "rf"
        ]
        sizes = [
            math.ceil(
                profile.n_rows
                / (
                    _PACKED_PER_ROW
                    if forest.uses_packed_forest(profile, settings)
                    else 1
                )
            )
            for profile, settings in forests
        ]
        row_budget = (
            FOREST_ROWS_PER_CORE
            * self.rows.sparkSession.sparkContext.defaultParallelism
        )
        return min(self._concurrent_fits, max(1, row_budget // max(sizes, default=1)))

    def _fit_logits(
        self,
        requests: Sequence[tuple[ModelSettings, Fold]],
        profiles: Mapping[int, Profile],
    ) -> dict[tuple[ModelSettings, Fold], Model]:
        """Fit the logistic models for all folds and settings, sharing each pass over the data."""
        logit_requests = [
            (settings, fold)
            for settings, fold in requests
            if settings.algorithm == "logit"
        ]
        if not logit_requests:
            return {}
        specs = [
            logit.FitSpec(
                settings, profiles[fold.fold], (fold.train_start, fold.train_end)
            )
            for settings, fold in logit_requests
        ]
        train_df = self.rows.filter(max(fold for _, fold in logit_requests).trains_on())
        return dict(zip(logit_requests, logit.fit_many(train_df, specs)))

    def _fit_packed(
        self,
        requests: Sequence[tuple[ModelSettings, Fold]],
        profiles: Mapping[int, Profile],
    ) -> dict[tuple[ModelSettings, Fold], Model]:
        """Fit the packed forests, sharing the data scan among those with identical settings."""
        subsets, fitted = {}, {}
        for settings, fold in requests:
            if settings.algorithm == "rf" and forest.uses_packed_forest(
                profiles[fold.fold], settings
            ):
                subset = packed_forest.Subset(
                    fold.trains_on(), profiles[fold.fold], fold.fold
                )
                subsets.setdefault(settings, {})[fold] = subset
        for settings, fold_subsets in subsets.items():
            train_df = self.rows.filter(
                reduce(or_, (subset.condition for subset in fold_subsets.values()))
            )
            forests = packed_forest.fit_together(
                train_df, list(fold_subsets.values()), settings
            )
            fitted |= {
                (settings, fold): model for fold, model in zip(fold_subsets, forests)
            }
        return fitted

    def _fit(
        self,
        settings: ModelSettings,
        fold: Fold,
        training: TrainingSet,
        fitted_model: Model | None,
    ) -> FoldResult:
        model = fitted_model or TRAINERS[settings.algorithm](training, settings)
        scored = model.score(self.rows.filter(fold.validates_on())).withColumns(
            {"fold": F.lit(fold.fold), "pred": metrics.signal(settings.threshold)}
        )
        predictions = materialize(scored.drop(*self._spare))
        return FoldResult(fold.fold, model.profile.n_rows, model, predictions)


def combine_predictions(
    evaluations: Mapping[str | int, Evaluation], name_col: str
) -> DataFrame:
    """Union the predictions of several evaluations, tagging each with its name in ``name_col``."""
    return _union(
        evaluation.predictions.withColumn(name_col, F.lit(name))
        for name, evaluation in evaluations.items()
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
