"""A class-balanced elastic-net logistic regression trained on standardised features."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.log_loss import LogLoss
from tickerloom.models import proximal_newton
from tickerloom.models.inputs import Profile, TrainingSet
from tickerloom.models.passes import Solver, run_solvers
from tickerloom.schemas import require_columns
from tickerloom.settings import ModelSettings

log = logging.getLogger(__name__)

# With only one class the optimal intercept is infinite; at these log-odds the loss is below 1e-13.
_SATURATION_LOG_ODDS = 30.0


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class Logit:
    """A fitted model: coefficients on the standardised scale and final penalised loss per row."""

    profile: Profile
    coefficients: Mapping[str, float]
    intercept: float
    objective: float
    n_passes: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_prob`` using a native column expression."""
        require_columns(df, self.coefficients, "rows to score")
        z_scores = self.profile.z_scores(list(self.coefficients))
        terms = [z * weight for z, weight in zip(z_scores, self.coefficients.values())]
        return df.withColumn("pred_prob", sigmoid(sum(terms, F.lit(self.intercept))))


class FitSpec(NamedTuple):
    """Settings, training data profile and date range (all dates by default) for one fit."""

    settings: ModelSettings
    profile: Profile
    dates: tuple[date, date] | None = None


def fit(training: TrainingSet, settings: ModelSettings) -> Logit:
    return fit_many(training.rows, [FitSpec(settings, training.profile)])[0]


def fit_many(df: DataFrame, specs: Sequence[FitSpec]) -> list[Logit]:
    """Fit one model per spec, minimising total log loss + elastic-net penalty / ``logit_c``.

    Each pass scans the materialized ``df`` once for all specs and scales features inside the
    tasks, so no fold needs a shuffle or its own copy of the data.
    """
    feature_cols = sorted({name for spec in specs for name in spec.settings.features})
    return run_solvers(
        df.select("date", "y", *feature_cols), [_make_solver(*spec) for spec in specs]
    )


def _make_solver(
    settings: ModelSettings, profile: Profile, dates: tuple[date, date] | None
) -> Solver[Logit]:
    features = settings.features
    if not profile.has_both_classes:
        intercept = _SATURATION_LOG_ODDS if profile.n_gains else -_SATURATION_LOG_ODDS
        return Logit(profile, dict.fromkeys(features, 0.0), intercept, 0.0, 0)
    loss = LogLoss(
        features,
        centres=[profile.means[name] for name in features],
        scales=[profile.deviations[name] or 1.0 for name in features],
        weights=[profile.n_rows / (2 * n) for n in (profile.n_others, profile.n_gains)],
        dates=dates,
    )
    l1 = settings.logit_l1_ratio / settings.logit_c
    l2 = 1 / settings.logit_c - l1
    solution = yield from proximal_newton.solver(
        loss, l1, l2, settings.logit_iterations
    )
    if not solution.converged:
        log.warning(
            "the logit has not converged after %d iterations", solution.n_passes
        )
    coefficients = dict(zip(features, solution.coefficients.tolist()))
    mean_objective = solution.objective / profile.n_rows
    return Logit(
        profile, coefficients, solution.intercept, mean_objective, solution.n_passes
    )
