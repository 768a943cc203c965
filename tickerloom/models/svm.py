"""A class-balanced kernel support vector machine with calibrated probabilities.

An exact kernel SVM needs the full pairwise kernel matrix. Instead, each row is embedded in a feature
space where a linear SVM can train on all rows in linear time. The embedding is exact for linear and
polynomial kernels. Other kernels are approximated by projecting onto the span of a fixed number of
landmark rows (the Nystroem method; Williams and Seeger, 2001). Embeddings are much larger than the
input rows, so they are recomputed within the tasks of each pass and never materialized.

An SVM is overconfident on its own training data, so calibration uses cross-validation (CV). The
training rows are split into parts, each part is scored by a model trained on the others, and Platt
scaling is fitted to the held-out margins (Platt, 1999). All models share each pass over the data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import hinge, kernels
from tickerloom.functions.log_loss import LogLoss
from tickerloom.models import max_margin, proximal_newton
from tickerloom.models.inputs import Profile, TrainingSet
from tickerloom.models.logit import sigmoid
from tickerloom.models.max_margin import Hyperplane
from tickerloom.models.passes import run_solvers
from tickerloom.schemas import BAR_KEY, require_columns
from tickerloom.settings import ModelSettings
from tickerloom.workspace import Materializer, scratch_tables

log = logging.getLogger(__name__)

# Components of the landmark kernel matrix below this fraction of the largest are treated as noise.
_RANK_CUTOFF = 1e-10
# Warm-start from a fit on data downsampled by this factor, if enough rows of each class remain.
_DOWNSAMPLE_FACTOR = 8
MIN_ROWS_PER_CLASS = 20_000


@dataclass(frozen=True)
class KernelSpace:
    """A feature space in which dot products equal or approximate the kernel."""

    profile: Profile
    features: Sequence[str]
    gamma: float
    embed: kernels.Embedding

    @property
    def size(self) -> int:
        return self.embed(np.zeros((1, len(self.features)))).shape[1]

    def coordinates(self, projection: np.ndarray | None = None) -> Column:
        """Return each row's embedding, multiplied by the ``projection`` matrix if given."""
        z_scores = F.array(*self.profile.z_scores(self.features))
        return kernels.embed_column(
            z_scores, len(self.features), self.embed, projection
        )


@dataclass(frozen=True)
class Svm:
    """A fitted SVM. ``planes[0]`` uses all training rows; ``planes[k]`` holds out CV part ``k``.

    The log-odds of a gain are ``slope * margin + shift``.
    """

    space: KernelSpace
    planes: Sequence[Hyperplane]
    seed: int
    slope: float = 1.0
    shift: float = 0.0

    @property
    def profile(self) -> Profile:
        return self.space.profile

    @property
    def converged(self) -> bool:
        return all(plane.converged for plane in self.planes)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``pred_prob``, a monotone function of the margin."""
        require_columns(df, self.space.features, "rows to score")
        return df.withColumn("pred_prob", self.probability(self.margin()))

    def score_held_out(self, train_df: DataFrame) -> DataFrame:
        """Add each row's CV ``part`` and its held-out ``margin`` and ``pred_prob``."""
        with_part = train_df.withColumn(
            "part", assign_cv_part(len(self.planes) - 1, self.seed)
        )
        margins = with_part.withColumn("margin", self.margin(F.col("part")))
        return margins.withColumn("pred_prob", self.probability(F.col("margin")))

    def margin(self, without_part: Column | int = 0) -> Column:
        weights, intercepts, *_ = zip(*self.planes)
        dot_products = self.space.coordinates(np.column_stack(weights))
        return dot_products[without_part] + F.lit(list(intercepts))[without_part]

    def probability(self, margin: Column) -> Column:
        return sigmoid(self.slope * margin + self.shift)


def assign_cv_part(n_parts: int, seed: int) -> Column:
    """Assign a deterministic CV part from 1 to ``n_parts`` by hashing the seed and row key."""
    return (
        F.pmod(F.xxhash64(F.lit(f"part {seed}"), *BAR_KEY), F.lit(n_parts)) + 1
    ).cast("int")


def build_kernel_space(
    df: DataFrame, profile: Profile, settings: ModelSettings
) -> KernelSpace:
    """Build the exact feature space if finite, otherwise use the lowest-hash rows as landmarks."""
    features = settings.features
    kernel = settings.svm_kernel
    # After standardisation, non-constant features have variance 1 and constant features 0.
    non_constant = [name for name in features if profile.deviations[name] > 0]
    gamma = settings.svm_gamma or 1 / max(1, len(non_constant))
    if kernel == "poly":
        # Monomials of a constant feature are 0 on all training rows, so they get no weight.
        selected = non_constant or features[:1]
        return KernelSpace(
            profile,
            selected,
            gamma,
            kernels.build_polynomial_embedding(len(selected), gamma),
        )
    if kernel == "linear":
        landmarks = np.eye(len(features))
    else:
        sample_df = (
            df.orderBy(F.xxhash64(*BAR_KEY, F.lit(settings.seed)))
            .limit(settings.svm_landmarks)
            .select(*profile.z_scores(features))
        )
        landmarks = np.array(sample_df.collect(), dtype=float)
    embed = kernels.build_landmark_embedding(landmarks, kernel, gamma, _RANK_CUTOFF)
    return KernelSpace(profile, features, gamma, embed)


def fit(training: TrainingSet, settings: ModelSettings) -> Svm:
    space = build_kernel_space(training.rows, training.profile, settings)
    model = Svm(space, _fit_hyperplanes(training, space, settings), settings.seed)
    if not model.converged:
        log.warning(
            "the SVM has not converged after %d iterations", settings.svm_iterations
        )
    return _calibrate(model, training)


def _fit_hyperplanes(
    training: TrainingSet, space: KernelSpace, settings: ModelSettings
) -> list[Hyperplane]:
    profile = training.profile
    parts = range(settings.svm_parts + 1)
    if not profile.has_both_classes:
        constant = Hyperplane(
            np.zeros(space.size), 1.0 if profile.n_gains else -1.0, True
        )
        return [constant] * len(parts)
    mapper = hinge.FeatureMapper(
        space.features,
        centres=[profile.means[name] for name in space.features],
        scales=[profile.deviations[name] or 1.0 for name in space.features],
        weights=[profile.n_rows / (2 * n) for n in (profile.n_others, profile.n_gains)],
        embed=space.embed,
    )
    cv_part = assign_cv_part(settings.svm_parts, settings.seed).alias("part")
    planes = [Hyperplane(np.zeros(space.size), 0.0, False)] * len(parts)
    with scratch_tables(training.rows.sparkSession) as materialize:
        for factor, df in reversed(
            _build_subsamples(training, settings.seed, materialize).items()
        ):
            # Even an exact fit on a subsample misses the full-data optimum by about this much.
            sampling_error = space.size * factor / profile.n_rows if factor > 1 else 0
            tolerance = max(settings.svm_tolerance, sampling_error)
            options = settings.svm_c * factor, tolerance, settings.svm_iterations
            solvers = [
                max_margin.make_solver(planes[part], part, *options) for part in parts
            ]
            df = df.select(*space.features, F.col("y").cast("int"), cv_part)
            planes = run_solvers(df, solvers, mapper.examples)
    return planes


def _build_subsamples(
    training: TrainingSet, seed: int, materialize: Materializer
) -> dict[int, DataFrame]:
    """Return the full data and progressively smaller subsamples, keyed by downsampling factor.

    Solving from smallest to largest warm-starts each level and avoids its most expensive passes.
    The result is still the full-data optimum, as the last fit stops on the full-data duality gap.
    """
    profile = training.profile
    subsamples = {1: training.rows}
    factor = _DOWNSAMPLE_FACTOR
    row_hash = F.xxhash64(F.lit(f"start {seed}"), *BAR_KEY)
    while min(profile.n_gains, profile.n_others) >= MIN_ROWS_PER_CLASS * factor:
        sample_df = materialize(
            subsamples[factor // _DOWNSAMPLE_FACTOR].filter(row_hash % factor == 0)
        )
        subsamples[factor] = sample_df.coalesce(
            replace(profile, n_rows=profile.n_rows // factor).tasks
        )
        factor *= _DOWNSAMPLE_FACTOR
    return subsamples


def _calibrate(model: Svm, training: TrainingSet) -> Svm:
    """Fit Platt scaling with smoothed targets. The loss is unweighted to preserve the base rate."""
    n_positive = training.profile.n_gains
    n_negative = training.profile.n_others
    loss = LogLoss(
        ["margin"], targets=(1 / (n_negative + 2), (n_positive + 1) / (n_positive + 2))
    )
    with scratch_tables(training.rows.sparkSession) as materialize:
        held_out_df = materialize(
            model.score_held_out(training.rows).select("margin", "y")
        )
        margins = held_out_df.coalesce(training.profile.tasks)
        (calibration,) = run_solvers(margins, [proximal_newton.solver(loss)])
    return replace(
        model, slope=float(calibration.coefficients[0]), shift=calibration.intercept
    )
