"""Strategy parameters and their defaults."""

from dataclasses import dataclass

from tickerloom.schemas import FEATURES, PRICE_FEATURES

STRATEGY = "ML_NEWS_RF"
MARKET_CLOSE = "15:30"
SIGNAL_THRESHOLD = 0.58
ALGORITHMS = ("rf", "svm", "logit")
KERNELS = ("rbf", "linear", "poly", "sigmoid")


@dataclass(frozen=True)
class TradingCosts:
    """Round-trip transaction costs, as fractions of position value."""

    buy_fee: float = 0.00015
    sell_fee: float = 0.00015
    sell_tax: float = 0.002

    @property
    def total(self) -> float:
        return self.buy_fee + self.sell_fee + self.sell_tax


@dataclass(frozen=True)
class IndicatorPeriods:
    """Indicator lookback periods, in bars. Output column names do not change with the periods."""

    band: int = 20
    band_width: float = 2.0
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    rsi: int = 14
    average_range: int = 14
    traded_value: int = 20

    def __post_init__(self):
        if self.band < 2 or min(vars(self).values()) <= 0:
            raise ValueError(
                f"periods must be positive, and the band at least 2 bars: {self}"
            )


@dataclass(frozen=True)
class FoldConfig:
    """Expanding-window fold sizes, in trading days. ``max_folds=None`` means no fold limit."""

    max_folds: int | None = 5
    first_train: int = 504
    gap: int = 5
    validation: int = 63

    def __post_init__(self):
        if self.first_train < 1 or self.validation < 1 or self.gap < 0:
            raise ValueError(
                f"fold lengths must be positive, and the gap not negative: {self}"
            )

    @property
    def dates_needed(self) -> int:
        """Minimum number of dates for one fold, including one date after the validation window."""
        return self.first_train + self.gap + self.validation + 1


@dataclass(frozen=True)
class PortfolioRules:
    """Constraints for building a buy list from scored candidates."""

    min_value_traded: float = 3e8
    max_atr_pct: float = 0.08
    per_sector_cap: int = 3
    top_k: int = 50
    weight_cap: float = 0.10

    def __post_init__(self):
        if self.top_k < 1 or self.per_sector_cap < 1 or self.weight_cap <= 0:
            raise ValueError(f"top_k and both caps must be positive: {self}")


@dataclass(frozen=True)
class ModelSettings:
    """Classifier type and hyperparameters.

    ``max_depth=None`` uses MLlib's maximum tree depth. ``min_leaf_rows`` is the minimum leaf size.
    With ``balance_per_tree``, class weights are balanced within each tree's sample and MLlib's
    depth limit does not apply; subtrees of up to ``branch_rows`` rows are built in a single task.

    ``svm_gamma=None`` derives the kernel width from the training data, ``svm_landmarks`` is the
    rank of the kernel approximation, and probabilities are calibrated on ``svm_parts`` held-out
    folds.
    """

    algorithm: str = "rf"
    threshold: float = SIGNAL_THRESHOLD
    use_news: bool = True
    seed: int = 42
    trees: int = 300
    max_depth: int | None = None
    min_leaf_rows: int = 1
    balance_per_tree: bool = False
    branch_rows: int = 500_000
    svm_c: float = 2.0
    svm_gamma: float | None = None
    svm_kernel: str = "rbf"
    svm_landmarks: int = 128
    svm_parts: int = 5
    svm_iterations: int = 200
    svm_tolerance: float = 1e-6
    logit_c: float = 1.0
    logit_l1_ratio: float = 0.3
    logit_iterations: int = 500

    def __post_init__(self):
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"unknown algorithm {self.algorithm!r}; use one of {ALGORITHMS}"
            )
        if self.svm_kernel not in KERNELS:
            raise ValueError(
                f"unknown kernel {self.svm_kernel!r}; use one of {KERNELS}"
            )
        if (
            self.svm_parts < 2
            or min(self.trees, self.min_leaf_rows, self.logit_iterations) < 1
        ):
            raise ValueError(
                f"counts must be positive, and svm_parts at least 2: {self}"
            )

    @property
    def features(self) -> list[str]:
        return list(FEATURES if self.use_news else PRICE_FEATURES)
