"""Build weighted buy lists from scored candidates, for any number of dates at once.

Candidates require ``ticker`` and ``pred_prob``. Without ``date`` they form one cross-section. Steps
that use ``value_traded_ma20``, ``atr14`` or ``close`` only run when those columns are present.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import floor_at_zero, replace_nan_with_null
from tickerloom.operators.partitioning import top_n_per_group, with_running_sums
from tickerloom.operators.sectors import join_sector
from tickerloom.schemas import require_columns
from tickerloom.settings import PortfolioRules

BUY_LIST_COLUMNS = (
    "date",
    "ticker",
    "pred_prob",
    "weight",
    "atr_pct",
    "value_traded_ma20",
    "sector",
)
# Candidate columns used to build a buy list, in addition to the key and probability.
BUY_LIST_INPUT_COLUMNS = ("close", "atr14", "value_traded_ma20", "sector")
# Daily share volume assumed when traded value is not measured.
ASSUMED_DAILY_SHARES = 1_000_000


def ranking_order() -> list[Column]:
    """Return the sort order: highest probability first, with ticker as a deterministic tiebreaker."""
    return [F.col("pred_prob").desc_nulls_last(), F.col("ticker").asc()]


def _cross_section_key(rows: DataFrame) -> list[str]:
    return ["date"] if "date" in rows.columns else []


def _has_atr_columns(rows: DataFrame) -> bool:
    return {"atr14", "close"} <= set(rows.columns)


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.dropDuplicates([*_cross_section_key(candidates), "ticker"])


def _is_liquid(rows: DataFrame, rules: PortfolioRules) -> Column:
    if "value_traded_ma20" not in rows.columns:
        return F.lit(True)
    return F.col("value_traded_ma20") >= rules.min_value_traded


def _is_low_volatility(rows: DataFrame, rules: PortfolioRules) -> Column:
    if not _has_atr_columns(rows):
        return F.lit(True)
    return floor_at_zero(F.try_divide("atr14", "close")) <= rules.max_atr_pct


def filter_latest_date(rows: DataFrame) -> DataFrame:
    """Return the rows for the latest date across all tickers.

    The date is collected first so that the filter uses a literal and can prune the scan.
    """
    return rows.filter(F.col("date") == F.lit(rows.agg(F.max("date")).first()[0]))


def with_assumed_traded_value(candidates: DataFrame) -> DataFrame:
    """Derive ``value_traded_ma20`` from the close, making the liquidity filter a minimum price."""
    return candidates.withColumn(
        "value_traded_ma20", F.col("close") * ASSUMED_DAILY_SHARES
    )


def select_picks(
    candidates: DataFrame,
    sectors: DataFrame | None = None,
    rules: PortfolioRules = PortfolioRules(),
) -> DataFrame:
    """Select the top-k candidates that pass the filters and sector cap, numbered by ``pick_no``.

    Tickers without a sector share one cap. No cap applies if ``sectors`` is None or empty.
    """
    require_columns(candidates, ["ticker", "pred_prob"], "candidates")
    rows = replace_nan_with_null(candidates)
    rows = _deduplicate_candidates(
        rows.filter(_is_liquid(rows, rules) & _is_low_volatility(rows, rules))
    )
    group_by = _cross_section_key(rows)
    if sectors is not None and not sectors.isEmpty():
        rows = join_sector(rows.drop("sector"), sectors)
        rows = top_n_per_group(
            rows, [*group_by, "sector"], ranking_order(), rules.per_sector_cap, "_rank"
        ).drop("_rank")
    elif sectors is not None:
        rows = rows.withColumn("sector", F.lit(None).cast("string"))
    return top_n_per_group(rows, group_by, ranking_order(), rules.top_k, "pick_no")


def assign_weights(
    picks: DataFrame, weight_cap: float = PortfolioRules.weight_cap
) -> DataFrame:
    """Add inverse-volatility ``weight`` and ``atr_pct``, or equal weights if ATR is unavailable.

    A pick with no ATR gets the median inverse volatility. Weights are capped and renormalized once,
    which can push some back above the cap; use ``enforce_weight_cap`` for a hard cap.
    """
    date_window = Window.partitionBy(*_cross_section_key(picks))
    equal_weight = 1 / F.count("*").over(date_window)
    if not _has_atr_columns(picks):
        return picks.withColumn("weight", equal_weight)

    inverse_vol = 1 / F.col("atr_pct")
    normalized = F.try_divide("weight", F.sum("weight").over(date_window))
    return (
        picks.withColumn(
            "atr_pct", F.nullif(F.try_divide("atr14", "close"), F.lit(0.0))
        )
        .withColumn(
            "weight", F.coalesce(inverse_vol, F.median(inverse_vol).over(date_window))
        )
        .withColumn(
            "weight", F.when(normalized > weight_cap, weight_cap).otherwise(normalized)
        )
        .withColumn("weight", F.coalesce(normalized, equal_weight))
    )


def select_buy_list_columns(weighted_picks: DataFrame) -> DataFrame:
    """Select the buy-list columns that are present, in ``BUY_LIST_COLUMNS`` order."""
    return weighted_picks.select(
        *[name for name in BUY_LIST_COLUMNS if name in weighted_picks.columns]
    )


def build_buy_lists(
    candidates: DataFrame,
    sectors: DataFrame | None = None,
    rules: PortfolioRules = PortfolioRules(),
) -> DataFrame:
    """Build each date's buy list from the top eligible candidates, with no probability threshold."""
    return select_buy_list_columns(
        assign_weights(select_picks(candidates, sectors, rules), rules.weight_cap)
    )


def explain_selection(
    candidates: DataFrame, sectors: DataFrame, rules: PortfolioRules = PortfolioRules()
) -> DataFrame:
    """Explain ``build_buy_lists``: ``sector``, ``sector_rank`` and ``outcome`` per date and ticker."""
    rows = _deduplicate_candidates(replace_nan_with_null(candidates))
    is_liquid, is_low_vol = (
        check(rows, rules).eqNullSafe(True)
        for check in (_is_liquid, _is_low_volatility)
    )
    failure_reason = (
        F.when(~is_liquid, "illiquid").when(~is_low_vol, "volatile").alias("failure")
    )
    screened = join_sector(
        rows.select("date", "ticker", "pred_prob", failure_reason), sectors
    )
    is_eligible = F.col("failure").isNull()
    ranked = with_running_sums(
        screened, ["date", "sector"], ranking_order(), {"rank": is_eligible.cast("int")}
    )
    picks = select_picks(candidates, sectors, rules).select("date", "ticker", "pick_no")
    exceeds_sector_cap = (F.col("rank") > rules.per_sector_cap) & F.lit(
        not sectors.isEmpty()
    )
    outcome = (
        F.when(~is_eligible, F.col("failure"))
        .when(F.col("pick_no").isNotNull(), "chosen")
        .when(exceeds_sector_cap, "sector_full")
        .otherwise("below_top_k")
    )
    return ranked.join(picks, ["date", "ticker"], "left").select(
        "date",
        "ticker",
        "sector",
        F.when(is_eligible, F.col("rank").cast("int")).alias("sector_rank"),
        outcome.alias("outcome"),
    )


def enforce_weight_cap(
    buy_lists: DataFrame, cap: float = PortfolioRules.weight_cap
) -> DataFrame:
    """Hard-cap the picks with positive weight, keeping the original weight as ``soft_weight``.

    Repeated capping and renormalizing converges to ``min(cap, c * soft_weight)``. Assuming that
    the j largest weights are capped gives a lower bound for c, and the largest such bound is c
    itself, so no iteration is needed. Lists with too few picks to meet the cap get equal weights.
    """
    date_window = Window.partitionBy(*_cross_section_key(buy_lists))
    rank_window = date_window.orderBy(F.desc("soft_weight"), "ticker")
    n_capped = F.row_number().over(rank_window) - 1
    uncapped_sum = F.sum("soft_weight").over(
        rank_window.rowsBetween(0, Window.unboundedFollowing)
    )
    n_picks = F.count("*").over(date_window)
    capped_weight = F.least(
        F.lit(cap), F.max("_bound").over(date_window) * F.col("soft_weight")
    )
    return (
        buy_lists.filter(F.col("weight") > 0)
        .withColumnRenamed("weight", "soft_weight")
        .withColumn("_bound", (1 - n_capped * cap) / uncapped_sum)
        .withColumn(
            "weight", F.when(n_picks * cap <= 1, 1 / n_picks).otherwise(capped_weight)
        )
        .drop("_bound")
    )
