"""Jobs that build buy lists from an external model's candidates and report on stored signals."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import holdings, portfolio, portfolio_reports, risk
from tickerloom.plans.inputs import Tables
from tickerloom.settings import TradingCosts, PortfolioRules
from tickerloom.sinks import buy_list_file
from tickerloom.sinks.stores import SignalStore
from tickerloom.workspace import new_scratch_path


def construct_portfolio(
    spark: SparkSession, data_dir: str, rules: PortfolioRules = PortfolioRules()
) -> DataFrame:
    """Build daily buy lists: filter, cap sectors, take the top 50, weight by inverse volatility."""
    tables = Tables(spark, data_dir)
    return portfolio.build_buy_lists(tables["candidates"], tables["sectors"], rules)


def equal_weight_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each date's top 50 tickers by score alone and weight them equally."""
    scores = Tables(spark, data_dir)["candidates"].select("date", "ticker", "pred_prob")
    weighted_picks = portfolio.assign_weights(portfolio.select_picks(scores))
    return weighted_picks.select("date", "ticker", "pick_no", "pred_prob", "weight")


def explain_buy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate was selected, or which rule excluded it."""
    tables = Tables(spark, data_dir)
    return portfolio.explain_selection(tables["candidates"], tables["sectors"])


def hard_capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute each buy list's weights so that none exceeds 10%."""
    capped_picks = portfolio.enforce_weight_cap(construct_portfolio(spark, data_dir))
    return capped_picks.select("date", "ticker", "soft_weight", "weight")


def target_portfolio_volatility(
    spark: SparkSession,
    data_dir: str,
    target: float = risk.TARGET_VOLATILITY,
    window_days: int = risk.WINDOW_DAYS,
) -> DataFrame:
    """Compute each buy list's daily volatility, risk contributions and target-scaled weights."""
    buy_lists = construct_portfolio(spark, data_dir)
    bars = Tables(spark, data_dir).bar_rows()
    return risk.scale_to_volatility(buy_lists, bars, target, window_days)


def export_latest_buy_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest date's buy list to a CSV file, without retraining, and read it back."""
    latest_candidates = portfolio.filter_latest_date(
        Tables(spark, data_dir)["candidates"]
    )
    buy_list = portfolio.build_buy_lists(
        portfolio.with_assumed_traded_value(latest_candidates)
    )
    return buy_list_file.publish(
        buy_list, output or f"{new_scratch_path(spark, 'export')}/buy_list.csv"
    )


def buy_list_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted buy lists' daily and cumulative returns and drawdown, net of costs."""
    buy_lists = construct_portfolio(spark, data_dir)
    return portfolio_reports.realized_returns(
        buy_lists, Tables(spark, data_dir).bar_rows()
    )


def upsert_signals(
    spark: SparkSession,
    data_dir: str,
    run_time: str = "2024-10-01 06:00:00",
    output: str | None = None,
) -> DataFrame:
    """Load the existing signals, upsert each date's buy list, and return the stored table."""
    tables = Tables(spark, data_dir)
    store = SignalStore(spark, output or new_scratch_path(spark, "signals"))
    store.upsert(tables["signals"])
    picks = portfolio.select_picks(tables["candidates"], tables["sectors"])
    store.publish(portfolio.assign_weights(picks), run_time)
    return store.read()


def backtest_stored_signals(
    spark: SparkSession, data_dir: str, costs: TradingCosts = TradingCosts()
) -> DataFrame:
    """Simulate each strategy's daily equity from its stored picks, charging costs only on trades."""
    tables = Tables(spark, data_dir)
    return holdings.simulate_wealth(tables["signals"], tables.bar_rows(), costs)


def signal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's turnover between consecutive stored buy lists."""
    return portfolio_reports.turnover(Tables(spark, data_dir)["signals"])


def signal_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored buy list's sector weights, flagging sectors that exceed the pick cap."""
    tables = Tables(spark, data_dir)
    return portfolio_reports.sector_exposure(tables["signals"], tables["sectors"])
