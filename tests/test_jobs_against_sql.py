"""Tests that jobs match their reference SQL and approximate jobs stay within their error bounds."""

import re

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    run_sql,
)
from tickerloom.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    news,
    news_sql,
    portfolio,
    portfolio_sql,
    prices,
    prices_sql,
)

JOBS = {
    prices.load_prices_csv: prices_sql.EXPORTED_BARS,
    prices.load_prices_in_pieces: prices_sql.EXPORTED_BARS,
    prices.load_prices_database: prices_sql.DATABASE_BARS,
    prices.collect_prices: prices_sql.COLLECTED_BARS,
    prices.validate_price_feed: prices_sql.FEED_PROBLEMS,
    prices.merge_feed_into_prices: prices_sql.MERGED_BARS,
    prices.reconcile_price_sources: prices_sql.SOURCE_MISMATCHES,
    prices.price_history_gaps: prices_sql.HISTORY_GAPS,
    news.tokenize_articles: news_sql.TOKENS,
    news.match_lexicon: news_sql.LEXICON_MATCHES,
    news.score_articles: news_sql.ARTICLE_SCORES,
    news.news_daily_features: news_sql.DAILY_FEATURES,
    news.point_in_time_news_features: news_sql.POINT_IN_TIME_FEATURES,
    news.join_price_news: news_sql.PANEL,
    news.roll_news_to_trading_day: news_sql.ROLLED_FEATURES,
    news.news_without_price_bar: news_sql.NEWS_WITHOUT_BAR,
    news.misspelled_news_tickers: news_sql.MALFORMED_TICKERS,
    news.sector_daily_sentiment: news_sql.SECTOR_SENTIMENT,
    news.lexicon_term_report: news_sql.TERM_REPORT,
    news.frequent_unscored_tokens: news_sql.FREQUENT_UNSCORED_TOKENS,
    news.learn_lexicon: features_sql.TERM_EVIDENCE,
    news.news_event_study: news_sql.RETURNS_AROUND_NEWS,
    news.upsert_news_features: news_sql.TIMESTAMPED_FEATURES,
    features.rolling_mean_std: features_sql.BOLLINGER_BANDS,
    features.exponential_averages: features_sql.EXPONENTIAL_AVERAGES,
    features.technical_indicators: features_sql.INDICATORS,
    features.refresh_indicators: features_sql.INDICATORS_AFTER_MERGE,
    features.label_net_return: prices_sql.LABELS,
    features.tradability_screen: features_sql.TRADABILITY,
    features.build_training_set: features_sql.TRAINING_SET,
    features.trading_calendar: features_sql.CALENDAR,
    features.walk_forward_splits: features_sql.FOLD_BOUNDS,
    features.assign_folds: features_sql.FOLD_ROLES,
    features.balanced_class_weights: features_sql.CLASS_WEIGHTS,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    features.feature_return_correlation: features_sql.FEATURE_CORRELATIONS,
    evaluation.model_auc: evaluation_sql.MODEL_AUC,
    evaluation.threshold_metrics: evaluation_sql.CONFUSION,
    evaluation.strategy_returns: evaluation_sql.DAILY_RETURNS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.cost_sensitivity: evaluation_sql.COST_SWEEP,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    portfolio.construct_portfolio: portfolio_sql.BUY_LISTS,
    portfolio.equal_weight_top_k: portfolio_sql.EQUAL_WEIGHT_LISTS,
    portfolio.explain_buy_list: portfolio_sql.CANDIDATE_OUTCOMES,
    portfolio.hard_capped_weights: portfolio_sql.HARD_CAPPED_WEIGHTS,
    portfolio.target_portfolio_volatility: portfolio_sql.VOLATILITY_TARGETS,
    portfolio.export_latest_buy_list: portfolio_sql.LATEST_BUY_LIST,
    portfolio.buy_list_returns: portfolio_sql.REALIZED_RETURNS,
    portfolio.upsert_signals: portfolio_sql.SIGNALS_AFTER_UPSERT,
    portfolio.signal_turnover: portfolio_sql.TURNOVER,
    portfolio.signal_sector_exposure: portfolio_sql.SECTOR_EXPOSURE,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_dir, job):
    result_df = job(spark, any_dir)
    assert_matches_sql(result_df, JOBS[job], any_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )


def test_backtest_matches_daily_simulation(spark, any_dir):
    _, signals = run_sql("SELECT date, ticker, strategy, weight FROM signals", any_dir)
    _, bars = run_sql("SELECT trade_date, code, close FROM ohlcv_daily", any_dir)
    backtest_df = portfolio.backtest_stored_signals(spark, any_dir)
    assert_rows_equal(backtest_df, brute_force.simulate_portfolios(signals, bars))


def test_monthly_auc_is_within_tolerance(spark, any_dir):
    exact = sorted(run_sql(evaluation_sql.EXACT_MONTHLY_AUC, any_dir)[1])
    estimated = sorted(collect_rows(evaluation.approx_model_auc(spark, any_dir)))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], abs=0.005
    )


def test_coverage_is_within_five_percent(spark, any_dir):
    exact = sorted(run_sql(news_sql.EXACT_MONTHLY_COVERAGE, any_dir)[1])
    estimated = sorted(collect_rows(news.approx_news_coverage(spark, any_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_within_rank_error(spark, any_dir):
    training_pdf = features.build_training_set(spark, any_dir).toArrow().to_pandas()
    quarters = training_pdf["date"].map(
        lambda d: d.replace(month=d.month - (d.month - 1) % 3, day=1)
    )
    estimates = collect_rows(features.approx_feature_quantiles(spark, any_dir))
    assert len(estimates) == quarters.nunique() * 15 * 7
    by_quarter = dict(list(training_pdf.groupby(quarters)))
    for quarter, feature, pct, n_rows, estimate in estimates:
        values = by_quarter[quarter][feature].to_numpy(float)
        rank = n_rows * pct / 100
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(values) and estimate in values
        assert np.sum(values < estimate) <= rank + tolerance
        assert np.sum(values <= estimate) >= rank - tolerance
