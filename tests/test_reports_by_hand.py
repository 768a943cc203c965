"""Tests for reports, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, day, table
from tickerloom.operators import news_studies, sentiment
from tickerloom.operators.folds import Fold
from tickerloom.plans import evaluation, features, news, portfolio
from tickerloom.settings import TradingCosts
from tickerloom.sources.tables import get_table_path
from tickerloom.workspace import create_local_df

LEXICON = [
    (1, "positive", "up", 1.0),
    (2, "negative", "down", -2.0),
    (3, "positive", "rare", 0.5),
]
SECTORS = [("A", "Tech"), ("A", "Banks"), ("A", "Banks"), ("B", "Banks"), ("C", None)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *args, **tables):
        for name, rows in tables.items():
            pq.write_table(
                table(spark, name, rows).toArrow(), get_table_path(tmp_path, name)
            )
        return job(spark, tmp_path, *args)

    return run_job


def bars(**closes_by_ticker):
    """Build bar rows for consecutive days, each with a high-low range of 8 and a volume of 3 million."""
    return [
        (day(i), ticker, close, 104.0, 96.0, close, 3_000_000)
        for ticker, closes in closes_by_ticker.items()
        for i, close in enumerate(closes)
    ]


def articles(*specs):
    """Build article rows from ``(ticker, day_offset, hour, title)`` tuples."""
    return [
        (article_id, datetime(2024, 1, 1 + day_offset, hour), ticker, title, None, None)
        for article_id, (ticker, day_offset, hour, title) in enumerate(specs)
    ]


def test_sector_sentiment(run):
    article_rows = articles(
        ("A", 0, 9, "up"),
        ("A", 0, 9, "down"),
        ("B", 0, 9, None),
        ("A", 0, 16, "up"),
        ("C", 0, 9, "up"),
    )
    report_df = run(
        news.sector_daily_sentiment,
        news_articles=article_rows,
        lexicon=LEXICON,
        sectors=SECTORS,
    )
    expected = [
        ("Banks", day(0), 3, 2, (0.5 - 1 + 0) / 3, 1 / 3),
        ("Banks", day(1), 1, 1, 0.5, 1.0),
        ("UNKNOWN", day(0), 1, 1, 0.5, 1.0),
    ]
    assert_rows_equal(report_df, expected)


def test_term_report(run):
    article_rows = articles(
        ("A", 0, 9, "up up"),
        ("A", 0, 9, "up"),
        ("A", 1, 9, "up"),
        (None, 0, 9, "up"),
        ("A", 2, 9, "down"),
    )
    bar_rows = bars(A=[100.0, 110.0, 88.0])
    report_df = run(
        news.lexicon_term_report,
        news_articles=article_rows,
        lexicon=LEXICON,
        ohlcv_daily=bar_rows,
    )
    expected = [
        ("positive", "up", 1.0, 5, 4, 2, (0.1 - 0.2) / 2 - 0.0023, 0.5),
        ("negative", "down", -2.0, 1, 1, 0, None, None),
        ("positive", "rare", 0.5, 0, 0, 0, None, None),
    ]
    assert_rows_equal(report_df, expected)


def test_cost_sensitivity(run):
    scores = [(0, "A", 0.58), (0, "B", 0.57), (1, "A", 0.9), (1, "B", 0.9)]
    candidates = [
        (day(i), ticker, 7, score, 1.0, 1.0, 1.0) for i, ticker, score in scores
    ]
    bar_rows = bars(A=[1000.0, 1001.0, 1101.1], B=[1000.0, 1003.0])
    report_df = run(
        evaluation.cost_sensitivity, candidates=candidates, ohlcv_daily=bar_rows
    )
    # A gains 0.1% on day 0, when B has no signal, and 10% on day 1, when B has no return.
    expected = [
        (
            7,
            cost_bps,
            n_profitable / 4,
            (1 + (0.001 - cost_bps / 1e4) / 2) * (1.1 - cost_bps / 1e4) - 1,
        )
        for cost_bps, n_profitable in ((0, 3), (3, 3), (23, 2), (46, 1))
    ]
    assert_rows_equal(report_df, expected)


def test_sector_exposure(run):
    weights = {"A": 0.25, "B": None, "C": 0.1, "D": 0.1, "E": 0.2, "F": 0.3}
    signal_rows = [
        (day(0), ticker, "S", None, None, weight, None)
        for ticker, weight in weights.items()
    ]
    report_df = run(
        portfolio.signal_sector_exposure, signals=signal_rows, sectors=SECTORS
    )
    assert_rows_equal(
        report_df,
        [
            ("S", day(0), "Banks", 2, 0.25, False),
            ("S", day(0), "UNKNOWN", 4, 0.7, True),
        ],
    )


def test_tradability(run):
    screened_df = run(
        features.tradability_screen, ohlcv_daily=bars(A=[100.0] * 20 + [80.0, 0.0])
    )
    metrics = [(None, None, False, False)] * 13 + [(None, 0.08, False, True)] * 6
    metrics += [
        (3e8, 0.08, True, True),
        (2.97e8, 0.1, False, False),
        (2.82e8, None, False, False),
    ]
    assert_rows_equal(
        screened_df, [("A", day(i), *row) for i, row in enumerate(metrics)]
    )


def test_bollinger_bands(run):
    bands_df = run(
        features.rolling_mean_std, ohlcv_daily=bars(A=[*map(float, range(1, 21)), None])
    )
    stddev = math.sqrt(35)
    metrics = {19: (10.5, stddev, 10.5 - 2 * stddev, 10.5 + 2 * stddev)}
    assert_rows_equal(
        bands_df, [("A", day(i), *metrics.get(i, [None] * 4)) for i in range(21)]
    )


def test_backtest_charges_costs_only_on_turnover(run):
    target_weights = [
        (0, "A", 1.0),
        (0, "B", 1.0),
        (0, "C", 5.0),
        (2, "A", 0.3),
        (2, "B", -1.0),
        (5, "C", None),
    ]
    signal_rows = [
        (day(i), ticker, "S", None, None, weight, None)
        for i, ticker, weight in target_weights
    ]
    bar_rows = bars(A=[10.0, 20.0, 30.0, 15.0], B=[10.0, 0.0, None], C=[None, 7.0]) * 2
    report_df = run(
        portfolio.backtest_stored_signals,
        TradingCosts(0.1, 0.1, 0.1),
        signals=signal_rows,
        ohlcv_daily=bar_rows,
    )
    # By the second rebalance, equity has doubled and A's weight has drifted to 75%.
    rebalanced_equity = 0.9 * 2 * (1 - 0.1 * 0.25 - 0.2 * 0.25)
    expected = [
        (0, 1.0, 0.0, 0.9),
        (1, 0.0, 0.0, 1.35),
        (2, 0.25, 0.25, rebalanced_equity),
    ]
    expected += [
        (3, 0.0, 0.0, rebalanced_equity / 2),
        (5, 0.0, 1.0, rebalanced_equity / 2 * 0.8),
    ]
    assert_rows_equal(report_df, [("S", day(i), *metrics) for i, *metrics in expected])


def test_event_study(run):
    article_rows = articles(
        ("A", 1, 9, "up"), ("A", 2, 9, "up"), ("B", 1, 9, "down"), ("B", 2, 9, "no hit")
    )
    bar_rows = bars(
        A=[100.0, 120.0, 120.0], B=[100.0, 100.0, 140.0], C=[100.0, 0.0, 100.0]
    )
    report_df = run(
        news.news_event_study,
        (-1, 0),
        news_articles=article_rows,
        lexicon=LEXICON,
        ohlcv_daily=bar_rows,
    )
    expected = [
        ("positive", -1, 1, 0.1, None, 0.1),
        ("positive", 0, 2, -0.05, 0.3 / math.sqrt(2), 0.05),
        ("negative", 0, 1, -0.1, None, -0.1),
    ]
    assert_rows_equal(report_df, expected)


def test_learned_lexicon_uses_only_training_news_and_scores_articles(spark):
    article_rows = articles(
        ("A", 0, 9, "up up"), ("A", 0, 9, "up"), ("A", 1, 9, "Up"), ("A", 2, 9, "late")
    )
    articles_df = table(spark, "news_articles", article_rows)
    label_rows = [("A", day(i), y) for i, y in enumerate([1, 0, 1, 1])]
    labels_df = create_local_df(spark, label_rows, "ticker string, date date, y int")
    fold = Fold(1, day(0), day(1), day(2), day(3))
    evidence_df = news_studies.term_evidence(
        articles_df, labels_df, [fold], z_limit=0.9
    )
    weight = math.log(9)
    z = math.log(9) / math.sqrt(16 / 3)
    assert_rows_equal(
        evidence_df,
        [
            (1, "up", 1, 0, weight, z, "positive"),
            (1, "Up", 0, 1, -weight, -z, "negative"),
        ],
    )
    scored_df = sentiment.score(
        articles_df, sentiment.Lexicon(news_studies.evidence_to_lexicons(evidence_df))
    )
    assert_rows_equal(
        scored_df.select("article_id", "sent_score"), enumerate([1.0, 1.0, -1.0, 0.0])
    )
