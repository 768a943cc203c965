"""Tests for tokenization, scoring, session dates and daily features. All articles are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_bars,
    collect_column,
    day,
    get_executed_plan,
    collect_rows,
    table,
)
from tickerloom.functions.times import session_date
from tickerloom.operators import news_features, news_reports, sentiment
from tickerloom.operators.sentiment import Lexicon
from tickerloom.plans.inputs import Tables

LEXICON_ENTRIES = [
    (1, "positive", "수주", 1.0),
    (2, "negative", "유상증자", -1.5),
    (3, "intensify", "대규모", None),
    (4, "negation", "아니다", None),
    (5, "positive", "boom", 0.5),
    (6, "positive", "boom", 3.0),
    (7, "positive", "boom", None),
    (8, "positive", "mixed", 0.75),
    (9, "negative", "mixed", -0.75),
    (10, "negative", "flat", 0.0),
    (11, "positive", "two words", 1.0),
    (12, "Positive", "shouted", 1.0),
]
FRIDAY = datetime(2024, 1, 5, 10)


@pytest.fixture(scope="module", params=["inline", "joined"])
def lexicon(spark, request):
    instance = Lexicon(
        table(spark, "lexicon", LEXICON_ENTRIES),
        100 if request.param == "inline" else 2,
    )
    assert instance.is_inline == (request.param == "inline")
    return instance


def articles(spark, *rows):
    """Articles from ``(date_time, ticker, title, body)``."""
    return table(
        spark, "news_articles", [(i, *row, FRIDAY) for i, row in enumerate(rows)]
    )


def make_article_texts(spark, *pairs):
    articles_df = articles(
        spark, *[(FRIDAY, "A", title, body) for title, body in pairs]
    )
    return articles_df.select("article_id", "title", "body")


def test_tokenize_extracts_hangul_and_ascii_alphanumeric_sequences(spark):
    articles_df = make_article_texts(
        spark,
        ("대규모 수주! a 수주를", "café X1 3.5% snake_case"),
        (None, None),
        ("ab", "cd"),
    )
    expected_tokens = ["대규모", "수주", "수주를", "caf", "X1", "snake", "case"]
    assert_rows_equal(
        sentiment.tokenize(articles_df),
        [(0, expected_tokens, 7), (1, [], 0), (2, ["ab", "cd"], 2)],
    )


def test_scores(spark, lexicon):
    cases = {
        ("수주", None): (1, 0, 0.5, True),
        (None, "유상증자"): (0, 1, -0.75, True),
        ("수주 수주", "유상증자"): (2, 1, 0.5 / 6, True),
        ("대규모 수주 아니다", ""): (1, 0, 0.5, True),
        ("수주를 Boom", "two words shouted"): (0, 0, 0.0, False),
        ("boom", None): (1, 0, 1.0, True),
        ("mixed", None): (1, 1, 0.0, True),
        ("flat", None): (0, 1, 0.0, True),
        (None, None): (0, 0, 0.0, False),
        ("long", "filler " * 200_000 + "수주"): (1, 0, 0.5, True),
    }
    scored_df = sentiment.score(make_article_texts(spark, *cases), lexicon).drop(
        "has_title"
    )
    assert_rows_equal(
        scored_df, [(i, *score) for i, score in enumerate(cases.values())]
    )


def test_match_terms_returns_one_row_per_entry_with_count(spark, lexicon):
    matches_df = sentiment.match_terms(
        make_article_texts(spark, ("mixed boom", "mixed"), ("none", None)), lexicon
    )
    expected = [("positive", "mixed", 0.75, 2), ("negative", "mixed", -0.75, 2)]
    assert_rows_equal(
        matches_df, [(0, *row) for row in [*expected, ("positive", "boom", 3.0, 1)]]
    )


def test_score_preserves_duplicate_articles_without_key(spark, lexicon):
    duplicates_df = make_article_texts(spark, ("수주", None), ("수주", None)).drop(
        "article_id"
    )
    assert_rows_equal(
        sentiment.score(duplicates_df, lexicon).select("pos_hits"), [(1,), (1,)]
    )


def test_empty_lexicon_scores_zero(spark):
    scored_df = sentiment.score(
        make_article_texts(spark, ("수주", None)), Lexicon(table(spark, "lexicon", []))
    )
    assert_rows_equal(scored_df.select("sent_score", "has_signal"), [(0.0, False)])


def test_small_lexicon_scoring_avoids_shuffle_and_tokenizes_once(spark, data_dir):
    tables = Tables(spark, data_dir)
    scored_df = sentiment.score(
        spark.read.parquet(tables.path("news_articles")), tables.lexicon()
    )
    plan = get_executed_plan(scored_df.filter("has_signal"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("moment", "close", "expected"),
    [
        (datetime(2024, 1, 5, 15, 30, 59, 999_999), "15:30", date(2024, 1, 5)),
        (datetime(2024, 1, 5, 15, 31), "15:30", date(2024, 1, 6)),
        (datetime(2024, 12, 31, 23, 59), "15:30", date(2025, 1, 1)),
        (datetime(2024, 3, 10, 2, 30), "02:30", date(2024, 3, 10)),
        (datetime(2024, 1, 5, 15, 45), "16:00", date(2024, 1, 5)),
    ],
)
def test_session_date(spark, moment, close, expected):
    articles_df = articles(spark, (moment, "A", "", ""))
    assert collect_rows(articles_df.select(session_date("date_time", close))) == [
        (expected,)
    ]


def test_rejects_invalid_market_close(spark):
    with pytest.raises(ValueError, match="market close"):
        session_date("date_time", "25:00")


def test_daily_features(spark, lexicon):
    articles_df = articles(
        spark,
        (FRIDAY, "A", "수주", None),
        (FRIDAY, "A", "유상증자", None),
        (FRIDAY, "A", None, "nothing"),
        (FRIDAY, "A ", "수주", None),
        (None, "A", "수주", None),
        (FRIDAY, None, "수주", None),
    )
    expected = [
        ("A", FRIDAY.date(), 2, -1 / 12, 1 / 3, 0.6291528696058958, 2, 1, 1),
        ("A ", FRIDAY.date(), 1, 0.5, 1.0, 0.0, 1, 1, 0),
    ]
    assert_rows_equal(news_features.daily_features(articles_df, lexicon), expected)


def test_joined_lexicon_matches_brute_force_on_sample_data(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    articles_df = tables["news_articles"].select("date_time", "ticker", "title", "body")
    expected = brute_force.compute_daily_features(
        collect_rows(articles_df), collect_rows(tables["lexicon"])
    )
    daily_df = news_features.daily_features(
        articles_df, Lexicon(tables["lexicon"], inline_terms=0)
    )
    assert_rows_equal(daily_df, [(*key, *values) for key, values in expected.items()])


@pytest.fixture
def weekend(spark):
    """Return bars (A on Friday and Monday, B on Friday only) and articles around those dates."""
    bars_df = make_bars(spark, {"A": [1.0] * 8, "B": [1.0] * 5})
    bars_df = bars_df.filter(F.col("date").isin(day(4), day(7)))
    timestamps = [
        datetime(2024, 1, d, hour)
        for d, hour in ((1, 9), (5, 10), (5, 16), (8, 9), (9, 9))
    ]
    rows = [(timestamp, "A", "수주", None) for timestamp in timestamps]
    return bars_df, articles(
        spark, *rows, (timestamps[3], "B", "x", None), (FRIDAY, "C", "x", None)
    )


def test_weekend_news_is_dropped_unless_rolled_forward(weekend, lexicon):
    bars_df, articles_df = weekend
    joined_df = news_features.attach_news(
        bars_df, news_features.daily_features(articles_df, lexicon)
    )
    assert collect_column(joined_df.filter("ticker = 'A'"), "news_count") == [1, 1]
    assert collect_column(joined_df.filter("ticker = 'B'"), "sent_mean") == [0.0]
    rolled_df = news_features.roll_to_market_days(
        bars_df, news_features.score_session_articles(articles_df, lexicon)
    )
    expected = [("A", day(4), 2, 1), ("A", day(7), 2, 1), ("B", day(4), 0, 0)]
    assert_rows_equal(
        rolled_df.select("ticker", "date", "news_count", "n_rolled"), expected
    )


def test_unmatched_news_is_reported_with_reason(weekend, lexicon):
    bars_df, articles_df = weekend
    unmatched_df = news_reports.find_unmatched_news(
        news_features.daily_features(articles_df, lexicon), bars_df
    )
    expected = [("A", day(i), "market_closed") for i in (0, 5, 8)]
    expected += [("B", day(7), "no_bar"), ("C", day(4), "unknown_ticker")]
    assert_rows_equal(unmatched_df.select("ticker", "date", "reason"), expected)


def test_late_articles_are_counted_on_arrival_date(spark, lexicon):
    publish_times = [datetime(2024, 1, 2), FRIDAY, datetime(2024, 1, 8)]
    daily_df = news_features.point_in_time_features(
        articles(
            spark, *[(timestamp, "A", "수주", None) for timestamp in publish_times]
        ),
        lexicon,
    )
    assert_rows_equal(
        daily_df.select("date", "news_count", "n_late"),
        [(day(4), 2, 1), (day(7), 1, 0)],
    )


def test_finds_malformed_tickers(spark):
    raw_tickers = ["660", "660", "000660 ", "000660", "7", "42", "", None]
    articles_df = articles(spark, *[(FRIDAY, ticker, "", "") for ticker in raw_tickers])
    bars_df = make_bars(
        spark, dict.fromkeys(["000660", "7", "000007", "000000"], [1.0])
    )
    expected = [("660", "000660", 2), ("000660 ", "000660", 1)]
    assert_rows_equal(
        news_reports.find_malformed_tickers(articles_df, bars_df), expected
    )


def test_frequent_tokens_exclude_all_lexicon_terms(spark):
    articles_df = articles(
        spark, (None, None, "aa aa aa bb", "대규모 boom boom boom boom")
    )
    lexicon_df = table(spark, "lexicon", LEXICON_ENTRIES)
    assert_rows_equal(
        news_reports.frequent_unscored(articles_df, lexicon_df, one_in=2),
        [("aa", 3, 4)],
    )
    assert_rows_equal(news_reports.frequent_unscored(articles(spark), lexicon_df), [])


def test_monthly_coverage_with_no_tokens(spark):
    articles_df = articles(spark, (FRIDAY, "", None, "!"), (FRIDAY, "A", None, None))
    assert_rows_equal(
        news_reports.monthly_coverage(articles_df), [(date(2024, 1, 1), 2, 2, 2, 0)]
    )
