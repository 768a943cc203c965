"""Sentiment scoring and reporting jobs for the crawled articles."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.times import timestamp_ntz_literal
from tickerloom.operators import (
    folds,
    news_features,
    news_reports,
    news_studies,
    sentiment,
    training_set,
)
from tickerloom.plans.inputs import Tables
from tickerloom.schemas import BAR_KEY
from tickerloom.settings import MARKET_CLOSE
from tickerloom.sinks.stores import NewsFeatureStore
from tickerloom.sources.tables import read_table
from tickerloom.workspace import materialize, new_scratch_path


def _read_article_texts(tables: Tables) -> DataFrame:
    return tables["news_articles"].select("article_id", "title", "body")


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article for lexicon matching."""
    return sentiment.tokenize(_read_article_texts(Tables(spark, data_dir)))


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched lexicon entries and hit counts that determine each article's score."""
    tables = Tables(spark, data_dir)
    return sentiment.match_terms(_read_article_texts(tables), tables.lexicon())


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's sentiment score and its positive and negative hit counts."""
    tables = Tables(spark, data_dir)
    return sentiment.score(_read_article_texts(tables), tables.lexicon()).drop(
        "has_title"
    )


def news_daily_features(
    spark: SparkSession, data_dir: str, market_close: str = MARKET_CLOSE
) -> DataFrame:
    """Compute the seven news features per ticker and session date."""
    return Tables(spark, data_dir).daily_news(market_close)


def point_in_time_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily features, assigning late-arriving articles to their session of receipt."""
    tables = Tables(spark, data_dir)
    return news_features.point_in_time_features(
        tables["news_articles"], tables.lexicon()
    )


def join_price_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join daily bars with that day's news features, filling missing features with zero."""
    return Tables(spark, data_dir).panel()


def roll_news_to_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's features from all news since the prior trading day, including weekends."""
    tables = Tables(spark, data_dir)
    bar_keys = tables.bar_rows().select(*BAR_KEY).distinct()
    return news_features.roll_to_market_days(bar_keys, tables.scored_articles())


def news_without_price_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report news dropped from the panel because no bar matches its ticker and date, and why."""
    tables = Tables(spark, data_dir)
    daily_counts = tables.daily_news().select(*BAR_KEY, "news_count", "sig_count")
    return news_reports.find_unmatched_news(daily_counts, tables.bar_rows())


def misspelled_news_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find news tickers that fail to join because of extra spaces or missing leading zeros."""
    articles = read_table(spark, data_dir, "news_articles", spread=False)
    return news_reports.find_malformed_tickers(
        articles, Tables(spark, data_dir).bar_rows()
    )


def sector_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news volume and sentiment per sector and session date."""
    tables = Tables(spark, data_dir)
    return news_reports.sector_sentiment(tables.scored_articles(), tables["sectors"])


def lexicon_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and forward returns per lexicon entry, to find unused or misleading terms."""
    tables = Tables(spark, data_dir)
    return news_reports.term_report(
        tables["news_articles"], tables.lexicon(), tables.labels()
    )


def frequent_unscored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tokens missing from the lexicon, as candidates for new terms."""
    tables = Tables(spark, data_dir)
    return news_reports.frequent_unscored(tables["news_articles"], tables["lexicon"])


def learn_lexicon(
    spark: SparkSession,
    data_dir: str,
    z_limit: float = news_studies.Z_LIMIT,
    output: str | None = None,
) -> DataFrame:
    """Measure each token's association with gains, per fold.

    Tokens significant at ``z_limit`` are written to ``output`` as a lexicon partitioned by fold.
    """
    tables = Tables(spark, data_dir)
    # News features are never null, so the bars alone determine which rows are trainable.
    labeled_df = materialize(training_set.build(tables.bars()).select(*BAR_KEY, "y"))
    term_stats = news_studies.term_evidence(
        tables["news_articles"], labeled_df, folds.plan_folds(labeled_df), z_limit
    )
    lexicons = news_studies.evidence_to_lexicons(term_stats).hint("rebalance", "fold")
    lexicons.write.partitionBy("fold").parquet(
        str(output or new_scratch_path(spark, "lexicons"))
    )
    return term_stats


def news_event_study(
    spark: SparkSession,
    data_dir: str,
    offsets: tuple[int, int] = news_studies.EVENT_OFFSETS,
) -> DataFrame:
    """Compute daily excess returns over the market around positive, negative and neutral news."""
    tables = Tables(spark, data_dir)
    return news_studies.event_study(tables.bars(), tables.daily_news(), offsets)


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers, ticker-days and tokens per month, to detect crawler outages."""
    return news_reports.monthly_coverage(Tables(spark, data_dir)["news_articles"])


def upsert_news_features(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[str] = ("2024-08-01 00:00:00",),
    run_time: str = "2024-11-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Upsert the daily news features and return the stored table, including ``updated_at``.

    Each of ``earlier_runs`` is backfilled first from the articles received before it, unless the
    store has already recorded that run or a later one. The run at ``run_time`` uses all articles.
    Articles are scored once and reused across runs.
    """
    store = NewsFeatureStore(spark, output or new_scratch_path(spark, "news-features"))
    scored_df = materialize(
        Tables(spark, data_dir).scored_articles().drop("article_id", "date_time")
    )
    last_run = datetime.fromisoformat(store.marks().get("last run", str(datetime.min)))
    for backfill_time in earlier_runs:
        if datetime.fromisoformat(backfill_time) > last_run:
            received_df = scored_df.filter(
                F.col("received_at") < timestamp_ntz_literal(backfill_time)
            )
            store.update(
                news_features.aggregate_daily(received_df),
                backfill_time,
                {"last run": backfill_time},
            )
    store.update(
        news_features.aggregate_daily(scored_df), run_time, {"last run": run_time}
    )
    return store.read()
