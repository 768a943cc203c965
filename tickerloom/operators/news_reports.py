"""Reports for crawler operators and lexicon maintainers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import snap_to_zero
from tickerloom.functions.text import tokens
from tickerloom.functions.times import fully_matches, session_date
from tickerloom.operators.bars import join_ticker_days
from tickerloom.operators.news_features import assign_sessions
from tickerloom.operators.sectors import UNKNOWN_SECTOR, join_sector
from tickerloom.operators.sentiment import TEXT_COLUMNS, Lexicon, match_terms
from tickerloom.schemas import BAR_KEY
from tickerloom.settings import MARKET_CLOSE
from tickerloom.workspace import materialize

# A HyperLogLog sketch with 2^15 registers has a relative standard error of about 0.6%.
SKETCH_BITS = 15
TICKER_DIGITS = 6


def find_unmatched_news(daily_news: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the daily news rows that have no matching bar, with a ``reason``.

    In order of precedence: ``unknown_ticker``, ``market_closed`` (nothing traded that day), ``no_bar``.
    """

    def flag_distinct_keys(flag_col: str, *key_cols: str) -> DataFrame:
        return bars.select(*key_cols).distinct().withColumn(flag_col, F.lit(True))

    market_dates = flag_distinct_keys("_open", "date")
    reason = (
        F.when(F.col("_listed").isNull(), "unknown_ticker")
        .when(F.col("_open").isNull(), "market_closed")
        .otherwise("no_bar")
    )
    return (
        join_ticker_days(daily_news, flag_distinct_keys("_bar", *BAR_KEY), "left")
        .filter(F.col("_bar").isNull())
        .join(flag_distinct_keys("_listed", "ticker"), "ticker", "left")
        .join(F.broadcast(market_dates), "date", "left")
        .select(*daily_news.columns, reason.alias("reason"))
    )


def find_malformed_tickers(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Find article tickers that have no bars but would match ``listed_as`` if trimmed and zero-padded.

    Tickers are matched exactly everywhere else, so ``n_articles`` counts what a fix would recover.
    """
    listed_tickers = bars.select("ticker").distinct().withColumn("_listed", F.lit(True))
    trimmed = F.trim("ticker")
    is_numeric_code = fully_matches(trimmed, f"[0-9]{{1,{TICKER_DIGITS}}}")
    normalized = F.when(is_numeric_code, F.lpad(trimmed, TICKER_DIGITS, "0")).otherwise(
        trimmed
    )
    return (
        articles.groupBy("ticker")
        .agg(F.count("*").alias("n_articles"))
        .join(listed_tickers, "ticker", "left")
        .filter(F.col("_listed").isNull())
        .withColumn("listed_as", normalized)
        .join(listed_tickers.select(F.col("ticker").alias("listed_as")), "listed_as")
        .select("ticker", "listed_as", "n_articles")
    )


def sector_sentiment(scored: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute news volume and sentiment per sector and session date, weighting articles equally.

    Articles are pre-aggregated by ticker and date so that hot tickers do not skew the sector join.
    """
    ticker_days = scored.groupBy(*BAR_KEY).agg(
        F.count("*").alias("articles"),
        F.sum("sent_score").alias("score"),
        F.count_if(F.col("sent_score") > 0).alias("positive"),
    )
    n_articles = F.sum("articles")
    return (
        join_sector(ticker_days, sectors)
        .groupBy(F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector"), "date")
        .agg(
            n_articles.alias("n_articles"),
            F.count("*").alias("n_tickers"),
            snap_to_zero(F.sum("score") / n_articles).alias("sent_mean"),
            (F.sum("positive") / n_articles).alias("sent_pos_ratio"),
        )
    )


def term_report(
    articles: DataFrame,
    lexicon: Lexicon,
    labels: DataFrame,
    market_close: str = MARKET_CLOSE,
) -> DataFrame:
    """Report each lexicon entry's match counts and the forward returns of its matched ticker-days."""
    entry_key = ["polarity", "term"]
    session_articles = articles.withColumn(
        "date", session_date("date_time", market_close)
    )
    ticker_days = (
        match_terms(session_articles, lexicon)
        .groupBy(*entry_key, *BAR_KEY)
        .agg(F.sum("hits").alias("hits"), F.count("*").alias("n_articles"))
    )
    term_stats = (
        join_ticker_days(
            ticker_days, labels.filter(F.col("ret_net_t1").isNotNull()), "left"
        )
        .groupBy(*entry_key)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("n_articles").alias("n_articles"),
            F.count("ret_net_t1").alias("n_ticker_days"),
            F.avg("ret_net_t1").alias("mean_ret"),
            F.avg("y").alias("win_rate"),
        )
    )
    report = lexicon.entries.join(term_stats, entry_key, "left")
    return report.fillna(0, ["hits", "n_articles", "n_ticker_days"])


def frequent_unscored(
    articles: DataFrame, lexicon_table: DataFrame, one_in: int = 1_000
) -> DataFrame:
    """Find out-of-lexicon tokens that make up at least ``1 / one_in`` of all such occurrences.

    Counts are exact. Map-side aggregation means each task shuffles only its distinct tokens.
    """
    counts = (
        articles.select(F.explode(tokens(*TEXT_COLUMNS)).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
    )
    # An anti join would be pushed below the aggregation and shuffle every occurrence by token.
    lexicon_terms = lexicon_table.select(
        F.col("term").alias("token"), F.lit(True).alias("_listed")
    )
    unscored = materialize(
        counts.join(lexicon_terms, "token", "left")
        .filter(F.col("_listed").isNull())
        .drop("_listed")
    )
    n_total = unscored.agg(F.sum("occurrences")).first()[0] or 0
    return unscored.filter(F.col("occurrences") >= n_total / one_in).withColumn(
        "n_total", F.lit(n_total).cast("bigint")
    )


def monthly_coverage(
    articles: DataFrame, market_close: str = MARKET_CLOSE
) -> DataFrame:
    """Count articles and estimate distinct tickers, ticker-days and tokens per month.

    The estimates use HyperLogLog sketches, so a task shuffles a few kilobytes per month. Tokens are
    counted in a separate scan so that the other aggregates do not run on the exploded rows.
    """

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    session_articles = assign_sessions(articles, market_close).withColumn(
        "month_start", F.trunc("date", "month")
    )
    coverage = session_articles.groupBy("month_start").agg(
        F.count("*").alias("n_articles"),
        approx_distinct("ticker").alias("n_tickers"),
        approx_distinct("ticker", "date").alias("n_ticker_days"),
    )
    vocabulary_sizes = (
        session_articles.select(
            "month_start", F.explode(tokens(*TEXT_COLUMNS)).alias("token")
        )
        .groupBy("month_start")
        .agg(approx_distinct("token").alias("n_tokens"))
    )
    return coverage.join(vocabulary_sizes, "month_start", "left").fillna(
        0, ["n_tokens"]
    )
