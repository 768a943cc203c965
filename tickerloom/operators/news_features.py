"""Daily news features per ticker, and the panel that joins them to price bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import to_indicator, snap_to_zero
from tickerloom.functions.times import session_date
from tickerloom.operators import sentiment
from tickerloom.operators.bars import join_ticker_days, market_days
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import BAR_KEY, NEWS_FEATURES
from tickerloom.settings import MARKET_CLOSE
from tickerloom.workspace import materialize

_COUNT_COLUMNS = ("n_articles", "news_count", "sig_count", "pos_hits", "neg_hits")


def assign_sessions(articles: DataFrame, market_close: str = MARKET_CLOSE) -> DataFrame:
    """Add each article's trading session as ``date``, dropping rows with a null ticker or timestamp."""
    return articles.filter(
        F.col("ticker").isNotNull() & F.col("date_time").isNotNull()
    ).withColumn("date", session_date("date_time", market_close))


def score_session_articles(
    articles: DataFrame, lexicon: Lexicon, market_close: str = MARKET_CLOSE
) -> DataFrame:
    """Apply ``assign_sessions`` and replace the article text with sentiment scores."""
    return sentiment.score(assign_sessions(articles, market_close), lexicon)


def aggregate_daily(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the seven news features and any extra aggregates per ticker and date.

    All of them support partial aggregation, so a hot ticker is reduced before the shuffle.
    ``news_count`` counts only articles with a title; the other six features use all articles.
    """
    return scored.groupBy(*BAR_KEY).agg(
        F.count_if("has_title").alias("news_count"),
        snap_to_zero(F.avg("sent_score")).alias("sent_mean"),
        F.avg(to_indicator(F.col("sent_score") > 0)).alias("sent_pos_ratio"),
        snap_to_zero(F.coalesce(F.stddev_samp("sent_score"), F.lit(0.0))).alias(
            "sent_std"
        ),
        F.count_if("has_signal").alias("sig_count"),
        F.sum("pos_hits").alias("pos_hits"),
        F.sum("neg_hits").alias("neg_hits"),
        *extra_aggs,
    )


def daily_features(
    articles: DataFrame, lexicon: Lexicon, market_close: str = MARKET_CLOSE
) -> DataFrame:
    """Score articles and aggregate them by ticker and session date. Stories are not deduplicated."""
    return aggregate_daily(score_session_articles(articles, lexicon, market_close))


def point_in_time_features(
    articles: DataFrame, lexicon: Lexicon, market_close: str = MARKET_CLOSE
) -> DataFrame:
    """Compute point-in-time ``daily_features``, with late-arriving articles counted in ``n_late``.

    An article that the crawler delivered after its session closed is assigned to the session in
    which it arrived. Using its publication date would leak future information into the model.
    """
    arrival_session = session_date("received_at", market_close)
    scored = score_session_articles(articles, lexicon, market_close).withColumns(
        {
            "_late": arrival_session > F.col("date"),
            "date": F.greatest(arrival_session, "date"),
        }
    )
    return aggregate_daily(scored, F.count_if("_late").alias("n_late"))


def mergeable_features(
    articles: DataFrame, lexicon: Lexicon, market_close: str = MARKET_CLOSE
) -> DataFrame:
    """Compute ``daily_features`` plus ``n_articles``, which ``pooled`` needs to merge them."""
    scored = score_session_articles(articles, lexicon, market_close)
    return aggregate_daily(scored, F.count("*").alias("n_articles"))


def pooled(left: Column, right: Column) -> dict[str, Column]:
    """Merge the feature structs of two sets of articles into features for the combined set.

    Standard deviations are merged following Chan, Golub and LeVeque (1979), which, unlike a naive sum
    of squares, is numerically stable when all scores are equal. Either set may be empty.
    """
    n_left = left["n_articles"]
    n_right = right["n_articles"]
    n_total = F.greatest(n_left + n_right, F.lit(1))

    def weighted_mean(name: str) -> Column:
        return (left[name] * n_left + right[name] * n_right) / n_total

    sum_sq_deviations = (
        left["sent_std"] ** 2 * (n_left - 1)
        + right["sent_std"] ** 2 * (n_right - 1)
        + (left["sent_mean"] - right["sent_mean"]) ** 2 * n_left * n_right / n_total
    )
    return {
        **{name: left[name] + right[name] for name in _COUNT_COLUMNS},
        "sent_mean": snap_to_zero(weighted_mean("sent_mean")),
        "sent_pos_ratio": weighted_mean("sent_pos_ratio"),
        "sent_std": snap_to_zero(
            F.sqrt(sum_sq_deviations / F.greatest(n_total - 1, F.lit(1)))
        ),
    }


def attach_news(bars: DataFrame, daily_news: DataFrame) -> DataFrame:
    """Left-join news features to bars on ticker and date, filling missing features with zero.

    News for a day without a bar, such as a Saturday, is dropped; see ``roll_to_market_days``.
    """
    return join_ticker_days(bars, daily_news, "left").fillna(0, NEWS_FEATURES)


def roll_to_market_days(bars: DataFrame, scored: DataFrame) -> DataFrame:
    """Like ``attach_news``, but roll news from non-trading days forward to the next market day.

    ``n_rolled`` counts the articles rolled onto a bar. The as-of join is an equi-join to a calendar
    lookup table, which is safe to broadcast because it has one row per day of history.
    """
    days = materialize(market_days(bars))
    first_day = days.agg(F.min("date")).first()[0]
    range_start = F.coalesce(F.date_add("previous_day", 1), F.col("date"))
    calendar_lookup = days.select(
        F.explode(F.sequence(range_start, "date")).alias("_day"), "date"
    )
    rolled = (
        scored.withColumnRenamed("date", "_session")
        .withColumn("_day", F.greatest("_session", F.lit(first_day)))
        .join(F.broadcast(calendar_lookup), "_day")
    )
    daily_news = aggregate_daily(
        rolled, F.count_if(F.col("_session") < F.col("date")).alias("n_rolled")
    )
    return attach_news(bars, daily_news).fillna(0, ["n_rolled"])
