"""Studies of news against returns: which terms precede gains, and how long sentiment effects last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import snap_to_zero
from tickerloom.functions.text import tokens
from tickerloom.operators.bars import market_days, market_returns
from tickerloom.operators.folds import Fold
from tickerloom.operators.news_features import assign_sessions
from tickerloom.operators.partitioning import lookup_join
from tickerloom.schemas import BAR_KEY
from tickerloom.workspace import materialize

Z_LIMIT = 3.0
EVENT_OFFSETS = (-5, 20)


def term_evidence(
    articles: DataFrame,
    labelled: DataFrame,
    folds: Sequence[Fold],
    z_limit: float = Z_LIMIT,
) -> DataFrame:
    """Measure, per fold, the association between gains and each ``term`` in a ticker-day's news.

    The samples are the fold's training rows in ``labelled`` that have articles. ``weight`` is the log
    odds ratio, with 0.5 added to each count, and ``z`` is its z-score. Terms with ``abs(z)`` of at least
    ``z_limit`` get a ``polarity``. Training windows are expanding, so each sample is counted once, in
    the first fold that contains it, and the counts are then accumulated into later folds.
    """
    first_fold = F.coalesce(
        *[F.when(fold.trains_on(), fold.fold) for fold in folds], F.lit(0)
    )
    train_rows = labelled.select(*BAR_KEY, "y", first_fold.alias("fold")).filter(
        F.col("fold") > 0
    )
    session_articles = assign_sessions(
        articles.select("article_id", "ticker", "date_time", "title", "body")
    )
    # Add an empty sentinel term to every sample, so that its counts are the totals over all samples.
    terms = F.array_union(tokens("title", "body"), F.array(F.lit("")))
    applicable_folds = F.explode(F.sequence("fold", F.lit(len(folds))))
    counts = materialize(
        lookup_join(
            session_articles, train_rows, BAR_KEY, "inner", spread_by=["article_id"]
        )
        .select(*train_rows.columns, F.explode_outer(terms).alias("term"))
        .distinct()
        .groupBy("fold", "term")
        .agg(F.sum("y").alias("n_gain"), F.sum(1 - F.col("y")).alias("n_other"))
        .withColumn("fold", applicable_folds)
        .groupBy("fold", "term")
        .agg(F.sum("n_gain").alias("n_gain"), F.sum("n_other").alias("n_other"))
    )
    fold_totals = (
        counts.filter(F.col("term") == "").drop("term").toDF("fold", "gains", "others")
    )
    a = F.col("n_gain") + 0.5
    b = F.col("n_other") + 0.5
    c = F.col("gains") + 1 - a
    d = F.col("others") + 1 - b
    z_score = F.col("weight") / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return (
        counts.filter(F.col("term") != "")
        .join(F.broadcast(fold_totals), "fold")
        .withColumn("weight", snap_to_zero(F.log(a * d / (b * c))))
        .select(*counts.columns, "weight", z_score.alias("z"))
        .withColumn(
            "polarity",
            F.when(F.col("z") >= z_limit, "positive").when(
                F.col("z") <= -z_limit, "negative"
            ),
        )
    )


def evidence_to_lexicons(evidence: DataFrame) -> DataFrame:
    """Build a lexicon table per ``fold`` from the ``term_evidence`` terms that have a polarity."""
    entry_no = F.monotonically_increasing_id().alias("entry_no")
    return evidence.dropna(subset="polarity").select(
        "fold", entry_no, "polarity", "term", "weight"
    )


def event_study(
    bars: DataFrame, daily_news: DataFrame, offsets: tuple[int, int] = EVENT_OFFSETS
) -> DataFrame:
    """Compute returns in excess of the market mean around news events, per ``tone`` and
    ``day_offset``.

    Events are the rows of ``daily_news`` that fall on market days and have a lexicon match. A return
    requires positive closes on two consecutive market days, and ``bars`` must be deduplicated. Returns
    are matched to nearby events with one window per ticker, to avoid shuffling rows once per offset.
    """
    min_offset, max_offset = offsets
    calendar = F.broadcast(materialize(market_days(bars).select("date", "day_index")))
    day_index = F.col("day_index")
    returns = materialize(market_returns(bars, calendar))
    market_means = F.broadcast(
        returns.groupBy(day_index).agg(F.avg("ret").alias("market"))
    )
    excess_returns = returns.join(market_means, "day_index").select(
        "ticker", day_index, (F.col("ret") - F.col("market")).alias("excess")
    )
    sent_mean = F.col("sent_mean")
    tone = (
        F.when(sent_mean > 0, "positive")
        .when(sent_mean < 0, "negative")
        .otherwise("neutral")
    )
    events = daily_news.filter(F.col("sig_count") > 0).join(calendar, "date")
    events = events.select(
        "ticker",
        day_index,
        F.struct(tone.alias("tone"), day_index.alias("on")).alias("event"),
    )
    event_window = (
        Window.partitionBy("ticker")
        .orderBy(day_index)
        .rangeBetween(-max_offset, -min_offset)
    )
    cum_excess = F.sum("mean_excess").over(
        Window.partitionBy("tone").orderBy("day_offset")
    )
    return (
        excess_returns.unionByName(events, allowMissingColumns=True)
        .withColumn("events", F.collect_list("event").over(event_window))
        .filter(F.col("excess").isNotNull())
        .select(day_index, "excess", F.inline("events"))
        .groupBy("tone", (day_index - F.col("on")).alias("day_offset"))
        .agg(
            F.count("*").alias("n_events"),
            snap_to_zero(F.avg("excess")).alias("mean_excess"),
            snap_to_zero(F.stddev_samp("excess")).alias("std_excess"),
        )
        .withColumn("cum_excess", snap_to_zero(cum_excess))
    )
