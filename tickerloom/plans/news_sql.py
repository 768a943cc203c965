"""DuckDB SQL equivalents of the jobs in ``plans.news``."""

from tickerloom.plans.prices_sql import BARS, LABELS
from tickerloom.schemas import NEWS_FEATURES

TOKENS = """
SELECT article_id,
       regexp_extract_all(concat(title, ' ', body), '[가-힣A-Za-z0-9]{2,}') AS tokens,
       len(tokens) AS n_tokens
FROM news_articles
"""

EFFECTIVE_LEXICON_ENTRIES = """
SELECT polarity, term, arg_max(weight, entry_no) AS weight
FROM lexicon WHERE polarity IN ('positive', 'negative') AND weight IS NOT NULL
GROUP BY polarity, term
"""

LEXICON_MATCHES = f"""
SELECT article_id, polarity, term, weight, count(*) AS hits
FROM (SELECT article_id, unnest(tokens) AS term FROM ({TOKENS}))
JOIN ({EFFECTIVE_LEXICON_ENTRIES}) USING (term)
GROUP BY article_id, polarity, term, weight
"""

ARTICLE_SCORES = f"""
SELECT article_id,
       coalesce(sum(hits) FILTER (polarity = 'positive'), 0)::BIGINT AS pos_hits,
       coalesce(sum(hits) FILTER (polarity = 'negative'), 0)::BIGINT AS neg_hits,
       greatest(-1, least(1, coalesce(sum(weight * hits) / sum(hits) / 2, 0))) AS sent_score,
       count(hits) > 0 AS has_signal
FROM news_articles LEFT JOIN ({LEXICON_MATCHES}) USING (article_id)
GROUP BY article_id
"""

ARTICLE_SESSIONS = """
SELECT *, date_time::DATE + (date_time::TIME >= TIME '15:31:00')::INTEGER AS date
FROM news_articles WHERE ticker IS NOT NULL AND date_time IS NOT NULL
"""

SCORED_SESSIONS = (
    f"SELECT * FROM ({ARTICLE_SESSIONS}) JOIN ({ARTICLE_SCORES}) USING (article_id)"
)

_FEATURE_AGGREGATES = """
count(title) AS news_count, avg(sent_score) AS sent_mean,
avg((sent_score > 1e-9)::INTEGER) AS sent_pos_ratio,
coalesce(stddev_samp(sent_score), 0) AS sent_std,
count(*) FILTER (has_signal) AS sig_count,
sum(pos_hits)::BIGINT AS pos_hits, sum(neg_hits)::BIGINT AS neg_hits
"""

ZERO_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in NEWS_FEATURES
)

DAILY_FEATURES = f"SELECT ticker, date, {_FEATURE_AGGREGATES} FROM ({SCORED_SESSIONS}) GROUP BY ticker, date"

POINT_IN_TIME_FEATURES = f"""
SELECT ticker, known_on AS date, {_FEATURE_AGGREGATES}, count(*) FILTER (known_on > session) AS n_late
FROM (
    SELECT * EXCLUDE (date), date AS session, greatest(date_time, received_at) AS known_at,
           known_at::DATE + (known_at::TIME >= TIME '15:31:00')::INTEGER AS known_on
    FROM ({SCORED_SESSIONS})
) GROUP BY ticker, known_on
"""

PANEL = f"""
SELECT bars.*, {ZERO_FILLED_FEATURES}
FROM ({BARS}) bars LEFT JOIN ({DAILY_FEATURES}) USING (ticker, date)
"""

ROLLED_FEATURES = f"""
WITH rolled AS (
    SELECT ticker, trade_date, {_FEATURE_AGGREGATES}, count(*) FILTER (date < trade_date) AS n_rolled
    FROM ({SCORED_SESSIONS})
    ASOF JOIN (SELECT DISTINCT trade_date FROM ohlcv_daily) ON date <= trade_date
    GROUP BY ticker, trade_date
)
SELECT bars.ticker, date, {ZERO_FILLED_FEATURES}, coalesce(n_rolled, 0) AS n_rolled
FROM ({BARS}) bars LEFT JOIN rolled ON bars.ticker = rolled.ticker AND date = trade_date
"""

NEWS_WITHOUT_BAR = f"""
SELECT ticker, date, news_count, sig_count,
       CASE WHEN ticker NOT IN (SELECT code FROM ohlcv_daily) THEN 'unknown_ticker'
            WHEN date NOT IN (SELECT trade_date FROM ohlcv_daily) THEN 'market_closed'
            ELSE 'no_bar' END AS reason
FROM ({DAILY_FEATURES}) ANTI JOIN ohlcv_daily ON ticker = code AND date = trade_date
"""

MALFORMED_TICKERS = """
SELECT ticker,
       if(regexp_full_match(trim(ticker), '[0-9]{1,6}'), lpad(trim(ticker), 6, '0'), trim(ticker))
           AS listed_as,
       count(*) AS n_articles
FROM news_articles
WHERE ticker NOT IN (SELECT code FROM ohlcv_daily) AND listed_as IN (SELECT code FROM ohlcv_daily)
GROUP BY 1, 2
"""

TICKER_SECTORS = "SELECT ticker, min(sector) AS sector FROM sectors GROUP BY ticker"

SECTOR_SENTIMENT = f"""
SELECT coalesce(sector, 'UNKNOWN') AS sector, date, count(*) AS n_articles,
       count(DISTINCT ticker) AS n_tickers, avg(sent_score) AS sent_mean,
       avg((sent_score > 1e-9)::INTEGER) AS sent_pos_ratio
FROM ({SCORED_SESSIONS}) LEFT JOIN ({TICKER_SECTORS}) USING (ticker)
GROUP BY 1, 2
"""

TERM_REPORT = f"""
WITH matches AS ({LEXICON_MATCHES}), usage AS (
    SELECT polarity, term, sum(hits)::BIGINT AS hits, count(*) AS n_articles
    FROM matches GROUP BY polarity, term
), outcomes AS (
    SELECT polarity, term, count(*) AS n_ticker_days,
           avg(ret_net_t1) AS mean_ret, avg(y) AS win_rate
    FROM (SELECT DISTINCT polarity, term, ticker, date
          FROM matches JOIN ({ARTICLE_SESSIONS}) USING (article_id))
    JOIN ({LABELS}) USING (ticker, date)
    WHERE ret_net_t1 IS NOT NULL GROUP BY polarity, term
)
SELECT polarity, term, weight, coalesce(hits, 0) AS hits, coalesce(n_articles, 0) AS n_articles,
       coalesce(n_ticker_days, 0) AS n_ticker_days, mean_ret, win_rate
FROM ({EFFECTIVE_LEXICON_ENTRIES})
LEFT JOIN usage USING (polarity, term) LEFT JOIN outcomes USING (polarity, term)
"""

FREQUENT_UNSCORED_TOKENS = f"""
SELECT token, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM (SELECT unnest(tokens) AS token FROM ({TOKENS}))
WHERE token NOT IN (SELECT term FROM lexicon)
GROUP BY token QUALIFY occurrences * 1000 >= n_total
"""

EXACT_MONTHLY_COVERAGE = f"""
SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS n_articles,
       count(DISTINCT ticker) AS n_tickers, count(DISTINCT (ticker, date)) AS n_ticker_days,
       len(list_distinct(flatten(list(tokens)))) AS n_tokens
FROM ({ARTICLE_SESSIONS}) JOIN ({TOKENS}) USING (article_id) GROUP BY 1
"""

_UNCHANGED_CONDITION = " AND ".join(
    f"abs(latest.{name} - earlier.{name}) <= 1e-9" for name in NEWS_FEATURES
)

TIMESTAMPED_FEATURES = f"""
WITH earlier AS (
    SELECT ticker, date, {_FEATURE_AGGREGATES} FROM ({SCORED_SESSIONS})
    WHERE received_at < TIMESTAMP '2024-08-01' GROUP BY ticker, date
)
SELECT latest.*,
       CASE WHEN {_UNCHANGED_CONDITION} THEN TIMESTAMP '2024-08-01'
            ELSE TIMESTAMP '2024-11-01' END AS updated_at
FROM ({DAILY_FEATURES}) latest LEFT JOIN earlier USING (ticker, date)
"""

RETURNS_AROUND_NEWS = f"""
WITH bars AS ({BARS}),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM bars)),
closes AS (SELECT ticker, n, close FROM bars JOIN days USING (date) WHERE close > 0),
moves AS (
    SELECT b.ticker, b.n,
           b.close / a.close - avg(b.close / a.close) OVER (PARTITION BY b.n) AS excess
    FROM closes a JOIN closes b ON a.ticker = b.ticker AND a.n + 1 = b.n
),
news AS (
    SELECT ticker, n, unnest(range(-5, 21))::INTEGER AS day_offset,
           CASE WHEN sent_mean > 1e-9 THEN 'positive'
                WHEN sent_mean < -1e-9 THEN 'negative' ELSE 'neutral' END AS tone
    FROM ({DAILY_FEATURES}) JOIN days USING (date) WHERE sig_count > 0
)
SELECT tone, day_offset, count(*) AS n_events, avg(excess) AS mean_excess,
       stddev_samp(excess) AS std_excess,
       sum(avg(excess)) OVER (PARTITION BY tone ORDER BY day_offset) AS cum_excess
FROM news JOIN moves ON news.ticker = moves.ticker AND news.n + day_offset = moves.n
GROUP BY tone, day_offset
"""
