"""DuckDB SQL equivalents of the jobs in ``plans.portfolio``."""

from tickerloom.plans.news_sql import TICKER_SECTORS
from tickerloom.plans.prices_sql import BARS, LABELS, nan_to_null_sql

_ORDER_BY_PROB_DESC = "ORDER BY pred_prob DESC NULLS LAST, ticker"

_CANDIDATES = f"""
SELECT DISTINCT *, atr14 / nullif(close, 0) AS range_share
FROM (
    SELECT date, ticker, model_id, {nan_to_null_sql("pred_prob", "close", "atr14", "value_traded_ma20")}
    FROM candidates
)
"""

_OUTCOMES = f"""
WITH screened AS (
    SELECT *, CASE WHEN (value_traded_ma20 >= 300000000) IS NOT TRUE THEN 'illiquid'
                   WHEN (range_share <= 0.08::DOUBLE) IS NOT TRUE THEN 'volatile' END AS failure
    FROM ({_CANDIDATES}) LEFT JOIN ({TICKER_SECTORS}) USING (ticker)
), ranked AS (
    SELECT *, CASE WHEN failure IS NULL THEN
        (row_number() OVER (PARTITION BY date, sector, failure {_ORDER_BY_PROB_DESC}))::INTEGER
    END AS sector_rank,
    sector_rank > if(EXISTS (FROM sectors), 3, sector_rank) AS over_cap
    FROM screened
)
SELECT *, CASE
    WHEN failure IS NOT NULL THEN failure
    WHEN over_cap THEN 'sector_full'
    WHEN row_number() OVER (PARTITION BY date, over_cap {_ORDER_BY_PROB_DESC}) > 50
    THEN 'below_top_k' ELSE 'chosen' END AS outcome
FROM ranked
"""


def _weighted_picks_sql(picks_sql: str) -> str:
    return f"""
    WITH inverted AS (
        SELECT *, nullif(range_share, 0) AS atr_pct,
               coalesce(1 / atr_pct, median(1 / atr_pct) OVER (PARTITION BY date)) AS inverse
        FROM ({picks_sql})
    ), shared AS (
        SELECT *, inverse / nullif(sum(inverse) OVER (PARTITION BY date), 0) AS share,
               CASE WHEN share > 0.1::DOUBLE THEN 0.1::DOUBLE ELSE share END AS capped
        FROM inverted
    )
    SELECT *, coalesce(capped / nullif(sum(capped) OVER (PARTITION BY date), 0),
                       1 / count(*) OVER (PARTITION BY date)) AS weight
    FROM shared
    """


_PICKS = _weighted_picks_sql(f"SELECT * FROM ({_OUTCOMES}) WHERE outcome = 'chosen'")

BUY_LISTS = f"SELECT date, ticker, pred_prob, weight, atr_pct, value_traded_ma20, sector FROM ({_PICKS})"

CANDIDATE_OUTCOMES = (
    f"SELECT date, ticker, sector, sector_rank, outcome FROM ({_OUTCOMES})"
)

EQUAL_WEIGHT_LISTS = f"""
SELECT *, 1 / count(*) OVER (PARTITION BY date) AS weight
FROM (
    SELECT date, ticker, (row_number() OVER (PARTITION BY date {_ORDER_BY_PROB_DESC}))::INTEGER AS pick_no,
           pred_prob
    FROM ({_CANDIDATES}) QUALIFY pick_no <= 50
)
"""

_LATEST_PICKS = f"""
SELECT * REPLACE (close * 1000000 AS value_traded_ma20) FROM ({_CANDIDATES})
WHERE date = (SELECT max(date) FROM candidates) AND close >= 300 AND range_share <= 0.08::DOUBLE
{_ORDER_BY_PROB_DESC} LIMIT 50
"""

LATEST_BUY_LIST = f"""
SELECT date, ticker, pred_prob, weight, atr_pct, value_traded_ma20 FROM ({_weighted_picks_sql(_LATEST_PICKS)})
"""

# Each pass clips weights at the cap and redistributes the excess; ten passes can cap every pick.
HARD_CAPPED_WEIGHTS = f"""
WITH RECURSIVE passes AS (
    SELECT date, ticker, weight AS soft_weight, 0::DOUBLE AS share, 0 AS pass
    FROM ({BUY_LISTS}) WHERE weight > 0
    UNION ALL
    SELECT date, ticker, soft_weight,
           CASE WHEN share >= 0.1::DOUBLE THEN 0.1::DOUBLE
                ELSE soft_weight / sum(soft_weight) FILTER (share < 0.1::DOUBLE) OVER day
                     * (1 - count(*) FILTER (share >= 0.1::DOUBLE) OVER day / 10) END,
           pass + 1
    FROM passes WHERE pass < 11 WINDOW day AS (PARTITION BY date)
)
SELECT date, ticker, soft_weight,
       CASE WHEN count(*) OVER day <= 10 THEN 1 / count(*) OVER day ELSE share END AS weight
FROM passes WHERE pass = 11 WINDOW day AS (PARTITION BY date)
"""

VOLATILITY_TARGETS = f"""
WITH days AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM ({BARS}))
), closes AS (
    SELECT ticker, day, close FROM ({BARS}) JOIN days USING (date) WHERE close > 0
), returns AS (
    SELECT now.ticker, now.day, now.close / before.close - 1 AS ret
    FROM closes now JOIN closes before ON before.ticker = now.ticker AND before.day = now.day - 1
), picks AS (
    SELECT date, ticker, weight FROM ({_PICKS})
), windows AS (
    SELECT lists.date, day
    FROM (SELECT DISTINCT date FROM picks) lists JOIN days ON days.date <= lists.date
    QUALIFY row_number() OVER (PARTITION BY lists.date ORDER BY day DESC) <= 63
), moves AS (
    SELECT date, ticker, weight, coalesce(ret, 0) AS own,
           sum(weight * own) OVER (PARTITION BY date, day) AS whole
    FROM picks LEFT JOIN windows USING (date) LEFT JOIN returns USING (ticker, day)
)
SELECT date, ticker, weight, if(stddev_samp(whole) <= 1e-9, 0, stddev_samp(whole)) AS port_vol,
       weight * covar_samp(own, whole) / nullif(port_vol, 0) ** 2 AS risk_share,
       coalesce(weight * 0.01::DOUBLE / nullif(port_vol, 0), weight) AS target_weight
FROM moves GROUP BY date, ticker, weight
"""

REALIZED_RETURNS = f"""
WITH days AS (
    SELECT date, count(*) AS n_picks, count(ret_net_t1) AS n_priced,
           coalesce(sum(weight * ret_net_t1), 0) AS daily_ret
    FROM ({BUY_LISTS}) LEFT JOIN ({LABELS}) USING (ticker, date) GROUP BY date
)
SELECT * EXCLUDE (wealth), wealth - 1 AS cumret,
       wealth / greatest(1, max(wealth) OVER (ORDER BY date)) - 1 AS drawdown
FROM (SELECT *, product(1 + daily_ret) OVER (ORDER BY date) AS wealth FROM days)
"""

SIGNALS_AFTER_UPSERT = f"""
WITH batch AS (
    SELECT date, ticker, 'ML_NEWS_RF' AS strategy, model_id, pred_prob, weight FROM ({_PICKS})
)
SELECT * FROM signals ANTI JOIN batch USING (date, ticker, strategy)
UNION ALL
SELECT batch.*, if(signals.date IS NULL, TIMESTAMP '2024-10-01 06:00:00', created_at)
FROM batch LEFT JOIN signals USING (date, ticker, strategy)
"""

TURNOVER = """
WITH lists AS (
    SELECT *, lag(date) OVER (PARTITION BY strategy ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT strategy, date FROM signals)
), held AS (
    SELECT strategy, date, ticker, coalesce(weight, 0) AS now FROM signals
), held_before AS (
    SELECT lists.strategy, lists.date, ticker, now AS before
    FROM lists JOIN held ON held.strategy = lists.strategy AND held.date = prev_date
)
SELECT strategy, date, prev_date, count(*) FILTER (before IS NULL) AS n_entered,
       count(*) FILTER (now IS NULL) AS n_exited,
       sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS turnover
FROM held FULL JOIN held_before USING (strategy, date, ticker) JOIN lists USING (strategy, date)
GROUP BY 1, 2, 3
"""

SECTOR_EXPOSURE = f"""
SELECT strategy, date, coalesce(sector, 'UNKNOWN') AS sector, count(*) AS n_picks,
       coalesce(sum(weight), 0) AS weight, count(*) > 3 AS over_cap
FROM signals LEFT JOIN ({TICKER_SECTORS}) USING (ticker) GROUP BY 1, 2, 3
"""
