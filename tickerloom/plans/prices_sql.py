"""DuckDB SQL equivalents of the queries in ``plans.prices``."""

from tickerloom.schemas import BAR_PRICES


def nan_to_null_sql(*columns: str) -> str:
    """Build a select list that replaces NaN with null.

    Avoids DuckDB's ``isnan``, which relies on Parquet statistics that omit NaN.
    """
    return ", ".join(
        f"if({col}::VARCHAR LIKE '%nan', NULL, {col}) AS {col}" for col in columns
    )


BARS = """
SELECT DISTINCT code AS ticker, trade_date AS date, open, high, low, close, volume FROM ohlcv_daily
"""

_FEED = f"SELECT fetch_id, date, ticker, {nan_to_null_sql(*BAR_PRICES)}, volume FROM feed_bars"

_VALIDATED_FEED = f"""
WITH faults AS (
    SELECT DISTINCT *, CASE
        WHEN date IS NULL OR ticker IS NULL THEN 'missing_key'
        WHEN open + high + low + close + volume IS NULL THEN 'missing_value'
        WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 THEN 'bad_sign'
        WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
    END AS fault
    FROM ({_FEED})
)
SELECT *, coalesce(fault, CASE
    WHEN fetch_id < max(fetch_id) FILTER (fault IS NULL) OVER (PARTITION BY ticker, date)
    THEN 'superseded' END) AS problem
FROM faults
"""

ACCEPTED_BARS = f"""
SELECT ticker, date, open, high, low, close, volume, fetch_id
FROM ({_VALIDATED_FEED}) WHERE problem IS NULL
"""

FEED_PROBLEMS = f"SELECT fetch_id, date, ticker, problem FROM ({_VALIDATED_FEED})"

EXPORTED_BARS = r"""
WITH preferred AS (
    SELECT split_part(path, '/', 1) AS root, ltrim(content, chr(65279)) AS content,
           list_position(['data/prices.csv', 'data/daily_prices.csv', 'prices.csv'],
                         substr(path, length(root) + 2)) AS preference
    FROM price_files
    WHERE preference IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY root)
), split AS (
    SELECT root, list_transform(
        regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1),
            lambda cell: replace(regexp_replace(cell, '^"(.*)"$', '\1', 's'), '""', '"'))
    ) AS records
    FROM preferred
), cells AS (
    SELECT root, list_transform(
        ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume'],
        lambda name: record[list_position(header, name)]) AS cell
    FROM (SELECT root, records[1] AS header, unnest(records[2:]) AS record FROM split)
    WHERE list_has_all(header, ['date', 'ticker', 'open', 'high', 'low', 'close', 'volume'])
), typed AS (
    SELECT root, nullif(cell[2], '') AS ticker,
           CASE WHEN regexp_full_match(cell[1], '\d{4}[-/]\d{1,2}[-/]\d{1,2}')
                THEN try_cast(replace(cell[1], '/', '-') AS DATE) END AS date,
           list_transform(cell[3:], lambda text: CASE
               WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(text AS DOUBLE)
           END) AS number
    FROM cells
)
SELECT root, date, ticker, number[1] AS open, number[2] AS high, number[3] AS low,
       number[4] AS close,
       CASE WHEN number[5] = floor(number[5]) THEN number[5]::BIGINT END AS volume
FROM typed WHERE date BETWEEN '2021-07-01' AND '2024-09-13'
"""

DATABASE_BARS = """
SELECT trade_date AS date, code AS ticker, open, high, low, close, volume
FROM ohlcv_daily WHERE trade_date BETWEEN '2021-07-01' AND '2024-09-13'
"""

COLLECTED_BARS = f"""
SELECT * FROM (
    SELECT 'feed_up' AS request, 'feed' AS source, * EXCLUDE (fetch_id) FROM ({_FEED})
    UNION ALL
    SELECT 'feed_down', 'database', trade_date, code, open, high, low, close, volume
    FROM ohlcv_daily
) WHERE date >= '2024-08-01' AND ticker IN (SELECT ticker FROM sectors)
"""

MERGED_BARS = f"""
SELECT * FROM (
    SELECT *, 'database' AS source FROM ({BARS})
    UNION ALL
    SELECT * EXCLUDE (fetch_id), 'feed' FROM ({ACCEPTED_BARS})
) QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source = 'feed' DESC) = 1
"""

SOURCE_MISMATCHES = f"""
WITH stored AS ({BARS}), fetched AS ({ACCEPTED_BARS}), compared AS (
    SELECT ticker, date,
           CASE WHEN s.ticker IS NULL THEN 'only_feed'
                WHEN f.ticker IS NULL THEN 'only_database' ELSE 'differs' END AS status,
           list_where(['open', 'high', 'low', 'close', 'volume'], [
               s.open IS DISTINCT FROM f.open, s.high IS DISTINCT FROM f.high,
               s.low IS DISTINCT FROM f.low, s.close IS DISTINCT FROM f.close,
               s.volume IS DISTINCT FROM f.volume]) AS unequal
    FROM stored s FULL JOIN fetched f USING (ticker, date)
)
SELECT ticker, date, status, CASE WHEN status = 'differs' THEN unequal ELSE [] END AS differing
FROM compared
WHERE (status <> 'differs' OR len(unequal) > 0)
  AND date IN (SELECT date FROM stored INTERSECT SELECT date FROM fetched)
"""

HISTORY_GAPS = f"""
WITH closes AS (
    SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM ({BARS}) WHERE close IS NOT NULL
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days
FROM closes JOIN (SELECT DISTINCT trade_date FROM ohlcv_daily)
  ON trade_date > previous AND trade_date < date
GROUP BY ticker, date
"""

LABELS = f"""
SELECT ticker, date, ret_net_t1, CASE WHEN ret_net_t1 > 0 THEN 1 ELSE 0 END AS y
FROM (
    SELECT *, lead(close) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1
              - 0.0023::DOUBLE AS ret_net_t1
    FROM ({BARS})
)
"""
