"""DuckDB SQL equivalents of the jobs in ``plans.features``."""

from tickerloom.plans.news_sql import PANEL, ARTICLE_SESSIONS, TOKENS
from tickerloom.plans.prices_sql import BARS, LABELS, MERGED_BARS
from tickerloom.schemas import FEATURES, PRICE_FEATURES

_WINDOWS = """
WINDOW history AS (PARTITION BY ticker ORDER BY date),
       last14 AS (history ROWS 13 PRECEDING),
       last20 AS (history ROWS 19 PRECEDING),
       earlier AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _rolling_stats_sql(bars_sql: str) -> str:
    return f"""
    SELECT *,
        CASE WHEN count(close) OVER last20 = 20 THEN avg(close) OVER last20 END AS ma20,
        CASE WHEN count(close) OVER last20 < 20 THEN NULL
             WHEN min(close) OVER last20 = max(close) OVER last20 THEN 0
             ELSE stddev_samp(close) OVER last20 END AS std20,
        CASE WHEN count(high - low) OVER last14 = 14 THEN avg(high - low) OVER last14 END AS atr14,
        CASE WHEN count(close * volume) OVER last20 = 20
             THEN avg(close * volume) OVER last20 END AS value_traded_ma20,
        last_value(close IGNORE NULLS) OVER earlier AS known_close,
        last_value(volume IGNORE NULLS) OVER earlier AS known_volume
    FROM ({bars_sql}) {_WINDOWS}
    """


def _ema_step_sql(prev_ema: str, value: str, alpha: str, null_count: str) -> str:
    decay = f"pow(1 - {alpha}, {null_count} + 1)"
    weighted_avg = f"({decay} * {prev_ema} + {alpha} * {value}) / ({decay} + {alpha})"
    return f"coalesce({weighted_avg}, {prev_ema}, {value})"


def _smoothed(bars_sql: str) -> str:
    fast_ema = _ema_step_sql("s.ema12", "b.close", "(2 / 13)", "s.null_closes")
    slow_ema = _ema_step_sql("s.ema26", "b.close", "(2 / 27)", "s.null_closes")
    avg_gain = _ema_step_sql(
        "s.avg_gain", "((abs(b.change) + b.change) / 2)", "(1 / 14)", "s.null_changes"
    )
    avg_loss = _ema_step_sql(
        "s.avg_loss", "((abs(b.change) - b.change) / 2)", "(1 / 14)", "s.null_changes"
    )
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT ticker, date, close, close - lag(close) OVER history AS change,
               row_number() OVER history AS position
        FROM ({bars_sql}) {_WINDOWS}
    ), smoothed AS (
        SELECT DISTINCT ticker, NULL::DATE AS date, 0::BIGINT AS position,
               0 AS null_closes, 0 AS null_changes, NULL::DOUBLE AS ema12, NULL::DOUBLE AS ema26,
               NULL::DOUBLE AS avg_gain, NULL::DOUBLE AS avg_loss, NULL::DOUBLE AS macd_sig
        FROM numbered
        UNION ALL
        SELECT b.ticker, b.date, b.position,
               CASE WHEN b.close IS NULL THEN s.null_closes + 1 ELSE 0 END,
               CASE WHEN b.change IS NULL THEN s.null_changes + 1 ELSE 0 END,
               {fast_ema}, {slow_ema}, {avg_gain}, {avg_loss},
               {_ema_step_sql("s.macd_sig", f"({fast_ema} - {slow_ema})", "(2 / 10)", "0")}
        FROM smoothed s JOIN numbered b ON b.ticker = s.ticker AND b.position = s.position + 1
    )
    SELECT * FROM smoothed WHERE position > 0
    """


def _indicators_sql(bars_sql: str) -> str:
    return f"""
    SELECT ticker, date, (close - ma20 + 2 * std20) / nullif(4 * std20, 0) AS bb_pct,
           ema12 - ema26 AS macd, macd_sig, ema12 - ema26 - macd_sig AS macd_hist,
           100 - 100 / (1 + avg_gain / (avg_loss + 1e-12)) AS rsi14,
           coalesce(close, known_close) / nullif(known_close, 0) - 1 AS ret1, atr14,
           coalesce(volume, known_volume) / nullif(known_volume, 0) - 1 AS vol_chg
    FROM ({_rolling_stats_sql(bars_sql)}) JOIN ({_smoothed(bars_sql)}) USING (ticker, date)
    """


BOLLINGER_BANDS = f"""
SELECT ticker, date, ma20, std20, ma20 - 2 * std20 AS band_low, ma20 + 2 * std20 AS band_high
FROM ({_rolling_stats_sql(BARS)})
"""

EXPONENTIAL_AVERAGES = (
    f"SELECT ticker, date, ema12, ema26, avg_gain, avg_loss FROM ({_smoothed(BARS)})"
)

INDICATORS = _indicators_sql(BARS)

INDICATORS_AFTER_MERGE = _indicators_sql(MERGED_BARS)

TRADABILITY = f"""
SELECT ticker, date, value_traded_ma20,
       CASE WHEN atr14 / nullif(close, 0) < 0 THEN 0 ELSE atr14 / nullif(close, 0) END AS atr_pct,
       coalesce(value_traded_ma20 >= 300000000, false) AS liquid,
       coalesce(atr_pct <= 0.08::DOUBLE, false) AS calm
FROM ({_rolling_stats_sql(BARS)})
"""

_TRAINABLE_ROWS = f"""
SELECT * FROM ({INDICATORS}) JOIN ({LABELS}) USING (ticker, date)
WHERE {" + ".join(PRICE_FEATURES)} IS NOT NULL
"""

TRAINING_SET = f"SELECT * FROM ({PANEL}) JOIN ({_TRAINABLE_ROWS}) USING (ticker, date)"

CALENDAR = f"""
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INTEGER AS day_index, count(*) AS n_tickers
FROM ({_TRAINABLE_ROWS}) GROUP BY date
"""

FOLD_BOUNDS = f"""
SELECT fold, days[1] AS train_start, days[i] AS train_end,
       days[i + 6] AS val_start, days[i + 68] AS val_end
FROM (
    SELECT days, unnest([1, 2, 3, 4, 5]) AS fold, unnest([504, 567, 630, 693, 756]) AS i
    FROM (SELECT list(date ORDER BY date) AS days FROM ({CALENDAR}))
) WHERE i + 68 < len(days)
"""


def _assign_folds_sql(rows_sql: str) -> str:
    return f"""
    SELECT fold, rows.*, CASE WHEN date <= train_end THEN 'train' ELSE 'valid' END AS role
    FROM ({rows_sql}) rows JOIN ({FOLD_BOUNDS})
      ON date <= train_end OR date BETWEEN val_start AND val_end
    """


FOLD_ROLES = (
    f"SELECT fold, ticker, date, role FROM ({_assign_folds_sql(_TRAINABLE_ROWS)})"
)

CLASS_WEIGHTS = f"""
SELECT fold, y, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY fold) / (2 * count(*)) AS weight
FROM ({_assign_folds_sql(_TRAINABLE_ROWS)}) WHERE role = 'train' GROUP BY fold, y
"""

_SCALER_AGGREGATES = ", ".join(
    f"avg({name}) AS mean_{name}, if(min({name}) = max({name}), 1, stddev_pop({name})) AS scale_{name}"
    for name in FEATURES
)

STANDARDIZED_FEATURES = f"""
WITH assigned AS MATERIALIZED ({_assign_folds_sql(TRAINING_SET)})
SELECT fold, ticker, date, role,
       {", ".join(f"({name} - mean_{name}) / scale_{name} AS {name}" for name in FEATURES)}
FROM assigned
JOIN (SELECT fold, {_SCALER_AGGREGATES} FROM assigned WHERE role = 'train' GROUP BY fold) USING (fold)
"""

FEATURE_CORRELATIONS = f"""
SELECT date_trunc('month', date)::DATE AS month_start, feature, count(*) AS n_rows,
       CASE WHEN min(value) < max(value) AND min(ret_net_t1) < max(ret_net_t1)
            THEN corr(value, ret_net_t1) END AS correlation
FROM (
    SELECT date, ret_net_t1, unnest({FEATURES}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM ({TRAINING_SET}) WHERE ret_net_t1 IS NOT NULL
) GROUP BY 1, 2
"""

TERM_EVIDENCE = f"""
WITH cases AS (
    SELECT fold, y, list_distinct(flatten(list(tokens))) AS terms
    FROM (SELECT fold, ticker, date FROM ({FOLD_ROLES}) WHERE role = 'train')
    JOIN ({LABELS}) USING (ticker, date)
    JOIN ({ARTICLE_SESSIONS}) USING (ticker, date) JOIN ({TOKENS}) USING (article_id)
    GROUP BY fold, ticker, date, y
),
totals AS (SELECT fold, sum(y) AS gains, sum(1 - y) AS rest FROM cases GROUP BY fold),
cells AS (
    SELECT fold, term, sum(y)::BIGINT AS n_gain, sum(1 - y)::BIGINT AS n_other,
           n_gain + 0.5::DOUBLE AS a, n_other + 0.5::DOUBLE AS b,
           gains - n_gain + 0.5::DOUBLE AS c, rest - n_other + 0.5::DOUBLE AS d
    FROM (SELECT fold, y, unnest(terms) AS term FROM cases) JOIN totals USING (fold)
    GROUP BY fold, term, gains, rest
)
SELECT fold, term, n_gain, n_other, ln(a * d / (b * c)) AS weight,
       weight / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z,
       CASE WHEN z >= 3 THEN 'positive' WHEN z <= -3 THEN 'negative' END AS polarity
FROM cells
"""
