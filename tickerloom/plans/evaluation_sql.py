"""DuckDB reference queries for ``plans.evaluation``."""

from tickerloom.plans.prices_sql import BARS, nan_to_null_sql


def _scored_predictions_sql(thresholds: str = "[58]", costs: str = "[23]") -> str:
    return f"""
    WITH scored AS (
        SELECT *, unnest({thresholds})::INTEGER AS threshold_pct
        FROM (SELECT DISTINCT date, ticker, model_id, {nan_to_null_sql("pred_prob")} FROM candidates)
        JOIN (SELECT ticker, date,
                     lead(close) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1
                         AS gross
              FROM ({BARS})) USING (ticker, date)
        WHERE pred_prob IS NOT NULL
    )
    SELECT *, gross - cost_bp / 10000 AS ret_net_t1, coalesce(ret_net_t1 > 0, false)::INTEGER AS y,
           (pred_prob >= threshold_pct / 100)::INTEGER AS pred
    FROM (SELECT *, unnest({costs}) AS cost_bp FROM scored)
    """


def _auc_sql(group_by: str) -> str:
    return f"""
    SELECT {group_by}, count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg,
           (sum(mid_rank * y) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (
        SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS mid_rank
        FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM ({_scored_predictions_sql()}))
        WINDOW ordered AS (PARTITION BY {group_by} ORDER BY pred_prob)
    ) GROUP BY {group_by}
    """


def _metrics_sql(scored_sql: str) -> str:
    return f"""
    WITH scored AS MATERIALIZED ({scored_sql}), counts AS (
        SELECT model_id, threshold_pct, cost_bp,
               count(*) FILTER (pred = 1 AND y = 1) AS tp,
               count(*) FILTER (pred = 1 AND y = 0) AS fp,
               count(*) FILTER (pred = 0 AND y = 1) AS fn,
               count(*) FILTER (pred = 0 AND y = 0) AS tn,
               avg((pred = y)::INTEGER) AS acc, avg(y) AS gain_share
        FROM scored GROUP BY 1, 2, 3
    ), days AS (
        SELECT model_id, threshold_pct, cost_bp, avg(ret_net_t1 * pred) AS daily_ret
        FROM scored GROUP BY 1, 2, 3, date
    )
    SELECT *, tp + fp AS n_signals, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM counts JOIN (
        SELECT model_id, threshold_pct, cost_bp, product(1 + coalesce(daily_ret, 0)) - 1 AS cumret
        FROM days GROUP BY 1, 2, 3
    ) USING (model_id, threshold_pct, cost_bp)
    """


MODEL_AUC = _auc_sql("model_id")

EXACT_MONTHLY_AUC = _auc_sql("model_id, month_start")

CONFUSION = f"SELECT model_id, tp, fp, fn, tn, f1, acc FROM ({_metrics_sql(_scored_predictions_sql())})"

THRESHOLD_SWEEP = f"""
SELECT model_id, threshold_pct, n_signals, f1, acc, cumret
FROM ({_metrics_sql(_scored_predictions_sql(thresholds="range(50, 71)"))})
"""

COST_SWEEP = f"""
SELECT model_id, cost_bp, gain_share, cumret FROM ({_metrics_sql(_scored_predictions_sql(costs="[0, 3, 23, 46]"))})
"""

DAILY_RETURNS = f"""
SELECT *,
       product(1 + coalesce(daily_ret, 0)) OVER (PARTITION BY model_id ORDER BY date) - 1 AS cumret
FROM (
    SELECT model_id, date, sum(pred)::BIGINT AS n_signals, avg(ret_net_t1 * pred) AS daily_ret
    FROM ({_scored_predictions_sql()}) GROUP BY model_id, date
)
"""

CALIBRATION = f"""
SELECT model_id, least(9, greatest(0, floor(10 * pred_prob)))::INTEGER AS band, count(*) AS n_rows,
       avg(pred_prob) AS mean_prob, avg(y) AS gain_share, avg(ret_net_t1) AS mean_ret
FROM ({_scored_predictions_sql()}) GROUP BY 1, 2
"""
