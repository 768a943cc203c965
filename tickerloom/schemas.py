"""Column groups and input table schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickerloom.errors import MissingColumnsError

BAR_KEY = ["ticker", "date"]
BAR_PRICES = ["open", "high", "low", "close"]
BAR_VALUES = [*BAR_PRICES, "volume"]
BAR_TYPES = {
    "date": "date",
    "ticker": "string",
    **dict.fromkeys(BAR_PRICES, "double"),
    "volume": "bigint",
}

# Model input columns, in feature vector order.
PRICE_FEATURES = [
    "bb_pct",
    "macd",
    "macd_sig",
    "macd_hist",
    "rsi14",
    "ret1",
    "atr14",
    "vol_chg",
]
NEWS_FEATURES = [
    "news_count",
    "sent_mean",
    "sent_pos_ratio",
    "sent_std",
    "sig_count",
    "pos_hits",
    "neg_hits",
]
FEATURES = [*PRICE_FEATURES, *NEWS_FEATURES]

BAR_KEY_DDL = "ticker string, date date"
BAR_VALUES_DDL = "open double, high double, low double, close double, volume bigint"
PRICE_FEATURES_DDL = ", ".join(f"{name} double" for name in PRICE_FEATURES)
NEWS_FEATURES_DDL = (
    "news_count bigint, sent_mean double, sent_pos_ratio double, sent_std double, "
    "sig_count bigint, pos_hits bigint, neg_hits bigint"
)

# Timestamps are exchange-local wall-clock times, so the session time zone does not affect them.
TABLE_SCHEMAS = {
    "ohlcv_daily": f"trade_date date, code string, {BAR_VALUES_DDL}",
    "feed_bars": (
        f"fetch_id bigint, date date, ticker string, {BAR_VALUES_DDL}, fetched_at timestamp_ntz"
    ),
    "price_files": "path string, content string",
    "news_articles": (
        "article_id bigint, date_time timestamp_ntz, ticker string, title string, body string, "
        "received_at timestamp_ntz"
    ),
    "news_files": "path string, modified_at timestamp_ntz, content binary",
    "folder_map": "folder string, ticker string",
    "lexicon": "entry_no bigint, polarity string, term string, weight double",
    "sectors": "ticker string, sector string",
    "candidates": (
        "date date, ticker string, model_id bigint, pred_prob double, close double, "
        "atr14 double, value_traded_ma20 double"
    ),
    "signals": (
        "date date, ticker string, strategy string, model_id bigint, pred_prob double, "
        "weight double, created_at timestamp_ntz"
    ),
}


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` that are missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(description, missing)
