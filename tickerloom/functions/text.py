"""Tokenization of Korean and Latin-script news text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Hangul syllables, ASCII letters and ASCII digits.
TOKEN_PATTERN = "[가-힣A-Za-z0-9]{2,}"


def tokens_sql(*columns: str) -> str:
    """Return ``tokens`` as a SQL string, for use inside a larger SQL expression."""
    return f"regexp_extract_all(concat_ws(' ', {', '.join(columns)}), '{TOKEN_PATTERN}', 0)"


def tokens(*columns: str) -> Column:
    """Tokenize the text columns, preserving order and duplicates. Null text yields no tokens.

    There is no case folding or stemming, so a noun with a particle attached is a distinct token.
    """
    return F.expr(tokens_sql(*columns))
