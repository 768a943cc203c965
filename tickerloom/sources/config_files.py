"""Readers for manually maintained YAML: the lexicon, folder map and price database column map."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import TABLE_SCHEMAS
from tickerloom.sources.prices import DATABASE_COLUMNS, DATABASE_TABLE
from tickerloom.storage import Location
from tickerloom.workspace import create_local_df

_YAML_NULLS = ("", "~", "null", "Null", "NULL")


def read_yaml(spark: SparkSession, path: str) -> dict:
    """Read a YAML mapping with scalars as strings, so a ticker like 000660 is not read as octal."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading YAML files needs PyYAML: install tickerloom[yaml]"
        ) from error
    return yaml.load(Location(spark, path).read_text(), yaml.BaseLoader) or {}


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read the lexicon from the ``positive`` and ``negative`` lists of ``term`` and ``weight``.

    The plain word lists under ``modifiers`` and ``negations`` are included with null weights.
    """
    config = read_yaml(spark, path)
    entries = [
        (polarity, entry["term"], float(entry["weight"]))
        for polarity in ("positive", "negative")
        for entry in config.get(polarity) or ()
    ]
    unweighted = {
        **(config.get("modifiers") or {}),
        "negation": config.get("negations"),
    }
    entries += [
        (name, term, None) for name, terms in unweighted.items() for term in terms or ()
    ]
    rows = [(entry_no, *entry) for entry_no, entry in enumerate(entries, 1)]
    return create_local_df(spark, rows, TABLE_SCHEMAS["lexicon"])


def read_folder_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``folder_to_ticker`` mapping as a lookup table."""
    mapping = read_yaml(spark, path).get("folder_to_ticker") or {}
    rows = [
        (name, None if ticker in _YAML_NULLS else ticker)
        for name, ticker in mapping.items()
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["folder_map"])


def read_price_table_config(
    spark: SparkSession, path: str | None
) -> tuple[str, dict[str, str]]:
    """Read the price table's name and column map from ``ohlcv_daily_table`` and ``columns``."""
    config = read_yaml(spark, path) if path else {}
    return config.get("ohlcv_daily_table", DATABASE_TABLE), config.get(
        "columns", DATABASE_COLUMNS
    )
