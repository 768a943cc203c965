"""Test helpers for building small DataFrames and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickerloom.schemas import BAR_KEY_DDL, BAR_VALUES_DDL, TABLE_SCHEMAS
from tickerloom.workspace import create_local_df

BARS_DDL = f"{BAR_KEY_DDL}, {BAR_VALUES_DDL}"
NAN = float("nan")


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def table(spark, name: str, rows) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def make_bars(spark, closes: dict[str, list], volumes: list | None = None) -> DataFrame:
    """Build consecutive daily bars from each ticker's closes, with a high-low range of 2."""
    rows = [
        (
            ticker,
            day(i),
            close,
            None if close is None else close + 1,
            None if close is None else close - 1,
            close,
            volumes[i] if volumes else 100 + i,
        )
        for ticker, series in closes.items()
        for i, close in enumerate(series)
    ]
    return create_local_df(spark, rows, BARS_DDL)


def write_tree(root: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_column(df: DataFrame, name: str, order_by: str = "date") -> list:
    return [value for (value,) in collect_rows(df.orderBy(order_by).select(name))]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(re.findall(r"(\w+)#", "".join(re.findall(r"\) Exchange\n(.*)", plan))))


@contextmanager
def setting(spark, name: str, value):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def _sort_key(row: tuple, float_mask: list[bool]) -> tuple:
    exact_keys = [
        repr(value) for value, is_float in zip(row, float_mask) if not is_float
    ]
    float_keys = [
        (value is None, value or 0)
        for value, is_float in zip(row, float_mask)
        if is_float
    ]
    return exact_keys, float_keys


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert rows match in any order, allowing for floating-point error from summation order."""
    float_mask = [dtype == "double" for _, dtype in df.dtypes]
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(tuple, expected)
    )
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: _sort_key(row, float_mask))
        for rows in (collect_rows(df), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
