"""Tests for database upserts, using synthetic signals."""

from contextlib import closing
from datetime import datetime

import pytest

from tests.support import assert_rows_equal, day, collect_rows, table
from tickerloom.errors import InvalidKeyError
from tickerloom.functions.times import timestamp_ntz_literal
from tickerloom.plans.inputs import Tables
from tickerloom.sinks import database
from tickerloom.sinks.database import NEWS_FEATURES_TABLE, SIGNALS_TABLE

FIRST = datetime(2024, 3, 9, 6)
LATER = datetime(2024, 3, 11, 6)
PICKS = [
    (day(0), "007", "S", 1, 0.9, 0.5, FIRST),
    (day(0), "7", "S", None, None, 0.5, None),
    (day(0), "007", "수주", 1, 0.7, 1.0, FIRST),
]


def stored(spark, url, table_name="signals"):
    return spark.read.jdbc(url, table_name, properties={"preferTimestampNTZ": "true"})


def list_table_names(spark, url):
    tables_df = stored(
        spark, url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    return sorted(name for (name,) in collect_rows(tables_df))


@pytest.fixture
def send(spark, url):
    return lambda rows: database.upsert(
        table(spark, "signals", rows), url, SIGNALS_TABLE
    )


def test_upsert_is_idempotent_and_preserves_creation_time(spark, url, send):
    send(PICKS)
    with closing(database._JdbcSession(spark, url, SIGNALS_TABLE, None)) as session:
        session.run("CREATE TABLE updates (n INT)")
        session.run(
            "CREATE TRIGGER noted AFTER UPDATE ON signals FOR EACH ROW INSERT INTO updates VALUES 1"
        )
    revised = [
        (day(0), "007", "S", None, 0.9, 0.5, LATER),
        (day(0), "7", "S", None, 0.6, 0.5, LATER),
        (day(1), "007", "S", 2, 0.8, 1.0, LATER),
    ]
    expected = [
        (*revised[0][:-1], FIRST),
        (*revised[1][:-1], None),
        revised[2],
        PICKS[2],
    ]
    for batch in (revised, revised, []):
        send(batch)
        assert_rows_equal(stored(spark, url), expected)
        assert stored(spark, url, "updates").count() == 2
    assert list_table_names(spark, url) == ["SIGNALS", "UPDATES"]


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(
    spark, url, send, monkeypatch
):
    original_export = database.export
    monkeypatch.setattr(
        database,
        "export",
        lambda df, *args, **kwargs: original_export(df.union(df), *args, **kwargs),
    )
    send(PICKS)
    assert_rows_equal(stored(spark, url), PICKS)
    assert list_table_names(spark, url) == ["SIGNALS"]


@pytest.mark.parametrize(
    "ticker, error",
    [
        (None, InvalidKeyError),
        ("7", InvalidKeyError),
        ("7 ", InvalidKeyError),
        ("7" * 17, Exception),
    ],
)
def test_rejected_or_failed_upsert_leaves_database_unchanged(
    spark, url, send, ticker, error
):
    send(PICKS[:1])
    with pytest.raises(error, match="repeated key|truncation"):
        send([*PICKS, (day(0), ticker, "S", 1, 0.1, 0.1, LATER)])
    assert_rows_equal(stored(spark, url), PICKS[:1])
    assert list_table_names(spark, url) == ["SIGNALS"]


def test_upserts_daily_features_in_overlapping_date_ranges(spark, tiny_dir, url):
    daily_df = (
        Tables(spark, tiny_dir)
        .daily_news()
        .withColumn("updated_at", timestamp_ntz_literal(FIRST))
    )
    for predicate in ("date < '2023-06-01'", "date >= '2023-01-01'"):
        database.upsert(daily_df.filter(predicate), url, NEWS_FEATURES_TABLE)
    assert_rows_equal(stored(spark, url, NEWS_FEATURES_TABLE.name), daily_df)


def test_mysql_upsert_statement_preserves_creation_time(spark):
    statement = database.build_merge_statement(
        "jdbc:mysql://host/prices", SIGNALS_TABLE, "stage"
    )
    assert statement.startswith(
        "INSERT INTO signals (`date`, `ticker`, `strategy`, `model_id`,"
    )
    assert statement.partition("FROM stage s ON DUPLICATE KEY UPDATE ")[2].split(
        ", "
    ) == [
        f"signals.`{name}` = s.`{name}`" for name in ("model_id", "pred_prob", "weight")
    ]
