"""Tests for upserts, recovery from interrupted writes, and the buy-list file."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_bars,
    day,
    get_executed_plan,
    setting,
    table,
)
from tickerloom.errors import InvalidKeyError, MissingColumnsError
from tickerloom.operators import indicators, news_features
from tickerloom.operators.sentiment import Lexicon
from tickerloom.plans import news
from tickerloom.sinks import keyed_table
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.sinks.stores import (
    IndicatorStore,
    NewsFeatureStore,
    PriceStore,
    QuarantineStore,
    SignalStore,
)
from tickerloom.storage import Location
from tickerloom.workspace import create_local_df

FIRST, SECOND, THIRD = (datetime(2024, 3, d, 2, 30) for d in (9, 10, 11))


class Values(KeyedTable):
    schema = "ticker string, date date, value int"
    key = ("ticker", "date")


def values(spark, *rows):
    return create_local_df(spark, rows, Values.schema)


@pytest.fixture
def stored(spark, tmp_path):
    store = Values(spark, tmp_path / "values [1]")
    store.upsert(values(spark, ("A", day(0), 1), ("B", day(0), 2), ("A", day(40), 3)))
    return store


def test_empty_upsert_leaves_new_table_empty(spark, tmp_path):
    store = Values(spark, tmp_path / "new")
    store.upsert(values(spark))
    assert store.read().isEmpty() and store.read().columns == [
        "ticker",
        "date",
        "value",
    ]


def test_upsert_rewrites_only_affected_partitions(spark, stored):
    before_df = stored.read()
    february_files = stored.read(day(31)).inputFiles()
    stored.upsert(values(spark, ("A", day(0), None), ("A", day(1), 5)))
    expected = [
        ("A", day(0), None),
        ("B", day(0), 2),
        ("A", day(1), 5),
        ("A", day(40), 3),
    ]
    assert_rows_equal(stored.read(), expected)
    assert (
        stored.read(day(31)).inputFiles() == february_files
        and "2024-02" in february_files[0]
    )
    superseded_names = [path.rpartition("/")[2] for path in stored.superseded()]
    assert superseded_names == ["period=2024-01-01", "000000000001.json"]
    assert_rows_equal(
        before_df, [("A", day(0), 1), ("B", day(0), 2), ("A", day(40), 3)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_single_row_upsert_rewrites_only_affected_date(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(keyed_table, "BROADCAST_BYTES", broadcast_bytes)
    store = Values(spark, tmp_path)
    values_by_key = {(t, day(i)): 0 for t in "ABC" for i in range(31)}
    store.upsert(
        values(spark, *[(*key, value) for key, value in values_by_key.items()])
    )
    for offset in (9, 0, 9):
        files_before = set(store.read().inputFiles())
        store.upsert(
            values(spark, ("B", day(offset), 5)),
            lambda old, new: {"value": old.value + new.value},
        )
        values_by_key["B", day(offset)] += 5
        written_df = spark.read.parquet(*set(store.read().inputFiles()) - files_before)
        assert_rows_equal(
            written_df.select("ticker", "date"), [(t, day(offset)) for t in "ABC"]
        )
    assert_rows_equal(
        store.read(), [(*key, value) for key, value in values_by_key.items()]
    )


@pytest.mark.parametrize("period, n_folders", [("day", 3), ("month", 2), ("year", 1)])
def test_read_scans_current_partitions_without_filter(
    spark, tmp_path, period, n_folders
):
    store = Values(spark, tmp_path, period)
    store.upsert(values(spark, ("A", day(0), 1), ("A", day(1), 2), ("A", day(40), 3)))
    store.upsert(values(spark, ("A", day(1), 4)))
    files = store.read().inputFiles()
    assert len(files) == n_folders and "Filter " not in get_executed_plan(store.read())
    assert_rows_equal(
        spark.read.parquet(*files),
        [("A", day(0), 1), ("A", day(1), 4), ("A", day(40), 3)],
    )
    for single_date_df in (
        store.read(day(1), day(1)),
        store.read_dates([day(1), day(700)]),
    ):
        assert len(single_date_df.inputFiles()) == 1
        assert_rows_equal(single_date_df, [("A", day(1), 4)])


@pytest.mark.parametrize("period", ["day", "month"])
def test_rewrite_dates_deletes_only_targeted_rows_and_partitions(
    spark, tmp_path, period
):
    store = Values(spark, tmp_path, period)
    rows = [(t, day(i), i) for t in "AB" for i in (0, 1, 70)]
    store.upsert(values(spark, *rows, ("A", day(40), 9)))
    store.rewrite_dates([day(0), day(40)], lambda df: df.filter("ticker = 'B'"))
    assert_rows_equal(store.read(), rows[1:])
    assert not store.read(day(31), day(59)).inputFiles()
    with pytest.raises(ValueError, match="outside the dates"):
        store.rewrite_dates([day(0)], lambda df: df.withColumn("date", F.lit(day(70))))
    assert_rows_equal(store.read(), rows[1:])


def test_news_feature_job_is_idempotent(spark, tiny_dir, tmp_path):
    first_run_df = news.upsert_news_features(spark, tiny_dir, output=tmp_path)
    rerun_df = news.upsert_news_features(
        spark, tiny_dir, run_time="2024-12-01", output=tmp_path
    )
    assert_rows_equal(rerun_df, first_run_df)


def test_unchanged_partition_is_not_rewritten(spark, stored):
    january_files = stored.read(end=day(30)).inputFiles()
    batch_df = values(spark, ("A", day(0), 0), ("A", day(40), 4), ("B", day(40), 0))
    stored.upsert(batch_df, only_if=lambda old, new: new["value"] > old["value"])
    assert_rows_equal(stored.read().select("value"), [(1,), (2,), (4,), (0,)])
    assert stored.read(end=day(30)).inputFiles() == january_files


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    single_date_df = spark.range(40_000).select(
        F.md5(F.col("id").cast("string")).alias("ticker"),
        F.lit(day(0)).alias("date"),
        F.col("id").alias("value"),
    )
    store = Values(spark, tmp_path)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k"):
        store.upsert(single_date_df.repartition(8, "ticker"))
    assert len(store.read().inputFiles()) >= 4 and store.read().count() == 40_000


def test_reopened_table_keeps_original_partition_granularity(spark, tmp_path):
    Values(spark, tmp_path, period="day").upsert(
        values(spark, ("A", day(0), 1), ("A", day(1), 2))
    )
    reopened_store = Values(spark, tmp_path, period="month")
    reopened_store.upsert(values(spark, ("A", day(1), 3)))
    assert_rows_equal(reopened_store.read(), [("A", day(0), 1), ("A", day(1), 3)])
    assert len(reopened_store.read(day(1), day(1)).inputFiles()) == 1


def test_replace_dates_overwrites_all_rows_for_batch_dates(spark, stored):
    stored.upsert(values(spark, ("B", day(1), 4)))
    stored.replace_dates(values(spark, ("C", day(0), 9)))
    assert_rows_equal(
        stored.read(), [("C", day(0), 9), ("B", day(1), 4), ("A", day(40), 3)]
    )


@pytest.mark.parametrize(
    "batch",
    [[(None, day(0), 1)], [("A", None, 1)], [("A", day(0), 1), ("A", day(0), 1)]],
)
def test_upsert_rejects_null_and_duplicate_keys(spark, stored, batch):
    before_df = stored.read()
    with pytest.raises(InvalidKeyError):
        stored.upsert(values(spark, ("Z", day(0), 0), *batch))
    assert_rows_equal(stored.read(), before_df)


def test_initial_load_rejects_null_keys(spark, tmp_path):
    store = Values(spark, tmp_path)
    with pytest.raises(InvalidKeyError):
        store.upsert(
            values(spark, ("A", day(0), 1), (None, day(0), 1)), known_unique=True
        )
    assert store.read().isEmpty()


def test_upsert_rejects_batch_with_missing_columns(spark, stored):
    with pytest.raises(MissingColumnsError, match="value"):
        stored.upsert(values(spark).drop("value"))


def test_interrupted_upsert_is_atomic_and_retryable(spark, stored, monkeypatch):
    before_df = stored.read()
    batch_df = values(spark, ("A", day(0), 7), ("C", day(70), 8))

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "rename_to", raise_interrupt)
        stored.upsert(batch_df, marks={"job": 1})
    assert_rows_equal(stored.read(), before_df)
    assert stored.marks() == {}
    stored.upsert(batch_df, marks={"job": 1})
    assert_rows_equal(stored.read().select("value"), [(7,), (2,), (3,), (8,)])
    assert stored.marks() == {"job": 1}


def test_concurrent_write_conflict_fails_later_commit(spark, stored):
    def commit_concurrent_write(old, new):
        stored.upsert(values(spark, ("B", day(0), 20)))
        return {}

    with pytest.raises(FileExistsError):
        stored.upsert(values(spark, ("A", day(0), 10)), commit_concurrent_write)
    assert_rows_equal(stored.read(end=day(0)).select("value"), [(1,), (20,)])


def test_news_features_set_updated_at_only_on_change(spark, tmp_path):
    store = NewsFeatureStore(spark, tmp_path)
    schema = "ticker string, date date, sent_mean double"
    store.update(
        create_local_df(spark, [(t, day(0), 0.5) for t in "ABC"], schema), FIRST
    )
    rows = [("A", day(0), 0.5 + 1e-12), ("B", day(0), 0.6), ("D", day(0), 0.0)]
    updates_df = create_local_df(spark, rows, schema)
    store.update(updates_df, SECOND)
    store.update(updates_df, THIRD)
    expected = [("A", 0.5, 0, FIRST), ("B", 0.6, 0, SECOND)]
    expected += [("C", 0.5, 0, FIRST), ("D", 0.0, 0, SECOND)]
    assert_rows_equal(
        store.read().select("ticker", "sent_mean", "pos_hits", "updated_at"), expected
    )


def test_rescore_updates_store_using_new_lexicon(spark, tmp_path):
    # The articles are synthetic.
    rows = [
        (i, FIRST, word, word, None, FIRST)
        for i, word in enumerate(["up", "same", "new"])
    ]
    articles_df = table(spark, "news_articles", rows)
    entries = [(1, "positive", "up", 1.0), (2, "positive", "same", 1.0)]
    old_lexicon = Lexicon(table(spark, "lexicon", entries))
    entries += [(3, "positive", "up", -1.0), (4, "positive", "new", 0.0)]
    new_lexicon = Lexicon(table(spark, "lexicon", entries))
    store = NewsFeatureStore(spark, tmp_path)
    store.update(news_features.daily_features(articles_df, old_lexicon), FIRST)
    changed_df = store.rescore(articles_df, new_lexicon, SECOND)
    assert_rows_equal(changed_df, [("up", FIRST.date(), 0.5, -0.5, 1.0, 0.0, 0.0, 0.0)])
    assert_rows_equal(
        store.read().drop("updated_at"),
        news_features.daily_features(articles_df, new_lexicon),
    )
    assert store.rescore(articles_df, new_lexicon, THIRD).isEmpty()


def test_publish_preserves_signal_creation_time(spark, tmp_path):
    existing_rows = [
        (day(0), "A", "S", 1, 0.9, 0.5, FIRST),
        (day(0), "B", "S", 1, 0.8, 0.5, None),
        (day(0), "A", "s", 1, 0.7, 1.0, FIRST),
        (day(40), "A", "", 1, 0.6, 1.0, FIRST),
    ]
    store = SignalStore(spark, tmp_path)
    store.upsert(table(spark, "signals", existing_rows))
    schema = "date date, ticker string, pred_prob double, weight double"
    signals_df = create_local_df(
        spark, [(day(0), ticker, None, 0.25) for ticker in "ABC"], schema
    )
    store.publish(signals_df, SECOND, "S")
    store.publish(signals_df, THIRD, "S")
    creation_times = {"A": FIRST, "B": None, "C": SECOND}
    expected = [
        (day(0), ticker, "S", None, None, 0.25, created_at)
        for ticker, created_at in creation_times.items()
    ]
    assert_rows_equal(store.read(), expected + existing_rows[2:])
    assert_rows_equal(store.picks(day(0), "S"), expected)
    assert len(store.picks(day(0), "S").inputFiles()) < len(store.read().inputFiles())


def test_incremental_indicator_refresh_matches_full_rebuild(spark, tmp_path):
    closes = [10.0 + i * i % 7 for i in range(70)]
    price_store = PriceStore(spark, tmp_path / "bars")
    indicator_store = IndicatorStore(spark, tmp_path / "ta")
    quarantine_store = QuarantineStore(spark, tmp_path / "quarantine")
    price_store.load(make_bars(spark, {"A": closes, "B": closes}), "database")
    indicator_store.rebuild(price_store.read())
    january_files = indicator_store.read(end=day(30)).inputFiles()
    feed_rows = [
        (1, day(45), "A", 30.0),
        (2, day(70), "A", 9.0),
        (3, day(45), "B", -1.0),
    ]
    feed_df = table(
        spark,
        "feed_bars",
        [(*row, row[3], row[3], row[3], 5, FIRST) for row in feed_rows],
    )
    for _ in range(2):
        changed_df = price_store.merge_feed(feed_df, quarantine_store)
        indicator_store.refresh(price_store, changed_df)
        assert_rows_equal(
            indicator_store.features(), indicators.price_features(price_store.read())
        )
    assert price_store.read().filter("source = 'feed'").count() == 2
    assert_rows_equal(
        quarantine_store.read().select("fetch_id", "problem"), [(3, "bad_sign")]
    )
    assert indicator_store.read(end=day(30)).inputFiles() == january_files


def test_refresh_reads_older_partitions_only_for_tickers_that_need_them(
    spark, tmp_path, monkeypatch
):
    closes = [10.0 + i * i % 7 for i in range(120)]
    bars_df = make_bars(
        spark, {"A": closes, "B": [None if i % 9 == 0 else 5.0 + i for i in range(120)]}
    )
    price_store = PriceStore(spark, tmp_path / "bars", "month")
    indicator_store = IndicatorStore(spark, tmp_path / "ta", "month")
    price_store.load(bars_df, "database")
    indicator_store.rebuild(price_store.read(end=day(118)))
    original_read = price_store.read
    scanned_files = []

    def spy_read(*date_range):
        scanned_files.extend(original_read(*date_range).inputFiles())
        return original_read(*date_range)

    monkeypatch.setattr(price_store, "read", spy_read)
    for ticker, n_months in (("A", 1), ("B", 4)):
        scanned_files.clear()
        indicator_store.refresh(price_store, values(spark, (ticker, day(119), 0)))
        assert len(scanned_files) == n_months
    indicator_store.refresh(
        price_store, values(spark, ("A", day(119), 0), ("B", day(119), 0))
    )
    assert_rows_equal(indicator_store.features(), indicators.price_features(bars_df))


@pytest.fixture
def buy_list(spark):
    rows = [
        ("007 ", None, 0.1),
        ('0,"8', 0.2, 1 / 3),
        ("009", 0.9, 0.5),
        ("", 0.1, 0.0),
    ]
    return create_local_df(
        spark, rows, "ticker string, pred_prob double, weight double"
    )
