"""Tests for price sources, failover and feed validation. All files and bars are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_rows_equal,
    make_bars,
    day,
    get_executed_plan,
    collect_rows,
    setting,
    table,
    write_tree,
)
from tickerloom.errors import InvalidKeyError, MissingColumnsError, NoPriceSourceError
from tickerloom.operators import bars, feed
from tickerloom.plans import prices as price_jobs
from tickerloom.plans.inputs import Tables
from tickerloom.sinks import database, landing
from tickerloom.sources import price_exports, prices
from tickerloom.sources.price_exports import ExportPriceSource
from tickerloom.sources.prices import (
    DATABASE_COLUMNS,
    FeedPriceSource,
    JdbcPriceSource,
    StoredPrices,
)

HEADER = "date,ticker,open,high,low,close,volume\n"
EXPORTS = {
    "a/data/prices.csv": (
        "\N{BYTE ORDER MARK}\r\nticker,name,date,close,open,high,low,volume\r\n"
        '007,"x, y",2024/1/2,4,1,2.5,-3,1200.0,surplus\r\n'
        ',x,2024-01-03,NaN,N/A,"1,200",1e3,12.5\r\n'
        "\r\n"
        "007,x,2024-01-04\r\n"
        "007,x,2024-01-04\r\n"
        "007,x,2024-02-30,4,1,2,3,5\r\n"
        "007,x,2024-01-05,4,1,2,3,9007199254740993\r\n"
        "007,x,2024-01-06,4,1,2,3,5\r\n"
    ),
    "a/prices.csv": HEADER + "2024-01-02,ignored,1,1,1,1,1\n",
    "b/data/daily_prices.csv": "Date,ticker,open,high,low,close\n2024-01-02,1,1,1,1,1\n",
    "b/prices.csv": HEADER + "2024-01-02,no fallback,1,1,1,1,1\n",
    "c/data/prices_old.csv": HEADER,
    "d [new]/prices.csv": HEADER
    + "2024-01-01,early,1,1,1,1,1\n2024-01-02,008,1,1,1,1,1",
}
EXPORTED_BARS = [
    ("a", day(1), "007", 1.0, 2.5, -3.0, 4.0, 1200),
    ("a", day(2), None, None, None, None, None, None),
    ("a", day(3), "007", None, None, None, None, None),
    ("a", day(3), "007", None, None, None, None, None),
    ("a", day(4), "007", 1.0, 2.0, 3.0, 4.0, 9007199254740993),
    ("d [new]", day(1), "008", 1.0, 1.0, 1.0, 1.0, 1),
]
FETCHED_AT = datetime(2024, 1, 2)


def write_exports(root, exports):
    write_tree(root, {path: text.encode() for path, text in exports.items()})
    return root


def load_exports(spark, origin, root, exports, *date_range):
    if origin == "table":
        return price_exports.load_from_table(
            table(spark, "price_files", exports.items()), *date_range
        )
    return price_exports.load_from_directory(
        spark, write_exports(root, exports), *date_range
    )


@pytest.mark.parametrize("origin", ["table", "tree"])
def test_loads_exports_and_reports_problems(spark, tmp_path, origin):
    result = load_exports(spark, origin, tmp_path, EXPORTS, day(1), "2024-01-05")
    assert_rows_equal(result.bars, EXPORTED_BARS)
    expected_problems = [("b", "missing_columns"), ("c", "no_price_file")]
    assert_rows_equal(result.problems.select("root", "problem"), expected_problems)
    rejected_df = result.problems.filter("root = 'b'").select("path", "missing_columns")
    assert_rows_equal(rejected_df, [("b/data/daily_prices.csv", ["date", "volume"])])


@pytest.mark.parametrize("origin", ["table", "tree"])
def test_rejects_empty_preferred_file_without_fallback(spark, tmp_path, origin):
    exports = {
        "a/data/prices.csv": "",
        "a/prices.csv": HEADER + "2024-01-02,1,1,1,1,1,1\n",
    }
    result = load_exports(spark, origin, tmp_path, exports)
    assert result.bars.isEmpty()
    problems_df = result.problems.select("path", "problem")
    assert_rows_equal(problems_df, [("a/data/prices.csv", "missing_columns")])


def test_table_and_directory_loaders_return_same_rows(spark, data_dir, tmp_path):
    files_df = Tables(spark, data_dir)["price_files"]
    directory_result = price_exports.load_from_directory(
        spark, write_exports(tmp_path, dict(collect_rows(files_df)))
    )
    for directory_df, table_df in zip(
        directory_result, price_exports.load_from_table(files_df)
    ):
        assert_rows_equal(directory_df, table_df)


def test_large_export_is_split_into_multiple_partitions(spark, tmp_path):
    lines = "".join(f"2024-01-02,{i:06d},1,2,1,2,{i}\n" for i in range(5_000))
    write_exports(tmp_path, {"big/prices.csv": HEADER + lines})
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16384"):
        directory_df = price_exports.load_from_directory(spark, tmp_path).bars
        for loaded_df in (
            directory_df,
            ExportPriceSource(tmp_path / "big").read(spark),
        ):
            assert loaded_df.rdd.getNumPartitions() > 4
            assert_rows_equal(loaded_df.select("volume"), [(i,) for i in range(5_000)])


@pytest.mark.parametrize("origin", ["table", "tree"])
@pytest.mark.parametrize("split_bytes", ["40", "1m"])
def test_handles_hidden_directories_and_multiline_fields(
    spark, tmp_path, origin, split_bytes
):
    note = "two\n" + "2024-01-09,x,not a bar,1,1,1,1,1\n" * 3
    exports = {
        "_s/prices.csv": f'date,note,{HEADER[5:]}2024-01-02,"{note}",007,1,2,1,2,10\n',
        ".t/prices.csv": "\n" * 90 + HEADER + '2024-01-02,5" disk,1,2,1,2,10\n' * 3,
        "_u/.keep": "",
    }
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        result = load_exports(spark, origin, tmp_path, exports)
    root_ticker_pairs = [("_s", "007"), *[(".t", '5" disk')] * 3]
    assert_rows_equal(
        result.bars,
        [
            (root, day(1), ticker, 1.0, 2.0, 1.0, 2.0, 10)
            for root, ticker in root_ticker_pairs
        ],
    )
    assert_rows_equal(
        result.problems.select("root", "problem"), [("_u", "no_price_file")]
    )


def test_export_source_raises_on_missing_columns_or_file(spark, tmp_path):
    write_exports(tmp_path, EXPORTS)
    loaded_df = ExportPriceSource(tmp_path / "a").read(spark, end=day(4))
    assert_rows_equal(loaded_df, [row[1:] for row in EXPORTED_BARS[:5]])
    with pytest.raises(MissingColumnsError, match="'date', 'volume'"):
        ExportPriceSource(tmp_path / "b").read(spark)
    with pytest.raises(FileNotFoundError):
        ExportPriceSource(tmp_path / "c").read(spark)


@pytest.fixture
def extract(spark):
    rows = [
        (day(i), ticker, 1.0, 2.0, 0.5, None, i)
        for i in range(40)
        for ticker in ("007", "008")
    ]
    return table(spark, "ohlcv_daily", rows)


@pytest.mark.parametrize("date_type", ["date", "timestamp_ntz"])
def test_jdbc_reads_in_parallel_and_pushes_down_date_filter(
    spark, extract, url, date_type
):
    stored_df = extract.withColumn("trade_date", extract["trade_date"].cast(date_type))
    database.export(
        stored_df, url, "ohlcv_daily", {"createTableColumnTypes": "code VARCHAR(16)"}
    )
    source = JdbcPriceSource(url, connections=4)
    assert_rows_equal(source.read(spark), extract)
    assert source.read(spark, day(10), day(29)).count() == 40
    scan_df = source.scan(spark, day(10), day(29))
    assert (
        collect_rows(scan_df.groupBy(F.spark_partition_id()).count().select("count"))
        == [(10,)] * 4
    )
    assert source.read(spark, start=day(100)).isEmpty()
    with pytest.raises(MissingColumnsError, match="'day', 'ticker'"):
        JdbcPriceSource(url, columns={"date": "day"}).read(spark)


def test_signals_round_trip_through_jdbc(spark, tiny_dir, url):
    signals_df = Tables(spark, tiny_dir)["signals"]
    database.export(signals_df, url, "signals")
    assert_rows_equal(
        spark.read.jdbc(url, "signals", properties={"preferTimestampNTZ": "true"}),
        signals_df,
    )


def test_database_job_pushes_down_date_filter_and_sorts(spark, tiny_dir):
    loaded_df = price_jobs.load_prices_database(spark, tiny_dir)
    assert "GreaterThanOrEqual(trade_date" in get_executed_plan(loaded_df)
    keys = collect_rows(loaded_df.select("ticker", "date"))
    assert keys == sorted(keys)


def test_table_and_column_names_are_configurable(spark, extract, url, tmp_path):
    config_path = Path(__file__).parents[1] / "examples" / "price_table.yml"
    renamed_df = extract.withColumnsRenamed(
        {"trade_date": "session_day", "code": "symbol"}
    )
    renamed_df.write.parquet(str(tmp_path / "daily_bars.parquet"))
    database.export(renamed_df, url, "daily_bars")
    for jdbc_url in (None, url):
        loaded_df = price_jobs.load_prices_database(
            spark, tmp_path, None, None, config_path, jdbc_url
        )
        assert_rows_equal(loaded_df, extract)


def test_failover(spark, extract, tmp_path):
    extract.write.parquet(str(tmp_path / "database"))
    (tmp_path / "corrupt").write_bytes(b"not Parquet")
    healthy_source = StoredPrices(tmp_path / "database", DATABASE_COLUMNS)
    failing_sources = {
        "absent": FeedPriceSource(tmp_path / "absent"),
        "misnamed": StoredPrices(tmp_path / "database"),
        "corrupt": StoredPrices(tmp_path / "corrupt"),
        "no table": StoredPrices("no_such_table", format="table"),
        "no export": ExportPriceSource(tmp_path),
        "no connection": JdbcPriceSource("jdbc:nothing:here"),
    }
    result = prices.collect(
        spark, {**failing_sources, "sound": healthy_source}, end=day(0), tickers=["007"]
    )
    assert result.source == "sound"
    assert_rows_equal(result.bars, [(day(0), "007", 1.0, 2.0, 0.5, None, 0)])

    empty_result = prices.collect(
        spark,
        {"first": healthy_source, "second": healthy_source},
        "second",
        start=day(99),
    )
    assert empty_result.source == "second" and empty_result.bars.isEmpty()
    with pytest.raises(NoPriceSourceError, match="misnamed"):
        prices.collect(spark, failing_sources)
    with pytest.raises(ValueError, match="unknown price source"):
        prices.collect(spark, failing_sources, "typo")


def test_feed_validation_flags_invalid_and_superseded_rows(spark, tmp_path):
    cases = {
        (1, day(0), "A", 2.0, 3.0, 1.0, 2.0, 5): "superseded",
        (2, day(0), "A", 1.0, 3.0, 1.0, 3.0, 0): None,
        (3, day(0), "A", 2.0, 3.0, 1.0, 30.0, 5): "bad_range",
        (4, day(0), "A", 0.0, 3.0, 1.0, 2.0, 5): "bad_sign",
        (5, day(0), "A", 2.0, 3.0, 1.0, 2.0, -1): "bad_sign",
        (6, day(0), "A", -2.0, NAN, 1.0, 2.0, 5): "missing_value",
        (7, None, "A", None, 3.0, 1.0, 2.0, 5): "missing_key",
        (8, day(0), "A ", 2.0, 3.0, 1.0, 2.0, 5): None,
    }
    duplicated_df = table(spark, "feed_bars", [(*row, FETCHED_AT) for row in cases] * 2)
    stored_df = landing.write_feed(feed.validate(duplicated_df), tmp_path / "out")
    assert_rows_equal(
        stored_df.select("fetch_id", "problem"),
        [(row[0], problem) for row, problem in cases.items()],
    )
    accepted_df = spark.read.parquet(str(tmp_path / "out" / "verdict=accepted"))
    assert_rows_equal(
        accepted_df.select(*feed.FEED_COLUMNS), feed.latest_valid_bars(duplicated_df)
    )
    with pytest.raises(MissingColumnsError, match="'low', 'volume'"):
        feed.validate(duplicated_df.drop("low", "volume"))


def test_allows_exact_duplicates_and_rejects_conflicting_bars(spark):
    history_df = make_bars(spark, {"A": [1.0, None], None: [1.0]})
    assert_rows_equal(
        bars.deduplicate_bars(history_df.union(history_df)),
        history_df.filter("ticker = 'A'"),
    )
    bars.require_identical_duplicates(history_df.union(history_df))
    with pytest.raises(InvalidKeyError, match="'A' on 2024-01-02 has 2 different bars"):
        bars.require_identical_duplicates(
            history_df.union(make_bars(spark, {"A": [1.0, 2.0]}))
        )


def test_reconcile_compares_only_overlapping_dates(spark):
    stored_df = make_bars(spark, {"A": [1.0, None, 1.0], "B": [1.0]})
    feed_df = make_bars(spark, {"A": [1.0, 1.0], "C": [1.0]})
    expected = [
        ("A", day(1), "differs", ["open", "high", "low", "close"]),
        ("B", day(0), "only_database", []),
        ("C", day(0), "only_feed", []),
    ]
    assert_rows_equal(feed.reconcile(stored_df, feed_df), expected)
    assert_rows_equal(feed.reconcile(stored_df, feed_df.limit(0)), [])


def test_finds_gaps_between_closes_excluding_non_trading_days(spark):
    history_df = make_bars(spark, {"A": [None, 1.0, None, None, None, 1.0, None]})
    trading_days_df = history_df.filter(history_df["date"] != day(3))
    assert_rows_equal(
        bars.find_history_gaps(trading_days_df.union(trading_days_df)),
        [("A", day(2), day(4), 2)],
    )
