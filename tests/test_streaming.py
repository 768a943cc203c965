"""Test that streaming output matches batch output regardless of batching, order or restarts."""

import os
import random
import shutil
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_archive
from tests.support import (
    BARS_DDL,
    assert_rows_equal,
    day,
    collect_rows,
    table,
    write_tree,
)
from tickerloom.operators import feed, news_features, portfolio
from tickerloom.operators import indicators as batch_indicators
from tickerloom.operators.bars import conform_schema
from tickerloom.operators.sentiment import Lexicon
from tickerloom.plans.inputs import Tables
from tickerloom.settings import IndicatorPeriods, PortfolioRules
from tickerloom.sinks import landing
from tickerloom.sinks.keyed_table import KeyedTable
from tickerloom.sinks.stores import QuarantineStore
from tickerloom.sources.prices import DATABASE_COLUMNS
from tickerloom.sources.tables import read_table_stream
from tickerloom.streaming import bars, buy_lists, indicators, news, panel
from tickerloom.streaming.running import await_completion
from tickerloom.workspace import create_local_df


class StreamingFileSource:
    """File source that delivers a table in three batches, shuffled unless ``order`` is given."""

    def __init__(self, tables: Tables, name: str, tmp_dir, order: str | None = None):
        rows = pq.read_table(tables.path(name))
        shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
        rows = rows.sort_by(order) if order else rows.take(shuffled_indices)
        batch_size = len(rows) // 3 + 1
        self.pending: list[pa.Table] = [
            rows.slice(i * batch_size, batch_size) for i in range(3)
        ]
        self.folder = tmp_dir / name
        self.folder.mkdir()
        self.stream = read_table_stream(tables.spark, self.folder, name)

    def deliver(self) -> bool:
        if not self.pending:
            return False
        pq.write_table(
            self.pending.pop(0), self.folder / f"{len(self.pending)}.parquet"
        )
        return True


@pytest.fixture
def tables(spark, tiny_dir):
    return Tables(spark, tiny_dir)


@pytest.fixture
def drain_with_a_stop(monkeypatch):
    """Fail a query between its sink commit and checkpoint commit, then rerun it to completion."""
    original_commit = KeyedTable._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped")

    def run_with_restart(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                await_completion(start_query())
        await_completion(start_query())

    return run_with_restart


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    folder_map = table(spark, "folder_map", odd_archive.FOLDERS)
    files = list(odd_archive.FILES.items())
    root = tmp_path / "root"
    output_dir = tmp_path / "out"
    for batch in (files[::2], []):
        write_tree(root, dict(batch))
        news.load_new_files(
            root, folder_map, output_dir, ingest_date=odd_archive.INGESTED_AT
        )
    write_tree(root, dict(files[1::2]))
    query = news.start_directory_polling(
        root,
        folder_map,
        output_dir,
        tmp_path / "log",
        "1 hour",
        ingest_date=odd_archive.INGESTED_AT,
    )
    while not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    stored = landing.read_news(spark, output_dir)
    assert_rows_equal(stored.articles, odd_archive.EXPECTED_ARTICLES)
    assert_rows_equal(stored.rejects, odd_archive.EXPECTED_REJECTS)
    assert sorted(folder.name for folder in output_dir.iterdir()) == [
        "batch=0",
        "batch=1",
    ]


def test_incremental_load_skips_stored_articles_and_finds_late_hidden_and_empty_files(
    spark, tmp_path
):
    folder_map = table(spark, "folder_map", odd_archive.FOLDERS)
    root = tmp_path / "root"
    output_dir = tmp_path / "out [1]"

    def load_with_corrupt_partitions(*kinds):
        stored_files = [
            file
            for kind in kinds
            for file in output_dir.glob(f"*/kind={kind}/*.parquet")
        ]
        original_contents = {file: file.read_bytes() for file in stored_files}
        write_tree(
            output_dir, dict.fromkeys(original_contents, b"spoiled for the test")
        )
        news.load_new_files(
            root, folder_map, output_dir, ingest_date=odd_archive.INGESTED_AT
        )
        write_tree(output_dir, original_contents)

    late_paths = [
        "data/acme/void.csv",
        "data/_quiet/.old/_2023/.b.csv",
        "data/acme/score.csv",
    ]
    write_tree(
        root,
        {
            path: content
            for path, content in odd_archive.FILES.items()
            if path not in late_paths
        },
    )
    load_with_corrupt_partitions()
    for path in late_paths:
        write_tree(root, {path: odd_archive.FILES[path]})
        os.utime(root / path, (0, 0))
        load_with_corrupt_partitions("article", "reject")
    load_with_corrupt_partitions("article", "reject", "file")
    stored = landing.read_news(spark, output_dir)
    assert_rows_equal(stored.articles, odd_archive.EXPECTED_ARTICLES)
    assert_rows_equal(stored.rejects, odd_archive.EXPECTED_REJECTS)
    assert len(list(output_dir.iterdir())) == 4


def test_signal_stream_resumes_when_lexicon_inlining_changes(spark, tables, tmp_path):
    source = StreamingFileSource(tables, "news_articles", tmp_path)
    for inline_terms in (1_000, 0, 1_000):
        source.deliver()
        lexicon = Lexicon(tables["lexicon"], inline_terms)
        await_completion(
            news.start_signal_stream(
                source.stream, lexicon, tmp_path / "out", tmp_path / "log"
            )
        )
    signals = news.read_signals(spark, tmp_path / "out")
    assert_rows_equal(
        signals, tables.scored_articles().filter("has_signal").select(*signals.columns)
    )


@pytest.mark.parametrize("inline_terms", [1_000, 0])
def test_article_signals_match_batch_after_replay(
    spark, tables, tmp_path, inline_terms
):
    source = StreamingFileSource(tables, "news_articles", tmp_path)
    lexicon = Lexicon(tables["lexicon"], inline_terms)
    while source.deliver():
        await_completion(
            news.start_signal_stream(
                source.stream, lexicon, tmp_path / "out", tmp_path / "log"
            )
        )
    # Simulate a mid-batch failure by copying the checkpoint without its last commit.
    shutil.copytree(
        tmp_path / "log",
        tmp_path / "stopped",
        ignore=lambda folder, names: (
            ["2", ".2.crc"] if folder.endswith("commits") else []
        ),
    )
    resumed_query = news.start_signal_stream(
        source.stream, lexicon, tmp_path / "out", tmp_path / "stopped"
    )
    await_completion(resumed_query)
    assert resumed_query.recentProgress[0]["batchId"] == 2
    signals = news.read_signals(spark, tmp_path / "out")
    assert_rows_equal(
        signals, tables.scored_articles().filter("has_signal").select(*signals.columns)
    )


@pytest.mark.parametrize("inline_terms", [1_000, 0])
def test_replay_does_not_double_count_articles(
    spark, tables, tmp_path, drain_with_a_stop, inline_terms
):
    source = StreamingFileSource(tables, "news_articles", tmp_path)
    lexicon = Lexicon(tables["lexicon"], inline_terms)
    store = news.LiveNewsFeatureStore(spark, tmp_path / "out", period="year")
    while source.deliver():
        drain_with_a_stop(
            lambda: news.start_feature_stream(
                source.stream, lexicon, store, tmp_path / "log"
            )
        )
    assert_rows_equal(store.features(), tables.daily_news())


def test_feature_store_rejects_different_checkpoint(spark, tables, tmp_path):
    source = StreamingFileSource(tables, "news_articles", tmp_path)
    lexicon = tables.lexicon()
    store = news.LiveNewsFeatureStore(spark, tmp_path / "out", period="year")
    source.deliver()
    await_completion(
        news.start_feature_stream(source.stream, lexicon, store, tmp_path / "log")
    )
    before = store.read()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_completion(
            news.start_feature_stream(source.stream, lexicon, store, tmp_path / "fresh")
        )
    assert_rows_equal(store.read(), before)


def test_latest_bars_and_quarantine_match_batch(
    spark, tables, tmp_path, drain_with_a_stop
):
    source = StreamingFileSource(tables, "feed_bars", tmp_path)
    source.pending.append(source.pending[0])
    store = bars.LatestBarStore(spark, tmp_path / "out")
    quarantine = QuarantineStore(spark, tmp_path / "held")
    while source.deliver():
        drain_with_a_stop(
            lambda: bars.start_latest_bars_stream(
                source.stream, store, quarantine, tmp_path / "log"
            )
        )
    assert_rows_equal(store.read(), feed.latest_valid_bars(tables["feed_bars"]))
    assert_rows_equal(
        quarantine.read(),
        feed.validate(tables["feed_bars"]).filter("problem <> 'superseded'"),
    )


@pytest.mark.parametrize("first", ["feed_bars", "news_articles"])
def test_panel_is_independent_of_stream_arrival_order(
    spark, tables, tmp_path, drain_with_a_stop, first
):
    sources = {
        name: StreamingFileSource(tables, name, tmp_path)
        for name in ("feed_bars", "news_articles")
    }
    streams = [source.stream for source in sources.values()]
    store = panel.LivePanelStore(spark, tmp_path / "out", period="year")
    lexicon = tables.lexicon()
    delivered = sources[first].deliver() and sources[first].deliver()
    while delivered:
        drain_with_a_stop(
            lambda: panel.start_panel_stream(*streams, lexicon, store, tmp_path / "log")
        )
        delivered = any([source.deliver() for source in sources.values()])
    valid_bars = feed.latest_valid_bars(tables["feed_bars"]).drop("fetch_id")
    assert_rows_equal(
        store.panel(), news_features.attach_news(valid_bars, tables.daily_news())
    )


def test_late_candidates_update_buy_lists(spark, data_dir, tmp_path, drain_with_a_stop):
    tables = Tables(spark, data_dir)
    rules = PortfolioRules(top_k=6, per_sector_cap=1)
    source = StreamingFileSource(tables, "candidates", tmp_path)
    sectors = tables["sectors"]
    store = buy_lists.LiveBuyListStore(spark, tmp_path / "out", period="month")
    while source.deliver():
        drain_with_a_stop(
            lambda: buy_lists.start_buy_list_stream(
                source.stream, sectors, store, tmp_path / "log", rules
            )
        )
        weight_totals = [
            total
            for _, total in collect_rows(store.lists().groupBy("date").sum("weight"))
        ]
        assert weight_totals == pytest.approx([1.0] * len(weight_totals))
    assert_rows_equal(
        store.lists(), portfolio.build_buy_lists(tables["candidates"], sectors, rules)
    )


def test_indicators_resume_after_restart_and_ignore_duplicates(spark, tables, tmp_path):
    source = StreamingFileSource(tables, "ohlcv_daily", tmp_path, order="trade_date")
    source.pending.insert(2, source.pending[0])
    bar_stream = conform_schema(source.stream, DATABASE_COLUMNS)
    while source.deliver():
        await_completion(
            indicators.start_indicator_stream(
                bar_stream, tmp_path / "out", tmp_path / "log"
            )
        )
    stored = indicators.read_indicators(spark, tmp_path / "out")
    assert_rows_equal(stored, batch_indicators.price_features(tables.bars()))


@pytest.mark.parametrize("cuts", [(0, 1, 5, 6, 12), range(13)])
def test_indicators_with_nulls_at_every_batch_boundary(spark, tmp_path, cuts):
    rng = random.Random(5)
    periods = IndicatorPeriods(band=3, average_range=2)
    prices = [None, None, 0.0, 0.1, 0.1, 0.1, 7.0]
    rows = [
        (
            str(ticker),
            day(i),
            None,
            *rng.choices(prices, k=3),
            rng.choice([None, 0, 4, 9]),
        )
        for i in range(12)
        for ticker in range(40)
        if rng.random() < 0.8
    ]
    (tmp_path / "in").mkdir()
    bar_stream = spark.readStream.schema(BARS_DDL).parquet(str(tmp_path / "in"))
    for start, end in pairwise(cuts):
        batch = [row for row in rows if day(start) <= row[1] < day(end)]
        create_local_df(spark, batch * 2, BARS_DDL).write.parquet(
            str(tmp_path / "in"), "append"
        )
        await_completion(
            indicators.start_indicator_stream(
                bar_stream, tmp_path / "out", tmp_path / "log", periods
            )
        )
    expected = batch_indicators.price_features(
        create_local_df(spark, rows, BARS_DDL), periods
    )
    assert_rows_equal(indicators.read_indicators(spark, tmp_path / "out"), expected)


def test_equal_scores_across_batches_have_zero_stddev(spark, tmp_path):
    # The articles are synthetic test data.
    timestamp = datetime(2024, 1, 5, 9)
    lexicon = Lexicon(table(spark, "lexicon", [(1, "positive", "up", 0.7)]))
    store = news.LiveNewsFeatureStore(spark, tmp_path / "out")
    for count in (3, 4):
        batch = table(
            spark, "news_articles", [(0, timestamp, "A", "up", None, timestamp)] * count
        )
        batch.write.parquet(str(tmp_path / "in"), "append")
        article_stream = read_table_stream(spark, tmp_path / "in", "news_articles")
        await_completion(
            news.start_feature_stream(article_stream, lexicon, store, tmp_path / "log")
        )
    assert collect_rows(store.features().select("news_count", "sent_std")) == [(7, 0.0)]
