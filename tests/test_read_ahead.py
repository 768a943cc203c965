"""Tests for prefetching input while a task is blocked on output. All input is synthetic."""

import time
from threading import Event

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import table
from tickerloom.functions.read_ahead import prefetch_batches
from tickerloom.operators import sentiment

BATCHES = [pa.array([n]) for n in range(9)]


def test_scoring_udf_prefetches_articles_while_output_is_blocked(spark, monkeypatch):
    captured_funcs = []
    original_arrow_udf = F.arrow_udf
    prefetch_started = Event()

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    def generate_text_batches():
        yield pa.array([b"boom "])
        prefetch_started.set()
        yield pa.array([b"boom boom "])

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    monkeypatch.setattr(sentiment, "BATCHED_FROM_BYTES", 0)
    lexicon = sentiment.Lexicon(table(spark, "lexicon", [(1, "positive", "boom", 1.0)]))
    sentiment.score(table(spark, "news_articles", []), lexicon)
    results = captured_funcs[0](generate_text_batches())
    first_batch = next(results)
    assert prefetch_started.wait(30)
    assert [
        batch.field("pos_hits").to_pylist() for batch in (first_batch, *results)
    ] == [[1], [2]]


def test_prefetch_respects_buffer_limit_and_preserves_order():
    fetched_batches, limit_reached = [], Event()

    def generate_batches():
        for batch in BATCHES:
            fetched_batches.append(batch)
            if len(fetched_batches) == 4:
                limit_reached.set()
            yield batch

    batch_iter = prefetch_batches(
        generate_batches(), patience=0.01, most_bytes=3 * BATCHES[0].nbytes
    )
    first_batch = next(batch_iter)
    assert limit_reached.wait(30)
    time.sleep(0.2)
    assert len(fetched_batches) == 4 and [first_batch, *batch_iter] == BATCHES


def test_does_not_prefetch_when_consumer_is_not_blocked():
    source = iter(BATCHES)
    batch_iter = prefetch_batches(source, patience=60)
    assert [next(batch_iter), next(batch_iter), *source] == BATCHES
    assert list(prefetch_batches([])) == []


def test_prefetch_error_is_raised_after_buffered_batches():
    source_failed = Event()

    def generate_batches():
        yield from BATCHES[:2]
        source_failed.set()
        raise OSError("connection lost")

    batch_iter = prefetch_batches(generate_batches(), patience=0.01)
    assert (
        next(batch_iter) == BATCHES[0]
        and source_failed.wait(30)
        and next(batch_iter) == BATCHES[1]
    )
    with pytest.raises(OSError, match="connection lost"):
        next(batch_iter)
