"""Test that retrieval matches exhaustive scoring and that chance overlaps are not flagged."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_rows_equal, collect_rows
from tickerloom.llm import decontamination, word_runs
from tickerloom.llm.decontamination import (
    drop_leaks,
    find_leaks,
    flag_leaks,
    parse_benchmark_items,
)
from tickerloom.llm.wand import BlockMaxIndex
from tickerloom.workspace import create_local_df

ITEMS_DDL = "item_id bigint, question string, answer string"
ITEMS = [(n, generate_text(f"q{n}", 20), generate_text(f"a{n}", 8)) for n in range(30)]
ITEMS += [
    (30, "which river runs through this town", "the slow one"),
    (31, generate_text("q", 400), None),
]
EDGE_CASE_ITEMS = [ITEMS[0], (None, None, None), (40, "", "?!"), (41, "row", "twice")]
EDGE_CASE_ITEMS += [
    (42, f"{'so on and ' * 3} which river runs {generate_text(42, 10)}", "")
]


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.25, 1.5, 3.0])
def test_block_max_wand_returns_exactly_the_scores_at_or_above_threshold(
    block_size, threshold
):
    rng = np.random.default_rng(block_size)
    impacts = rng.integers(1, 5, (40, 50)) / 4 * (rng.random((40, 50)) < 0.2)
    queries = rng.random((3000, 40)) < 0.25
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0], block_size)
    actual = [
        hit
        for hits in index.search(*queries.nonzero(), threshold)
        for hit in zip(*hits)
    ]
    scores = queries @ impacts
    assert sorted(actual) == [
        (*cell, scores[cell]) for cell in zip(*(scores >= threshold).nonzero())
    ]


def test_search_supports_per_entry_thresholds():
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 5, (40, 50)) / 4 * (rng.random((40, 50)) < 0.2)
    queries = rng.random((500, 40)) < 0.25
    thresholds = rng.integers(1, 12, 50) / 4
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0])
    actual = [
        hit[:2]
        for hits in index.search(*queries.nonzero(), thresholds)
        for hit in zip(*hits)
    ]
    assert sorted(actual) == list(zip(*(queries @ impacts >= thresholds).nonzero()))


def word_ngrams(text):
    tokens = text.split()
    return list(zip(*(tokens[offset:] for offset in range(min(3, len(tokens))))))


def normalized_bm25_score(query, question):
    """Return the BM25 score of ``query`` against ``question``, divided by the question's self-score.

    The long benchmark item is split into seven index entries.
    """
    entries = [
        word_ngrams(part)
        for _, *parts in ITEMS[:31] + EDGE_CASE_ITEMS[3:]
        for part in parts
        if part
    ]
    long_ngrams = list(enumerate(word_ngrams(ITEMS[31][1])))
    entries += [
        [ngram for pos, ngram in long_ngrams if pos * 7 // len(long_ngrams) == n]
        for n in range(7)
    ]
    doc_freq = Counter(ngram for entry in entries for ngram in set(entry))
    length_ratio = len(word_ngrams(question)) * len(entries) / sum(map(len, entries))
    weights = {
        ngram: math.log((len(entries) + 1) / (doc_freq[ngram] + 0.5))
        * n
        / (n + 0.3 + 0.9 * length_ratio)
        for ngram, n in Counter(word_ngrams(question)).items()
    }
    return sum(weights.get(ngram, 0) for ngram in set(word_ngrams(query))) / sum(
        weights.values()
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 500])
def test_detects_leaks_at_any_offset_without_false_positives(spark, shard_words):
    item_texts = [f"{question} {answer or ''}" for _, question, answer in ITEMS]
    leaked = [
        (f"{generate_text(n, n)} {item_texts[0]} {generate_text(-n, 70)}", 0)
        for n in (0, 40, 63, 64, 110, 127)
    ]
    leaked += [
        (f"{LONG_TEXT} {item_texts[1]}", 1),
        (item_texts[2].upper().replace(" ", "…\n"), 2),
        (
            " ".join(
                "changed" if pos == 9 else w
                for pos, w in enumerate(item_texts[3].split())
            ),
            3,
        ),
        (f"{generate_text(5, 99)} {item_texts[31]}", 31),
        ("Which river runs through this town? The slow one!", 30),
        (ITEMS[4][1], 4),
        (EDGE_CASE_ITEMS[4][1].rsplit(maxsplit=5)[0], 42),
    ]
    clean = [
        " ".join(sorted(item_texts[5].split())),
        ITEMS[30][1],
        ITEMS[6][2],
        generate_text(7, 900),
    ]
    rows = [
        *enumerate([text for text, _ in leaked] + clean),
        (0, leaked[0][0]),
        (1, "clean twin"),
    ]
    docs = documents(spark, [*rows, (None, item_texts[7]), *EDGE_CASE_ROWS])
    leaks = find_leaks(
        docs,
        create_local_df(spark, ITEMS + EDGE_CASE_ITEMS, ITEMS_DDL),
        shard_words=shard_words,
    )
    flagged = flag_leaks(docs, leaks)
    expected = [*enumerate(item_id for _, item_id in leaked), (0, 0), (None, 7)]
    assert_rows_equal(
        flagged.filter("contaminated AND n_items = 1").select("doc_id", "item_id"),
        expected,
    )
    question_only = flagged.filter("item_id = 4").select(
        "score", "question_overlap", "answer_overlap"
    )
    assert_rows_equal(question_only, [(1.0, 1.0, 0.0)])
    expected_score = normalized_bm25_score(leaked[-1][0], EDGE_CASE_ITEMS[4][1])
    truncated = flagged.filter("item_id = 42").select("score", "question_overlap")
    assert_rows_equal(truncated, [(expected_score, 17 / 22)])
    decontaminated = drop_leaks(docs, leaks)
    assert decontaminated.columns == docs.columns
    assert decontaminated.count() + len(expected) == flagged.count() == docs.count()


def brute_force_has_leak(tokens, parts):
    margin = sum(map(len, parts))
    for start in range(0, max(1, len(tokens) - 64), 64):
        context, overlaps = (
            f" {' '.join(tokens[max(0, start - margin) : start + 128 + margin])} ",
            [],
        )
        for part in parts:
            ngram_size = min(3, len(part))
            spans = [
                range(pos, pos + ngram_size)
                for pos in range(len(part) - ngram_size + 1)
            ]
            matched = [
                span
                for span in spans
                if f" {' '.join(part[span.start : span.stop])} " in context
            ]
            if (n_covered := len(set().union(*matched))) >= 0.6 * len(part):
                overlaps.append(n_covered)
        if sum(overlaps) >= (5 if len(overlaps) == len(parts) else 13):
            return True
    return False


def test_retrieval_matches_brute_force(spark):
    rng = random.Random(7)
    sizes = [
        (40, 13),
        (45, 19),
        (13, 50),
        (20, 8),
        (9, 2),
        (6, 1),
        (30, 0),
        (150, 14),
        (20, 100),
    ]
    items = [(words(f"q{n}", q), words(f"a{n}", a)) for n, (q, a) in enumerate(sizes)]
    tokenized_docs = []
    for question, answer in items:
        item_tokens = question + answer
        for excerpt in (
            question,
            answer,
            item_tokens[: len(item_tokens) // 2],
            item_tokens[len(item_tokens) // 4 :],
        ):
            for step, gap in (
                (len(item_tokens), 0),
                (3, 1),
                (4, 25),
                (5, 90),
                (7, 180),
                (2, 1),
            ):
                tokens = words(rng.random(), rng.randrange(150))
                for pos in range(0, len(excerpt), step):
                    tokens += excerpt[pos : pos + step] + ["and"] * gap
                tokenized_docs.append(tokens)
    expected = [
        (doc_id, item_id)
        for doc_id, tokens in enumerate(tokenized_docs)
        for item_id, parts in enumerate(items)
        if brute_force_has_leak(tokens, parts)
    ]
    docs = documents(spark, enumerate(map(" ".join, tokenized_docs)))
    rows = [(n, *map(" ".join, parts)) for n, parts in enumerate(items)]
    leaks = find_leaks(docs, create_local_df(spark, rows, ITEMS_DDL))
    assert 40 < len(expected) < len(tokenized_docs)
    assert_rows_equal(leaks.select("document.doc_id", "item_id"), expected)


def test_every_passage_is_queried_and_only_index_hits_are_flagged(spark, monkeypatch):
    shards, shard_cls = [], decontamination._Shard
    monkeypatch.setattr(
        decontamination,
        "_Shard",
        lambda *args: shards.append(shard_cls(*args)) or shards[-1],
    )
    find_leaks(documents(spark, []), create_local_df(spark, ITEMS, ITEMS_DDL))
    # Each of the clean text's ten strides contains one indexed n-gram.
    clean = " ".join([f"which river runs {generate_text(1, 61)}"] * 10)
    leaked = " ".join(ITEMS[0][1:])
    (shard,), texts, query_ids = (
        shards,
        word_runs.hashed_words(pa.array([clean, leaked])),
        set(),
    )
    assert shard.match(texts).value_lengths().to_pylist() == [0, 1]
    shard.index.search = lambda queries, *_: query_ids.update(queries) or []
    assert shard.match(texts).to_pylist() == [[], []] and query_ids == set(range(9 + 1))


def test_each_text_is_tokenized_once_across_shards(spark, monkeypatch):
    n_tokenized = spark.sparkContext.accumulator(0)
    tokenize = word_runs.hashed_words
    monkeypatch.setattr(
        word_runs,
        "hashed_words",
        lambda texts: n_tokenized.add(len(texts)) or tokenize(texts),
    )
    docs = documents(spark, [(n, question) for n, question, _ in ITEMS[:20]])
    assert (
        find_leaks(
            docs, create_local_df(spark, ITEMS, ITEMS_DDL), shard_words=400
        ).count()
        == 20
    )
    assert n_tokenized.value == 20 + 2 * len(ITEMS)


def test_detects_leaks_in_scripts_without_spaces_and_reports_short_items(spark):
    chinese_item = (
        1,
        "长江和黄河哪一条更长，它最后流入哪一片海？",
        "长江更长，流入东海。",
    )
    items = create_local_df(
        spark, [chinese_item, (2, "Capital of France?", "Paris")], ITEMS_DDL
    )
    texts = [
        f"今天的题目是{chinese_item[1]}答：{chinese_item[2]}谢谢",
        "黄河很长。",
        "Capital of France? Paris",
    ]
    leaks = find_leaks(documents(spark, enumerate(texts)), items)
    assert_rows_equal(leaks.select("document.doc_id", "item_id"), [(0, 1)])
    assert_rows_equal(decontamination.find_short_items(items).select("item_id"), [(2,)])


def test_splits_benchmark_text_into_question_and_answer(spark):
    texts = ["Why? Or how? So.", "Why? Answer: so", "a b\nc d e f g", "one", None]
    items = parse_benchmark_items(
        create_local_df(spark, enumerate(texts), "item_id bigint, text string")
    )
    expected = [
        ("Why? Or how", " So."),
        ("Why? ", " so"),
        ("a b c d e", "f g"),
        ("one", ""),
    ]
    assert collect_rows(items.drop("item_id")) == [*expected, (None, None)]


@pytest.mark.parametrize("rows, items", [([], ITEMS), (EDGE_CASE_ROWS, [])])
def test_empty_tables_have_no_leaks(spark, rows, items):
    docs = documents(spark, rows)
    leaks = find_leaks(docs, create_local_df(spark, items, ITEMS_DDL))
    assert drop_leaks(docs, leaks).count() == len(rows)
