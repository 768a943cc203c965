"""Test collocation mining against brute-force phrase counts on synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal
from tickerloom.llm import collocations, jobs, jobs_sql, phrase_scan
from tickerloom.llm.collocations import PhraseCounts, PhraseMiner
from tickerloom.llm.double_array import DEAD, ROOT, Trie
from tickerloom.workspace import create_local_df


def brute_force_collocations(rows, min_count, percent=100, limit=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[n:] for n in range(size)))
                )
    frequent = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    max_superphrase_count = Counter()
    for (lang, words), n in frequent.items():
        for subphrase in {words[i:j] for i in range(5) for j in range(6)} - {words}:
            max_superphrase_count[lang, subphrase] = max(
                max_superphrase_count[lang, subphrase], n
            )
    for current_lang, n in totals.items():
        scored = []
        for (lang, words), count in frequent.items():
            if (
                lang == current_lang
                and 100 * max_superphrase_count[lang, words] < percent * count
            ):
                splits = [
                    (counts[lang, words[:k]], counts[lang, words[k:]])
                    for k in range(1, 5)
                ]
                lifts = [
                    (x, y, 1000 * count * n // (x * y))
                    for x, y in splits[: len(words) - 1]
                ]
                left, right, score = min(lifts, key=lambda lift: lift[2])
                scored.append((" ".join(words), count, left, right, n, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (current_lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)
        )


def mine_top_collocations(spark, rows, miner, percent=100, limit=2000):
    scored = collocations.score(miner.count(documents(spark, rows)), percent)
    return collocations.top_phrases_per_language(scored, limit)


@pytest.mark.parametrize("n_symbols", [1, 15, 16, 17, 300, 70_000])
def test_trie_accepts_exactly_the_inserted_sequences(n_symbols):
    rng = np.random.default_rng(n_symbols)
    sequences = rng.permutation(
        np.unique(rng.integers(n_symbols, size=(3_000, 3)), axis=0)
    )
    probes = np.tile(sequences, (3, 1))
    mutated = np.arange(len(sequences), len(probes))
    probes[mutated, mutated % 3] = rng.integers(-1, sequences.max() + 1, len(mutated))
    trie = Trie.of(sequences)
    states = np.full(len(probes), ROOT)
    for symbols in probes.T:
        states = trie.advance(states, symbols)
    sequence_ids = {
        tuple(row): sequence_id for sequence_id, row in enumerate(sequences)
    }
    expected = np.array([sequence_ids.get(tuple(row), -1) for row in probes])
    assert np.array_equal(states == DEAD, expected < 0)
    assert np.array_equal(
        trie.accepted(states[states != DEAD]), expected[expected >= 0]
    )
    assert n_symbols == 1 or (trie.check >= 0).mean() > 0.4


def make_mixed_rows():
    rng = random.Random(5)
    parts = [
        "New York City",
        "new\tyork",
        "Ä b",
        "ä B",
        "x x x x x x",
        "￿ z",
        "😀 z",
        "a b",
    ]
    parts += [
        "one two three four five six",
        *".,;:!?\n\x0b\x0c\r",
        *generate_text(0, 40).split(),
    ]
    texts = [" ".join(rng.choices(parts, k=60)) for _ in range(200)]
    rows = [
        (n, text, ("en", "de", None, "und", "")[n % 5]) for n, text in enumerate(texts)
    ]
    return rows + [(*row, "en") for row in EDGE_CASE_ROWS]


@pytest.mark.parametrize("min_count, percent, limit", [(3, 100, 2000), (9, 70, 25)])
def test_phrases_match_brute_force(spark, min_count, percent, limit):
    rows = make_mixed_rows()
    expected = list(brute_force_collocations(rows, min_count, percent, limit))
    assert {row[2].count(" ") for row in expected} >= {1, 2, 4}
    assert_rows_equal(
        mine_top_collocations(spark, rows, PhraseMiner(min_count), percent, limit),
        expected,
    )


def test_candidates_over_size_limit_are_sharded_across_tries(spark, monkeypatch):
    rows = make_mixed_rows()[:200]
    sizes = []
    original_compile = phrase_scan.compile_candidates
    monkeypatch.setattr(
        phrase_scan,
        "compile_candidates",
        lambda shard: sizes.append(len(shard)) or original_compile(shard),
    )
    assert_rows_equal(
        mine_top_collocations(spark, rows, PhraseMiner(9, trie_bytes=6_000)),
        brute_force_collocations(rows, 9),
    )
    assert len(sizes) > 5 and max(sizes) < 110


def test_falls_back_to_shuffle_when_max_tries_is_exceeded(spark, monkeypatch):
    monkeypatch.delattr(phrase_scan, "compile_candidates")
    rows = make_mixed_rows()
    assert_rows_equal(
        mine_top_collocations(spark, rows, PhraseMiner(9, max_tries=0)),
        brute_force_collocations(rows, 9),
    )


def test_frequent_word_does_not_cause_candidate_explosion(spark, monkeypatch):
    sizes = []
    original_compile = phrase_scan.compile_candidates
    monkeypatch.setattr(
        phrase_scan,
        "compile_candidates",
        lambda shard: sizes.append(len(shard)) or original_compile(shard),
    )
    rows = [(n, f"left{n} the right{n}. " * 3, "en") for n in range(1_000)]
    counts = PhraseMiner(3, max_words=3).count(documents(spark, rows))
    assert counts.phrases.filter("length = 3").count() == 1_000 and max(sizes) < 20_000


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3], [(1, "alone. " * 200)]])
def test_input_without_phrases_returns_empty_result(spark, rows):
    assert mine_top_collocations(spark, rows, PhraseMiner()).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 10**14 + 3
    n = 10**16 + 9
    phrases = [("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, count)]
    counts = PhraseCounts(
        create_local_df(
            spark, phrases, "lang string, phrase string, length int, count bigint"
        ),
        create_local_df(spark, [("en", n)], "lang string, n bigint"),
    )
    expected = ("en", "x y", count, left, right, n, 1000 * count * n // (left * right))
    assert_rows_equal(collocations.score(counts), [expected])


def test_job_matches_reference_sql(spark, data_dir):
    result = jobs.mine_collocations(spark, data_dir)
    assert result.count() > 20
    assert_matches_sql(result, jobs_sql.STRONGEST_COLLOCATIONS, data_dir)
