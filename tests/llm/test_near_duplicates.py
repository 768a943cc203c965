"""Tests that near-duplicate groups match a brute-force comparison of all document pairs."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_rows_equal, collect_rows, setting
from tickerloom.llm import near_duplicates
from tickerloom.llm.components import connected_components
from tickerloom.llm.minhash import MinHash
from tickerloom.llm.near_duplicates import find_duplicate_groups, deduplicate_by_group
from tickerloom.workspace import estimate_size_bytes, create_local_df


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_duplicate_groups(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, a), (right_id, b) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if a and 7 * len(a & b) >= 3 * (len(a) + len(b)):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return [
        (node, len(grams), component[node], node == component[node])
        for node, grams in shingle_sets
    ]


def apply_random_edits(base_words, seed, n_edits):
    edited = list(base_words)
    for i in random.Random(seed).sample(range(len(base_words)), n_edits):
        edited[i] = f"edit{seed}"
    return " ".join(edited)


def test_groups_match_brute_force(spark):
    base_words = words(0, 120)
    tokens = [f"w{n}" for n in range(400)]
    texts = [apply_random_edits(base_words, seed, seed % 7) for seed in range(70)]
    texts += [" ".join(tokens[start : start + 74]) for start in range(0, 200, 10)]
    texts += [" ".join(tokens[start : start + 73]) for start in (300, 310)]
    texts += [f"{generate_text(1, 60)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += ["Two Words", "two\twords", "two words more", "É", "é", f"{LONG_TEXT} end"]
    rows = [
        *zip(random.Random(1).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    expected = brute_force_duplicate_groups(rows)
    groups_df = find_duplicate_groups(docs)
    assert_rows_equal(groups_df, expected)
    deduplicated_df = deduplicate_by_group(docs, groups_df)
    expected_ids = {(doc_id,) for doc_id, _, _, is_kept in expected if is_kept}
    assert_rows_equal(deduplicated_df.select("doc_id"), [*expected_ids, (None,)])
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.subtract(docs).isEmpty()
    )


def test_comparison_count_is_linear_for_duplicates_near_misses_and_boilerplate(
    spark, monkeypatch
):
    base_words, pair_counts = words(0, 150), []
    texts = [apply_random_edits(base_words, seed, 1) for seed in range(600)] + [
        generate_text(1, 90)
    ] * 600
    texts += [
        f"{generate_text(2, 70)} {generate_text(100 + n, 30)}" for n in range(600)
    ]
    for positions in random.Random(0).sample(
        list(combinations(range(5, 145, 5), 5)), 600
    ):
        texts.append(
            " ".join(
                f"typo{sum(positions) % 40}" if i in positions else word
                for i, word in enumerate(words(3, 150))
            )
        )
    original_join = near_duplicates.salted_join

    def counting_join(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_join(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "salted_join", counting_join)
    groups_df = find_duplicate_groups(documents(spark, enumerate(texts)))
    expected = [(n, n if n >= 1200 else n - n % 600) for n in range(1800)]
    expected += [
        (n, root)
        for n, _, root, _ in brute_force_duplicate_groups(list(enumerate(texts))[1800:])
    ]
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected)
    assert sum(pair_counts) < 30 * len(texts)


def test_empty_input_has_no_groups(spark):
    docs = documents(spark, [])
    assert deduplicate_by_group(docs, find_duplicate_groups(docs)).isEmpty()


@pytest.mark.parametrize("bits", [1, 4])
def test_minhash_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHash(bands=512, bits=bits)
    tokens = [f"w{n}" for n in range(900)]
    texts = pa.array(
        [" ".join(tokens[start : start + 304]) for start in (0, 0, 100, 500)]
    )
    first, *others = map(F.lit, minhash.sketches(texts).field("signature").to_pylist())
    (estimates,) = collect_rows(
        spark.range(1).select([minhash.estimate(first, other) for other in others])
    )
    assert estimates == pytest.approx((1, 0.5, 0), abs=0.06)


def test_connected_components_resolves_long_chains_across_partitions(spark):
    nodes = random.Random(3).sample(range(10_000), 120)
    chains = nodes[:100], nodes[100:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5, 5),
        (None, 7),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        components_df = connected_components(
            create_local_df(spark, edges, "one bigint, other bigint"), 30
        )
    assert_rows_equal(
        components_df,
        [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]],
    )


def test_size_estimates_do_not_compound_across_component_iterations(spark):
    nodes = random.Random(3).sample(range(10_000), 60)
    edges_df = create_local_df(spark, zip(nodes, nodes[1:]), "one bigint, other bigint")
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.files.maxPartitionBytes", 1024),
    ):
        components_df = connected_components(edges_df, 30)
    assert estimate_size_bytes(components_df) < 1 << 20
    assert_rows_equal(components_df, [(node, min(nodes)) for node in sorted(nodes)[1:]])


def test_size_estimates_do_not_compound_across_pivot_rounds(spark, monkeypatch):
    size_bit_lengths = []
    original_filter = near_duplicates._ComponentSearch._still_hopeful

    def record_size_and_filter(search, members_df):
        size_bit_lengths.append(estimate_size_bytes(members_df).bit_length())
        return original_filter(search, members_df)

    monkeypatch.setattr(
        near_duplicates._ComponentSearch, "_still_hopeful", record_size_and_filter
    )
    monkeypatch.setattr(near_duplicates, "_MAX_PIVOTS", 4)
    base_words = words(0, 120)
    rows = [(seed, apply_random_edits(base_words, seed, 3)) for seed in range(40)]
    assert_rows_equal(
        find_duplicate_groups(documents(spark, rows)),
        brute_force_duplicate_groups(rows),
    )
    assert len(size_bit_lengths) > 1 and max(size_bit_lengths[1:]) < 24
