"""Tests that anchors are exactly the closed syncmers, regardless of a passage's offset."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_IDS, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tickerloom.llm import syncmers


def closed_syncmers(symbols, k, s):
    smer_hashes = [
        zlib.crc32(" ".join(symbols[i : i + s]).encode()) for i in range(len(symbols))
    ]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(symbols) - k + 1)]
    return [
        i for i, window in enumerate(windows) if window.index(min(window)) in (0, k - s)
    ]


@pytest.mark.parametrize(
    "k, s, symbol", [(7, 2, syncmers.WORD_PATTERN), (9, 4, syncmers.CHARACTER_PATTERN)]
)
def test_anchors_match_brute_force(spark, k, s, symbol):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (0, "ha " * 40),
            *((n, generate_text(n, n)) for n in range(1, 30)),
        ],
    )
    for text, anchors in collect_rows(
        docs.select("text", syncmers.anchors("text", k, s, symbol))
    ):
        symbols = re.findall(symbol, text or "", re.ASCII)
        positions = [anchor["position"] for anchor in anchors]
        assert positions == (closed_syncmers(symbols, k, s) or [0])
        assert all(
            current - previous <= k - s
            for previous, current in zip(positions, positions[1:])
        )
        kmers = {tuple(symbols[i : i + k]) for i in positions}
        assert len({anchor["hash"] for anchor in anchors}) == len(kmers)


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    pairs = [
        (text, text),
        (None, ""),
        (text, f"{text} {other_text}"),
        (text, other_text),
        (text, None),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left = syncmers.anchors("one")
    right = syncmers.anchors("other")
    same_fingerprint = syncmers.anchors_to_hex(left) == syncmers.anchors_to_hex(right)
    expected = [
        (1, True),
        (1, True),
        (pytest.approx(0.5, abs=0.05), False),
        (0, False),
        (0, False),
    ]
    assert (
        collect_rows(
            pairs_df.select(syncmers.jaccard_similarity(left, right), same_fingerprint)
        )
        == expected
    )


def test_finds_shifted_passage_and_its_offset(spark):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(1, 10)} {passage}",
        f"{generate_text(2, 45)} {passage} {generate_text(3, 30)}",
        generate_text(4, 90),
    ]
    fingerprints_df = syncmers.compute_fingerprints(
        documents(spark, [*enumerate(texts), (0, texts[0]), *EDGE_CASE_ROWS])
    )
    candidate_pairs = [(0, 1), (0, 1), (0, 2), (0, -1), (0, None), (7, 0)]
    pairs_df = spark.createDataFrame(candidate_pairs, "left_id bigint, right_id bigint")
    (alignment,) = syncmers.find_aligned_passages(pairs_df, fingerprints_df).collect()
    assert (
        alignment[:3] == (0, 1, 35)
        and alignment.first_anchor < 16
        and alignment.last_anchor > 57
    )


def test_fingerprints_every_row_without_shuffle_or_python_udf(spark):
    fingerprints_df = syncmers.compute_fingerprints(documents(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        fingerprints_df.filter(F.size("anchors") > 0).select("doc_id"), EDGE_CASE_IDS
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(fingerprints_df))
    assert syncmers.compute_fingerprints(documents(spark, [])).isEmpty()
