"""Tests that token alignment matches full-text encodings. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tickerloom.llm import jobs, token_alignment
from tickerloom.llm.tasks import CHUNK_BYTES
from tickerloom.llm.token_alignment import Tokens, find_shared_boundaries
from tickerloom.llm.token_bytes import ByteLevelTokenizer, SentencePieceTokenizer
from tickerloom.llm.words import tokenizer_file

EDGE_CASE_TEXTS = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a space sign ▁ is not spelled back",
    "  two  spaces   and more ",
    "it 's  no　 break  x \n y\r\n\r\nz \x1c w \x85 v",
    " ",
]


@cache
def plain_tokenizers():
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.BYTE_TOKENIZER)))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=str(tokenizer_file(jobs.PIECE_TOKENIZER))
    )


@pytest.fixture(scope="module")
def pair():
    a_path, b_path = map(tokenizer_file, (jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER))
    return ByteLevelTokenizer(a_path), SentencePieceTokenizer(b_path)


def piece_bytes(piece):
    if re.fullmatch("<0x..>", piece):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("▁", " ").encode()


def expected_alignment_groups(text):
    """Return the A and B token ids of each group, split at the end offsets both tokenizers share."""
    a, b = plain_tokenizers()
    a_encoding = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text or "")
    b_bytes = [piece_bytes(b.id_to_piece(token_id)) for token_id in b_ids]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (a_encoding.tokens, b_bytes)
    ]
    boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in boundaries]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        for token_id, group in zip(ids, np.searchsorted(boundaries, end_offsets[side])):
            groups[group][side].append(token_id)
    return groups


def expected_summaries(rows):
    doc_groups = [(doc_id, expected_alignment_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    for doc_id, groups in doc_groups:
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(n == max_count for n, max_count in links),
            sum(n for n, _ in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


def test_finds_shared_boundaries_in_variable_length_sequences():
    a = Tokens(np.array([2, 3, 6, 7, 9]), np.array([0, 3, 3, 4, 5]))
    b = Tokens(np.array([1, 3, 4, 6, 7, 8, 9]), np.array([0, 4, 4, 5, 7]))
    assert [list(side) for side in find_shared_boundaries(a, b)] == [
        [1, 2, 3, 4],
        [1, 3, 4, 6],
    ]


def test_byte_level_decoding_inverts_library_encoding(pair):
    text = "".join(map(chr, range(0x800))) + "한😀"
    ((encoded, _),) = pre_tokenizers.ByteLevel(False, use_regex=False).pre_tokenize_str(
        text
    )
    ids = map(plain_tokenizers()[0].token_to_id, encoded)
    assert (
        b"".join(pair[0].token_bytes[token_id].as_py() for token_id in ids)
        == text.encode()
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS[:2], [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]]
)
def test_edge_case_rows_match_full_text_encodings(spark, rows):
    assert_rows_equal(
        jobs.summarize_alignment(documents(spark, rows)), expected_summaries(rows)
    )


def test_job_matches_full_text_encodings(spark, tiny_dir):
    rows = collect_rows(jobs.documents(spark, tiny_dir).select("doc_id", "text"))
    assert_rows_equal(jobs.align_tokenizers(spark, tiny_dir), expected_summaries(rows))


def test_fully_aligns_text_longer_than_chunk_size(spark):
    rows = [(1, "\n".join([generate_text(1, 3_000)] * 120)), (2, "short")]
    assert len(rows[0][1]) > CHUNK_BYTES
    assert_rows_equal(
        jobs.summarize_alignment(documents(spark, rows).coalesce(1)),
        expected_summaries(rows),
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_boundaries_and_links_match_reference_on_random_texts(
    spark, pair, monkeypatch, by_word
):
    assert all(map(token_alignment._keeps_words_apart, pair))
    monkeypatch.setattr(token_alignment, "_keeps_words_apart", lambda _: by_word)
    rng = random.Random(3)
    fragments = [*"   \n\t  'é한😀.1-", "s", "the", "ing", "'ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    aligned_df = token_alignment.align(documents(spark, enumerate(texts)), *pair)
    assert "Exchange" not in get_executed_plan(aligned_df)
    for doc_id, a_ids, b_ids, a_boundaries, b_boundaries, links, _ in collect_rows(
        aligned_df
    ):
        grouped_ids = [
            [ids[start:stop] for start, stop in zip([0, *boundaries], boundaries)]
            for ids, boundaries in ((a_ids, a_boundaries), (b_ids, b_boundaries))
        ]
        assert list(zip(*grouped_ids)) == expected_alignment_groups(texts[doc_id])
        assert links == [a[-1] << 32 | b[-1] for a, b in zip(*grouped_ids)]


def test_scores_links_using_counts_from_another_corpus(spark, pair):
    reference_df, new_df = (
        token_alignment.align(documents(spark, [(1, text)]), *pair)
        for text in ("the the cat", "the dog")
    )
    scored_df = token_alignment.score_links(
        new_df, token_alignment.count_links(reference_df)
    )
    assert_rows_equal(scored_df.select("n_best", "count_sum"), [(1, 2)])
