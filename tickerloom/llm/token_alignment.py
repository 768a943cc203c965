"""Token alignment between two tokenizers, A and B, applied to the same texts.

Two tokens that end at the same byte offset form a *link*, and that shared boundary is a *cut*. The
tokens between consecutive cuts form a *group*: the smallest unit over which a loss or a label can
be transferred from one vocabulary to the other.

Alignment uses a vectorized two-pointer merge. One state array holds the pointers into A and B for
all documents in a batch. Each step advances whichever pointer is behind, emits a link and a cut
where the end offsets match, and drops the documents that are finished.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import ragged
from tickerloom.llm.tasks import (
    ArrayFunction,
    chunks,
    in_chunks,
    cache_per_worker,
    sanitize_text,
    memoize_by_word,
)
from tickerloom.llm.token_bytes import ByteMappedTokenizer
from tickerloom.llm.words import Words, utf8_bytes

_ALIGNED_SCHEMA = (
    "doc_id bigint, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>,"
    " links array<bigint>, groups string"
)
_ENCODED_TYPE = pa.struct(dict.fromkeys("ab", pa.list_(pa.int32())))
# UTF-8 leading bytes that never start a whitespace character.
_WORD_START_BYTES = bytes({*range(0x21, 0x7F), *range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3})
_IS_WORD_START = np.isin(np.arange(256), list(_WORD_START_BYTES))
_CROSS_WORD_PATTERN = re.compile(b"[^ ] (?:[%s]|\\Z)" % re.escape(_WORD_START_BYTES))
_PROBE_TEXT = " It's 12  words,\n\n or  so: \tüber 한국어 's (x)  "
# Long documents are merged in segments (lanes) of this many words so they do not stall a batch.
_LANE_WORDS = 32
_WORDS_PER_CALL = 32
_WORDS_PER_BATCH = 1 << 16
_WORD_BYTES_PER_BATCH = 1 << 15
_MAX_CACHE_BYTES = 24 << 20
_LINKS_PER_BATCH = 1 << 20
_ID_BITS = 32


class Tokens(NamedTuple):
    """A batch of tokens: the end byte offset of each token, and the token offsets of the lanes."""

    ends: np.ndarray
    lanes: np.ndarray


def find_shared_boundaries(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in A and B of tokens that end at the same byte, in ascending order."""
    matches = np.full(len(a.ends), -1, np.int32)
    state = np.stack([a.lanes[:-1], b.lanes[:-1], a.lanes[1:]])
    while (state := state.compress(state[0] < state[2], axis=1)).size:
        a_pos, b_pos, _ = state
        end_diff = a.ends[a_pos] - b.ends[b_pos]
        is_match = end_diff == 0
        matches[a_pos[is_match]] = b_pos[is_match]
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
    linked = np.flatnonzero(matches >= 0)
    return linked, matches[linked]


def align(docs: DataFrame, a: ByteMappedTokenizer, b: ByteMappedTokenizer) -> DataFrame:
    """Align both tokenizations of each row's space-prefixed text, without a shuffle.

    Each output row has ``doc_id`` and the token ids ``a_ids`` and ``b_ids``. For each group there
    is one element in ``a_cuts`` and ``b_cuts`` (cumulative token counts) and in ``links`` (its two
    final ids, A's in the upper 32 bits). ``groups`` formats the groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or fail to round-trip through either tokenizer have no tokens.
    Duplicate rows and null ids are preserved, and empty input gives empty output. Very long texts
    are aligned whole, using about forty times their size in memory.
    """
    by_word = _keeps_words_apart(a) and _keeps_words_apart(b)
    encode = _make_encoder(a, b, by_word)
    token_sizes = [
        pc.binary_length(tokenizer.token_bytes).to_numpy() for tokenizer in (a, b)
    ]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words = _split_space_prefixed(
                    batch["text"][chunk].cast(pa.string()), by_word
                )
                encoded = encode(words.distinct)
                for rows in ragged.batch_slices(
                    np.diff(words.offsets), _WORDS_PER_BATCH
                ):
                    offsets = words.offsets[rows.start : rows.stop + 1]
                    codes = words.codes[offsets[0] : offsets[-1]]
                    columns = _build_alignment_columns(
                        codes, offsets - offsets[0], encoded, token_sizes
                    )
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk][rows], **columns}
                    )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(align_partition, _ALIGNED_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count each linked (``a_id``, ``b_id``) pair and flag the top pair per B id as ``is_best``.

    All pairs tied for the highest ``count`` are flagged. Each window partition has at most one row
    per A id.
    """
    link = F.col("link")
    id_columns = {"a_id": F.shiftright(link, _ID_BITS), "b_id": link % (1 << _ID_BITS)}
    counts = (
        aligned.select(F.explode("links").alias("link"))
        .groupBy(link)
        .count()
        .select(
            *[column.cast("int").alias(name) for name, column in id_columns.items()],
            "count",
        )
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each row's number of best links (``n_best``) and sum of link counts (``count_sum``).

    Pairs missing from ``counts`` count as 0. One token of a linked pair is always a suffix of the
    other, so the number of pairs is roughly bounded by the size of the vocabularies in bytes,
    regardless of the corpus. This makes the counts safe to send to every task.
    """
    lookup = counts.select("a_id", "b_id", "count", "is_best").toArrow()
    pairs = pa.array(
        _pack_id_pairs(lookup["a_id"].to_numpy(), lookup["b_id"].to_numpy())
    )
    metrics = {
        output_col: np.append(lookup[input_col].to_numpy(), 0).astype(np.int64)
        for output_col, input_col in (("n_best", "is_best"), ("count_sum", "count"))
    }

    def score_batch(links: pa.Array) -> pa.Array:
        indices = pc.index_in(links.flatten(), pairs).fill_null(-1).to_numpy()
        offsets = ragged.sizes_to_offsets(links.value_lengths().to_numpy())
        return ragged.to_structs(
            **{
                name: ragged.reduce_lists(np.add, values[indices], offsets)
                for name, values in metrics.items()
            }
        )

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def score_udf(links: pa.Array) -> pa.Array:
        slices = ragged.batch_slices(links.value_lengths().to_numpy(), _LINKS_PER_BATCH)
        return pa.concat_arrays(
            [score_batch(links[rows]) for rows in (slice(0), *slices)]
        )

    return aligned.withColumns({name: score_udf("links")[name] for name in metrics})


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


def _keeps_words_apart(tokenizer: ByteMappedTokenizer) -> bool:
    """Check whether words tokenize independently of context, so each can be encoded just once."""
    encode = tokenizer.load()
    words = _split_space_prefixed(pa.array([_PROBE_TEXT]), by_word=True)
    per_word_ids = sum(encode(words.distinct.take(words.codes).to_pylist()), [])
    spans_words = any(
        map(_CROSS_WORD_PATTERN.search, tokenizer.token_bytes.to_pylist())
    )
    return not spans_words and [per_word_ids] == encode([f" {_PROBE_TEXT}"])


def _split_space_prefixed(texts: pa.Array, by_word: bool) -> Words:
    """Prefix non-empty texts with a space; if ``by_word``, split at single spaces before words."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = utf8_bytes(prefixed)
    is_start = _find_word_starts(data) & by_word
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    encoded = _to_string_array(data, word_offsets).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    is_start[1:-2] = is_space[1:-1] & ~is_space[:-2] & _IS_WORD_START[data[2:]]
    return is_start


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _make_encoder(
    a: ByteMappedTokenizer, b: ByteMappedTokenizer, by_word: bool
) -> ArrayFunction:
    """Build an executor-side function mapping words to A and B ids, null unless both round-trip."""
    get_encoders = cache_per_worker(
        lambda: [(tok.load(), tok.token_bytes) for tok in (a, b)]
    )

    def encode_batch(words: pa.Array) -> pa.Array:
        # Per-call overhead dominates, so concatenate words that the tokenizer will split again.
        data, offsets = utf8_bytes(words)
        is_joined = _find_word_starts(data)[offsets] & by_word
        is_joined[::_WORDS_PER_CALL] = False
        joined_words = _to_string_array(data, offsets[~is_joined]).to_pylist()
        id_lists = []
        for encode, token_bytes in get_encoders():
            ids = np.fromiter(chain.from_iterable(encode(joined_words)), np.int32)
            decoded, token_offsets = utf8_bytes(token_bytes.take(ids))
            if not np.array_equal(decoded, data):
                halves = map(
                    encode_batch, (words[: len(words) // 2], words[len(words) // 2 :])
                )
                return (
                    pa.concat_arrays(halves)
                    if len(words) > 1
                    else pa.nulls(1, _ENCODED_TYPE)
                )
            id_lists.append(
                ragged.to_lists(ids, np.searchsorted(token_offsets, offsets))
            )
        return pa.StructArray.from_arrays(id_lists, fields=_ENCODED_TYPE)

    return memoize_by_word(
        partial(in_chunks, encode_batch, limit=_WORD_BYTES_PER_BATCH), _MAX_CACHE_BYTES
    )


def _build_alignment_columns(
    codes: np.ndarray,
    offsets: np.ndarray,
    encoded: pa.Array,
    token_sizes: list[np.ndarray],
) -> dict[str, pa.Array]:
    """Build the output columns of ``align`` for texts given as indices into ``encoded`` words."""
    is_valid_word = encoded.is_valid().to_numpy(zero_copy_only=False)[codes]
    is_valid_text = ragged.reduce_lists(np.logical_and, is_valid_word, offsets)
    codes = codes[np.repeat(is_valid_text, np.diff(offsets))]
    first_words = ragged.sizes_to_offsets(np.diff(offsets) * is_valid_text)
    lanes = np.union1d(first_words, np.arange(0, len(codes), _LANE_WORDS))

    sides = [encoded.field(name).take(codes) for name in "ab"]
    token_ids = [side.values.to_numpy() for side in sides]
    word_offsets = [side.offsets.to_numpy() for side in sides]
    token_ends = [
        sizes[ids].cumsum(dtype=np.int32) for sizes, ids in zip(token_sizes, token_ids)
    ]
    linked = find_shared_boundaries(
        *[Tokens(ends, starts[lanes]) for ends, starts in zip(token_ends, word_offsets)]
    )
    first_tokens = [starts[first_words] for starts in word_offsets]
    first_groups = np.searchsorted(linked[0], first_tokens[0])

    tokens, cuts, group_strings = [], [], []
    for ids, text_starts, link_indices in zip(token_ids, first_tokens, linked):
        tokens.append(ragged.to_lists(ids, text_starts))
        relative_cuts = (
            link_indices + 1 - np.repeat(text_starts[:-1], np.diff(first_groups))
        )
        cuts.append(ragged.to_lists(relative_cuts.astype(np.int32), first_groups))
        group_tokens = ragged.to_lists(
            pa.array(ids).cast(pa.string()), np.append(0, link_indices + 1)
        )
        group_strings.append(pc.binary_join(group_tokens, ","))
    links = _pack_id_pairs(token_ids[0][linked[0]], token_ids[1][linked[1]])
    groups = ragged.to_lists(
        pc.binary_join_element_wise(*group_strings, "|"), first_groups
    )
    return {
        **dict(zip(("a_ids", "b_ids", "a_cuts", "b_cuts"), tokens + cuts)),
        "links": ragged.to_lists(links, first_groups),
        "groups": pc.binary_join(groups, ";"),
    }
