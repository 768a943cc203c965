"""Detect benchmark items in training documents using BM25 retrieval and overlap verification.

Questions and answers are indexed as separate entries, with long ones split into several. Index
terms are word trigrams. Each document is split into overlapping passages, so that any entry fits
entirely within one of them, and each passage is used as a query. An entry's retrieval threshold is
the minimum score that a leak of its item can have, so retrieval has no false negatives. The
question and answer are then verified against the words around the passage.

Case and punctuation are ignored. In scripts without spaces, each character is treated as a word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import ragged, word_runs
from tickerloom.llm.tasks import document_key, in_chunks, map_texts
from tickerloom.llm.wand import BlockMaxIndex
from tickerloom.operators.partitioning import lookup_join
from tickerloom.workspace import materialize, scratch_tables

MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "passage_start": pa.int64(),
    }
)
_MATCHES_DDL = (
    "array<struct<item_id bigint, score double, question_overlap double, answer_overlap double,"
    " passage_start bigint>>"
)
_ITEM_PARTS = ("question", "answer")
_ENTRY_KEY = ("item", "part", "entry")
# Scores are rounded to nine decimal places.
_SCORE_STEP = 1e-9
_CHECK_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds and passage scoring parameters.

    Scores are BM25 scores normalized by the score of the entry's own text. The overlap of a part
    (question or answer) is the fraction of its words covered by n-grams that also occur in the
    document, where n is ``run_words``, or the part's length if shorter. A part is *matched* if its
    overlap is at least ``min_overlap``. An item has leaked if all its parts match with at least
    ``min_words`` words covered, or if one part matches with at least ``conclusive_words`` covered.
    A short question on its own, or a boilerplate answer, therefore does not count as a leak.
    """

    min_overlap: float = 0.6
    run_words: int = 3
    min_words: int = 5
    conclusive_words: int = 13
    entry_words: int = 64
    k1: float = 1.2
    b: float = 0.75

    def is_leak(self, covered: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply the rules to ``covered`` word counts and part ``sizes`` along the last axis."""
        is_matched = covered >= self.min_overlap * sizes
        required_words = np.where(
            is_matched.all(-1), self.min_words, self.conclusive_words
        )
        return (covered * is_matched).sum(-1) >= np.minimum(
            required_words, self.conclusive_words
        )


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer`` columns.

    The answer follows the last "Answer:" or, failing that, the last question mark. A text with
    neither is treated as a completion task, with the last third of its words as the answer.
    """
    text = F.col("text")
    words = F.split(F.trim(text), r"\s+")
    question_len = F.size(words) - F.floor(F.size(words) / 3).cast("int")
    parts = F.array(
        *[
            F.array_join(F.slice(words, pos, question_len), " ")
            for pos in (1, question_len + 1)
        ]
    )
    for delimiter in ("?", "Answer:"):
        answer = F.substring_index(text, delimiter, -1)
        question = F.left(text, F.length(text) - F.length(answer) - len(delimiter))
        parts = F.when(text.contains(delimiter), F.array(question, answer)).otherwise(
            parts
        )
    return benchmark.select(
        "item_id", parts[0].alias("question"), parts[1].alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return the ``MATCH_TYPE`` fields per ``document`` (see ``document_key``) and leaked item.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. The overlap of a null or empty
    part is null. Items returned by ``find_short_items``, null or empty documents and empty inputs
    produce no matches. Duplicate documents and items are counted once, and ties between passages
    go to the first. Even very long texts are searched in full, using about twenty times their size
    in memory.

    The index is sent to tasks in shards of about ``shard_words`` words. With multiple shards, the
    texts are tokenized once and each shard scans the materialized word hashes. Scores use global
    statistics over all items, so sharding does not change the result.
    """
    with scratch_tables(docs.sparkSession) as store:
        parts = [_hash_words(name).alias(name) for name in _ITEM_PARTS]
        unique_items = items.select(F.col("item_id").cast("bigint"), *parts).distinct()
        keyed_items = store(
            unique_items.withColumn("item", F.monotonically_increasing_id())
        )
        postings = store(_build_postings(keyed_items, rules))
        n_words = keyed_items.agg(F.sum(_count_words(*_ITEM_PARTS))).first()[0] or 1
        n_shards = math.ceil(n_words / shard_words)
        texts = docs.select(document_key(), _hash_words("text").alias("words"))
        texts = store(texts) if n_shards > 1 else texts

        def search_shard(shard_id: int) -> DataFrame:
            in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard_id
            shard = _Shard(
                keyed_items.filter(in_shard).toArrow(),
                postings.filter(in_shard).toArrow(),
                rules,
            )

            @F.arrow_udf(_MATCHES_DDL)
            def matches(words: pa.Array) -> pa.Array:
                return in_chunks(shard.match, words)

            # With plain inline, Spark would run the UDF twice, first to filter out empty results.
            with_matches = texts.select("document", matches("words").alias("all"))
            exploded = with_matches.select("document", F.inline_outer("all"))
            return store(exploded.filter(F.col("score").isNotNull()))

        return materialize(
            reduce(DataFrame.union, map(search_shard, range(n_shards))).distinct()
        )


def find_short_items(items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Return the items that have too few words to ever be detected as leaks."""
    return items.filter(_count_words(*map(_hash_words, _ITEM_PARTS)) < rules.min_words)


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the best match for each row."""
    best = F.max(
        F.struct("score", "question_overlap", "answer_overlap", "item_id")
    ).alias("best")
    per_document = materialize(
        leaks.groupBy("document").agg(F.count("*").alias("n_items"), best)
    )
    joined = lookup_join(
        docs.select(document_key()), per_document, ["document"], "left"
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return joined.select("document.doc_id", contaminated, "n_items", "best.*").fillna(
        0, ["n_items"]
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reported no matches."""
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    return lookup_join(
        rows, leaks.select("document"), ["document"], "left_anti"
    ).select("row.*")


def _hash_words(text: str) -> Column:
    return map_texts(word_runs.hashed_words, text, "binary")


def _count_words(*hash_cols: Column | str) -> Column:
    return F.octet_length(F.concat(*hash_cols)) / word_runs.WORD_BYTES


def _build_postings(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Compute ``count`` and BM25 ``impact`` per entry and ``term``; an entry's impacts sum to 1."""
    ngrams_udf = F.arrow_udf(
        lambda part: word_runs.shingle_lists(part, rules.run_words), "array<bigint>"
    )
    parts = items.select(
        "item",
        F.posexplode(F.array(*map(ngrams_udf, _ITEM_PARTS))).alias("part", "runs"),
    )
    terms = parts.select(
        "item",
        "part",
        F.size("runs").alias("n"),
        F.posexplode("runs").alias("at", "term"),
    )
    entry = F.floor(F.col("at") * F.ceil(F.col("n") / rules.entry_words) / F.col("n"))
    counts = materialize(
        terms.withColumn("entry", entry).groupBy(*_ENTRY_KEY, "term").count()
    )
    n_entries, n_terms = counts.agg(
        F.count_distinct(*_ENTRY_KEY), F.sum("count")
    ).first()
    idf = F.log(1 + (n_entries - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_idf = materialize(counts.groupBy("term").agg(idf.alias("idf")))
    entry_window = Window.partitionBy(*_ENTRY_KEY)
    frequency = F.col("count")
    relative_length = F.sum(frequency).over(entry_window) * n_entries / (n_terms or 1)
    saturation = frequency + rules.k1 * (1 - rules.b + rules.b * relative_length)
    return (
        lookup_join(counts, term_idf, ["term"], "inner", ["item"])
        .withColumn("impact", F.col("idf") * frequency * (rules.k1 + 1) / saturation)
        .withColumn("impact", F.col("impact") / F.sum("impact").over(entry_window))
        .drop("idf")
    )


class _Shard:
    """A partition of the benchmark items and its inverted index, serialized to tasks."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        # Interleave the parts so that each item's question is followed by its answer.
        parts = pa.concat_arrays([items[name].combine_chunks() for name in _ITEM_PARTS])
        parts = parts.take(
            np.arange(len(parts)).reshape(len(_ITEM_PARTS), len(items)).T.ravel()
        )
        self.words, self.offsets = word_runs.unpack_word_hashes(parts)
        self.sizes = np.diff(self.offsets).reshape(len(items), len(_ITEM_PARTS))
        # Number of strides that each item's verification window extends beyond a passage.
        self.reach = -(-self.sizes.sum(1) // rules.entry_words)

        item = pc.index_in(postings["item"], items["item"]).to_numpy().astype(np.int64)
        part = item * len(_ITEM_PARTS) + postings["part"].to_numpy()
        min_ngrams = self._runs_needed()
        order = np.argsort(part)
        order = order[min_ngrams[part[order]] > 0]
        part, postings = part[order], postings.take(order)
        self.widths = np.unique(np.minimum(self.sizes.ravel()[part], rules.run_words))
        if not len(part):
            return
        keys, entries = np.unique(
            part << 32 | postings["entry"].to_numpy(), return_inverse=True
        )
        self.item_of_entry = (keys >> 32) // len(_ITEM_PARTS)
        terms = postings["term"].combine_chunks().dictionary_encode()
        impacts = postings["impact"].to_numpy()
        counts = postings["count"].to_numpy()
        self.terms = terms.dictionary
        self.index = BlockMaxIndex(terms.indices.to_numpy(), entries, impacts)

        # The required number of lowest-impact n-grams gives a lower bound on a leak's score. They
        # may be spread across all entries of the part and all passages in a verification window.
        part = part.repeat(counts)
        weights = (impacts / counts).repeat(counts)
        is_required = ragged.ranges(0, np.bincount(part)) < min_ngrams[part]
        min_scores = np.bincount(
            part, weights[np.lexsort((weights, part))] * is_required
        )
        n_pairs = np.bincount(keys >> 32)[keys >> 32] * (
            self.reach[self.item_of_entry] + 1
        )
        self.thresholds = min_scores[keys >> 32] / n_pairs - _SCORE_STEP

    def _runs_needed(self) -> np.ndarray:
        """Return the minimum matching n-grams for a leak to be retrieved via each part, or 0.

        A leak matches either one conclusive part or all parts, including the longest. A part that
        is neither the longest nor long enough to be conclusive gets 0.
        """
        rules, sizes = self.rules, self.sizes
        min_covered = np.ceil(rules.min_overlap * sizes)
        min_conclusive = np.maximum(min_covered, rules.conclusive_words) * (
            sizes >= rules.conclusive_words
        )
        is_longest = np.arange(len(_ITEM_PARTS)) == sizes.argmax(1)[:, None]
        return np.ceil(
            np.where(is_longest, min_covered, min_conclusive) / rules.run_words
        ).ravel()

    def match(self, word_hashes: pa.Array) -> pa.Array:
        """Return the leaked items for each text, each with its best-matching passage."""
        (words, offsets), stride = (
            word_runs.unpack_word_hashes(word_hashes),
            self.rules.entry_words,
        )
        n_passages = np.maximum(1, (np.diff(offsets) - 1) // stride)

        @lru_cache(_CHECK_CACHE_SIZE)
        def verify(text: int, item: int, passage: int) -> tuple[int, list] | None:
            return self._verify(
                item, words[offsets[text] : offsets[text + 1]], passage * stride
            )

        best = [{} for _ in range(len(word_hashes))]
        for text, passage, item, score in self._retrieve(words, offsets, n_passages):
            radius = self.reach[item]
            neighbors = range(
                max(0, passage - radius), min(n_passages[text], passage + radius + 1)
            )
            if verified := [
                result for idx in neighbors if (result := verify(text, item, idx))
            ]:
                n_covered, overlaps = max(verified)
                match = (self.item_ids[item], score, *overlaps, passage * stride)
                rank = (n_covered, score, -passage)
                if item not in best[text] or rank > best[text][item][0]:
                    best[text][item] = rank, match
        return pa.array(
            [[match for _, match in by_item.values()] for by_item in best],
            pa.list_(MATCH_TYPE),
        )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray, n_passages: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the text index, passage index, item index and score of every hit.

        Passage p contains the n-grams that start in strides p and p + 1. As in any inverted index,
        terms without postings do not contribute to a query.
        """
        if not len(self.widths):
            return
        stride = self.rules.entry_words
        first_passage = ragged.sizes_to_offsets(n_passages)
        ngrams = [
            word_runs.hash_shingles(words, offsets, width) for width in self.widths
        ]
        starts, hashes = map(np.concatenate, zip(*ngrams))
        terms = pc.index_in(hashes, self.terms).fill_null(-1).to_numpy()
        starts = starts[terms >= 0]
        terms = terms[terms >= 0]
        text = np.searchsorted(offsets, starts, "right") - 1
        stride_ids = first_passage[text] + (starts - offsets[text]) // stride
        passage_ids = [
            np.minimum(stride_ids, first_passage[text + 1] - 1),
            np.maximum(stride_ids - 1, first_passage[text]),
        ]
        queries, query_terms, _ = ragged.count_distinct_pairs(
            np.concatenate(passage_ids), np.tile(terms, 2)
        )
        for passages, entries, scores in self.index.search(
            queries, query_terms, self.thresholds
        ):
            texts = np.searchsorted(first_passage, passages, "right") - 1
            hits = (
                texts,
                passages - first_passage[texts],
                self.item_of_entry[entries],
                scores,
            )
            yield from zip(*(column.tolist() for column in hits))

    def _verify(
        self, item: int, text: np.ndarray, start: int
    ) -> tuple[int, list] | None:
        """Return the covered word count and both overlaps if the item leaked near ``start``."""
        rules = self.rules
        part_ids = range(item * len(_ITEM_PARTS), (item + 1) * len(_ITEM_PARTS))
        parts = [
            self.words[self.offsets[part] : self.offsets[part + 1]].tolist()
            for part in part_ids
        ]
        margin = sum(map(len, parts))
        window = text[
            max(0, start - margin) : start + 2 * rules.entry_words + margin
        ].tolist()
        widths = {min(rules.run_words, len(part)) for part in parts if part}
        doc_ngrams = {ngram for width in widths for ngram in _ngrams(window, width)}
        covered = [
            _count_covered_words(part, min(rules.run_words, len(part)), doc_ngrams)
            for part in parts
        ]
        if not rules.is_leak(np.array(covered), self.sizes[item]):
            return None
        return sum(covered), [
            n / len(part) if part else None for n, part in zip(covered, parts)
        ]


def _ngrams(words: list[int], width: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(width)))


def _count_covered_words(words: list[int], width: int, doc_ngrams: set[tuple]) -> int:
    starts = [
        pos for pos, ngram in enumerate(_ngrams(words, width)) if ngram in doc_ngrams
    ]
    return len({pos + offset for pos in starts for offset in range(width)})
