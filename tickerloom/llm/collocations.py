"""Collocation mining: find frequent phrases whose parts co-occur far more often than by chance.

Phrases are counted level-wise by length, as in Apriori (Agrawal and Srikant, 1994). The candidates
of each length are broadcast as a double-array trie. Every task traverses it from all word positions
at once and counts the accepting states, and the partial counts are then summed.

A candidate is a frequent phrase extended by the last word of an overlapping frequent phrase. On its
own, this would produce the cross product of everything before and after a common word. Each pass
therefore also counts the hash buckets (``cell``) of the words that follow each phrase (Park, Chen
and Yu, 1995), and a phrase is extended only into buckets that frequently follow it. Both pruning
rules use upper bounds on the count, so no frequent phrase is missed, and the number of candidates
stays within a small multiple of the number of frequent buckets.

ASCII letters are lowercased. Phrases do not span line breaks or any of ``.,;:!?``, and words are
delimited by spaces and tabs. All counts are per ``lang``, with null mapped to ``und``. Null and
empty texts have no words, duplicate rows are each counted, and empty input yields no phrases. Even
very long texts are loaded in full, using about twenty times their size in memory.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import phrase_scan
from tickerloom.llm.language import UNDETERMINED
from tickerloom.llm.tasks import sanitize_text
from tickerloom.operators.partitioning import (
    top_n_per_group,
    lookup_join,
    measure_size_bytes,
)
from tickerloom.workspace import Materializer, materialize_coalesced, scratch_tables

_PHRASE_KEY = ["lang", "phrase"]
# More words per hash bucket means fewer partial counts to shuffle, but more candidates to count.
_WORDS_PER_CELL = 8


class PhraseCounts(NamedTuple):
    """Frequent n-grams (``lang, phrase, length, count``) and total words per language (``n``)."""

    phrases: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class PhraseMiner:
    """Counts phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Overlapping occurrences are included. Each trie holds about ``trie_bytes`` of candidates; larger
    sets are hash-partitioned into several tries, each requiring its own scan of the texts. Above
    ``max_tries`` tries, the scans would cost more than a single shuffle join of phrases and
    candidates, so the join is used instead. All strategies produce the same result.
    """

    min_count: int = 100
    max_words: int = 5
    trie_bytes: int = 128 << 20
    max_tries: int = 16

    def __post_init__(self):
        if min(self.min_count, self.max_words, self.trie_bytes) < 1:
            raise ValueError(f"all limits must be positive: {self}")

    def count(self, docs: DataFrame) -> PhraseCounts:
        lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNDETERMINED))
        texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
        with scratch_tables(docs.sparkSession) as store:
            words = texts.mapInArrow(
                phrase_scan.count_words, phrase_scan.WORD_COUNTS_SCHEMA
            )
            words = store(words.groupBy(*_PHRASE_KEY).agg(F.sum("n").alias("n")))
            totals = materialize_coalesced(
                words.groupBy("lang").agg(F.sum("n").alias("n"))
            )
            candidates = words.filter(F.col("n") >= self.min_count).select(*_PHRASE_KEY)
            n_cells = math.ceil(candidates.count() / _WORDS_PER_CELL)
            levels = []
            for length in range(1, self.max_words + 1):
                with_ids = store(
                    candidates.withColumn("id", F.monotonically_increasing_id())
                )
                n_level_cells = n_cells if length < self.max_words else 0
                counts = self._frequent_tallies(
                    texts, with_ids, length, n_level_cells, store
                )
                counts = store(counts.join(with_ids.hint("merge"), "id"))
                is_total = F.col("cell") == phrase_scan.ANY_CELL
                frequent = counts.filter(is_total).withColumn("length", F.lit(length))
                levels.append(
                    frequent.select(*_PHRASE_KEY, "length", F.col("n").alias("count"))
                )
                if n_level_cells:
                    candidates = _continued(
                        counts.filter(~is_total), frequent, length, n_cells
                    )
            return PhraseCounts(
                materialize_coalesced(reduce(DataFrame.union, levels)), totals
            )

    def _frequent_tallies(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        length: int,
        n_cells: int,
        store: Materializer,
    ) -> DataFrame:
        spark = texts.sparkSession
        n_shards = math.ceil(measure_size_bytes(candidates) / self.trie_bytes)
        if n_shards > self.max_tries:
            list_ngrams = partial(
                phrase_scan.list_windows, length=length, n_cells=n_cells
            )
            ngrams = texts.mapInArrow(list_ngrams, phrase_scan.WINDOWS_SCHEMA).groupBy(
                *_PHRASE_KEY, "cell"
            )
            ngram_counts = ngrams.agg(F.count("*").alias("n")).filter(
                F.col("n") >= self.min_count
            )
            return ngram_counts.join(candidates.hint("merge"), _PHRASE_KEY).select(
                "id", "cell", "n"
            )
        frequent = spark.createDataFrame([], phrase_scan.CELL_COUNTS_SCHEMA).limit(0)
        for shard_id in range(n_shards):
            shard = candidates.filter(
                F.pmod(F.xxhash64(*_PHRASE_KEY), F.lit(n_shards)) == shard_id
            )
            shard_table = shard.select(
                "id", "lang", F.split("phrase", " ").alias("words")
            ).toArrow()
            if not len(shard_table):
                continue
            trie_bc = spark.sparkContext.broadcast(
                phrase_scan.compile_candidates(shard_table)
            )
            scan = partial(
                phrase_scan.tally, compiled=trie_bc, length=length, n_cells=n_cells
            )
            partial_counts = texts.mapInArrow(scan, phrase_scan.CELL_COUNTS_SCHEMA)
            counts = partial_counts.groupBy("id", "cell").agg(F.sum("n").alias("n"))
            frequent = frequent.union(
                store(counts.filter(F.col("n") >= self.min_count))
            )
            trie_bc.destroy()
        return frequent


def _first_words(n_words: Column | int) -> Column:
    return F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), F.lit(n_words)
    )


def _last_words(n_words: Column | int) -> Column:
    return _first_words(-n_words)


def _continued(
    cell_counts: DataFrame, frequent: DataFrame, length: int, n_cells: int
) -> DataFrame:
    """Generate candidates by extending the ``frequent`` phrases of ``length`` words by one word."""
    prefixes = cell_counts.select(
        *_PHRASE_KEY, "cell", _last_words(length - 1).alias("overlap")
    )
    suffixes = frequent.select(
        "lang",
        (F.crc32(_last_words(1)) % n_cells).cast("int").alias("cell"),
        _first_words(length - 1).alias("overlap"),
        _last_words(1).alias("word"),
    )
    joined = lookup_join(
        prefixes, suffixes, ["lang", "cell", "overlap"], "inner", ["phrase"]
    )
    return joined.select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"))


def score(counts: PhraseCounts, nested_percent: int = 100) -> DataFrame:
    """Return ``lang, phrase, a, l, r, n, score`` for frequent phrases of two or more words.

    ``a`` is the phrase count, ``n`` the total word count, and ``l`` and ``r`` the counts of the
    subphrases before and after a split point. ``score`` is the scaled lift ``1000 a n / (l r)``,
    computed exactly, rounded down and minimized over all split points; on ties, the earliest split
    gives ``l`` and ``r``. A phrase is excluded if it is contained in a longer frequent phrase that
    occurs at least ``nested_percent`` percent as often.
    """
    length, split_pos = F.col("length"), F.col("cut")
    phrases = counts.phrases.filter(length > 1).withColumnRenamed("count", "a")
    # Counts never increase as a phrase grows, so checking phrases one word longer is sufficient.
    subphrase = F.explode(
        F.array(_first_words(length - 1), _last_words(length - 1))
    ).alias("phrase")
    outer_counts = (
        phrases.select("lang", subphrase, "a")
        .groupBy(*_PHRASE_KEY)
        .agg(F.max("a").alias("outer"))
    )
    is_nested = 100 * F.col("outer") >= nested_percent * F.col("a")
    splits = (
        phrases.join(outer_counts.hint("merge"), _PHRASE_KEY, "left")
        .filter(F.col("outer").isNull() | ~is_nested)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
        .withColumns(
            {
                "l_part": _first_words(split_pos),
                "r_part": _last_words(length - split_pos),
            }
        )
    )
    for side in "lr":
        parts = counts.phrases.select(*_PHRASE_KEY, "count").toDF(
            "lang", f"{side}_part", side
        )
        splits = lookup_join(
            splits, parts, ["lang", f"{side}_part"], "inner", ["phrase"]
        )
    a, n, left, right = (F.col(name).cast("decimal(19, 0)") for name in "anlr")
    lift = F.call_function("div", a * n * 1000, left * right).alias("score")
    return (
        lookup_join(splits, counts.totals, ["lang"], "inner", ["phrase"])
        .groupBy(*_PHRASE_KEY, "a", "n")
        .agg(F.min(F.struct(lift, "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_phrases_per_language(scored: DataFrame, limit: int = 2000) -> DataFrame:
    """Return each language's top phrases with a ``rank`` by score, then count, then byte order."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    ranked = top_n_per_group(
        materialize_coalesced(scored), ["lang"], order, limit, "rank"
    )
    return ranked.select("lang", F.col("rank").cast("bigint"), *scored.columns[1:])
