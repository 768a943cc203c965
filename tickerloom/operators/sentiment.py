"""Score articles against a sentiment lexicon."""

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import clamp, snap_to_zero
from tickerloom.functions.read_ahead import prefetch_batches
from tickerloom.functions.term_tallies import sum_term_matches
from tickerloom.functions.text import TOKEN_PATTERN, tokens, tokens_sql
from tickerloom.operators.partitioning import with_columns_no_pushdown, lookup_join
from tickerloom.workspace import estimate_size_bytes, materialize

POLARITIES = ("positive", "negative")
TEXT_COLUMNS = ("title", "body")
# Lexicons with up to this many terms are inlined in the query plan; larger ones are joined.
MAX_INLINE_TERMS = 20_000
# Minimum input size at which batch matching justifies the cost of starting Python workers.
BATCHED_FROM_BYTES = 32 << 20
_TERM_MATCH_TYPE = "struct<term: string, positive: double, negative: double>"
_SCORE_ACCUMULATOR_TYPE = "struct<pos_hits: bigint, neg_hits: bigint, _sum: double>"


def get_effective_entries(lexicon: DataFrame) -> DataFrame:
    """Return ``polarity, term, weight`` for the entries used in scoring.

    Duplicate terms within a polarity take the weight of their last entry. Modifiers and
    negations are excluded.
    """
    return (
        lexicon.filter(F.col("polarity").isin(*POLARITIES))
        .dropna(subset=["term", "weight"])
        .groupBy("polarity", "term")
        .agg(F.max_by("weight", "entry_no").alias("weight"))
    )


class Lexicon:
    """A lexicon table, prepared once for matching any number of article tables.

    A small lexicon is inlined in the query plan as a hash set, so articles are scored without a
    shuffle. One with more than ``inline_terms`` entries is joined to the tokens instead. Large
    tables are scored against a small lexicon in Arrow batches, with the same result.
    """

    def __init__(self, table: DataFrame, inline_terms: int = MAX_INLINE_TERMS):
        self.entries = get_effective_entries(table)
        collected_entries = self.entries.limit(inline_terms + 1).collect()
        self._weights: dict[str, dict[str, float]] | None = None
        if len(collected_entries) <= inline_terms:
            self._weights = {}
            for polarity, term, weight in sorted(collected_entries):
                if re.fullmatch(TOKEN_PATTERN, term):
                    self._weights.setdefault(term, {})[polarity] = weight

    @property
    def is_inline(self) -> bool:
        return self._weights is not None

    def find_hits(self, articles: DataFrame) -> DataFrame:
        """Replace the text with ``hits``: one ``(term, positive, negative)`` per matching token.

        ``positive`` and ``negative`` are the term's weights, null if it lacks that polarity.
        """
        if self.is_inline:
            return with_columns_no_pushdown(articles, hits=self._inline_hits()).drop(
                *TEXT_COLUMNS
            )
        return self._joined_hits(articles)

    def tally_hits(self, articles: DataFrame) -> DataFrame:
        """Replace the text with ``pos_hits``, ``neg_hits`` and their total weight, ``_sum``."""
        can_batch = self.is_inline and not articles.isStreaming
        if can_batch and estimate_size_bytes(articles) >= BATCHED_FROM_BYTES:
            rows = articles
            totals = self._batched_tally()
            drop_cols = TEXT_COLUMNS
        else:
            initial_value = F.expr("struct(0L AS pos_hits, 0L AS neg_hits, 0D AS _sum)")
            rows = self.find_hits(articles)
            drop_cols = ["hits"]
            totals = F.aggregate("hits", initial_value, _accumulate_match)
        return rows.select("*", F.inline(F.array(totals))).drop(*drop_cols)

    def _batched_tally(self) -> Column:
        terms = pa.array([term.encode() for term in self._weights], pa.binary())
        polarity_masks = [
            [name in weights for weights in self._weights.values()]
            for name in POLARITIES
        ]
        term_values = np.array(
            [
                *polarity_masks,
                [sum(weights.values()) for weights in self._weights.values()],
            ],
            float,
        )

        def aggregate_batch(texts: pa.Array) -> pa.Array:
            *counts, weight_sum = sum_term_matches(texts, terms, term_values)
            columns = [
                *(count.astype(np.int64) for count in counts),
                weight_sum.astype(float),
            ]
            return pa.StructArray.from_arrays(columns, ["pos_hits", "neg_hits", "_sum"])

        def aggregate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(aggregate_batch, prefetch_batches(batches))

        # The trailing space separates an article's last token from the next article's first.
        text = F.concat_ws(" ", *TEXT_COLUMNS, F.lit(""))
        return F.arrow_udf(aggregate_batches, _SCORE_ACCUMULATOR_TYPE)(
            text.cast("binary")
        )

    def _inline_hits(self) -> Column:
        # Safe to interpolate: terms are valid tokens, which contain no quotes and are never empty.
        terms = "', '".join(self._weights)
        matched_tokens = F.expr(
            f"filter({tokens_sql(*TEXT_COLUMNS)}, token -> token IN ('{terms}'))"
        )
        # Spark map lookups are linear, so hash the weights into many small maps.
        buckets: list[dict] = [{} for _ in range(len(self._weights) + 1)]
        for term, weights in self._weights.items():
            buckets[zlib.crc32(term.encode()) % len(buckets)][term] = {
                "term": term,
                **weights,
            }
        hash_table = F.from_json(
            F.lit(json.dumps(buckets)), f"array<map<string, {_TERM_MATCH_TYPE}>>"
        )
        return F.transform(
            matched_tokens,
            lambda term: hash_table[F.crc32(term.cast("binary")) % len(buckets)][term],
        )

    def _joined_hits(self, articles: DataFrame) -> DataFrame:
        tokenized = articles.withColumn("_tokens", tokens(*TEXT_COLUMNS)).drop(
            *TEXT_COLUMNS
        )
        weights = self.entries.groupBy("term").agg(
            *[
                F.max(F.when(F.col("polarity") == p, F.col("weight"))).alias(p)
                for p in POLARITIES
            ]
        )
        # Articles may have no unique key, and generated IDs are only stable once materialized.
        articles_with_id = materialize(
            tokenized.withColumn("_article", F.monotonically_increasing_id())
        )
        occurrences = articles_with_id.select(
            "_article", F.explode("_tokens").alias("term")
        )
        hits = (
            lookup_join(occurrences, weights, ["term"], "inner", spread_by=["_article"])
            .groupBy("_article")
            .agg(
                F.sort_array(F.collect_list(F.struct("term", *POLARITIES))).alias(
                    "hits"
                )
            )
        )
        return (
            articles_with_id.join(hits, "_article", "left")
            .withColumn("hits", F.coalesce("hits", F.array()))
            .drop("_article", "_tokens")
        )


def _accumulate_match(so_far: Column, hit: Column) -> Column:
    positive = hit["positive"]
    negative = hit["negative"]
    return F.struct(
        (so_far["pos_hits"] + positive.isNotNull().cast("bigint")).alias("pos_hits"),
        (so_far["neg_hits"] + negative.isNotNull().cast("bigint")).alias("neg_hits"),
        (so_far["_sum"] + F.coalesce(positive + negative, positive, negative)).alias(
            "_sum"
        ),
    )


def tokenize(articles: DataFrame) -> DataFrame:
    """Replace title and body with ``tokens`` and ``n_tokens``."""
    return (
        articles.withColumn("tokens", tokens(*TEXT_COLUMNS))
        .withColumn("n_tokens", F.size("tokens").cast("bigint"))
        .drop(*TEXT_COLUMNS)
    )


def match_terms(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per article and matched lexicon entry, with ``polarity, term, weight, hits``."""
    article_hits = lexicon.find_hits(articles)
    passthrough_cols = [name for name in article_hits.columns if name != "hits"]

    # Run-length encode each article's sorted hits to count them per term without a shuffle.
    def get_run_end(hit: Column, i: Column) -> Column:
        return F.when(~hit["term"].eqNullSafe(F.get("_sorted", i + 1)["term"]), i)

    def build_entries(end: Column, run_index: Column) -> Column:
        hit = F.get("_sorted", end)
        prev_end = F.coalesce(F.get("_ends", run_index - 1), F.lit(-1))
        term = hit["term"].alias("term")
        count = (end - prev_end).cast("bigint").alias("hits")
        polarity_entries = [
            F.struct(
                F.lit(name).alias("polarity"), term, hit[name].alias("weight"), count
            )
            for name in POLARITIES
        ]
        return F.array(*polarity_entries)

    sorted_hits = with_columns_no_pushdown(article_hits, _sorted=F.sort_array("hits"))
    runs = with_columns_no_pushdown(
        sorted_hits, _ends=F.array_compact(F.transform("_sorted", get_run_end))
    )
    matches = runs.select(
        *passthrough_cols, F.inline(F.flatten(F.transform("_ends", build_entries)))
    )
    return matches.filter(F.col("weight").isNotNull())


def score(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace title and body with ``has_title, pos_hits, neg_hits, sent_score, has_signal``.

    The score is half the mean weight of the hits, clamped to [-1, 1], or 0 if there are no hits.
    ``has_signal`` is true for any article with a hit, even if the weights cancel out.
    """
    n_hits = F.col("pos_hits") + F.col("neg_hits")
    raw_score = F.col("_sum") / F.greatest(n_hits, F.lit(1)) / 2
    return (
        lexicon.tally_hits(articles.withColumn("has_title", F.col("title").isNotNull()))
        .withColumn("sent_score", clamp(raw_score, -1.0, 1.0))
        .withColumns(
            {"sent_score": snap_to_zero(F.col("sent_score")), "has_signal": n_hits > 0}
        )
        .drop("_sum")
    )
