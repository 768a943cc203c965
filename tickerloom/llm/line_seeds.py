"""Find each line's seed: the most frequent line in its leaf that is similar position by position.

The result equals an all-pairs comparison within each leaf, which small leaves use directly. Large
("crowded") leaves are distributed across tasks with prefix filtering: if the (position, token) keys
of all lines are sorted in one global order, rarest first, two lines that differ in at most ``d``
positions share one of their first ``d + 1`` keys. The candidates for a key are checked in
descending order of frequency, in growing batches, until no better seed is possible. This avoids
generating all pairs within a large group of near-duplicates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import ragged
from tickerloom.llm.tasks import map_texts
from tickerloom.llm.words import split_words
from tickerloom.operators.partitioning import (
    with_columns_no_pushdown,
    top_n_per_group,
    lookup_join,
)
from tickerloom.workspace import materialize_coalesced

WILDCARD = "<*>"
_BATCH_GROWTH_FACTOR = 16


def count_constant_tokens(tokens: Column | str) -> Column:
    return F.size(F.array_remove(tokens, WILDCARD))


def with_matching_tokens(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """Add ``agreed``: the tokens where each ``form`` matches its ``seed``, with nulls elsewhere."""
    texts = forms.select("form", "masked")
    with_text = pairs.join(texts, "form")
    joined = lookup_join(
        with_text, texts.toDF("seed", "seed_masked"), ["seed"], "inner", ["form"]
    )
    tokens = [F.split(name, " ") for name in ("masked", "seed_masked")]
    matching_tokens = F.zip_with(
        *tokens, lambda left, right: F.when(left == right, left)
    )
    return with_columns_no_pushdown(joined, agreed=matching_tokens).drop(
        "masked", "seed_masked"
    )


@dataclass(frozen=True)
class SeedSearch:
    """Assigns a ``seed`` to each ``form`` that is similar to a higher-ranked form.

    Both search methods take rows with a ``form`` (the hash of a masked line), its ``leaf``, its
    space-separated ``masked`` tokens, and ``standing``, a sort key struct that ends with the form.
    """

    similarity: float
    min_constants: int

    def in_small_leaves(self, forms: DataFrame) -> DataFrame:
        ranked = F.sort_array(F.collect_set(F.struct("standing", "masked")), asc=False)
        leaves = forms.groupBy("leaf").agg(ranked.alias("ranked"))
        find_seeds = partial(_find_first_similar, self.similarity, self.min_constants)
        seeds = map_texts(find_seeds, F.array_join("ranked.masked", "\n"), "array<int>")
        leaf_seeds = leaves.select(
            F.col("ranked.standing.form").alias("forms"), seeds.alias("seeds")
        )
        return (
            leaf_seeds.select(
                "forms", F.posexplode_outer("seeds").alias("own", "first")
            )
            .filter(F.col("own") != F.col("first"))
            .select(
                F.get("forms", "own").alias("form"),
                F.get("forms", "first").alias("seed"),
            )
        )

    def in_crowded_leaves(self, forms: DataFrame) -> DataFrame:
        all_matches = forms.select("form", F.col("standing").alias("offer")).limit(0)
        if not forms.isEmpty():
            forms = materialize_coalesced(forms.distinct())
            prefix_index = materialize_coalesced(self._rarest_keys(forms))
            pending = prefix_index.select(
                "key", "offer.form", F.col("offer").alias("best")
            )
            checked_rank, max_rank = 0, 1
            while not pending.isEmpty():
                ranked = top_n_per_group(
                    prefix_index, ["key"], [F.desc("offer")], max_rank, "rank"
                )
                batch = materialize_coalesced(
                    ranked.filter(F.col("rank") > checked_rank)
                )
                matches = materialize_coalesced(self._accepted(pending, batch, forms))
                all_matches = all_matches.union(matches)
                batch_tail = batch.filter(F.col("rank") == max_rank)
                pending = materialize_coalesced(
                    _filter_pending_keys(pending, matches, batch_tail)
                )
                checked_rank = max_rank
                max_rank = max_rank * _BATCH_GROWTH_FACTOR
        return all_matches.groupBy("form").agg(F.max("offer")["form"].alias("seed"))

    def _rarest_keys(self, forms: DataFrame) -> DataFrame:
        """Build an inverted index from shared prefix ``key`` to form ``standing`` (``offer``)."""
        n_tokens = F.size("tokens")
        max_diffs = n_tokens - F.ceil(self.similarity * n_tokens).cast("int")
        if self.min_constants:
            # Wildcards sort last, so the first shared key belongs to a constant token.
            max_diffs = F.least(
                max_diffs, count_constant_tokens("tokens") - self.min_constants
            )
        tokenized = with_columns_no_pushdown(forms, tokens=F.split("masked", " "))
        exploded = with_columns_no_pushdown(tokenized, spare=max_diffs).select(
            "form",
            "leaf",
            "standing",
            "spare",
            F.posexplode("tokens").alias("at", "token"),
        )
        keyed = exploded.withColumns(
            {
                "key": F.xxhash64("leaf", "at", "token"),
                "is_mask": F.col("token") == WILDCARD,
            }
        )
        shared_keys = materialize_coalesced(
            keyed.groupBy("key").count().filter(F.col("count") > 1)
        )
        counted = lookup_join(keyed, shared_keys, ["key"], "left", ["form"]).fillna(
            1, ["count"]
        )
        sorted_keys = counted.groupBy("standing", "spare").agg(
            F.sort_array(F.collect_list(F.struct("is_mask", "count", "key"))).alias(
                "keys"
            )
        )
        prefixes = sorted_keys.select(
            "standing", F.inline(F.slice("keys", 1, F.col("spare") + 1))
        )
        return prefixes.filter(F.col("count") > 1).select(
            "key", F.col("standing").alias("offer")
        )

    def _accepted(
        self, pending: DataFrame, batch: DataFrame, forms: DataFrame
    ) -> DataFrame:
        """Return each form's top similar candidate (``offer``) that outranks its current best."""
        candidates = lookup_join(pending, batch, ["key"], "inner", ["form"])
        pairs = (
            candidates.filter(F.col("offer") > F.col("best"))
            .select("form", "offer")
            .distinct()
        )
        matching_tokens = F.array_compact("agreed")
        matches = with_matching_tokens(
            pairs.withColumn("seed", F.col("offer.form")), forms
        ).filter(
            (F.size(matching_tokens) >= self.similarity * F.size("agreed"))
            & (count_constant_tokens(matching_tokens) >= self.min_constants)
        )
        return matches.groupBy("form").agg(F.max("offer").alias("offer"))


def _find_first_similar(
    similarity: float, min_constants: int, leaves: pa.Array
) -> pa.Array:
    """For each line, return the index of the first similar line in its leaf, or its own index."""
    words = split_words(leaves)
    is_constant = pc.not_equal(words.distinct, WILDCARD).to_numpy(zero_copy_only=False)
    sizes = pc.count_substring(leaves, "\n").to_numpy() + 1
    seeds = ragged.ranges(0, sizes).astype(np.int32)
    offsets = ragged.sizes_to_offsets(sizes)
    for leaf, n_lines in enumerate(sizes):
        lines = words.codes[words.offsets[leaf] : words.offsets[leaf + 1]].reshape(
            n_lines, -1
        )
        for line_index in range(1, n_lines):
            line = lines[line_index]
            token_matches = lines[:line_index] == line
            for candidate in np.flatnonzero(
                token_matches.sum(1) >= similarity * len(line)
            ):
                if is_constant[line[token_matches[candidate]]].sum() >= min_constants:
                    seeds[offsets[leaf] + line_index] = candidate
                    break
    return ragged.to_lists(seeds, offsets)


def _filter_pending_keys(
    pending: DataFrame, matches: DataFrame, batch_tail: DataFrame
) -> DataFrame:
    """Keep the keys where a candidate after ``batch_tail`` could outrank a form's best seed."""
    updated = pending.join(matches, "form", "left").select(
        "key", "form", F.greatest("best", "offer").alias("best")
    )
    with_upper_bound = lookup_join(updated, batch_tail, ["key"], "inner", ["form"])
    return with_upper_bound.filter(F.col("offer") > F.col("best")).select(
        "key", "form", "best"
    )
