"""Mixing sources to target weights by capped water-filling, in built-in functions only.

Sources share a budget of words by weight. A source's target stops at ``max_epochs`` times its size,
and the excess goes to the others by weight, again and again, until no target is above its cap.
Every document is then repeated for each whole epoch of its source. The remaining fraction of an
epoch is filled with documents in a seeded random order, passing over those that no longer fit. Last
comes the one document that brings the source nearest to its target, if any brings it nearer. So a
target is missed by half a document at most, and mostly by a few words.

A null source is a source like any other. A null or empty text has size 0, and a source without
words or without a positive weight gets nothing. Repeated rows count each time and are drawn
together, as one larger document. Null ids are allowed. If the caps add up to less than the budget,
every source stops at its cap. An empty table gives an empty mix, and a very long text is taken
whole or not at all.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import lookup_join, with_running_sums
from tickerloom.workspace import materialize, materialize_coalesced

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_COLUMNS = ["key", "draw"]


def _source_key() -> Column:
    # Structs compare equal where their fields are null.
    return F.struct("source").alias("key")


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources in code point order with null last."""
    sources = docs.select("source").distinct()
    numbered = with_running_sums(
        sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    return numbered.select(
        "source", ((F.col("number") - 1) % cycle + 1).alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """``weights`` has a ``source`` and a ``weight``; the weights of a repeated source add up.

    ``budget`` is the size of the mix, as a multiple of the size of all documents. The search for
    smaller documents ends once a source lacks at most the share ``tolerance`` of its target.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42
    tolerance: float = 0.001

    def plan(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``."""
        measured = self._measure(docs)
        planned = self._with_copies(measured, *self._quotas(measured))
        return planned.select("doc_id", "size", "source_size", "target", "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs``, each as many times as the ``plan`` says."""
        rows = docs.select(F.struct("*").alias("row"), _source_key(), self._draw())
        planned = self._with_copies(rows, *self._quotas(self._measure(docs)))
        return planned.select(F.inline(F.array_repeat("row", F.col("copies"))))

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("draw")

    def _measure(self, docs: DataFrame) -> DataFrame:
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "bigint"
        )
        return materialize(
            docs.select("doc_id", _source_key(), self._draw(), size.alias("size"))
        )

    def _targets(self, measured: DataFrame) -> DataFrame:
        weight = F.col("weight").cast("double")
        usable = self.weights.filter((weight > 0) & (weight < float("inf")))
        sources = materialize(
            measured.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(
                usable.groupBy(_source_key()).agg(F.sum(weight).alias("weight")),
                "key",
                "left",
            )
            .fillna(0.0, ["weight"])
        )
        cap = F.col("source_size") * float(self.max_epochs)
        # The level is the words per unit of weight. It rises as sources fill up, until none does.
        level, n_full = 0.0, None
        while True:
            is_full = cap <= weight * level
            state = sources.agg(
                F.count_if(is_full).alias("n_full"),
                F.sum("source_size").alias("all_words"),
                F.sum(F.when(is_full, F.col("source_size")).otherwise(0)).alias(
                    "full_words"
                ),
                F.sum(F.when(~is_full, weight)).alias("open_weight"),
            ).first()
            if state.n_full == n_full or not state.open_weight:
                target = F.least(cap, weight * level)
                return sources.select("key", "source_size", target.alias("target"))
            to_share = (
                state.all_words * self.budget - state.full_words * self.max_epochs
            )
            level = max(level, to_share / state.open_weight)
            n_full = state.n_full

    def _quotas(self, measured: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Per source its target, its whole ``epochs`` and the ``last_draw`` up to which all get one
        more; and the later draws that get one more as well.
        """
        size = F.col("size")
        gap = F.col("gap")
        draw = F.col("draw")
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remainder = F.col("target") - epochs * F.col("source_size")
        start = {"epochs": epochs, "gap": remainder, "at": F.lit(None).cast("bigint")}
        sources = self._targets(measured).withColumns(start)
        draws = materialize_coalesced(
            measured.groupBy(*_DRAW_COLUMNS).agg(F.sum(size).alias("size"))
        )
        sources = _advance_source_cursors(
            sources, _select_draws_within_budget(draws, sources, gap > 0)
        )
        sources = sources.withColumn("last_draw", F.col("at"))

        # A gap shrinks by a random share in each turn, so the turns grow with its logarithm.
        is_open = gap > self.tolerance * F.col("target")
        fits = is_open & (size > 0) & (size <= gap) & _is_after_bound("at")
        later = draws.select(*_DRAW_COLUMNS).limit(0)
        while not (
            run := materialize_coalesced(
                _select_draws_within_budget(draws, sources, fits)
            )
        ).isEmpty():
            sources = _advance_source_cursors(sources, run)
            later = later.union(run.select(*_DRAW_COLUMNS))

        miss = F.abs(size - gap)
        spare = lookup_join(draws, later, _DRAW_COLUMNS, "left_anti")
        closing = (
            lookup_join(spare, sources, ["key"], "inner", ["draw"])
            .filter(_is_after_bound("last_draw") & (miss < gap))
            .groupBy("key")
            .agg(F.min(F.struct(miss, draw))["draw"].alias("draw"))
        )
        return sources, materialize_coalesced(later.union(closing))

    @staticmethod
    def _with_copies(rows: DataFrame, quotas: DataFrame, later: DataFrame) -> DataFrame:
        marked = later.withColumn("is_later", F.lit(True))
        joined = lookup_join(rows, quotas, ["key"], "inner", ["draw"])
        joined = lookup_join(joined, marked, _DRAW_COLUMNS, "left")
        one_more = F.when(
            ~_is_after_bound("last_draw") | F.col("is_later"), 1
        ).otherwise(0)
        return joined.withColumn("copies", (F.col("epochs") + one_more).cast("int"))


def _is_after_bound(bound: str) -> Column:
    return F.isnull(bound) | (F.col("draw") > F.col(bound))


def _select_draws_within_budget(
    draws: DataFrame, sources: DataFrame, is_eligible: Column
) -> DataFrame:
    """Each source's first eligible draws, as far as they fit into its ``gap`` together."""
    eligible = lookup_join(draws, sources, ["key"], "inner", ["draw"]).filter(
        is_eligible
    )
    waiting = eligible.select(*_DRAW_COLUMNS, "size", "gap")
    queue = with_running_sums(
        waiting, ["key"], [F.col("draw")], {"reached": F.col("size")}
    )
    return queue.filter(F.col("reached") <= F.col("gap"))


def _advance_source_cursors(sources: DataFrame, run: DataFrame) -> DataFrame:
    """The sources with the ``gap`` that ``run`` leaves, and the draw that they are then ``at``."""
    ends = run.groupBy("key").agg(
        F.max("reached").alias("filled"), F.max("draw").alias("end")
    )
    moved = {
        "gap": F.col("gap") - F.coalesce("filled", F.lit(0)),
        "at": F.coalesce("end", "at"),
    }
    return materialize(
        sources.join(ends, "key", "left").withColumns(moved).drop("filled", "end")
    )
