"""Boilerplate removal using a fixed-depth tree of line templates, as in log parsing.

Following Drain (He et al., 2017), tokens containing a digit, email address or URL are masked. Each
line is routed to a leaf by its token count and leading tokens, then clustered with a seed line that
is similar position by position. A cluster's template has ``<*>`` wherever its lines differ.

Unlike Drain, which processes lines sequentially, the result is independent of input order: a line's
seed is the most frequent similar line in its entire leaf, which may be the line itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.line_seeds import (
    WILDCARD,
    SeedSearch,
    with_matching_tokens,
    count_constant_tokens,
)
from tickerloom.llm.tasks import document_key
from tickerloom.operators.partitioning import with_columns_no_pushdown, lookup_join
from tickerloom.workspace import materialize, materialize_coalesced, scratch_tables

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class Boilerplate:
    """The recurring ``templates`` (``template``, ``n_documents``) and the ``lines`` to drop."""

    templates: DataFrame
    lines: DataFrame

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate lines from the documents that were searched.

        Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_dropped`` for each row.
        Lines are split on line feeds, and retained lines are unchanged. A null text stays null and
        has zero lines.
        """
        doc_lines = docs.select(document_key(), F.split("text", "\n").alias("lines"))
        joined = lookup_join(doc_lines, self.lines, ["document"], "left")
        dropped_indices = F.coalesce("dropped", F.array())
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices
        )
        cleaned_text = F.array_join(
            F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
        )
        return joined.select(
            "document.doc_id",
            F.when(F.col("lines").isNotNull(), cleaned_text).alias("text"),
            F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
            F.size(dropped_indices).alias("n_dropped"),
        )


@dataclass(frozen=True)
class TemplateTree:
    """Detects boilerplate by clustering lines into templates.

    A template is recurring if it occurs in at least ``min_documents`` documents, or in at least two
    if it is longer than ``long_words``.

    A line matches a seed if at least a ``similarity`` fraction of their tokens are equal, including
    at least ``min_constants`` unmasked tokens. A leaf whose distinct lines total more than
    ``crowded_tokens`` tokens is searched by multiple tasks instead of one, with the same result.

    Lines of recurring templates are dropped, with one exception that preserves one copy of a widely
    duplicated text or passage. A template's ``home`` is its first document by id, nulls first. A
    document keeps the lines for which it is the ``home`` if they total more than ``long_words``
    words or more than half of its text.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    long_words: int = 50
    crowded_tokens: int = 1 << 16

    def find(self, docs: DataFrame) -> Boilerplate:
        """Find boilerplate across all lines. Blank and fully masked lines match no template.

        Rows with the same id and text count as one document, even if the id is null. An empty table
        yields no templates. Lines of very long texts are distributed across tasks like any others.
        """
        with scratch_tables(docs.sparkSession) as store:
            # A form is a masked line. Most are alone in their leaf, so only their hash is needed.
            lines = store(self._hashed_lines(docs))
            forms = store(
                self._read_forms(docs, self._examples(store(_count_forms(lines))))
            )
            search = SeedSearch(self.similarity, self.min_constants)
            is_crowded = F.col("crowded")
            seeds = materialize_coalesced(
                search.in_small_leaves(forms.filter(~is_crowded)).union(
                    search.in_crowded_leaves(forms.filter(is_crowded))
                )
            )
            candidate_forms = materialize_coalesced(self._involved(forms, seeds))
            clusters = materialize(_assign_forms_to_seeds(seeds, candidate_forms))
            members = lookup_join(
                lines,
                clusters.select("form", "seed"),
                ["form"],
                "inner",
                ["document", "number"],
            )
            members = materialize(
                members.select("seed", "document", "number", "size", "share")
            )
            cluster_stats = members.groupBy("seed", "size").agg(
                F.count_distinct("document").alias("n_documents"),
                F.min("document").alias("home"),
            )
            recurring = materialize(
                cluster_stats.filter(self._recurs("n_documents")).drop("size")
            )
            recurring_lines = lookup_join(
                members, recurring, ["seed"], "inner", ["document"]
            )
            templates = _build_templates(recurring, clusters, candidate_forms)
            return Boilerplate(
                materialize(templates), materialize(self._dropped(recurring_lines))
            )

    def _recurs(self, count_col: str) -> Column:
        is_long_duplicate = (F.col("size") > self.long_words) & (F.col(count_col) > 1)
        return is_long_duplicate | (F.col(count_col) >= self.min_documents)

    def _dropped(self, recurring_lines: DataFrame) -> DataFrame:
        is_first_doc = F.col("document") == F.col("home")
        line_index = F.col("number")
        n_words, fraction = (
            F.sum(F.when(is_first_doc, F.col(name))) for name in ("size", "share")
        )
        duplicate_indices = F.collect_set(F.when(~is_first_doc, line_index))
        dropped = F.when(
            (n_words > self.long_words) | (fraction > 0.5), duplicate_indices
        )
        per_document = recurring_lines.distinct().groupBy("document")
        return per_document.agg(
            dropped.otherwise(F.collect_set(line_index)).alias("dropped")
        )

    def _leaf(self, tokens: Column) -> Column:
        """Return the leaf hash, or null if the line has too few constant tokens for any match."""
        leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, self.leading_tokens))
        return F.when(count_constant_tokens(tokens) >= self.min_constants, leaf).alias(
            "leaf"
        )

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        """Return each line's ``form``, ``leaf``, ``size`` in tokens and ``share`` of text bytes."""
        total_bytes = F.octet_length("text").alias("whole")
        doc_lines = docs.select(
            document_key(), total_bytes, F.split("text", "\n").alias("lines")
        )
        doc_lines = doc_lines.select(
            "*", F.posexplode_outer("lines").alias("number", "line")
        )
        tokens = F.col("tokens")
        fraction = (F.octet_length("line") / F.col("whole")).cast("float")
        form = F.xxhash64(tokens).alias("form")
        size = F.size(tokens).alias("size")
        return (
            with_columns_no_pushdown(
                doc_lines, tokens=_mask_variable_tokens(F.col("line"))
            )
            .filter(count_constant_tokens(tokens) > 0)
            .select(
                "document",
                "number",
                form,
                self._leaf(tokens),
                size,
                fraction.alias("share"),
            )
        )

    def _examples(self, forms: DataFrame) -> DataFrame:
        """Collect per-document ``examples`` of forms that share a leaf or may recur on their own.

        ``crowded`` is null if the leaf has no other form to compare against.
        """
        leaf_stats = (
            forms.dropna(subset="leaf")
            .groupBy("leaf")
            .agg(
                F.count("*").alias("n_forms"),
                (F.sum("size") > self.crowded_tokens).alias("crowded"),
            )
        )
        shared_leaves = materialize_coalesced(
            leaf_stats.filter(F.col("n_forms") > 1).drop("n_forms")
        )
        candidates = lookup_join(
            forms, shared_leaves, ["leaf"], "left", ["form"]
        ).filter(F.col("crowded").isNotNull() | self._recurs("n"))
        return candidates.groupBy(
            F.struct("doc_id", "text_hash").alias("document")
        ).agg(
            F.collect_list(F.struct("number", "n", "size", "crowded")).alias("examples")
        )

    def _read_forms(self, docs: DataFrame, examples: DataFrame) -> DataFrame:
        """Load the example lines as ``SeedSearch`` input. Duplicate rows yield duplicate forms."""
        example_docs = lookup_join(
            docs.select(document_key(), "text"),
            materialize_coalesced(examples),
            ["document"],
            "inner",
        )
        with_lines = F.transform(
            "examples",
            lambda example: example.withField(
                "line", F.get("lines", example["number"])
            ),
        )
        example_lines = with_columns_no_pushdown(
            example_docs, lines=F.split("text", "\n")
        ).select(F.inline(with_lines))
        tokens = F.col("tokens")
        form = F.xxhash64(tokens).alias("form")
        masked = F.array_join(tokens, " ").alias("masked")
        # More frequent forms rank higher; ties are broken by hash.
        sort_key = F.struct("n", F.shiftrightunsigned(form, 40).alias("draw"), form)
        return with_columns_no_pushdown(
            example_lines, tokens=_mask_variable_tokens(F.col("line"))
        ).select(
            form,
            self._leaf(tokens),
            "n",
            "size",
            "crowded",
            sort_key.alias("standing"),
            masked,
        )

    def _involved(self, forms: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return the forms that match a seed, are a seed, or may recur on their own."""
        matched = seeds.select(F.explode(F.array("form", "seed")).alias("form"))
        frequent = forms.filter(self._recurs("n")).select("form")
        candidates = materialize_coalesced(matched.union(frequent).distinct())
        return lookup_join(
            forms.select("form", "masked"), candidates, ["form"], "left_semi"
        ).distinct()


def _count_forms(lines: DataFrame) -> DataFrame:
    """Return each form's line count ``n`` and the location of one example line."""
    with_location = lines.select(
        "*", "document.*", F.xxhash64("document", "number").alias("place")
    )
    example = [
        F.min_by(name, "place").alias(name)
        for name in ("doc_id", "text_hash", "number")
    ]
    return with_location.groupBy("form", "leaf", "size").agg(
        F.count("*").alias("n"), *example
    )


def _assign_forms_to_seeds(seeds: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each ``form``, its ``seed`` (possibly itself) and the positions that ``differ``."""
    diffs = F.array_compact(
        F.transform("agreed", lambda token, pos: F.when(token.isNull(), pos))
    )
    matches = with_matching_tokens(seeds, forms).select(
        "form", "seed", diffs.alias("differ")
    )
    assignments = forms.select("form").join(matches, "form", "left")
    return assignments.select(
        "form", F.coalesce("seed", "form").alias("seed"), "differ"
    )


def _mask_variable_tokens(line: Column) -> Column:
    masked = F.regexp_replace(
        line, rf"(?<!\S)\S*?(?:{_VARIABLE_TOKEN_PATTERN})\S*", WILDCARD
    )
    text = F.when(line.rlike(_VARIABLE_TOKEN_PATTERN), masked).otherwise(line)
    return F.array_remove(F.split(text, r"\s"), "")


def _build_templates(
    recurring: DataFrame, clusters: DataFrame, forms: DataFrame
) -> DataFrame:
    form_tokens = forms.select("form", F.split("masked", " "))
    diffs_by_seed = clusters.select("seed", F.explode("differ").alias("at")).groupBy(
        "seed"
    )
    joined = recurring.join(form_tokens.toDF("seed", "tokens"), "seed").join(
        diffs_by_seed.agg(F.collect_set("at").alias("fields")), "seed", "left"
    )
    template_tokens = F.transform(
        "tokens",
        lambda token, pos: F.when(F.array_contains("fields", pos), WILDCARD).otherwise(
            token
        ),
    )
    return joined.select(
        F.array_join(template_tokens, " ").alias("template"), "n_documents"
    )
