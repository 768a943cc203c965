"""Document quality filtering based on heuristic counts and line-level content classification.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from its
shape, position and neighbours, so a short line is kept within prose but dropped within a menu.
Boilerplate covers anything not worth training on: template lines, menus, all-caps text and runs of
symbols.

Texts are split on line feeds, and lines without words are skipped. A null or empty text has no
words, zero counts and no content. Rows are evaluated independently without a shuffle, so duplicate
rows and null ids are preserved, and empty input yields empty output. Very long texts are labelled
in one pass, which takes about thirty times their size in memory.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm import chain_crf, ragged
from tickerloom.llm.labels import resolve_labels
from tickerloom.llm.line_features import FEATURES_PER_LINE, N_FEATURES, measure_lines
from tickerloom.llm.tasks import map_texts
from tickerloom.operators.partitioning import (
    with_columns_no_pushdown,
    top_n_per_group,
    lookup_join,
)
from tickerloom.workspace import materialize, materialize_coalesced

CONTENT, BOILERPLATE = 0, 1
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ASSESSMENT_SCHEMA = (
    f"{', '.join(f'{name} bigint' for name in COUNT_COLUMNS)},"
    " content_share double, is_content array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Keeps texts that pass the base rules with a content share of at least ``min_content_share``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words fall in repeated 5-grams. Labelling ties resolve to content,
    so with an untrained ``labeller`` only the base rules apply.
    """

    labeller: chain_crf.Chain
    min_content_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and line labels per row.

        ``word_chars`` counts characters in words, ``n_symbols`` counts characters in ``#*$%&|<>``,
        and ``n_dup_lines`` counts lines that duplicate an earlier line. ``is_content`` has one
        element per line (null for blank lines), and ``content_share`` is the fraction of
        ``word_chars`` in content lines.
        """
        assessed_df = self._assessed(docs, F.col("doc_id")).select(
            "doc_id", "found.*", "failed", "kept"
        )
        flag_cols = F.col("failed").alias("base_failed"), "kept"
        return assessed_df.select(
            "doc_id", *COUNT_COLUMNS, *flag_cols, "content_share", "is_content"
        )

    def keep(self, docs: DataFrame, strip: bool = False) -> DataFrame:
        """Return the passing rows with all columns, removing boilerplate lines if ``strip`` is set."""
        passed_df = self._assessed(docs, F.struct("*").alias("row")).filter("kept")
        if strip:
            lines = F.filter(
                F.split("row.text", "\n"),
                lambda _, idx: F.coalesce(F.get("found.is_content", idx), F.lit(True)),
            )
            passed_df = passed_df.withColumn(
                "row", F.col("row").withField("text", F.array_join(lines, "\n"))
            )
        return passed_df.select("row.*")

    def _assessed(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        labeller, metrics = self.labeller, F.col("found")
        assessment = map_texts(
            lambda texts: _assess(labeller, texts), "text", _ASSESSMENT_SCHEMA
        )
        base_failed = (metrics["n_words"] < self.min_words) | (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * metrics["n_words"]
        )
        passed = ~base_failed & (metrics["content_share"] >= self.min_content_share)
        assessed_df = with_columns_no_pushdown(
            docs.select(passthrough_col, "text"), found=assessment
        )
        return assessed_df.withColumns({"failed": base_failed, "kept": passed})


def _assess(labeller: chain_crf.Chain, texts: pa.Array) -> pa.Array:
    lines = measure_lines(texts)
    is_content = labeller.decode(lines.features, lines.offsets) == CONTENT
    totals = {
        name: ragged.reduce_lists(np.add, lines.counts[name], lines.offsets)
        for name in COUNT_COLUMNS
    }
    content_chars = ragged.reduce_lists(
        np.add, lines.counts["word_chars"] * is_content, lines.offsets
    )
    line_labels = np.zeros(lines.all_offsets[-1], bool)
    is_blank = np.ones(lines.all_offsets[-1], bool)
    line_labels[lines.places], is_blank[lines.places] = is_content, False
    return ragged.to_structs(
        **totals,
        content_share=content_chars / np.maximum(totals["word_chars"], 1),
        is_content=ragged.to_lists(
            pa.array(line_labels, mask=is_blank), lines.all_offsets
        ),
    )


@dataclass(frozen=True)
class LabellerTrainer:
    """Fits the line labeller on labelled rows, sampled deterministically with a seeded hash.

    The sample has at most ``max_sequences`` sequences of up to ``sequence_lines`` consecutive lines.
    """

    max_sequences: int = 5_000
    sequence_lines: int = 64
    stock_documents: int = 3
    penalty: float = 1.0
    seed: int = 42

    def fit(self, examples: DataFrame) -> chain_crf.Chain:
        """Train on rows of ``text`` and ``is_content``, an array with one label per line.

        Blank and unlabelled lines are skipped. With no examples, the model always predicts content.
        """
        line_features = map_texts(
            _extract_line_features, "text", "array<struct<at int, features array<int>>>"
        )
        with_labels = F.transform(
            line_features,
            lambda line: line.withField("is_content", F.get("is_content", line["at"])),
        )
        labelled_lines = F.filter(
            with_labels, lambda line: line["is_content"].isNotNull()
        )
        seq_length = F.lit(self.sequence_lines)
        starts = F.sequence(F.lit(1), F.greatest(F.size("lines"), F.lit(1)), seq_length)
        sequence_col = F.explode(
            F.transform(starts, lambda start: F.slice("lines", start, seq_length))
        )
        sequences_df = with_columns_no_pushdown(
            examples.select("text", "is_content"), lines=labelled_lines
        ).select(sequence_col.alias("run"))
        sample_df = sequences_df.orderBy(F.xxhash64(F.lit(self.seed), "run")).limit(
            self.max_sequences
        )
        sample = sample_df.toArrow()["run"].combine_chunks()
        _, features, is_content = sample.flatten().flatten()
        return chain_crf.fit(
            features.flatten().to_numpy().reshape(-1, FEATURES_PER_LINE),
            ragged.sizes_to_offsets(sample.value_lengths().to_numpy()),
            pc.if_else(is_content, CONTENT, BOILERPLATE).to_numpy(),
            (N_FEATURES, 2),
            self.penalty,
        )

    def examples_from_documents(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> DataFrame:
        """Build examples for ``fit`` from up to ``max_sequences`` document-level labels.

        Every line of a low-quality document is boilerplate. In a high-quality document, only lines
        found in at least ``stock_documents`` sampled documents are. Documents made up mostly of
        shared lines are excluded from that count, so heavily duplicated texts remain content. See
        ``resolve_labels`` for which labels are ignored.
        """
        matched_labels_df = resolve_labels(labels, "doc_id", label_col).join(
            docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
        )
        sampled_labels_df = matched_labels_df.orderBy(
            F.xxhash64(F.lit(self.seed), "doc_id")
        ).limit(self.max_sequences)
        texts = docs.select("doc_id", "text").join(
            F.broadcast(materialize(sampled_labels_df)), "doc_id"
        )
        deduplicated_df = top_n_per_group(
            texts.dropna(), ["doc_id"], [F.col("text")], 1, "rank"
        )
        sample_df = materialize_coalesced(deduplicated_df)

        exploded_df = sample_df.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")
        )
        lines_df = exploded_df.select(
            "doc_id",
            "at",
            F.length("line").alias("size"),
            F.xxhash64("line").alias("line"),
        )

        def join_doc_frequency(
            source_df: DataFrame, min_docs: int, how: str
        ) -> DataFrame:
            doc_freq_df = source_df.groupBy("line").agg(
                F.count_distinct("doc_id").alias("n")
            )
            frequent_df = materialize_coalesced(
                doc_freq_df.filter(F.col("n") >= min_docs)
            )
            return lookup_join(
                lines_df, frequent_df, ["line"], how, spread_by=["doc_id", "at"]
            )

        net_unique_chars = F.sum(F.when(F.isnull("n"), 1).otherwise(-1) * F.col("size"))
        line_freq_df = join_doc_frequency(lines_df, 2, "left")
        uniqueness_df = line_freq_df.groupBy("doc_id").agg(
            net_unique_chars.alias("own")
        )
        original_doc_lines_df = lines_df.join(
            uniqueness_df.filter(F.col("own") > 0), "doc_id", "left_semi"
        )
        boilerplate_df = join_doc_frequency(
            original_doc_lines_df, self.stock_documents, "inner"
        )
        positions_df = boilerplate_df.groupBy("doc_id").agg(
            F.collect_set("at").alias("stock")
        )
        is_content = F.transform(
            F.split("text", "\n"),
            lambda _, idx: (F.col("label") == 1)
            & ~F.array_contains("stock", idx).eqNullSafe(True),
        )
        return sample_df.join(positions_df, "doc_id", "left").select(
            "text", is_content.alias("is_content")
        )


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = measure_lines(texts)
    line_idx = lines.places - np.repeat(lines.all_offsets[:-1], np.diff(lines.offsets))
    rows = ragged.to_structs(
        at=line_idx.astype(np.int32), features=ragged.rows_to_lists(lines.features)
    )
    return ragged.to_lists(rows, lines.offsets)
