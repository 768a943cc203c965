"""Corpus jobs that take ``(spark, data_dir)``, where ``data_dir`` holds these Parquet tables:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``;
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents;
- ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training;
- ``pages``: ``page_id``, ``url`` and ``html`` of crawled web pages.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    collocations,
    decontamination,
    language,
    near_duplicates,
    token_alignment,
)
from tickerloom.llm.line_templates import TemplateTree
from tickerloom.llm.mixing import Mixture, cyclic_weights
from tickerloom.llm.page_labels import label_pages
from tickerloom.llm.quality import CoTraining
from tickerloom.llm.quality_rules import LabellerTrainer, QualityRules
from tickerloom.llm.segmentation import Vocabulary
from tickerloom.llm.token_bytes import ByteLevelTokenizer, SentencePieceTokenizer
from tickerloom.llm.token_files import (
    is_range_partitioned_by_id,
    read_tokens,
    write_tokens,
)
from tickerloom.llm.toxicity import ToxicityTrainer
from tickerloom.llm.url_templates import ALLOW, BLOCK, TemplateFilter
from tickerloom.llm.words import tokenizer_file
from tickerloom.sources.tables import get_table_path
from tickerloom.workspace import materialize, new_scratch_path, scratch_tables

TOKENIZER, END_ID = "word_bpe_49k.json", 2
LANGUAGE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few partitions for the cores."""
    docs = read(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores)
        if docs.rdd.getNumPartitions() <= n_cores // 2
        else docs
    )


def _in_fold(fold: int, of: int, key: str = "doc_id") -> Column:
    """Return whether a row is in the given fold. CRC32 lets other tools reproduce the split."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % of == fold, F.lit(False))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates.find_duplicate_groups(documents(spark, data_dir))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality by co-training from the labelled ones."""
    return CoTraining().score(
        documents(spark, data_dir), read(spark, data_dir, "labels")
    )


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit(
        docs, Vocabulary.from_ranks(tokenizer_file(LANGUAGE_VOCAB_FILE))
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third ``held_out`` from training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one fifth ``held_out`` from training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = ToxicityTrainer().fit(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def rate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``bad`` pages using a text classifier trained on the labelled documents."""
    classifier = CoTraining().fit_content(
        documents(spark, data_dir), read(spark, data_dir, "labels")
    )
    return label_pages(read(spark, data_dir, "pages"), classifier)


def filter_urls(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Classify each page by the URL rules, or by a tree trained without the ``held_out`` fifth."""
    held_out = _in_fold(0, of=5, key="page_id")
    labels = rate_pages(spark, data_dir).filter(~held_out)
    verdicts = TemplateFilter().judge(read(spark, data_dir, "pages"), labels, rules)
    return verdicts.withColumn("held_out", held_out)


def find_benchmark_leaks(docs: DataFrame, data_dir: str) -> DataFrame:
    items = decontamination.parse_benchmark_items(
        read(docs.sparkSession, data_dir, "benchmark")
    )
    return decontamination.find_leaks(docs, items)


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    docs = documents(spark, data_dir)
    return decontamination.flag_leaks(docs, find_benchmark_leaks(docs, data_dir))


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents.

    The threshold is two documents for lines of over 50 words. A duplicated text or passage is kept
    in its first document.
    """
    docs = documents(spark, data_dir)
    return TemplateTree().find(docs).remove_from(docs)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = documents(spark, data_dir)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = Mixture(cyclic_weights(docs)).plan(docs)
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def write_and_verify_tokens(
    docs: DataFrame, output: str | None = None, in_id_ranges: bool = False
) -> DataFrame:
    """Write token files, then read them back to report each document's position and checksum."""
    output = output or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs, output, tokenizer_file(TOKENIZER), END_ID, in_id_ranges=in_id_ranges
    )
    return read_tokens(docs.sparkSession, output, with_ids=False)


def encode_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids to ``output``, and verify the files."""
    docs = read(spark, data_dir, "documents")
    return write_and_verify_tokens(docs, output, is_range_partitioned_by_id(docs))


def summarize_alignment(docs: DataFrame) -> DataFrame:
    """Summarize each row's byte-level to SentencePiece token alignment and its link frequencies."""
    byte_tokenizer = ByteLevelTokenizer(tokenizer_file(BYTE_TOKENIZER))
    piece_tokenizer = SentencePieceTokenizer(tokenizer_file(PIECE_TOKENIZER))
    size_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "links",
    }
    sizes = [
        F.size(array).cast("bigint").alias(name) for name, array in size_cols.items()
    ]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    with scratch_tables(docs.sparkSession) as store:
        aligned = token_alignment.align(docs, byte_tokenizer, piece_tokenizer)
        links = store(
            aligned.select("doc_id", *sizes, digest.alias("groups_sha256"), "links")
        )
        scored = token_alignment.score_links(links, token_alignment.count_links(links))
        return materialize(
            scored.select("doc_id", *size_cols, "n_best", "count_sum", "groups_sha256")
        )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``summarize_alignment`` on all documents."""
    return summarize_alignment(documents(spark, data_dir))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases of two to five words that occur 100+ times."""
    counts = collocations.PhraseMiner().count(documents(spark, data_dir))
    return collocations.top_phrases_per_language(collocations.score(counts))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, fraction of content lines and ``kept`` flag."""
    docs = documents(spark, data_dir)
    trainer = LabellerTrainer()
    examples = trainer.examples_from_documents(docs, read(spark, data_dir, "labels"))
    return QualityRules(trainer.fit(examples)).assess(docs).drop("is_content")
