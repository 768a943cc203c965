"""Pipeline that turns raw documents into token files for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the same schema, so an empty table passes through. Handling
of nulls, ties and duplicate rows is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm import decontamination, jobs, near_duplicates
from tickerloom.llm.mixing import Mixture, cyclic_weights
from tickerloom.workspace import scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, are gibberish, or lack a confident language match.

    The model is trained on the documents that have a language label. If there are none, every text
    that contains a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    model = jobs.fit_language_model(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return model.keep_identified(docs, familiar_only=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per group."""
    return near_duplicates.deduplicate_by_group(
        docs, near_duplicates.find_duplicate_groups(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    return decontamination.drop_leaks(docs, jobs.find_benchmark_leaks(docs, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows with source weights cycling through 1, 2, 3; upsampled rows keep their id."""
    return Mixture(cyclic_weights(docs)).apply(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to shared storage and return a read-back report."""
    return jobs.write_and_verify_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result."""
    docs = jobs.documents(spark, sf_dir)
    *cleaning_stages, (_, output_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return output_stage(spark, docs, sf_dir)
