"""Batch and streaming readers for the Parquet input tables of the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickerloom.schemas import TABLE_SCHEMAS

# Tables whose rows are expensive to process, mapped to a unique column to repartition by.
_TEXT_TABLE_REPARTITION_KEYS = {
    "news_articles": "article_id",
    "news_files": "path",
    "price_files": "path",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = True
) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``.

    Text compresses so well that a small text table can leave most cores idle, so it is
    repartitioned if ``spread`` is set. Tables with enough input splits are never shuffled here.
    """
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and table_name in _TEXT_TABLE_REPARTITION_KEYS
        and df.rdd.getNumPartitions() < parallelism // 2
    ):
        return df.repartition(parallelism, _TEXT_TABLE_REPARTITION_KEYS[table_name])
    return df


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes new files, oldest first."""
    # A file copied in with an old modification time must not be treated as already processed.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table_name``."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(str(input_dir))
    )
