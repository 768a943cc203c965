"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving resource settings to ``spark-submit`` and ``conf``."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every Column makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Folds and batches reuse plans, and the default codegen cache holds only 100 entries.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Artifact isolation makes codegen fetch classes over RPC; one session does not need it.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
