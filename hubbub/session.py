"""SparkSession setup with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The legacy INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every Column costs more than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the ingest job compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when using spark-submit, which sets it."""
    builder = SparkSession.builder.appName("hubbub").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
