"""SparkSession builder tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint at every step; let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full study compiles several hundred codegen stages and runs many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Concurrent writers avoid a sort when writing two or three partitions, such as train, test and validation.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``local_cores`` local threads, defaulting to the spark-submit master."""
    defaults = COMMON_SETTINGS | (_local_settings(local_cores) if local_cores else {})
    return (
        SparkSession.builder.appName("halfstar")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Ratings take about five bytes each in Parquet, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        # Prioritize throughput over short GC pauses for batch jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
