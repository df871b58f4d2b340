"""Read the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.validity import is_valid_rating
from halfstar.runtime import available_cores, folder_bytes
from halfstar.schemas import INPUT_TABLES

# A rating takes about five bytes in Parquet, so a file that Spark reads as a single split can hold a million rows.
_MIN_BYTES_PER_TASK = 128 * 1024
_ROWS_PER_RUN = 256


def read_input(
    spark: SparkSession, data_dir: str, table: str, all_cores: bool = False
) -> DataFrame:
    """Read an unfiltered input table with its declared schema.

    Set ``all_cores`` when downstream per-row work is expensive. A table with too few splits to use the whole cluster is
    then repartitioned in small chunks of consecutive rows, regardless of key. Larger tables are never shuffled.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.schema(INPUT_TABLES[table]).parquet(path)
    n_cores = available_cores(spark)
    if not all_cores or 2 * (n_splits := df.rdd.getNumPartitions()) > n_cores:
        return df
    n_tasks = min(n_cores, folder_bytes(spark, path) // _MIN_BYTES_PER_TASK)
    if n_tasks <= 2 * n_splits:
        return df
    return df.repartition(
        n_tasks, F.expr(f"_metadata.row_index DIV {_ROWS_PER_RUN}")
    ).select(*df.columns)


def read_valid(
    spark: SparkSession, data_dir: str, table: str = "ratings", all_cores: bool = False
) -> DataFrame:
    """Read the valid rows of a ratings table, without deduplicating them."""
    return read_input(spark, data_dir, table, all_cores).where(is_valid_rating())
