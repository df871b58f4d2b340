"""Top-k selection and global row numbering without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.runtime import materialize, small_frame


def get_top_rows(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. Each partition emits only its local top ``n``."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    rows: DataFrame, group: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark also applies the row number limit before the shuffle, so skewed groups are truncated on the map side.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).where(F.col("position") <= n)


def with_position(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a global 1-based ``position`` column using a range-partitioned sort and per-partition offsets."""
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    start_positions = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=1
    )
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partition_stats, start_positions)
    ]
    joined_df = sorted_df.join(
        F.broadcast(
            small_frame(rows.sparkSession, offsets, "_part INT, _shift BIGINT")
        ),
        "_part",
    )
    return joined_df.select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )
