"""Low-cost approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date
from halfstar.functions.text import distinct_tags
from halfstar.operators.grouping import aggregate_grouping_sets
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize_with_metrics

# 2^14 registers give a standard error of 0.8% in 8 KB.
HLL_PRECISION = 14
# Maximum rank error of an approximate quantile, as a fraction of the row count.
QUANTILE_RANK_ERROR = 1 / 4000
PERCENTS = (1, 25, 50, 75, 99)


def estimate_audience_sizes(ratings: DataFrame, catalogue: Lookup) -> DataFrame:
    """Estimate distinct users and movies for each tag, per UTC year and overall (rows with a null year).

    Overall counts come from merging the yearly HyperLogLog sketches, so the ratings are scanned only once.
    """
    yearly_sketches = (
        attach(ratings, catalogue)
        .withColumn("year", F.year(utc_date(F.col("ts"))))
        .withColumn("tag", F.explode(distinct_tags(F.col("genres"))))
        .groupBy("tag", "year")
        .agg(
            *(
                F.hll_sketch_agg(f"{entity}_id", HLL_PRECISION).alias(entity)
                for entity in ("user", "movie")
            )
        )
    )
    return (
        yearly_sketches.withColumn(
            "rating_year", F.explode(F.array("year", F.lit(None)))
        )
        .groupBy("tag", "rating_year")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(entity)).alias(
                    f"approx_{entity}s"
                )
                for entity in ("user", "movie")
            )
        )
    )


def profile_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of the rating timestamps, and of the rating count and mean per user and per movie."""
    grouped_df = aggregate_grouping_sets(
        ratings,
        {"user": ["user_id"], "movie": ["movie_id"]},
        F.count("*").alias("n"),
        F.avg("rating").alias("mean"),
    )
    measures_df = ratings.selectExpr("'ts' AS measure", "double(ts) AS value").union(
        grouped_df.selectExpr(
            "stack(2, grouped_by || '_count', double(n), grouped_by || '_mean', mean)"
        )
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], round(1 / QUANTILE_RANK_ERROR)
    )
    return (
        measures_df.groupBy("measure")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "measure", "n_values", F.explode("estimates").alias("percent", "estimate")
        )
        .select("measure", "percent", "n_values", "estimate")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return ``(key, n_rows, n_total)`` for non-null values in at least ``min_share`` (0.0002 or more) of the rows.

    A frequent-items sketch with ``2 / min_share`` counters has no false negatives. A second pass counts its
    candidates exactly, so no task needs a counter for every distinct value.
    """
    (candidates,) = df.stat.freqItems([key], min_share / 2).first()
    agg_df = df.groupBy(F.when(F.col(key).isin(candidates), F.col(key)).alias(key)).agg(
        F.count("*").alias("n_rows")
    )
    counts_df, metrics = materialize_with_metrics(
        agg_df, n_total=F.coalesce(F.sum("n_rows"), F.lit(0))
    )
    n_total = metrics["n_total"]
    heavy_hitters_df = counts_df.where(
        F.isnotnull(key) & (F.col("n_rows") / max(n_total, 1) >= min_share)
    )
    return heavy_hitters_df.withColumn("n_total", F.lit(n_total).cast("bigint"))
