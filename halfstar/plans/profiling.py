"""Jobs that profile the ratings table: shape, data quality, samples and graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.audits import audit_ratings
from halfstar.operators.core import compute_k_core
from halfstar.operators.features import build_catalogue, enrich_top_k
from halfstar.operators.graph import connected_components
from halfstar.operators.profile import (
    count_missing_attributes,
    count_missing_values,
    summarize_enriched,
    table_shape,
)
from halfstar.operators.ranking import get_top_rows
from halfstar.operators.sampling import (
    most_rated,
    sample_rows_by_key,
    sample_cells,
    spread,
)
from halfstar.operators.sketches import (
    estimate_audience_sizes,
    find_heavy_hitters,
    profile_quantiles,
)
from halfstar.plans.common import PREVIEW_ORDER, PREVIEW_ROWS
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder

MATRIX_COLUMNS = 10
CORE_PARTNERS = 10
HEAVY_SHARE = 0.002


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape of the raw ratings table and the density of the user-movie matrix."""
    distinct_keys = {
        "n_users": ["user_id"],
        "n_movies": ["movie_id"],
        "n_pairs": ["user_id", "movie_id"],
    }
    shape = table_shape(read_input(spark, data_dir, "ratings"), distinct_keys)
    return shape.withColumn(
        "density", F.expr("try_divide(n_pairs, double(n_users) * n_movies)")
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the raw ratings enriched with titles and genres."""
    ratings = read_input(spark, data_dir, "ratings")
    movies = read_input(spark, data_dir, "movies")
    return count_missing_values(ratings).union(
        count_missing_attributes(ratings, movies)
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles and mean per column of the raw ratings enriched with titles and genres."""
    return summarize_enriched(
        read_input(spark, data_dir, "ratings"), read_input(spark, data_dir, "movies")
    )


def rating_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw ratings that fail each data quality check."""
    audit = audit_ratings(
        read_input(spark, data_dir, "ratings"), read_input(spark, data_dir, "movies")
    )
    return OutputFolder(spark, output_dir).publish("rating_audit", audit)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten valid ratings ordered by user, movie and timestamp, with titles and genres."""
    preview = get_top_rows(read_valid(spark, data_dir), PREVIEW_ROWS, *PREVIEW_ORDER)
    movies = read_input(spark, data_dir, "movies")
    return enrich_top_k(
        preview.select("position", *RATING_COLUMNS), movies, "title", "genres"
    )


def sampled_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings for a deterministic, uniform sample of 500 users."""
    return sample_rows_by_key(read_valid(spark, data_dir), "user_id")


def sparsity_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells in a 500-by-500 sample of the user-movie matrix to show its sparsity."""
    return sample_cells(read_valid(spark, data_dir))


def spread_user_movie_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot ratings of the ten most rated movies to one row per user, and publish the column-to-movie mapping."""
    ratings = read_valid(spark, data_dir)
    top_movies = most_rated(ratings, MATRIX_COLUMNS).withColumn(
        "column_name", F.expr("concat('movie_', position)")
    )
    column_mapping = OutputFolder(spark, output_dir).publish(
        "matrix_columns", top_movies
    )
    pivot_columns = {
        position: f"movie_{position}" for position in range(1, MATRIX_COLUMNS + 1)
    }
    return spread(
        ratings.join(F.broadcast(column_mapping), "movie_id"),
        "user_id",
        "position",
        "rating",
        pivot_columns,
    )


def support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-movie pairs in the rating graph's 10-core, where every node has degree ten or more."""
    return compute_k_core(read_valid(spark, data_dir), CORE_PARTNERS)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Users and movies aren't comparable across components."""
    return connected_components(read_valid(spark, data_dir))


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts for each genre tag, per year and overall."""
    catalogue = build_catalogue(read_input(spark, data_dir, "movies"), "genres")
    return estimate_audience_sizes(
        read_valid(spark, data_dir, all_cores=True), catalogue
    )


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating timestamps, and of the rating count and mean rating per user and per movie."""
    return profile_quantiles(read_valid(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.2% of all ratings, using bounded memory."""
    heavy_hitters = find_heavy_hitters(
        read_valid(spark, data_dir), "movie_id", HEAVY_SHARE
    )
    return heavy_hitters.withColumnRenamed("n_rows", "approx_ratings")
