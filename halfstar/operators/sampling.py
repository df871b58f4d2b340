"""Small, reproducible samples of the user-movie matrix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.hashing import seeded_hash
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ranking import get_top_rows
from halfstar.runtime import materialize

SAMPLE_SIZE = 500
SAMPLE_SEED = 1


def sample_keys(
    df: DataFrame, key: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> Lookup:
    """Uniformly sample ``n`` distinct values of ``key`` and assign each a ``position`` in ascending order."""
    sampled_df = (
        df.select(key)
        .distinct()
        .withColumn("draw", seeded_hash(seed, key))
        .orderBy("draw")
        .limit(n)
    )
    return Lookup.of(get_top_rows(sampled_df.select(key), n, key), key)


def sample_rows_by_key(
    df: DataFrame, key: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all rows for ``n`` sampled values of ``key``."""
    return attach(df, sample_keys(df, key, n, seed), how="left_semi").select(
        *df.columns
    )


def sample_cells(
    ratings: DataFrame,
    n_users: int = SAMPLE_SIZE,
    n_movies: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample users, then movies they rated, and return the rated user-movie pairs with their matrix indices."""
    users = sample_keys(ratings, "user_id", n_users, seed).renamed(
        position="user_index"
    )
    pairs_df = materialize(
        attach(ratings.select("user_id", "movie_id"), users, how="inner").distinct()
    )
    movies = sample_keys(pairs_df, "movie_id", n_movies, seed).renamed(
        position="movie_index"
    )
    return attach(pairs_df, movies, how="inner").select(
        "user_id", "movie_id", "user_index", "movie_index"
    )


def most_rated(ratings: DataFrame, n: int) -> DataFrame:
    """Return ``(position, movie_id, n_ratings)`` for the ``n`` movies with the most ratings."""
    counts_df = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    return get_top_rows(counts_df, n, F.desc("n_ratings"), "movie_id").select(
        "position", "movie_id", "n_ratings"
    )


def spread(
    df: DataFrame,
    row_key: str,
    pivot_col: str,
    value_col: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """Pivot from long to wide format. ``columns`` maps selected ``pivot_col`` values to output column names.

    Each cell holds the maximum value, or null if there is none. Unlike ``pivot``, this needs only one shuffle.
    """
    agg_exprs = (
        F.max(F.when(F.col(pivot_col) == key, F.col(value_col))).alias(name)
        for key, name in columns.items()
    )
    return df.groupBy(row_key).agg(*agg_exprs)
