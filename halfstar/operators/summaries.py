"""Rating counts and means by movie, user, genre, week and age.

Ratings are pre-aggregated per movie before joining the catalogue. This avoids join skew from popular movies,
and titles and genres are parsed only once per movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import nearest_sunday, rating_year, utc_date
from halfstar.functions.scoring import score_sort_key, regularized_effect
from halfstar.functions.text import distinct_tags, release_year
from halfstar.operators.features import explode_tags
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ranking import get_top_rows, top_rows_per_group
from halfstar.runtime import materialize_with_metrics

N_RATING_VALUES = 10


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per key. Unlike means, totals can be re-aggregated."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def add_up(totals: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Roll up totals to coarser groups, adding any named aggregates in ``extra_aggs``."""
    aggregates = {
        "n_ratings": F.sum("n_ratings"),
        **extra_aggs,
        "rating_sum": F.sum("rating_sum"),
    }
    return totals.groupBy(*keys).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Replace ``rating_sum`` with ``mean_rating``."""
    mean = (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")
    return totals.select(
        *(mean if name == "rating_sum" else name for name in totals.columns)
    )


def rating_stats(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per key, or over the whole table if no keys are given."""
    return with_mean(rating_totals(ratings, *keys))


def rating_frequencies(ratings: DataFrame) -> DataFrame:
    """Rank rating values by descending frequency."""
    counts = rating_totals(ratings, "rating").drop("rating_sum")
    return get_top_rows(counts, N_RATING_VALUES, F.desc("n_ratings"), "rating")


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return with_mean(
        _enriched_movie_totals(ratings, movies).select(
            "movie_id", "title", "n_ratings", "rating_sum"
        )
    )


def user_stats(ratings: DataFrame) -> DataFrame:
    return with_mean(
        add_up(
            rating_totals(ratings, "user_id", "movie_id"),
            "user_id",
            n_movies=F.count("*"),
        )
    )


def genres_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by full genre string. Null genres and movies missing from the catalogue form one group."""
    return with_mean(
        add_up(_enriched_movie_totals(ratings, movies), "genres", n_movies=F.count("*"))
    )


def tag_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by genre tag. A rating counts once for each tag in its movie's genre string."""
    return with_mean(
        add_up(explode_tags(_enriched_movie_totals(ratings, movies)), "tag")
    )


def weekly_stats(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by the nearest Sunday. Weeks without ratings are omitted."""
    return rating_stats(ratings, nearest_sunday(utc_date(F.col("ts"))).alias("week"))


def daily_stats(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by UTC date. Days without ratings are omitted."""
    return rating_stats(ratings, utc_date(F.col("ts")).alias("day"))


def age_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings by years since the movie's release. Unknown release years form one group."""
    yearly_totals = rating_totals(
        ratings, "movie_id", rating_year(F.col("ts")).alias("rating_year")
    )
    release_years = movies.select(
        "movie_id", release_year(F.col("title")).alias("release_year")
    )
    age = (F.col("rating_year") - F.col("release_year")).alias("years_after_release")
    return with_mean(add_up(yearly_totals.join(release_years, "movie_id", "left"), age))


def stats_by_dimension(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(dimension, level, n_ratings, mean_rating)`` for every movie, user and full genre string."""
    movie_totals = rating_totals(ratings, "movie_id")
    genres_totals = add_up(movie_totals.join(movies, "movie_id", "left"), "genres")
    total_cols = "n_ratings", "rating_sum"
    return with_mean(
        movie_totals.selectExpr(
            "'movie' AS dimension", "string(movie_id) AS level", *total_cols
        )
        .union(
            rating_totals(ratings, "user_id").selectExpr(
                "'user'", "string(user_id)", *total_cols
            )
        )
        .union(genres_totals.selectExpr("'genres'", "genres", *total_cols))
    )


def filter_by_min_support(
    df: DataFrame, key: str, min_rows: int, count_column: str = "support"
) -> DataFrame:
    """Keep all rows of groups with at least ``min_rows`` rows, adding the group size as ``count_column``.

    Aggregating and joining back avoids the skew of a window over the key, which sends a large group to one task.
    """
    group_sizes = df.groupBy(key).agg(F.count("*").alias(count_column))
    supported_groups = Lookup.of(
        group_sizes.where(F.col(count_column) >= min_rows), key
    )
    return attach(df, supported_groups, how="inner").select(*df.columns, count_column)


def with_residuals(totals: DataFrame) -> DataFrame:
    """Add ``residual_sum`` and ``global_mean`` to totals, so a group's effect can be computed for any penalty."""
    materialized, metrics = materialize_with_metrics(
        totals, mean=F.try_divide(F.sum("rating_sum"), F.sum("n_ratings"))
    )
    mean = F.lit(metrics["mean"]).cast("double")
    return materialized.withColumns(
        {
            "residual_sum": F.col("rating_sum") - F.col("n_ratings") * mean,
            "global_mean": mean,
        }
    )


def shrunk_movie_means(
    ratings: DataFrame, movies: DataFrame, penalty: float
) -> DataFrame:
    """Compute each rated movie's ``shrunk_mean``. Fewer ratings mean more shrinkage towards the global mean."""
    totals = with_residuals(_enriched_movie_totals(ratings, movies))
    effect = regularized_effect(F.col("residual_sum"), F.col("n_ratings"), penalty)
    return with_mean(totals.withColumn("shrunk_mean", F.col("global_mean") + effect))


def get_best_and_worst_movies(shrunk_means: DataFrame, n: int) -> DataFrame:
    """Return the top and bottom ``n`` rows of :func:`shrunk_movie_means`, with ``side`` and ``position``."""
    score = score_sort_key(F.col("shrunk_mean"))
    best = get_top_rows(shrunk_means, n, score.desc(), "movie_id").withColumn(
        "side", F.lit("best")
    )
    return best.union(
        get_top_rows(shrunk_means, n, score, "movie_id").withColumn(
            "side", F.lit("worst")
        )
    )


def get_best_movies_by_tag(shrunk_means: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows of :func:`shrunk_movie_means` per ``tag``, with their ``position``."""
    tagged = shrunk_means.withColumn("tag", F.explode(distinct_tags(F.col("genres"))))
    return top_rows_per_group(
        tagged, ["tag"], n, score_sort_key(F.col("shrunk_mean")).desc(), "movie_id"
    )


def _enriched_movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return rating_totals(ratings, "movie_id").join(movies, "movie_id", "left")
