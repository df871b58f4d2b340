"""Data tables for the exploratory charts. Rendering is left to downstream tools."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.grouping import aggregate_grouping_sets
from halfstar.operators.histograms import histogram, histograms
from halfstar.operators.smoothing import smooth
from halfstar.runtime import materialize_with_metrics

# Bins per chart, and the minimum support (number of ratings) for a user or genre string.
COARSE_BINS = 10
FINE_BINS = 30
MIN_USER_RATINGS = 100
MIN_GENRES_RATINGS = 1000
DAILY_SPAN = 0.1

_DIMENSION_BINS = dict.fromkeys(("movie", "user", "genres"), FINE_BINS)
_UNPIVOT_SERIES_SQL = "stack(2, 'n_ratings', double(n_ratings), 'mean_rating', mean_rating) AS (series, y)"

# SQL expressions for each chart's point label, series and y value.
_CHART_COLUMNS = {
    "rating_histogram": ("bin", "'rating' AS series", "n AS y"),
    "rating_count_histograms": ("bin", "dimension AS series", "n AS y"),
    "mean_rating_histograms": ("bin", "dimension AS series", "n AS y"),
    "genre_tag_stats": ("tag", _UNPIVOT_SERIES_SQL),
    "weekly_rating_series": ("week", _UNPIVOT_SERIES_SQL),
    "rating_age_series": ("years_after_release", _UNPIVOT_SERIES_SQL),
    "weekly_trends": ("point", "series", "fit AS y"),
    "rating_age_trend": ("point", "'mean_rating' AS series", "fit AS y"),
    "sparsity_sample": (
        "concat(user_index, ':', movie_index)",
        "'cells' AS series",
        "1 AS y",
    ),
}


def build_rating_histogram(ratings: DataFrame) -> DataFrame:
    return histogram(ratings, "rating", COARSE_BINS)


def build_count_histograms(dimension_stats: DataFrame) -> DataFrame:
    """Build log-scale histograms of the rating count per movie, user and genre string."""
    return histograms(
        dimension_stats, "dimension", "n_ratings", _DIMENSION_BINS, log_scale=True
    )


def build_mean_histograms(dimension_stats: DataFrame) -> DataFrame:
    """Build histograms of the mean rating per movie, user and genre string."""
    return histograms(dimension_stats, "dimension", "mean_rating", _DIMENSION_BINS)


def filter_supported_groups(dimension_stats: DataFrame) -> DataFrame:
    """Keep the users and genre strings with enough ratings for a reliable raw mean."""
    dimension = F.col("dimension")
    n_ratings = F.col("n_ratings")
    return dimension_stats.where(
        ((dimension == "user") & (n_ratings >= MIN_USER_RATINGS))
        | ((dimension == "genres") & (n_ratings >= MIN_GENRES_RATINGS))
    )


def build_training_histograms(train: DataFrame) -> DataFrame:
    """Build histograms of movie effects and of mean ratings for well-supported users and genre strings.

    Their spread motivates including these effects in the model.
    """
    group_stats = aggregate_grouping_sets(
        train,
        {"movie": ["movie_id"], "user": ["user_id"], "genres": ["genres"]},
        F.count("*").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    ).selectExpr("grouped_by AS dimension", "n_ratings", "rating_sum")
    group_stats, global_stats = materialize_with_metrics(
        group_stats, mean=F.try_divide(F.sum("rating_sum"), F.sum("n_ratings"))
    )
    mean = F.col("rating_sum") / F.col("n_ratings")
    effects = group_stats.where("dimension = 'movie'").select(
        F.lit("movie_effect"), mean - F.lit(global_stats["mean"])
    )
    means = filter_supported_groups(group_stats).select(
        F.concat("dimension", F.lit("_mean")), mean
    )
    bins = {
        "movie_effect": COARSE_BINS,
        "user_mean": FINE_BINS,
        "genres_mean": FINE_BINS,
    }
    return histograms(
        effects.union(means).toDF("chart", "value"), "chart", "value", bins
    )


def fit_weekly_trends(weekly_stats: DataFrame) -> DataFrame:
    """Fit trends to the weekly rating count and mean rating; ``x`` is in days since 1970-01-01."""
    return smooth(weekly_stats.selectExpr("unix_date(week) AS x", _UNPIVOT_SERIES_SQL))


def fit_daily_trends(daily_stats: DataFrame) -> DataFrame:
    """Fit trends to the daily rating count and mean rating, using a 10% span to capture short-term variation."""
    return smooth(
        daily_stats.selectExpr("unix_date(day) AS x", _UNPIVOT_SERIES_SQL), DAILY_SPAN
    )


def fit_age_trend(age_stats: DataFrame) -> DataFrame:
    """Fit a trend to the mean rating by years after release, where known."""
    return smooth(
        age_stats.selectExpr(
            "'mean_rating' AS series", "years_after_release AS x", "mean_rating AS y"
        )
    ).drop("series")


def union_chart_points(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union several chart tables in long format: ``(chart, series, point, y)``."""

    def to_long_format(name: str) -> DataFrame:
        label_expr, *series_exprs = _CHART_COLUMNS[name]
        points = charts[name].selectExpr(
            f"string({label_expr}) AS label", *series_exprs
        )
        return points.selectExpr(
            f"'{name}' AS chart", "series", "label AS point", "double(y) AS y"
        )

    return reduce(DataFrame.union, map(to_long_format, charts))
