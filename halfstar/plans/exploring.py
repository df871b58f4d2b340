"""Exploratory analysis jobs for the valid ratings: group statistics, histograms and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import charts, summaries
from halfstar.operators.splits import select_split
from halfstar.plans.common import split_history
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder
from halfstar.workflows.report import write_exploration_report


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory chart tables for the development set and return the plotted values."""
    ratings = read_input(spark, data_dir, "ratings", all_cores=True)
    movies = read_input(spark, data_dir, "movies")
    return charts.union_chart_points(
        write_exploration_report(ratings, movies, OutputFolder(spark, output_dir))
    )


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rating values by frequency."""
    return summaries.rating_frequencies(read_valid(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per movie."""
    return summaries.movie_stats(
        read_valid(spark, data_dir), read_input(spark, data_dir, "movies")
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct movie count and mean rating per user."""
    return summaries.user_stats(read_valid(spark, data_dir))


def genre_string_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per genre combination."""
    return summaries.genres_stats(
        read_valid(spark, data_dir), read_input(spark, data_dir, "movies")
    )


def genre_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per genre tag."""
    return summaries.tag_stats(
        read_valid(spark, data_dir), read_input(spark, data_dir, "movies")
    )


def weekly_rating_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean per week."""
    return summaries.weekly_stats(read_valid(spark, data_dir))


def rating_age_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean by years since the movie's release."""
    return summaries.age_stats(
        read_valid(spark, data_dir), read_input(spark, data_dir, "movies")
    )


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings from users with at least 100 ratings."""
    return summaries.filter_by_min_support(
        read_valid(spark, data_dir),
        "user_id",
        charts.MIN_USER_RATINGS,
        "n_user_ratings",
    )


def supported_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unregularized means for users with at least 100 ratings and genre combinations with at least 1,000."""
    return charts.filter_supported_groups(_dimension_stats(spark, data_dir))


def movie_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count and residual sum, which determine its effect for any penalty."""
    return summaries.with_residuals(
        summaries.rating_totals(read_valid(spark, data_dir), "movie_id")
    ).drop("rating_sum")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-bin histogram of rating values."""
    return charts.build_rating_histogram(read_valid(spark, data_dir))


def rating_count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build log-scale histograms of the rating count per movie, user and genre combination."""
    return charts.build_count_histograms(_dimension_stats(spark, data_dir))


def mean_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the mean rating per movie, user and genre combination."""
    return charts.build_mean_histograms(_dimension_stats(spark, data_dir))


def training_diagnostic_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training-set histograms of the variation across movies, active users and high-volume genre combinations."""
    return charts.build_training_histograms(
        select_split(split_history(spark, data_dir), "train")
    )


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend lines with 95% confidence bands to the weekly rating count and mean."""
    return charts.fit_weekly_trends(weekly_rating_series(spark, data_dir))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit finer-grained trend lines with 95% confidence bands to the daily rating count and mean."""
    return charts.fit_daily_trends(summaries.daily_stats(read_valid(spark, data_dir)))


def rating_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line with a 95% confidence band to the mean rating by years since release."""
    return charts.fit_age_trend(rating_age_series(spark, data_dir))


def _dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.stats_by_dimension(
        read_valid(spark, data_dir), read_input(spark, data_dir, "movies")
    )
