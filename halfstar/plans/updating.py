"""Jobs that merge batches of changes into stored tables and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.joins import anti_join
from halfstar.runtime import materialize
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder
from halfstar.workflows import promotion
from halfstar.workflows.maintenance import (
    CurrentRatings,
    MovieCatalogue,
    MovieTotals,
    RatingFeatures,
    compare_with_history,
)


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table, which is initialized from the rating history."""
    return _current_ratings(spark, data_dir, output_dir).read()


def current_ratings_of_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the current rating, if any, for each request's user and movie. Rated pairs need no prediction."""
    enriched = _current_ratings(spark, data_dir, output_dir).attach_to(
        read_input(spark, data_dir, "score_requests")
    )
    return enriched.select(
        "request_id", "user_id", "movie_id", "current_rating", "rated_at"
    )


def feed_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid event updates a historical rating, and by how many stars."""
    return compare_with_history(
        _valid_events(spark, data_dir), read_valid(spark, data_dir)
    )


def backfill_rating_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the monthly feature table with new ratings from the feed, rebuilding only the affected months."""
    history = read_valid(spark, data_dir)
    movies = read_input(spark, data_dir, "movies")
    features = RatingFeatures(OutputFolder(spark, output_dir).table("monthly_features"))
    features.start_from(history, movies)
    new_ratings = anti_join(_valid_events(spark, data_dir), history, time="ts").drop(
        "event_id"
    )
    actions = features.refresh(history.union(new_ratings), movies)
    metrics = F.count("*").alias("n_ratings"), F.avg("years_after_release").alias(
        "mean_age"
    )
    return actions.join(
        features.read().groupBy("rating_month").agg(*metrics), "rating_month", "left"
    )


def merge_movie_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply updates, inserts and deletes to the stored movie catalogue."""
    catalogue = MovieCatalogue(OutputFolder(spark, output_dir).table("catalogue"))
    catalogue.start_from(read_input(spark, data_dir, "movies"))
    catalogue.merge(read_input(spark, data_dir, "movie_updates"))
    return catalogue.read()


def refresh_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the movie effects from the feed in monthly batches, without rereading the history."""
    totals = MovieTotals(OutputFolder(spark, output_dir).table("movie_totals"))
    totals.start_from(read_valid(spark, data_dir))
    totals.add_months(read_valid(spark, data_dir, "rating_feed"))
    return totals.effects()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the feed and updated catalogue, and promote the model if it lowers RMSE on the latest month."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("ratings", "movies", "rating_feed", "movie_updates")
    )
    return promotion.retrain_and_promote(*tables, OutputFolder(spark, output_dir))


def _valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_valid(spark, data_dir, "rating_feed")
        .select("event_id", *RATING_COLUMNS)
        .distinct()
    )


def _current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CurrentRatings:
    current_ratings = CurrentRatings(
        OutputFolder(spark, output_dir).table("current_ratings")
    )
    current_ratings.start_from(read_valid(spark, data_dir))
    current_ratings.merge(read_valid(spark, data_dir, "rating_feed"))
    return current_ratings
