"""Ingestion jobs that convert supplier exports and raw tables into typed, enriched ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.audits import invalid_ratings
from halfstar.operators.features import (
    build_catalogue,
    derive_features,
    enrich,
    explode_tags,
    split_titles,
)
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.archives import extract_archives
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.text import (
    export_lines,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
)
from halfstar.workflows.ingest import (
    ENRICHED_RATINGS,
    INVALID_RATINGS,
    MOVIES,
    REJECTED_RATING_LINES,
    UNREADABLE_ARCHIVES,
    load_archives,
    load_text_exports,
)


def archive_member_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract numbered lines from each archive's rating and catalogue files, and report unreadable archives."""
    lines, unreadable = extract_archives(read_input(spark, data_dir, "rating_archives"))
    OutputFolder(spark, output_dir).publish(UNREADABLE_ARCHIVES, unreadable)
    return lines


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the zip exports into one table of ratings with titles and genres, quarantining unreadable input."""
    return load_archives(
        read_input(spark, data_dir, "rating_archives"), OutputFolder(spark, output_dir)
    )


def ingest_text_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the text exports into one table of ratings with titles and genres, quarantining rejected lines."""
    rating_lines, movie_lines = (
        read_input(spark, data_dir, name) for name in ("rating_lines", "movie_lines")
    )
    return load_text_exports(rating_lines, movie_lines, OutputFolder(spark, output_dir))


def read_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating export to text files and parse them into a typed table, quarantining rejected lines."""
    output = OutputFolder(spark, output_dir)
    export_dir = export_lines(
        read_input(spark, data_dir, "rating_lines"), output.path("rating_files")
    )
    accepted, rejected = parse_rating_lines(read_lines(spark, export_dir))
    return output.publish_all(
        {"ratings": accepted.select(*RATING_COLUMNS), REJECTED_RATING_LINES: rejected}
    )["ratings"]


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rejected rating lines, each with a rejection reason for the supplier."""
    _, rejected = parse_rating_lines(read_input(spark, data_dir, "rating_lines"))
    return OutputFolder(spark, output_dir).publish(REJECTED_RATING_LINES, rejected)


def read_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue export to text files and parse every line into a typed table, leaving titles unchanged."""
    output = OutputFolder(spark, output_dir)
    export_dir = export_lines(
        read_input(spark, data_dir, "movie_lines"), output.path("movie_files")
    )
    return output.publish(
        MOVIES,
        parse_movie_lines(read_lines(spark, export_dir)).select(
            "movie_id", "title", "genres"
        ),
    )


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid ratings with their title, genres and a catalogue match flag, quarantining invalid ratings."""
    enriched = enrich(
        read_valid(spark, data_dir),
        read_input(spark, data_dir, "movies"),
        "title",
        "genres",
        "listed",
    )
    invalid = invalid_ratings(read_input(spark, data_dir, "ratings"))
    tables = {
        ENRICHED_RATINGS: enriched.fillna({"listed": False}),
        INVALID_RATINGS: invalid,
    }
    return OutputFolder(spark, output_dir).publish_all(tables)[ENRICHED_RATINGS]


def derive_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rating date, release year and years since release to each valid rating."""
    catalogue = build_catalogue(
        read_input(spark, data_dir, "movies"), "title", "genres", "release_year"
    )
    return derive_features(read_valid(spark, data_dir), catalogue)


def parse_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalogue title into a movie name and release year."""
    return split_titles(read_input(spark, data_dir, "movies")).select(
        "movie_id", "name", "year_text", "release_year"
    )


def explode_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid ratings into one row per rating and genre tag."""
    return explode_tags(
        enrich(
            read_valid(spark, data_dir), read_input(spark, data_dir, "movies"), "genres"
        )
    )
