"""Ingest supplier exports into a typed ratings table enriched with titles and genres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.features import enrich
from halfstar.runtime import run_concurrently
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    is_member,
    read_archive_files,
    extract_archives,
)
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.text import (
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    read_ordered_lines,
    get_rejected_movie_lines,
)

ENRICHED_RATINGS = "enriched_ratings"
MOVIES = "movies"
INVALID_RATINGS = "quarantine/invalid_ratings"
REJECTED_RATING_LINES = "quarantine/rating_lines"
REJECTED_MOVIE_LINES = "quarantine/movie_lines"
UNREADABLE_ARCHIVES = "quarantine/archives"


class UnreadableArchiveError(ValueError):
    """Raised when a single-archive load cannot fully read its archive."""


def load_text_exports(
    rating_lines: DataFrame, movie_lines: DataFrame, output: OutputFolder
) -> DataFrame:
    """Load text lines numbered by ``line_id``, keeping the last line for each movie."""
    return _load(
        rating_lines,
        movie_lines,
        output,
        source_id="line_id",
        line_order=["line_id"],
        quarantined={},
    )


def load_text_files(input_dir: str, output: OutputFolder) -> DataFrame:
    """Load extracted ``ratings.dat`` and ``movies.dat`` from a directory, keeping the last line for each movie."""
    rating_lines, movie_lines = _read_folder_lines(output.spark, input_dir)
    return _load(
        rating_lines,
        movie_lines,
        output,
        source_id="file_name",
        line_order=["place"],
        quarantined={},
    )


def read_text_file_contents(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Return the inputs that determine a load's result: both files' lines and the order-dependent catalogue."""
    rating_lines, movie_lines = _read_folder_lines(spark, input_dir)
    catalogue = get_latest_movie_records(movie_lines, ["place"])
    return [
        rating_lines.select("line_text"),
        movie_lines.select("line_text"),
        catalogue,
    ]


def load_archives(archives: DataFrame, output: OutputFolder) -> DataFrame:
    """Load zip exports, deduplicating movies across archives by keeping the line with the highest ``archive_id``."""
    lines, unreadable = extract_archives(archives)
    return _load_members(
        lines,
        output,
        source_id="archive_id",
        quarantined={UNREADABLE_ARCHIVES: unreadable},
    )


def load_archive(path: str, output: OutputFolder) -> DataFrame:
    """Load one zip file of any size, keeping each rating's ``line_no``. If it is unreadable, nothing is written."""
    archives = read_archive_files(output.spark, path)
    if archives.count() != 1:
        raise ValueError(f"{path} must be one file")
    lines, unreadable = extract_archives(archives)
    if failure := unreadable.first():
        raise UnreadableArchiveError(f"{path} can't be read: {failure.reason}")
    return _load_members(lines, output, source_id="line_no", quarantined={})


def get_latest_movie_records(
    movie_lines: DataFrame, line_order: Sequence[str]
) -> DataFrame:
    """Parse movie lines and return the latest record for each movie, as ranked by ``line_order``."""
    return (
        parse_movie_lines(movie_lines)
        .where(F.isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(F.max_by(F.struct("title", "genres"), F.struct(*line_order)).alias("line"))
        .select("movie_id", "line.*")
    )


def _read_folder_lines(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_lines(spark, f"{input_dir}/{RATINGS_MEMBER}"), read_ordered_lines(
        spark, f"{input_dir}/{MOVIES_MEMBER}"
    )


def _load_members(
    lines: DataFrame, output: OutputFolder, source_id: str, quarantined: dict
) -> DataFrame:
    rating_lines = lines.where(is_member(RATINGS_MEMBER))
    movie_lines = lines.where(is_member(MOVIES_MEMBER))
    return _load(
        rating_lines,
        movie_lines,
        output,
        source_id,
        ["archive_id", "member", "line_no"],
        quarantined,
    )


def _load(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    output: OutputFolder,
    source_id: str,
    line_order: Sequence[str],
    quarantined: dict[str, DataFrame],
) -> DataFrame:
    """Write the quarantine tables, catalogue and ratings. Ratings are written last and mark the load as complete."""
    accepted, rejected = parse_rating_lines(rating_lines)
    ratings = accepted.select(source_id, "user_id", "movie_id", "rating", "ts")
    quarantine_tables = quarantined | {
        REJECTED_RATING_LINES: rejected,
        REJECTED_MOVIE_LINES: get_rejected_movie_lines(movie_lines),
    }

    def publish_movies_and_enrich() -> DataFrame:
        movies = output.publish(
            MOVIES, get_latest_movie_records(movie_lines, line_order)
        )
        return enrich(ratings, movies, "title", "genres")

    enriched, _ = run_concurrently(
        output.spark,
        publish_movies_and_enrich,
        lambda: output.publish_all(quarantine_tables),
    )
    return output.publish(ENRICHED_RATINGS, enriched)
