"""Join ratings to the movie catalogue and derive model features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import rating_year, utc_date
from halfstar.functions.text import split_tags, release_year, parse_title
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize


def build_catalogue(movies: DataFrame, *attributes: str) -> Lookup:
    """Build a lookup keyed by ``movie_id`` with any of ``title``, ``genres``, ``release_year`` and ``listed``.

    Titles are parsed here, once per movie rather than once per rating.
    """
    catalogue_df = movies.withColumns(
        {"release_year": release_year(F.col("title")), "listed": F.lit(True)}
    )
    return Lookup.of(catalogue_df.select("movie_id", *attributes), "movie_id")


def build_model_catalogue(movies: DataFrame) -> Lookup:
    """Build a catalogue lookup with only the attributes that the models need."""
    return build_catalogue(movies, "genres", "release_year")


def enrich(df: DataFrame, movies: DataFrame, *attributes: str) -> DataFrame:
    """Left-join movie attributes onto ``df``. They are null for movies missing from the catalogue."""
    return attach(df, build_catalogue(movies, *attributes)).select(
        *df.columns, *attributes
    )


def enrich_top_k(df: DataFrame, movies: DataFrame, *attributes: str) -> DataFrame:
    """Like :func:`enrich`, but first filter the catalogue to the top-k ids so that little of it is copied."""
    df = materialize(df)
    matched_movies = attach(
        movies, Lookup.of(df.select("movie_id").distinct(), "movie_id"), how="left_semi"
    )
    return enrich(df, matched_movies, *attributes)


def with_rating_year(df: DataFrame) -> DataFrame:
    """Replace ``ts`` with ``rating_year``, which is enough to compute a rating's age and takes far less space."""
    return df.withColumn("rating_year", rating_year(F.col("ts"))).drop("ts")


def with_age(df: DataFrame) -> DataFrame:
    """Add ``years_after_release``, maybe negative or null, from ``release_year`` and ``ts`` or ``rating_year``."""
    year = rating_year(F.col("ts")) if "ts" in df.columns else F.col("rating_year")
    return df.withColumn("years_after_release", year - F.col("release_year"))


def with_model_keys(ratings: DataFrame, catalogue: Lookup) -> DataFrame:
    """Add the two model keys that come from the catalogue: ``genres`` and ``years_after_release``."""
    return with_age(attach(ratings, catalogue)).select(
        *ratings.columns, "genres", "years_after_release"
    )


def derive_features(ratings: DataFrame, catalogue: Lookup) -> DataFrame:
    """Add the movie's title and genres, the rating date, the release year and the rating's age, and drop ``ts``."""
    features_df = with_age(attach(ratings, catalogue)).withColumn(
        "rating_date", utc_date(F.col("ts"))
    )
    passthrough_cols = [name for name in ratings.columns if name != "ts"]
    return features_df.select(
        *passthrough_cols,
        "title",
        "genres",
        "rating_date",
        "release_year",
        "years_after_release",
    )


def split_titles(movies: DataFrame) -> DataFrame:
    """Parse each title into ``name``, ``year_text`` and ``release_year`` columns."""
    name, year_text = parse_title(F.col("title"))
    return movies.withColumns(
        {
            "name": name,
            "year_text": year_text,
            "release_year": release_year(F.col("title")),
        }
    )


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per ``tag``. Rows without genres are kept with a null tag."""
    return df.withColumn("tag", F.explode_outer(split_tags(F.col("genres")))).drop(
        "genres"
    )
