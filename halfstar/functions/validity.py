"""Validation rules for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
TS_LIMIT = 2**32


def is_half_star(rating: Column) -> Column:
    """Check whether ``rating`` is one of 0.5, 1, ..., 5."""
    half_stars = rating * 2
    return rating.between(LOWEST_RATING, HIGHEST_RATING) & (
        F.rint(half_stars) == half_stars
    )


def is_epoch_seconds(ts: Column) -> Column:
    """Check whether ``ts`` is a plausible Unix timestamp in seconds, rather than a placeholder or milliseconds."""
    return (ts > 0) & (ts < TS_LIMIT)


def is_valid_rating() -> Column:
    """Check whether a row has both ids, a half-star rating and a plausible timestamp. Never evaluates to null."""
    rating, ts = F.col("rating"), F.col("ts")
    is_complete = (
        F.isnotnull("user_id")
        & F.isnotnull("movie_id")
        & rating.isNotNull()
        & ts.isNotNull()
    )
    return is_complete & is_half_star(rating) & is_epoch_seconds(ts)


def rating_violations() -> dict[str, Column]:
    """Return a predicate for each validation failure, keyed by name. A row can match more than one."""
    rating, ts = F.col("rating"), F.col("ts")
    missing = rating.isNull() | F.isnan(rating)
    return {
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "missing_rating": missing,
        "off_scale_rating": ~missing & ~is_half_star(rating),
        "bad_ts": ts.isNull() | ~is_epoch_seconds(ts),
    }


def is_missing(field: StructField) -> Column:
    """Check whether a value is null or, for floating-point columns, NaN."""
    column = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()
