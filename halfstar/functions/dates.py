"""Calendar features. All dates are UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.validity import is_epoch_seconds

SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def timestamp_to_utc_date(timestamp: Column) -> Column:
    return utc_date(F.unix_seconds(timestamp))


def iso_year(date: Column) -> Column:
    """Return the ISO week-numbering year, e.g. 2004 for 2005-01-01 and 2009 for 2008-12-29."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def nearest_sunday(date: Column) -> Column:
    """Round to the nearest Sunday: Monday to Wednesday round down, and Thursday to Saturday round up."""
    return F.next_day(F.date_sub(date, 4), "Sun")


def rating_year(ts: Column) -> Column:
    """Return the ISO year used to compute a rating's age, or null if the timestamp is invalid."""
    return F.when(is_epoch_seconds(ts), iso_year(utc_date(ts)))
