from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.functions.dates import (
    iso_year,
    nearest_sunday,
    rating_year,
    utc_date,
    timestamp_to_utc_date,
)
from halfstar.functions.hashing import poisson_draw, rating_hash, uniform_draw
from halfstar.functions.literals import sql_literal
from halfstar.functions.scoring import rmse, scored_rmse
from halfstar.functions.text import (
    split_tags,
    distinct_tags,
    release_year,
    split_fixed,
    parse_title,
)
from halfstar.functions.validity import is_valid_rating
from halfstar.operators.audits import invalid_ratings
from halfstar.runtime import small_frame
from halfstar.schemas import RATINGS
from tests import brute_force
from tests.compare import row_multiset
from tests.datasets import DAY, utc_datetime

# Synthetic titles, most deliberately malformed, with the expected name, year text and year.
TITLES = [
    ("Alpha (1995)", "Alpha", "1995", 1995),
    ("\N{NO-BREAK SPACE} Beta (Bis) (2001)\t", "Beta (Bis)", "2001", 2001),
    ("Gamma (2005-2007)", "Gamma", "2005-2007", 2005),
    ("Zeta (2007-)", "Zeta", "2007-", 2007),
    ("Spaced  ( 1999 )", "Spaced ", " 1999 ", 1999),
    ("Open (-2007)", "Open", "-2007", None),
    ("Ancient (-44)", "Ancient", "-44", -44),
    ("Huge (99999999999)", "Huge", "99999999999", None),
    ("Eps ()", "Eps", "", None),
    ("Delta", None, None, None),
    ("Eta(1999)", None, None, None),
    (" (1999)", None, None, None),
    ("Two\nLines (1999)", None, None, None),
    ("Dash (2005\N{EN DASH}2007)", None, None, None),
    (None, None, None, None),
]


def test_parses_name_and_year_from_title(frame):
    title = F.col("title")
    titles = frame([row[:1] for row in TITLES], "title STRING")
    assert (
        titles.select(title, *parse_title(title), release_year(title)).collect()
        == TITLES
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(r"[ \ta(]{0,3} ?\([0-9 -]{0,7}\)[ \t)]?", fullmatch=True),
        min_size=20,
    )
)
def test_release_year_matches_python_reference(spark, titles):
    parsed = small_frame(spark, zip(titles), "title STRING").select(
        release_year(F.col("title"))
    )
    assert [year for (year,) in parsed.collect()] == list(
        map(brute_force.release_year, titles)
    )


def test_calendar_features_are_correct_at_day_boundaries(spark):
    timestamps = spark.range(12_000, 16_000).select(
        F.explode(F.expr(f"array(id * {DAY}, (id + 1) * {DAY} - 1)"))
    )
    day = utc_date(F.col("col"))
    for ts, actual_date, year, sunday in timestamps.select(
        "col", day, iso_year(day), nearest_sunday(day)
    ).collect():
        assert actual_date == date(1970, 1, 1) + timedelta(ts // DAY)
        assert year == actual_date.isocalendar().year
        assert sunday.isoweekday() == 7 and abs((sunday - actual_date).days) <= 3


def test_timestamps_convert_to_utc_dates(frame):
    timestamps = frame(
        [(utc_datetime(DAY - 0.001),), (utc_datetime(-0.5),)], "at TIMESTAMP"
    )
    assert timestamps.select(timestamp_to_utc_date(F.col("at"))).collect() == [
        (date(1970, 1, 1),),
        (date(1969, 12, 31),),
    ]


def test_rating_year_is_null_for_invalid_timestamps(frame):
    timestamps = frame(
        zip([None, 0, -(2**63), 2**32, 2**63 - 1, 1_104_537_600]), "ts BIGINT"
    )
    assert row_multiset(timestamps.select(rating_year(F.col("ts")))) == {
        (None,): 5,
        (2004,): 1,
    }


def test_split_fixed_pads_missing_fields_and_keeps_remainder(frame):
    lines = frame(zip(["40::a::b::c", "30::x", "", "1:::2"]), "line STRING")
    fields = lines.select(*split_fixed(F.col("line"), "::", 3)).collect()
    assert fields == [
        ("40", "a", "b::c"),
        ("30", "x", ""),
        ("", "", ""),
        ("1", ":2", ""),
    ]


def test_tags_are_split_without_normalization(frame):
    genres = frame(zip(["A| A|A|", "", None]), "genres STRING")
    tags = genres.select(
        split_tags(F.col("genres")), distinct_tags(F.col("genres"))
    ).collect()
    assert tags == [(["A", " A", "A", ""], ["A", " A"]), ([""], []), (None, None)]


def test_every_rating_is_valid_or_has_rejection_reason(frame):
    rows = [
        (1, 1, 0.5, 1),
        (1, 1, 5.0, 2**32 - 1),
        (None, None, 9.0, 0),
        (1, None, 1.0, 1),
        (1, 1, math.nan, 1),
    ]
    ratings = frame(
        [*rows, (1, 1, 4.25, 1), (1, 1, 0.0, 1), (1, 1, 1.0, None)], RATINGS
    )
    assert ratings.where(is_valid_rating()).collect() == rows[:2]
    reasons = [row.reason for row in invalid_ratings(ratings).collect()]
    assert reasons == [
        "null_user",
        "null_movie",
        "missing_rating",
        "off_scale_rating",
        "off_scale_rating",
        "bad_ts",
    ]


def test_rating_hash_formats_values_as_plain_integers(frame):
    row = (2**62, -3, 3.5, 1_500_000_000)
    assert frame([row], RATINGS).select(rating_hash(755)).first()[
        0
    ] == brute_force.rating_hash(755, row)


def test_uniform_draws_cover_unit_interval_evenly(spark):
    bin_counts = (
        spark.range(20_000).groupBy(F.floor(10 * uniform_draw(1, "id"))).count()
    )
    assert dict(bin_counts.collect()) == pytest.approx(
        dict.fromkeys(range(10), 2000), rel=0.1
    )


def test_poisson_draws_have_unit_mean_and_variance(spark):
    draws = spark.range(100_000).select(poisson_draw("id").alias("times"))
    assert tuple(
        draws.agg(F.avg("times"), F.var_pop("times")).first()
    ) == pytest.approx((1, 1), abs=0.02)


def test_rmse_is_null_when_any_prediction_is_missing(frame):
    predictions = frame([(4.0, 1.0), (2.0, None)], "rating DOUBLE, prediction DOUBLE")
    assert predictions.agg(
        rmse(F.col("prediction")), scored_rmse(F.col("prediction"))
    ).first() == (None, 3.0)


def test_sql_literals_round_trip(spark):
    values = (
        "it's a \\ path",
        -5,
        2**63 - 1,
        0.1 + 0.2,
        -1e-300,
        1.7976931348623157e308,
    )
    assert spark.range(1).selectExpr(*map(sql_literal, values)).first() == values
