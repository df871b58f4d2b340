"""Tests for column summaries, histograms and sketches."""

from __future__ import annotations

import math

import numpy as np
import pytest

from halfstar.operators.histograms import histogram
from halfstar.operators.profile import summarize_columns, table_shape
from halfstar.operators.sketches import find_heavy_hitters
from tests import brute_force


def test_summary_uses_finite_values_and_counts_missing_ones(frame):
    values = [1.0, 2.0, 4.0, 8.0, None, math.nan, math.inf]
    df = frame(
        [(value, None, "") for value in values],
        "value DOUBLE, nothing INT, text STRING",
    )
    assert summarize_columns(df).collect() == [
        ("value", "numeric", 7, 2, 1.0, 1.75, 3.0, 3.75, 5.0, 8.0),
        ("nothing", "numeric", 7, 7, *[None] * 6),
        ("text", "text", 7, 0, *[None] * 6),
    ]


def test_quartiles_are_exact_despite_outliers_and_skew(spark):
    df = spark.range(60_002).selectExpr(
        "CASE id WHEN 0 THEN 1.5e308D WHEN 1 THEN -1.5e308D WHEN 2 THEN 1e12D ELSE sin(id) END AS wide",
        "IF(id % 3 = 0, 30000, id) AS hot",
        "1D + id % 7 * 2.220446049250313e-16D AS close",
    )
    values = df.toArrow()
    for row in summarize_columns(df).collect():
        expected = np.quantile(values[row.column_name], [0.25, 0.5, 0.75])
        assert [row.q1, row.median, row.q3] == pytest.approx(expected, rel=1e-15, abs=0)


def test_null_counts_as_one_distinct_value(frame):
    df = frame([(1, None), (1, None), (None, None), (2, 5)], "a INT, b INT")
    assert table_shape(
        df, {"n_a": ["a"], "n_b": ["b"], "n_both": ["a", "b"]}
    ).first() == (4, 2, 3, 2, 3)


def test_histogram_has_one_bin_per_half_star(frame):
    bins = sorted(
        histogram(
            frame(zip(brute_force.HALF_STARS), "rating DOUBLE"), "rating", 10
        ).collect()
    )
    assert bins == [
        (index, 0.25 + index / 2, 0.75 + index / 2, 1) for index in range(10)
    ]


def test_histogram_returns_single_row_for_constant_values_or_one_bin(frame):
    assert histogram(
        frame(zip([7, 7, None]), "n INT"), "n", 30, log_scale=True
    ).collect() == [(0, 7.0, 7.0, 2)]
    assert histogram(frame(zip([1, 9]), "n INT"), "n", 1).collect() == [
        (0, 1.0, 9.0, 2)
    ]


def test_log_histogram_preserves_original_units_and_empty_bins(frame):
    bins = sorted(
        histogram(
            frame(zip([0, 1, 2, 1000]), "n INT"), "n", 4, log_scale=True
        ).collect()
    )
    assert [row.n for row in bins] == [2, 0, 0, 1]
    assert [row.lo for row in bins] == pytest.approx(10 ** np.arange(-0.5, 3))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 50_000, numPartitions=7).selectExpr(
        "IF(id % 50 = 0, -1, IF(id % 51 = 0, -2, id)) AS key"
    )
    assert find_heavy_hitters(df, "key", 0.02).collect() == [(-1, 1000, 50_000)]
