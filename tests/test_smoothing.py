"""Test single-task and blockwise trend smoothing against an explicit least-squares reference."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators import smoothing
from halfstar.operators.local_fits import SUMMARY_NODES, summarise
from tests.compare import assert_same_rows

SERIES = "series STRING, x DOUBLE, y DOUBLE"


@pytest.fixture(params=[smoothing.ROWS_PER_TASK, 0], ids=["whole", "by_blocks"])
def smooth(request):
    return partial(smoothing.smooth, rows_per_task=request.param)


def local_coefficients(x, target):
    distance = np.abs(x - target)
    sqrt_weights = np.sqrt(
        np.clip(
            1 - (distance / np.sort(distance)[int(0.75 * len(x)) - 1]) ** 3, 0, None
        )
        ** 3
    )
    return (
        np.linalg.pinv(np.vander(x - target, 3) * sqrt_weights[:, None])[2]
        * sqrt_weights
    )


def test_trend_and_confidence_band_match_explicit_least_squares(frame, smooth):
    x = np.sort(np.random.default_rng(1).uniform(0, 50, 700))
    y = np.sin(x / 5) + np.random.default_rng(2).normal(size=700)
    trend = (
        smooth(frame([("s", *point) for point in zip(x, y)], SERIES))
        .orderBy("point")
        .toArrow()
    )

    hat = np.array([local_coefficients(x, target) for target in x])
    sigma = math.sqrt(
        ((y - hat @ y) ** 2).sum()
        / (len(x) - 2 * np.trace(hat) + np.trace(hat.T @ hat))
    )
    weights = np.array(
        [local_coefficients(x, target) for target in np.linspace(x[0], x[-1], 80)]
    )
    np.testing.assert_allclose(trend["fit"], weights @ y, atol=1e-10)
    np.testing.assert_allclose(
        trend["hi"],
        weights @ y + 1.96 * sigma * np.linalg.norm(weights, axis=1),
        atol=1e-10,
    )


def test_trend_stays_accurate_far_from_tight_cluster(frame, smooth):
    parabola = [("s", x, float(Fraction(x * x, 64))) for x in [*range(40), 10**7]]
    trend = smooth(frame(parabola, SERIES)).where("point < 30").collect()
    assert [row.fit for row in trend] == pytest.approx(
        [row.x**2 / 64 for row in trend], rel=1e-9, abs=1e-9
    )


def test_too_few_observations_produce_null_fits(frame, smooth):
    trend = smooth(
        frame(
            [("one", 1, 1), *(("five", x, x) for x in range(5)), ("none", None, 1)],
            SERIES,
        )
    ).collect()
    assert Counter((row.series, row.fit, row.lo) for row in trend) == {
        ("one", None, None): 80,
        ("five", None, None): 80,
    }
    assert smooth(frame([], SERIES)).collect() == []


@pytest.mark.parametrize(
    "x",
    [np.linspace(-1, 1, 500), np.append(np.arange(99) / 1e6, 1), np.arange(90) % 4 / 4],
)
def test_summary_preserves_moments_required_for_fitting(x):
    y = np.random.default_rng(3).normal(size=len(x))
    nodes, counts, sums = summarise(x, y)
    assert len(nodes) == SUMMARY_NODES
    np.testing.assert_allclose(
        counts @ np.vander(nodes, 23), np.vander(x, 23).sum(axis=0), atol=1e-10
    )
    np.testing.assert_allclose(
        sums @ np.vander(nodes, 12), y @ np.vander(x, 12), atol=1e-10
    )


@pytest.mark.parametrize("span", [0.02, 0.4, 1.0])
def test_blockwise_matches_single_task_with_gaps_ties_and_outliers(
    frame, span, either_join
):
    rng = np.random.default_rng(4)
    x_by_series = {
        "gaps": np.concatenate(
            [rng.uniform(0, 1, 400), rng.uniform(50, 51, 500), [-300, 900]]
        ),
        "ties": np.concatenate([rng.integers(0, 300, 600), [100] * 300]),
        "one_place": np.zeros(300),
        "short": np.arange(9),
        None: np.arange(700) ** 2,
    }
    df = frame(
        [
            (name, float(x), rng.normal())
            for name in x_by_series
            for x in x_by_series[name]
        ],
        SERIES,
    )
    single_task, blockwise = (
        smoothing.smooth(df, span, 25, rows_per_task).toArrow()
        for rows_per_task in (10**6, 0)
    )
    assert_same_rows(blockwise, single_task, tolerance=1e-7)


def test_task_input_size_is_bounded_for_long_series(spark, monkeypatch):
    sizes, original_attach = [], smoothing.attach

    def spy_attach(tasks, summaries):
        task_size = F.array_size(F.flatten("known.x")) + F.array_size("nodes")
        sizes.extend(
            n for (n,) in original_attach(tasks, summaries).select(task_size).collect()
        )
        return original_attach(tasks, summaries)

    monkeypatch.setattr(smoothing, "attach", spy_attach)
    trend = smoothing.smooth(
        spark.range(20_000).selectExpr("'s' AS series", "id AS x", "id * id / 1e8 AS y")
    ).collect()
    assert [row.fit for row in trend] == pytest.approx(
        [row.x**2 / 1e8 for row in trend], abs=1e-10
    ) and len(trend) == 80
    assert max(sizes) < 13 * math.sqrt(20_000) and len(sizes) < 3 * math.sqrt(20_000)
