"""Test every job on sample, edge-case and empty tables against reference SQL, or Python where SQL can't express it."""

from __future__ import annotations

import inspect
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from halfstar.plans import loading_sql, profiling_sql
from halfstar.plans.registry import all_jobs
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.outputs import OutputFolder
from halfstar.workflows import ingest, study
from tests import brute_force
from tests.compare import row_multiset, physical_plan, run_sql
from tests.conftest import NO_BROADCAST
from tests.datasets import read_rows

JOBS = all_jobs()
REFERENCE_QUERIES = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}
PENALTIES = (2.25, 4.75, 4.75, 5.0)
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# The edge-case ("odd") dataset also disables broadcasts, to exercise the joins used for large inputs, and ANSI mode.
SETTINGS = {
    "sample": {},
    "odd": NO_BROADCAST | {"spark.sql.ansi.enabled": "false"},
    "empty": {},
}


class JobRunner:
    """Run all jobs on one dataset. Jobs run concurrently because each is mostly idle on small tables."""

    def __init__(
        self,
        spark: SparkSession,
        dataset_name: str,
        data_dir: str,
        pool: ThreadPoolExecutor,
    ):
        self.spark = spark
        self.tables = dataset_name
        self.data_dir = data_dir
        self.valid = brute_force.valid(read_rows(data_dir, "ratings"))
        self.movies = read_rows(data_dir, "movies")
        self.outputs = {name: OutputFolder(spark) for name in JOBS}
        self._results = {name: pool.submit(self._run, name) for name in JOBS}

    def table(self, name: str) -> pa.Table:
        return self._results[name].result()

    def rows(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.table(name).to_pylist()]

    def side_output(self, name: str, table: str, *columns: str) -> Counter:
        """Wait for the job and return the selected columns of a side output table as a multiset of rows."""
        self.table(name)
        return row_multiset(self.outputs[name].table(table).read().select(*columns))

    def _run(self, name: str) -> pa.Table:
        writes_output = "output_dir" in inspect.signature(JOBS[name]).parameters
        result = JOBS[name](
            self.spark,
            self.data_dir,
            *([self.outputs[name].root] if writes_output else []),
        )
        plan = physical_plan(result)
        assert not [node for node in UNSCALABLE_NODES if node in plan]
        return result.toArrow()


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark) -> Iterator[JobRunner]:
    session = spark.newSession()
    for key, value in SETTINGS[request.param].items():
        session.conf.set(key, value)
    pool = ThreadPoolExecutor(8)
    yield JobRunner(
        session, request.param, request.getfixturevalue(f"{request.param}_dir"), pool
    )
    pool.shutdown(cancel_futures=True)


def test_archive_extraction_and_ingestion_match_python_reference(runs):
    archives = read_rows(runs.data_dir, "rating_archives")
    lines = brute_force.read_archive_lines(archives)
    ratings = brute_force.expected_ingested_rows(archives)
    assert Counter(runs.rows("archive_member_lines")) == Counter(lines)
    assert Counter(runs.rows("ingest_archives")) == Counter(ratings)
    n_rejected = (
        runs.outputs["ingest_archives"]
        .table(ingest.REJECTED_RATING_LINES)
        .read()
        .count()
    )
    assert n_rejected + len(ratings) == sum(
        member.endswith("ratings.dat") for _, member, _, _ in lines
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("read_rating_files", ingest.REJECTED_RATING_LINES)],
)
def test_rejected_rating_lines_are_quarantined_with_reasons(runs, name, table):
    rejected = run_sql(loading_sql.REJECTED_RATING_LINES, runs.data_dir).to_pylist()
    expected = Counter((line["line_text"], line["reason"]) for line in rejected)
    assert runs.side_output(name, table, "line_text", "reason") == expected


def test_movie_lines_without_valid_id_are_quarantined(runs):
    lines = [text for _, text in read_rows(runs.data_dir, "movie_lines")]
    invalid = [
        text
        for text in lines
        if not re.fullmatch(r"[ \t]*[0-9]{1,18}[ \t]*", text.split("::")[0])
    ]
    expected = Counter(
        (text, "bad_id" if text.strip(" \t") else "blank") for text in invalid
    )
    assert (
        runs.side_output(
            "ingest_text_exports", ingest.REJECTED_MOVIE_LINES, "line_text", "reason"
        )
        == expected
    )


@pytest.mark.parametrize(
    "name", ["enrich_ratings", "validation_holdout", "three_way_split"]
)
def test_invalid_ratings_are_quarantined(runs, name):
    invalid = [
        row
        for row in read_rows(runs.data_dir, "ratings")
        if not brute_force.valid([row])
    ]
    expected = Counter((user_id, movie_id, ts) for user_id, movie_id, _, ts in invalid)
    assert (
        runs.side_output(name, ingest.INVALID_RATINGS, "user_id", "movie_id", "ts")
        == expected
    )


def test_unreadable_archives_are_listed(runs):
    archives = read_rows(runs.data_dir, "rating_archives")
    expected = Counter(
        (archive_id, name)
        for archive_id, name, content in archives
        if brute_force.extract_zip(content) is None
    )
    assert (
        runs.side_output(
            "archive_member_lines",
            ingest.UNREADABLE_ARCHIVES,
            "archive_id",
            "file_name",
        )
        == expected
    )


def test_user_movie_pivot_writes_column_mapping(runs):
    counts = Counter(movie_id for _, movie_id, _, _ in runs.valid)
    most_rated = sorted(counts, key=lambda movie_id: (-counts[movie_id], movie_id))[:10]
    expected = Counter(
        (f"movie_{position}", movie_id)
        for position, movie_id in enumerate(most_rated, start=1)
    )
    assert (
        runs.side_output(
            "spread_user_movie_matrix", "matrix_columns", "column_name", "movie_id"
        )
        == expected
    )


def test_validation_predictions_are_saved(runs):
    name = "final_validation_score"
    if runs.tables == "empty":
        assert not runs.outputs[name].table(study.PREDICTIONS).exists()
        return
    saved = runs.side_output(name, study.PREDICTIONS, "rating", "prediction")
    (score,) = runs.table(name).to_pylist()
    squared_errors = [
        (rating - prediction) ** 2
        for rating, prediction in saved.elements()
        if prediction is not None
    ]
    assert (saved.total(), np.sqrt(np.mean(squared_errors))) == (
        score["n_validation"],
        pytest.approx(score["scored_rmse"]),
    )


def test_approx_audience_sizes_are_within_tolerance(runs):
    exact = [
        tuple(row.values())
        for row in run_sql(
            profiling_sql.EXACT_AUDIENCE_SIZES, runs.data_dir
        ).to_pylist()
    ]
    estimates = runs.rows("approx_audience_sizes")
    expected = {row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact}
    assert (
        len(estimates) == len(exact)
        and {row[:2]: row[2:] for row in estimates} == expected
    )


def test_approx_quantiles_are_within_rank_tolerance(runs):
    ratings = pd.DataFrame(runs.valid, columns=RATING_COLUMNS)
    measures = {"ts": ratings.ts} | {
        f"{entity}_{statistic}": ratings.groupby(f"{entity}_id").rating.agg(statistic)
        for entity in ("user", "movie")
        for statistic in ("count", "mean")
    }
    estimates = runs.rows("approx_profile_quantiles")
    assert len(estimates) == (25 if runs.valid else 0)
    for measure, percentile, n_values, estimate in estimates:
        values = sorted(measures[measure])
        rank = n_values * percentile / 100
        tolerance = 0.001 * n_values + 1
        assert n_values == len(values)
        assert values[max(math.floor(rank - tolerance), 1) - 1] <= estimate
        assert estimate <= values[min(math.ceil(rank + tolerance), n_values) - 1]


def test_approx_most_rated_movies_finds_all_heavy_hitters(runs):
    counts = Counter(movie_id for _, movie_id, _, _ in runs.valid)
    expected = [
        (movie_id, n, counts.total())
        for movie_id, n in counts.items()
        if 500 * n >= counts.total()
    ]
    assert sorted(runs.rows("approx_most_rated_movies")) == sorted(expected)


def test_penalty_search_matches_reference_coordinate_descent(runs):
    search_path = [PENALTIES]
    if runs.tables == "empty":
        assert runs.rows("per_effect_penalty_search") == [(0, *search_path[0], None)]
        return
    train, test, _ = brute_force.split_train_test_validation(
        brute_force.featured(runs.valid, runs.movies)
    )
    experiment = brute_force.Experiment(train, test)
    while len(search_path) < 2 or search_path[-1] != search_path[-2]:
        penalties = search_path[-1]
        for i in range(4):
            candidates = [
                (*penalties[:i], penalty, *penalties[i + 1 :])
                for penalty in brute_force.PENALTY_GRID
            ]
            penalties = min(
                candidates, key=lambda candidate: round(experiment.error(candidate), 12)
            )
        search_path.append(penalties)
    expected = [
        (iteration, *penalties, experiment.error(penalties))
        for iteration, penalties in enumerate(search_path)
    ]
    np.testing.assert_allclose(
        runs.rows("per_effect_penalty_search"), expected, atol=1e-12
    )


def test_joint_effects_satisfy_normal_equations(runs):
    if runs.tables == "empty":
        assert runs.rows("joint_effects") == []
        return
    ratings = pd.DataFrame(runs.valid, columns=RATING_COLUMNS)
    fitted = (
        runs.table("joint_effects")
        .to_pandas()
        .set_index(["term", "level_id"])
        .sort_index()
    )
    np.testing.assert_allclose(fitted.global_mean, ratings.rating.mean())
    for term, other_term, penalty in (("movie", "user", 2.25), ("user", "movie", 4.75)):
        residuals = (
            ratings.rating
            - ratings.rating.mean()
            - ratings[f"{other_term}_id"].map(fitted.effect[other_term])
        )
        groups = residuals.groupby(ratings[f"{term}_id"])
        assert fitted.n_ratings[term].to_dict() == groups.size().to_dict()
        np.testing.assert_allclose(
            fitted.effect[term],
            groups.sum() / (groups.size() + penalty),
            rtol=0,
            atol=1e-4,
        )


def test_tag_model_matches_ridge_solution(runs):
    actual = sorted(runs.rows("tag_linear_model"))
    assert (
        sorted(runs.outputs["tag_linear_model"].table("tag_model").read().collect())
        == actual
    )
    if runs.tables == "empty":
        assert actual == []
        return
    ratings = brute_force.featured(runs.valid, runs.movies)
    tag_sets = [set((row.genres or "").split("|")) - {""} for row in ratings]
    tags = sorted(set().union(*tag_sets))
    design_matrix = np.array(
        [[1.0, *(tag in tag_set for tag in tags)] for tag_set in tag_sets]
    )
    intercept, *coefficients = brute_force.solve_ridge(
        design_matrix, [row.rating for row in ratings], [0] + [4.75] * len(tags)
    )
    assert actual == [
        (
            tag,
            n,
            pytest.approx(coefficient, abs=1e-9),
            pytest.approx(intercept, abs=1e-9),
        )
        for tag, n, coefficient in zip(
            tags, design_matrix.sum(axis=0)[1:], coefficients
        )
    ]


def test_every_catalogue_movie_has_cold_start_prediction(runs):
    movie_ratings = defaultdict(list)
    for _, movie_id, rating, _ in runs.valid:
        movie_ratings[movie_id].append(rating)
    means = {
        movie_id: np.mean(movie_ratings[movie_id])
        for movie_id, _, _ in runs.movies
        if movie_ratings[movie_id]
    }
    actual = runs.rows("cold_start_movie_means")
    assert sorted(row[0] for row in actual) == sorted(movie[0] for movie in runs.movies)
    for movie_id, *stats, prediction in actual:
        baseline = np.mean(
            [mean for other_id, mean in means.items() if other_id % 5 != movie_id % 5]
        )
        assert stats == pytest.approx(
            [movie_id % 5, len(movie_ratings[movie_id]), means.get(movie_id), baseline]
        )
        assert 0.5 <= prediction <= 5
