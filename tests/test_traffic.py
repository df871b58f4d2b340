"""Tests for model shuffles and disk usage when tables exceed the broadcast limit, using synthetic ratings."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from halfstar.models import content, diagnostics, evaluation
from halfstar.models.effects import GENRES, MOVIE, USER
from halfstar.models.fitting import fit_effects, create_fitter
from halfstar.models.hit_rates import compute_hit_rates
from halfstar.models.least_squares import fit_joint_effects
from halfstar.models.orders import compare_orders
from halfstar.operators.buckets import BucketedRows
from halfstar.operators.features import build_model_catalogue
from halfstar.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, attach
from halfstar.plans.registry import all_jobs
from halfstar.sources.outputs import OutputFolder
from halfstar.workflows.promotion import retrain_and_promote
from tests.compare import assert_same_rows, physical_plan, collect_shuffle_stats
from tests.conftest import NO_BROADCAST

N_RATINGS = 30_000


def make_skewed_ratings(session):
    """Generate three years of ratings for 150 movies and 1,000 users, with a third of the rows from one user."""
    return session.range(0, N_RATINGS, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 7, pmod(hash(id), 1000)) + 0L AS user_id",
        "pmod(xxhash64(id), 150) AS movie_id",
        "(1 + pmod(hash(id, 1), 6) + user_id % 3 * (movie_id % 3)) / 2 AS rating",
        "1263000000 + 3000 * id AS ts",
    )


def make_catalogue(session):
    columns = (
        "id AS movie_id",
        "concat('Film (', 2000 + id % 2, ')') AS title",
        "concat('A|', id % 3) AS genres",
    )
    return build_model_catalogue(session.range(140).selectExpr(*columns))


@pytest.fixture
def large(spark):
    """Return a session that simulates large tables by limiting broadcasts to a few dozen rows."""
    session = spark.newSession()
    for key, value in (NO_BROADCAST | {BROADCAST_LIMIT_SETTING: "3000"}).items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def shuffles(large, monkeypatch):
    """Record each shuffle's columns and row count for checkpoints, collects and writes in the `large` session."""
    shuffle_stats = []
    dataframe_cls = type(large.range(0))

    def track_shuffles(action):
        def wrapper(df):
            if df.sparkSession is large:
                shuffle_stats.extend(collect_shuffle_stats(df.select("*")))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, track_shuffles(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(track_shuffles(dataframe_cls.write.fget))
    )
    return shuffle_stats


@pytest.fixture
def times_shuffled(spark, large, shuffles):
    """Return a function that counts a job's ratings shuffles in `large` and checks its output against `spark`."""

    def count_shuffles(job):
        expected, actual = (
            job(make_skewed_ratings(session), make_catalogue(session))
            for session in (spark, large)
        )
        assert_same_rows(actual.toArrow(), expected.toArrow())
        return sum(
            n_rows > N_RATINGS / 2
            for _, n_rows in [*shuffles, *collect_shuffle_stats(actual.select("*"))]
        )

    return count_shuffles


@pytest.fixture
def shuffle_bytes_left(spark):
    """Return a function that sums the sizes of shuffle files created since its last call and still on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    seen = set()

    def measure_new_bytes():
        new_files = {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        } - seen
        seen.update(new_files)
        return sum(map(size_if_there, new_files))

    return measure_new_bytes


def size_if_there(path):
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0


@pytest.mark.parametrize("common_width", [1, 900])
def test_hot_keys_are_broadcast_only_within_size_limit(large, common_width):
    df = large.range(9000).selectExpr(
        "id AS user_id", "nullif(IF(id % 2 = 0, id % 20, id), 0) AS movie_id"
    )
    text_expr = f"repeat('x', IF(id < 20, {common_width}, 1)) AS text"
    lookup = Lookup.of(
        large.range(8000).selectExpr("nullif(id, 0) AS movie_id", text_expr), "movie_id"
    )
    with BucketedRows.of(df, "user_id").joined(lookup) as joined:
        assert ("BroadcastHashJoin" in physical_plan(joined)) == (common_width == 1)
        assert_same_rows(
            joined.toArrow(), attach(df, lookup).select(*joined.columns).toArrow()
        )


def test_large_catalogue_join_does_not_reshuffle_ratings(times_shuffled):
    assert (
        times_shuffled(
            lambda ratings, catalogue: fit_effects(
                ratings, catalogue=catalogue
            ).to_frame()
        )
        == 1
    )


def test_compare_orders_shuffles_ratings_once(times_shuffled):
    def compute_errors(ratings, catalogue):
        orders = [(MOVIE, USER, GENRES), (USER, GENRES, MOVIE), (GENRES, USER)]
        return compare_orders(
            ratings, ratings.where("ts < 1270000000"), orders, catalogue=catalogue
        )

    assert times_shuffled(compute_errors) == 1


def test_term_covariances_do_not_reshuffle_ratings(times_shuffled):
    def compute_covariances(ratings, catalogue):
        fitter = create_fitter(ratings, catalogue=catalogue)
        return diagnostics.compute_term_covariances(fitter, fit_effects(fitter))

    assert times_shuffled(compute_covariances) == 1


def test_backtest_scoring_does_not_reshuffle_ratings(times_shuffled):
    assert times_shuffled(evaluation.backtest_by_year) == 1


@pytest.mark.parametrize(
    "job",
    [
        "plain_effects",
        "regularized_effects",
    ],
)
def test_job_prunes_columns_and_avoids_shuffle_before_bucketing(
    spark, no_broadcast, odd_dir, job
):
    with patch.object(
        BucketedRows, "of", side_effect=InterruptedError
    ) as mock_of, pytest.raises(InterruptedError):
        all_jobs()[job](spark, odd_dir)
    df = mock_of.call_args.args[0]
    assert df.columns == [
        "user_id",
        "movie_id",
        "rating",
        "rating_year",
    ] and "Exchange" not in physical_plan(df)


def test_hit_rates_shuffle_only_candidate_hits(times_shuffled):
    def compute_rates(ratings, _):
        columns = (
            "id DIV 10 AS user_id",
            "int(id % 10 + 1) AS position",
            "id % 150 AS movie_id",
        )
        recs = ratings.sparkSession.range(N_RATINGS).selectExpr(*columns)
        return compute_hit_rates(
            {"any": recs},
            recs.where("user_id % 20 = 0 AND position = 3").drop("position"),
            10,
        )

    assert times_shuffled(compute_rates) == 0


def test_user_tag_effects_are_aggregated_without_reshuffling_ratings(
    times_shuffled, shuffles
):
    def compute_tag_effects(ratings, catalogue):
        fitter = create_fitter(ratings, catalogue=catalogue)
        with fitter.predicted(fit_effects(fitter)) as predictions:
            effects = fitter.totals(
                predictions,
                USER.key,
                lambda df, by: content.compute_user_tag_effects(df, by=by),
            )
            return effects.checkpoint()

    assert times_shuffled(compute_tag_effects) == 1
    assert max(n_rows for columns, n_rows in shuffles if "tag" in columns) <= 3 * 4


def test_joint_fit_shuffles_ratings_once(times_shuffled):
    assert times_shuffled(lambda ratings, _: fit_joint_effects(ratings)) == 1


@pytest.mark.parametrize(
    "n_genres", [3, 140], ids=["few_genres", "genres_beyond_a_broadcast"]
)
def test_deployed_and_retrained_models_share_one_history_shuffle(
    times_shuffled, n_genres
):
    def compare_models(ratings, _):
        session = ratings.sparkSession
        columns = (
            "id AS movie_id",
            "'Film (2001)' AS title",
            f"string(id % {n_genres}) AS genres",
        )
        changes = (
            "'Film (1990)' AS title",
            "'New' AS genres",
            "id < 5 AS withdrawn",
            "timestamp(id) AS updated_at",
        )
        updates = session.range(40).selectExpr(
            "id AS update_id", "id AS movie_id", *changes
        )
        # Offset the IDs so the feed includes some new users and movies.
        events = (
            "user_id + 500 AS user_id",
            "movie_id + 20 AS movie_id",
            "rating",
            "ts",
            "timestamp(ts) AS received_at",
        )
        feed = ratings.where("ts < 1269000000").selectExpr("ts AS event_id", *events)
        movies = session.range(140).selectExpr(*columns)
        return retrain_and_promote(
            ratings, movies, feed, updates, OutputFolder(session)
        )

    assert times_shuffled(compare_models) == 1


def test_repeated_strings_add_little_shuffle_overhead_to_replicated_lookup(
    large, shuffle_bytes_left
):
    df = large.range(90_000).selectExpr("id AS user_id", "id % 30000 AS movie_id")
    buckets = BucketedRows.of(df, "user_id")
    shuffle_sizes = []
    for expr in ("''", "''", "sha2(string(pmod(hash(id), 500)), 512)"):
        movies = (
            large.range(30_000)
            .selectExpr("id AS movie_id", f"{expr} AS genres")
            .sortWithinPartitions("genres")
        )
        lookup = Lookup.of(movies, "movie_id")
        shuffle_bytes_left()
        with buckets.joined(lookup) as joined:
            shuffle_sizes.append(shuffle_bytes_left())
            assert (
                joined.withColumnRenamed("movie_id", "id")
                .where(f"genres = {expr}")
                .count()
                == 90_000
            )
    # Discard the first measurement: that join also computes the key-to-bucket routing.
    _, baseline_bytes, bytes_with_strings = shuffle_sizes
    assert bytes_with_strings < 2.5 * baseline_bytes


def test_batch_prediction_shuffles_only_required_model_rows(spark, large, shuffles):
    def predict_batch(session):
        ratings = make_skewed_ratings(session)
        catalogue = make_catalogue(session)
        history = ratings.selectExpr(
            "nullif(ts DIV 3000 % 10000, 0) AS user_id", "movie_id", "rating", "ts"
        )
        model = fit_effects(history, catalogue=catalogue)
        # The batch has too many users to broadcast and includes null and unknown user IDs.
        columns = (
            "nullif(40 * id, 0) AS user_id",
            "id % 160 AS movie_id",
            "1300000000L AS ts",
        )
        shuffles.clear()
        predictions = model.predict(session.range(300).selectExpr(*columns), catalogue)
        return predictions.select(*sorted(predictions.columns))

    expected = predict_batch(spark)
    actual = predict_batch(large)
    assert (
        max(n_rows for _, n_rows in [*shuffles, *collect_shuffle_stats(actual)]) <= 300
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())
