"""Tests for storing ratings in buckets and fitting models on them without a shuffle."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfstar.models import fitting
from halfstar.models.effects import STANDARD_PENALTIES, TERMS
from halfstar.models.fitting import EffectsFitter, Variant, fit_effects
from halfstar.operators.buckets import BucketedRows
from halfstar.operators.joins import Lookup, attach
from tests.compare import assert_same_rows, row_multiset, collect_shuffle_stats
from tests.conftest import NO_BROADCAST

N_RATINGS = 90_000


def make_skewed_ratings(session):
    """Build skewed ratings where one user has a third of the rows and one movie has another third."""
    return session.range(0, N_RATINGS, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 7, nullif(pmod(hash(id), 3000), 5)) + 0L AS user_id",
        "IF(id % 3 = 1, 17, id % 200) AS movie_id",
        "nullif(string(movie_id % 5), '0') AS genres",
        "int(id % 11) AS years_after_release",
        "(1 + pmod(hash(id, 1), 10)) / 2 AS rating",
        "id AS ts",
    )


@pytest.fixture
def large(spark):
    """Return a session with broadcast joins disabled to simulate large lookup tables."""
    session = spark.newSession()
    for key, value in NO_BROADCAST.items():
        session.conf.set(key, value)
    return session


def test_bucketed_join_on_any_key_matches_plain_join_without_shuffling_ratings(
    spark, either_join
):
    ratings = make_skewed_ratings(spark)
    lookups = [
        Lookup.of(
            spark.range(2500).selectExpr(
                "nullif(int(id), 9) AS user_id", "id AS of_user"
            ),
            "user_id",
        ),
        Lookup.of(
            spark.range(10, 150).selectExpr("id AS movie_id", "id AS of_movie"),
            "movie_id",
        ),
        Lookup.of(
            ratings.groupBy("genres", "years_after_release").count(),
            "genres",
            "years_after_release",
        ),
    ]
    with BucketedRows.of(ratings, "user_id").joined(*lookups) as joined:
        assert not [
            columns
            for columns, _ in collect_shuffle_stats(joined)
            if "rating" in columns
        ]
        assert_same_rows(
            joined.toArrow(),
            attach(ratings, *lookups).select(*joined.columns).toArrow(),
        )


def test_buckets_are_balanced_despite_hot_key(large):
    users = Lookup.of(large.range(9).toDF("user_id"), "user_id")
    with BucketedRows.of(make_skewed_ratings(large), "user_id").joined(users) as joined:
        partition_sizes = [
            n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.42 * N_RATINGS


@pytest.mark.parametrize("terms", [TERMS, TERMS[::-1]], ids=["usual_order", "reversed"])
def test_fit_does_not_shuffle_ratings_when_broadcast_is_disabled(
    spark, large, monkeypatch, terms
):
    penalties = {term: STANDARD_PENALTIES[term] for term in terms}
    expected = fit_effects(make_skewed_ratings(spark), penalties).to_frame().toArrow()
    shuffles, original_grouped = [], fitting._grouped

    def grouped_spy(*args):
        shuffles.extend(collect_shuffle_stats(original_grouped(*args)))
        return original_grouped(*args)

    monkeypatch.setattr(fitting, "_grouped", grouped_spy)
    fitter = EffectsFitter(make_skewed_ratings(large), terms)
    original_conf = large.conf.getAll
    fitter.fit(Variant((penalty,) * 4) for penalty in (0.0, 1.0))
    assert_same_rows(fitter.fit_one(penalties).to_frame().toArrow(), expected)
    assert shuffles and all(
        "rating" not in columns and n_rows < N_RATINGS / 5
        for columns, n_rows in shuffles
    )
    assert large.conf.getAll == original_conf and large.catalog.listTables() == []


def test_stored_buckets_are_reused_across_sessions_until_input_changes(
    spark, large, output
):
    BucketedRows.read_or_build(
        output.table("by_user"), make_skewed_ratings(spark), "user_id", "first"
    )
    original_files = set(Path(output.root).rglob("*.parquet"))
    output.spark = large
    reloaded = BucketedRows.read_or_build(
        output.table("by_user"), make_skewed_ratings(large).limit(0), "user_id", "first"
    )
    with reloaded.joined(
        Lookup.of(
            large.range(3000).selectExpr("id AS user_id", "1 AS known"), "user_id"
        )
    ) as joined:
        assert not [
            columns
            for columns, _ in collect_shuffle_stats(joined)
            if "rating" in columns
        ]
        assert joined.where("known = 1 OR user_id IS NULL").count() == N_RATINGS
    assert set(Path(output.root).rglob("*.parquet")) == original_files
    subset = make_skewed_ratings(large).where("ts < 5")
    assert row_multiset(
        BucketedRows.read_or_build(
            output.table("by_user"), subset, "user_id", "second"
        ).rows
    ) == row_multiset(subset)


def test_incremental_rows_extend_buckets_without_rewriting_history(
    spark, large, output
):
    def extend_history(increment, fingerprint):
        history = BucketedRows.read_or_build(
            output.table("history"), ratings.limit(0), "user_id", "history"
        )
        return history.extended(output.table("later"), increment, fingerprint)

    ratings = make_skewed_ratings(large)
    is_new = "ts >= 70000 OR user_id <=> 11 OR movie_id = 3"
    BucketedRows.read_or_build(
        output.table("history"), ratings.where(f"NOT ({is_new})"), "user_id", "history"
    )
    output.spark = large
    large.conf.set("spark.sql.shuffle.partitions", "2")
    assert (
        extend_history(ratings.limit(0), "none yet").rows.count()
        == ratings.where(f"NOT ({is_new})").count()
    )
    combined = extend_history(
        ratings.where(is_new).withColumn("user_id", F.col("user_id").cast("int")), "all"
    )
    assert output.table("history").count_commits() == 1

    lookups = [
        Lookup.of(ratings.groupBy(key).count().toDF(key, f"of_{key}"), key)
        for key in ("user_id", "movie_id")
    ]
    with combined.joined(*lookups) as joined:
        assert not [
            columns
            for columns, _ in collect_shuffle_stats(joined)
            if "rating" in columns
        ]
        assert_same_rows(
            joined.toArrow(),
            attach(ratings, *lookups).select(*joined.columns).toArrow(),
        )
    expected = (
        fit_effects(make_skewed_ratings(spark), STANDARD_PENALTIES).to_frame().toArrow()
    )
    assert_same_rows(
        EffectsFitter(combined).fit_one(STANDARD_PENALTIES).to_frame().toArrow(),
        expected,
    )
