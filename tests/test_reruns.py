"""Tests that a rerun on changed input matches a fresh run or is rejected, and recomputes only what is needed."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfstar.models.effects import EffectsModel
from halfstar.plans import updating_sql
from halfstar.schemas import RATINGS
from halfstar.sources.archives import read_archive_files
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.outputs import InputMismatchError, OutputFolder
from halfstar.sources.sliced import SlicedTable
from halfstar.sources.versions import input_digest
from halfstar.workflows import promotion, study
from halfstar.workflows.maintenance import (
    CurrentRatings,
    MovieCatalogue,
    MovieTotals,
    RatingFeatures,
)
from tests.compare import assert_same_rows, row_multiset, run_sql
from tests.datasets import utc_datetime, build_zip
from tests.test_tables import failing

THROUGH_FEBRUARY = "received_at < TIMESTAMP '2024-03-01 00:00:00Z'"
SLICED = "month INT, value BIGINT"


def test_digest_depends_on_content_not_file_layout_or_row_order(
    spark, odd_dir, tmp_path
):
    ratings = read_input(spark, odd_dir, "ratings")
    ratings.repartition(3).write.parquet(str(tmp_path / "ratings.parquet"))
    assert input_digest(read_input(spark, str(tmp_path), "ratings")) == input_digest(
        ratings
    )
    variants = [
        ratings,
        ratings.where("user_id != 7"),
        ratings.withColumn("rating", F.lit(1.0)),
        ratings.union(ratings),
        ratings.toDF("movie_id", "user_id", "rating", "ts"),
        ratings.limit(0),
    ]
    assert len(set(map(input_digest, variants))) == len(variants)
    assert input_digest(*variants[:2]) != input_digest(*variants[1::-1])


@pytest.mark.parametrize(
    ("schema", "one", "other"),
    [
        ("a INT, b INT", (1, None), (None, 1)),
        ("a ARRAY<INT>, b MAP<INT, INT>", ([1, None], {1: 1}), ([None, 1], {1: 1})),
        (
            "a ARRAY<TIMESTAMP>",
            ([utc_datetime(1.000001)],),
            ([utc_datetime(1.000002)],),
        ),
    ],
)
def test_digest_distinguishes_nearly_identical_rows(frame, schema, one, other):
    assert input_digest(frame([one], schema)) != input_digest(frame([other], schema))


def test_retraining_on_filtered_then_full_feed_matches_fresh_run(
    spark, odd_dir, output
):
    table_names = "ratings", "movies", "rating_feed", "movie_updates"
    ratings, movies, feed, updates = (
        read_input(spark, odd_dir, name) for name in table_names
    )
    runs = (
        (feed.where(THROUGH_FEBRUARY), output),
        (feed, output),
        (feed, OutputFolder(spark)),
    )
    initial, resumed, fresh = (
        promotion.retrain_and_promote(
            ratings, movies, events, updates, folder
        ).toArrow()
        for events, folder in runs
    )
    assert_same_rows(resumed, fresh)
    assert max(initial["n_fit"].to_pylist()) < max(fresh["n_fit"].to_pylist())
    assert [
        output.table(f"models/{name}").count_commits()
        for name in ("deployed", "retrained")
    ] == [1, 2]


def test_deployed_model_is_refitted_only_when_valid_history_changes(
    spark, empty_dir, frame, output
):
    other_inputs = [
        read_input(spark, empty_dir, name)
        for name in ("movies", "rating_feed", "movie_updates")
    ]
    for ratings, n_fits, expected_mean in (
        ([4.0], 1, 4.0),
        ([4.0, 99.0], 1, 4.0),
        ([2.0], 2, 2.0),
    ):
        promotion.retrain_and_promote(
            frame([(1, 1, rating, 9) for rating in ratings], RATINGS),
            *other_inputs,
            output,
        )
        assert output.table("models/deployed").count_commits() == n_fits
        assert (
            EffectsModel.load(output.table(promotion.CURRENT_MODEL)).mean
            == expected_mean
        )


def test_study_rerun_rejects_filtered_or_modified_input(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(study, "_study", lambda *_: "studied")
    ratings = read_input(spark, odd_dir, "ratings")
    movies = read_input(spark, odd_dir, "movies")
    recent = ratings.where("ts > 1450000000")
    assert [
        study.run_study_from_ratings(df, movies, output)
        for df in (recent, recent.repartition(2))
    ] == ["studied"] * 2
    for inputs in (
        (ratings, movies),
        (recent.withColumn("rating", F.lit(3.0)), movies),
        (recent, movies.limit(5)),
    ):
        with pytest.raises(ValueError, match="other input"):
            study.run_study_from_ratings(*inputs, output)


def test_refresh_atomically_rebuilds_only_changed_partitions(frame, output):
    processed_months = []

    def negate_positive_values(df):
        processed_months.append({row.month for row in df.collect()})
        return df.where("value > 0").withColumn("value", -F.col("value"))

    def refresh(rows, transform=negate_positive_values, made_with=""):
        table = SlicedTable(output.table("months"), "month")
        actions = dict(
            table.refresh(frame(rows, SLICED), transform, made_with).collect()
        )
        assert row_multiset(table.read()) == Counter(
            (month, -value) for month, value in rows if value > 0
        )
        return actions

    initial = [(1, 1), (1, 2), (2, 3), (-3, 4), (4, 5), (6, 0)]
    updated = [(1, 2), (1, 1), (2, 3), (2, 3), (-3, 9), (5, 6), (6, 0)]
    assert refresh([]) == {} and set(refresh(initial).values()) == {"added"}
    with pytest.raises(Exception, match="stopped by the test"):
        refresh(updated, failing)
    assert set(refresh(initial).values()) == {"kept"}
    assert refresh(updated) == {
        1: "kept",
        2: "rebuilt",
        -3: "rebuilt",
        4: "removed",
        5: "added",
        6: "kept",
    }
    assert processed_months[-1] == {2, -3, 5}
    assert refresh(updated[:2])[2] == "removed" and refresh(
        updated[:2], made_with="other rules"
    ) == {1: "rebuilt"}
    with pytest.raises(ValueError, match="never null"):
        refresh([(None, 1)])


def test_late_rating_rewrites_only_its_monthly_feature_partition(
    spark, odd_dir, frame, output
):
    history = read_valid(spark, odd_dir)
    movies = read_input(spark, odd_dir, "movies")
    updated_history = history.union(
        frame([(1, 17, 4.0, 1_500_000_000)], history.schema)
    )
    features = RatingFeatures(output.table("features"))
    fresh_features = RatingFeatures(output.table("fresh"))
    features.start_from(history, movies)
    old_files = set(Path(output.root).rglob("*.parquet"))
    assert features.refresh(updated_history, movies).where(
        "action != 'kept'"
    ).collect() == [(201707, "rebuilt")]
    assert {
        path.parent.name
        for path in set(Path(output.root).rglob("*.parquet")) - old_files
    } == {"slice=201707"}
    fresh_features.start_from(updated_history, movies)
    assert row_multiset(features.read()) == row_multiset(fresh_features.read())


def make_corrupted_history(spark, data_dir):
    """Build a synthetic history with missing users, wrong ratings, future timestamps and extra user-movie pairs."""
    history = read_valid(spark, data_dir)
    corrupt_exprs = (
        "IF(user_id % 3 = 1, 0.5D, rating) AS rating",
        "IF(movie_id % 2 = 1, 4000000000, ts) AS ts",
    )
    extra_rows = history.where("user_id % 5 = 0").withColumn(
        "movie_id", F.lit(-9).cast("bigint")
    )
    return (
        history.where("user_id % 3 != 0")
        .selectExpr("user_id", "movie_id", *corrupt_exprs)
        .unionByName(extra_rows)
    )


def test_rebase_atomically_rewrites_only_changed_keys(spark, frame, output):
    schema = "key INT, base STRING, merged INT"
    table = KeyedTable(output.table("keyed"), ["key"])
    table.rebase(
        frame([(key, "old", None) for key in range(50)], schema), ["base"], "first"
    )
    table.upsert(frame([(0, "old", 10), (1, "old", 11), (2, "old", 12)], schema))
    new_base = frame(
        [(1, "new", None), *((key, "old", None) for key in range(2, 51))], schema
    )
    with pytest.raises(Exception, match="stopped by the test"):
        table.rebase(failing(new_base), ["base"], "second")
    assert table.table.holds("first")
    for df in (new_base, failing(new_base)):
        table.rebase(df, ["base"], "second")
    written = spark.read.parquet(table.table.current_folders()[-1]).select(
        "key", "base", "merged"
    )
    assert row_multiset(written) == Counter(
        [(0, None, 10), (1, "new", 11), (50, "old", None)]
    )
    unchanged_rows = Counter(
        [(2, "old", 12), *((key, "old", None) for key in range(3, 50))]
    )
    assert row_multiset(table.read()) == row_multiset(written) + unchanged_rows


def test_current_ratings_reflect_corrected_history_without_replaying_events(
    spark, odd_dir, output
):
    current = CurrentRatings(output.table("current"))
    current.start_from(make_corrupted_history(spark, odd_dir))
    current.merge(read_valid(spark, odd_dir, "rating_feed"))
    extra_keys = current.read().where("movie_id = -9").select("user_id", "movie_id")
    current.start_from(read_valid(spark, odd_dir))
    assert_same_rows(
        current.read().toArrow(), run_sql(updating_sql.UPSERT_LATEST_RATINGS, odd_dir)
    )
    assert set(
        row_multiset(current.attach_to(extra_keys).select("current_rating", "rated_at"))
    ) == {(None, None)}


def test_catalogue_reflects_corrected_movies_without_replaying_updates(
    spark, odd_dir, frame, output
):
    catalogue = MovieCatalogue(output.table("catalogue"))
    movies = read_input(spark, odd_dir, "movies")
    swapped = movies.where("movie_id % 3 != 0").selectExpr(
        "movie_id", "genres AS title", "title AS genres"
    )
    catalogue.start_from(swapped.union(frame([(-9, "Surplus", None)], swapped.schema)))
    catalogue.merge(read_input(spark, odd_dir, "movie_updates"))
    catalogue.start_from(movies)
    assert_same_rows(
        catalogue.read().toArrow(), run_sql(updating_sql.MERGE_MOVIE_UPDATES, odd_dir)
    )


def test_movie_totals_preserve_batches_when_history_is_replaced(spark, odd_dir, output):
    totals = MovieTotals(output.table("totals"))
    totals.start_from(make_corrupted_history(spark, odd_dir))
    totals.add_batch(read_valid(spark, odd_dir, "rating_feed").distinct(), "feed")
    totals.replace_history(read_valid(spark, odd_dir))
    assert_same_rows(
        totals.effects().toArrow(), run_sql(updating_sql.REFRESH_MOVIE_EFFECTS, odd_dir)
    )


@pytest.mark.parametrize("is_zipped", [False, True])
def test_study_identifies_files_by_content_not_path_size_or_mtime(
    spark, tmp_path, output, monkeypatch, is_zipped
):
    def write_files_and_run_study(folder, files, modified_at):
        folder.mkdir(exist_ok=True)
        for name, content in files.items():
            (folder / name).write_bytes(content)
            os.utime(folder / name, (modified_at, modified_at))
        if is_zipped:
            return study.run_study_from_archives(
                read_archive_files(spark, folder), output
            )
        return study.run_study_from_text_files(str(folder), output)

    def build_export(rating, titles):
        members = {
            "ratings.dat": f"1::1::{rating}::9\n",
            "movies.dat": "".join(f"1::{title}::A\n" for title in titles),
        }
        return (
            {"all.zip": build_zip(members)}
            if is_zipped
            else {name: text.encode() for name, text in members.items()}
        )

    def interrupt_study(*_):
        raise InterruptedError

    monkeypatch.setattr(study, "_study_loaded", interrupt_study)
    original_files = build_export(4, "XY")
    for folder, modified_at in (("original", 1000), ("copy", 2000)):
        with pytest.raises(InterruptedError):
            write_files_and_run_study(tmp_path / folder, original_files, modified_at)
    for modified_files in (build_export(5, "XY"), build_export(4, "YX")):
        with pytest.raises(InputMismatchError):
            write_files_and_run_study(tmp_path / "original", modified_files, 1000)
