from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators.coverage import filter_covered_rows, repair_coverage
from halfstar.operators.splits import (
    TEST,
    Holdout,
    stratified_split,
    compute_stratum_edges,
)
from halfstar.plans.splitting import three_way_split
from halfstar.schemas import RATING_COLUMNS, RATINGS
from halfstar.workflows.ingest import INVALID_RATINGS
from halfstar.workflows.study import SPLITS, split_for_modelling
from tests import brute_force
from tests.compare import row_multiset, physical_plan
from tests.datasets import read_rows


@pytest.mark.parametrize(
    ("counts", "edges"),
    [
        ({}, []),
        ({3.0: 9}, []),
        ({1.0: 1, 5.0: 1}, [2, 3, 4]),
        ({1.0: 1, 4.0: 8, 5.0: 1}, [4]),
        ({1.0: 9, 2.0: 1}, []),
    ],
)
def test_stratum_edges_are_distinct_quartiles(counts, edges):
    assert compute_stratum_edges(counts) == edges


def test_holdout_quota_is_exact():
    assert [Holdout(1, 0.07).quota(n) for n in (0, 1, 100, 101)] == [0, 1, 7, 8]
    with pytest.raises(ValueError, match="between 0 and 1"):
        Holdout(1, 1.0)


def test_empty_strata_do_not_shift_stratum_ids(frame):
    split_df = stratified_split(frame([(1, 1, 1.0, 1), (2, 2, 5.0, 2)], RATINGS), TEST)
    assert row_multiset(split_df.select("rating", "stratum", "held_out")) == {
        (1.0, 1, True): 1,
        (5.0, 4, True): 1,
    }


def test_large_duplicate_group_is_split_exactly_without_shuffle(spark):
    duplicates = spark.range(50_001).selectExpr(
        "1L AS user_id", "2L AS movie_id", "3D AS rating", "4L AS ts"
    )
    split_df = stratified_split(duplicates, TEST)
    assert row_multiset(split_df.groupBy("held_out").count()) == {
        (True, 10_001): 1,
        (False, 40_000): 1,
    }
    assert "Exchange" not in physical_plan(split_df)


def test_split_matches_reference_when_duplicates_skew_cutoff(spark):
    ratings = spark.range(120_000).select(F.greatest("id", F.lit(50_000)).alias("id"))
    ratings = ratings.selectExpr(
        "id AS user_id",
        "id % 50 AS movie_id",
        "IF(id % 7 = 0, 2D, 4D) AS rating",
        "9L AS ts",
    )
    holdout_df = (
        stratified_split(ratings, TEST).where("held_out").select(*RATING_COLUMNS)
    )
    assert row_multiset(holdout_df) == Counter(
        brute_force.draw(list(row_multiset(ratings).elements()), 755, 5)[1]
    )


def test_three_way_split_ignores_row_order_and_partitioning(frame, odd_dir):
    ratings = brute_force.valid(read_rows(odd_dir, "ratings"))
    movies = read_rows(odd_dir, "movies")
    splits = zip(
        ("train", "test", "validation"),
        brute_force.split_train_test_validation(brute_force.featured(ratings, movies)),
    )
    shuffled = frame(ratings[::-1], RATINGS).repartition(7, "rating")
    labelled = split_for_modelling(
        shuffled, frame(movies, "movie_id BIGINT, title STRING, genres STRING")
    )
    assert row_multiset(labelled) == Counter(
        (*row, split) for split, rows in splits for row in rows
    )


def test_output_is_partitioned_by_split_without_losing_rows(spark, odd_dir, output):
    labelled = three_way_split(spark, odd_dir, output.root)
    (folder,) = output.table(SPLITS).current_folders()
    assert row_multiset(spark.read.parquet(f"{folder}/split=test")) == row_multiset(
        labelled.where("split = 'test'").drop("split")
    )
    assert labelled.count() + output.table(INVALID_RATINGS).read().count() == len(
        read_rows(odd_dir, "ratings")
    )


def test_coverage_checks_each_key_separately_in_one_pass(frame, either_join):
    train = [(1, 10), (2, 20), (None, 20)]
    covered = [(1, 20), (None, 10)]
    uncovered = [(3, 10), (3, 10), (1, 30), (2, None)]
    rows = (
        [(*row, False) for row in train]
        + [(*row, True) for row in covered + uncovered]
        + [(3, 30, None)]
    )
    split_df = frame(rows, "user_id INT, movie_id INT, held_out BOOLEAN")
    expected = (
        [(*row, False) for row in train + uncovered]
        + [(*row, True) for row in covered]
        + [(3, 30, None)]
    )
    assert row_multiset(repair_coverage(split_df, ["user_id", "movie_id"])) == Counter(
        expected
    )
    covered_df = filter_covered_rows(
        split_df.where("held_out"),
        split_df.where("NOT held_out"),
        ["user_id", "movie_id"],
    )
    assert row_multiset(covered_df.drop("held_out")) == Counter(covered)
