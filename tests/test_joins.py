from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from halfstar.operators.bloom import apply_bloom_filter
from halfstar.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    RepeatedJoin,
    anti_join,
    attach,
    get_broadcast_limit,
    matching_rows,
)
from halfstar.operators.ranking import get_top_rows, top_rows_per_group, with_position
from tests.compare import row_multiset, physical_plan, collect_shuffle_stats


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table where two thirds of the rows share one key."""
    return spark.range(0, 90_000, numPartitions=24).selectExpr(
        "IF(id % 3 > 0, 17, id % 5000) AS key"
    )


@pytest.fixture
def doubles(spark):
    return Lookup.of(
        spark.range(5000).selectExpr("id AS key", "2 * id AS value"), "key"
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", {("a", 1): 2, (None, 2): 1, ("c", None): 1}),
        ("inner", {("a", 1): 2, (None, 2): 1}),
        ("left_semi", {("a",): 2, (None,): 1}),
        ("left_anti", {("c",): 1}),
    ],
)
def test_lookup_join_is_null_safe_and_does_not_fan_out(
    frame, either_join, how, expected
):
    lookup = Lookup.of(
        frame([("a", 1), (None, 2), ("", 3)], "key STRING, value INT"), "key"
    )
    assert (
        row_multiset(
            attach(frame(zip(["a", "a", None, "c"]), "key STRING"), lookup, how=how)
        )
        == expected
    )


def test_broadcast_depends_on_measured_lookup_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    keys = session.range(10).toDF("key")
    small_lookup, large_lookup = (
        Lookup.of(keys.withColumn("text", F.lit("x" * length)), "key")
        for length in (10, 1000)
    )
    assert (large_lookup.n_rows, large_lookup.has_null_key) == (10, False)
    assert "BroadcastHashJoin" in physical_plan(attach(keys, small_lookup))
    assert "Broadcast" not in physical_plan(attach(keys, large_lookup))


@pytest.mark.parametrize(
    ("threshold", "limit"), [("-1", -8), ("64k", 2**19), ("10MB", 2**26), ("1g", 2**26)]
)
def test_broadcast_limit_scales_with_session_threshold_up_to_cap(
    spark, threshold, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert get_broadcast_limit(session) == limit


def test_small_fact_table_prefilters_large_lookup_to_avoid_shuffle(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "50k")
    large_lookup = Lookup.of(
        session.range(50_000).selectExpr("nullif(id, 0) AS key", "2 * id AS value"),
        "key",
    )
    joined = attach(
        session.range(-1, 2).selectExpr("nullif(id, 0) AS key"), large_lookup
    )
    assert (
        not large_lookup.fits_broadcast
        and "Exchange hashpartitioning" not in physical_plan(joined)
    )
    assert dict(joined.collect()) == {-1: None, None: 0, 1: 2}


def test_lookup_rejects_column_types_of_unknown_size(spark):
    with pytest.raises(TypeError, match="tags"):
        Lookup.of(spark.range(1).withColumn("tags", F.array(F.lit("a"))), "id")


def test_hot_key_is_distributed_across_partitions(skewed, doubles, no_broadcast):
    with RepeatedJoin(skewed) as facts:
        joined = facts.matching(doubles)
        assert joined.where("value = 2 * key").count() == joined.count() == 90_000
        assert (
            max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
            < 54_000
        )


def test_lookups_on_same_join_key_shuffle_fact_table_once(
    skewed, doubles, no_broadcast
):
    joined = attach(skewed, doubles, doubles.renamed(value="again"))
    assert physical_plan(joined).count("Exchange hashpartitioning") == 3
    assert joined.where("value = 2 * key AND again = value").count() == 90_000


def test_hot_key_matches_across_integer_types(skewed, doubles, no_broadcast):
    assert (
        attach(skewed.select(F.col("key").cast("int")), doubles, how="inner").count()
        == 90_000
    )


def test_repeated_join_shuffles_only_lookup(skewed, doubles, no_broadcast):
    with RepeatedJoin(skewed) as facts:
        assert physical_plan(facts.matching(doubles)).count("ENSURE_REQUIREMENTS") == 1


def test_anti_join_preserves_duplicates_and_matches_null_and_nan(frame, either_join):
    left = frame(
        [(1, None, 1.0), (2, 5, math.nan), (3, 5, 2.0), (3, 5, 2.0), (4, 6, -0.0)],
        "id INT, a INT, b DOUBLE",
    )
    right = frame(
        [(None, 1.0), (5, math.nan), (5, math.nan), (6, 0.0), (5, None)],
        "a INT, b DOUBLE",
    )
    assert row_multiset(anti_join(left, right)) == {(3, 5, 2.0): 2}


def test_history_is_prefiltered_before_shuffle_when_broadcast_is_disabled(
    spark, no_broadcast
):
    history = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 7, id) AS a", "double(IF(id % 3 = 0, 7, id) % 10) AS b"
    )
    batch = spark.range(-3000, 300_000, 100).selectExpr("int(id) AS a", "0D AS b")
    matches = matching_rows(history, Lookup.of(batch, "a", "b"))
    assert (
        matches.count() == 2000
        and max(n_rows for _, n_rows in collect_shuffle_stats(matches)) < 3100
    )
    assert row_multiset(anti_join(batch, history)) == row_multiset(
        batch.where("a < 0 OR a % 3 = 0")
    )


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(10**6, 0.003), (15_000, 0.05), (7000, 0.5), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_passing
):
    filtered = apply_bloom_filter(
        spark.range(110_000), spark.range(10_000), ["id"], 10_000, max_bytes
    )
    n_matches, n_false_positives = filtered.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert (
        n_matches == 10_000
        and most_passing / 10 <= n_false_positives / 100_000 <= most_passing
    )
    assert "Exchange hashpartitioning" not in physical_plan(filtered)


def test_bloom_filter_respects_type_coercion_and_collation(frame):
    df = frame([("01", 1, "A"), ("1", 2, "b")], "a STRING, b INT, c STRING")
    keys = frame([(1, 1, "a")], "a INT, b BIGINT, c STRING")
    df, keys = (
        side.withColumn("c", F.collate("c", "UTF8_LCASE")) for side in (df, keys)
    )
    assert apply_bloom_filter(df, keys, ["a", "b", "c"], 1, 1000).collect() == [
        ("01", 1, "A")
    ]
    assert apply_bloom_filter(df, keys.limit(0), ["b"], 0, 1000).collect() == []


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_top_rows_are_ranked_across_partitions_when_limit_exceeds_row_count(
    spark, ansi, adaptive
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert dict(get_top_rows(session.range(0, 8, 1, 4), 10, "id").collect()) == {
        value: value + 1 for value in range(8)
    }


def test_table_is_sampled_for_hot_keys_only_once(spark, skewed, doubles, no_broadcast):
    attach(skewed, doubles)
    previous_job_ids = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    attach(skewed, doubles.renamed(value="again"))
    assert (
        set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= previous_job_ids
    )


def test_top_rows_are_limited_before_shuffle(skewed):
    assert "Partial" in physical_plan(top_rows_per_group(skewed, ["key"], 10, "key"))


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = with_position(session.range(1000), F.desc("id"))
    assert numbered.rdd.getNumPartitions() > 1
    assert dict(numbered.collect()) == {value: 1000 - value for value in range(1000)}
