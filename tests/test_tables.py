"""Tests for output tables and tables maintained by incremental merges."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from halfstar.plans import updating
from halfstar.schemas import INPUT_TABLES, MOVIES, RATINGS
from halfstar.sources import keyed, outputs
from halfstar.sources.inputs import read_valid
from halfstar.sources.keyed import PAGE_ROWS, KeyedTable
from halfstar.sources.outputs import MAX_PARTS, Part, count_parts_to_compact
from halfstar.workflows.maintenance import CurrentRatings, MovieCatalogue, MovieTotals
from tests.compare import assert_same_rows, row_multiset, count_scanned_rows
from tests.datasets import utc_datetime

EVENTS = f"event_id BIGINT, {RATINGS}"


def failing(rows):
    """Wrap a DataFrame so that evaluating it causes a task failure."""
    return rows.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "stopped by the test").isNull()
    )


def test_failed_write_preserves_previous_table_version(spark, output):
    first_version = output.publish("numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        output.publish("numbers", failing(spark.range(9)))
    assert output.table("numbers").read().count() == 3
    output.publish("numbers", spark.range(5))
    assert (first_version.count(), output.table("numbers").read().count()) == (3, 5)


def test_write_preserves_unrelated_files(spark, output):
    note = Path(output.path("numbers"), "notes.txt")
    note.parent.mkdir(parents=True)
    note.write_text("mine")
    assert output.publish("numbers", spark.range(3)).count() == 3
    assert note.read_text() == "mine"


def test_reading_missing_table_raises_or_returns_empty(output):
    with pytest.raises(FileNotFoundError, match="nothing"):
        output.table("nothing").read()
    assert output.table("nothing", "id BIGINT").read_or_empty().collect() == []


def test_add_batch_is_idempotent(spark, output):
    for batch_id in (1, 11, 1):
        output.table("log").add_batch(spark.range(2), batch_id)
    assert row_multiset(output.table("log").read()) == {(0,): 2, (1,): 2}


def test_batch_compaction_does_not_lose_or_duplicate_rows(spark, output):
    for batch_id in (0, 1, 2, 2, 3, 4):
        output.table("log").add_batch(
            spark.range(batch_id, batch_id + 1, 1, 1), batch_id, max_parts=2
        )
    assert row_multiset(output.table("log").read()) == row_multiset(spark.range(5))
    assert len(output.table("log").current_folders()) <= 2


def test_write_amplification_stays_bounded_over_many_batches():
    parts, bytes_rewritten = [Part("bulk", 10**6)], 0
    for batch_id in range(10_000):
        parts.append(Part(str(batch_id), 1))
        if n_to_compact := count_parts_to_compact(parts, MAX_PARTS):
            parts[-n_to_compact:] = [
                Part("joined", sum(part.n_bytes for part in parts[-n_to_compact:]))
            ]
            bytes_rewritten += parts[-1].n_bytes
        assert len(parts) <= MAX_PARTS
    assert parts[0].folder == "bulk" and bytes_rewritten < 15 * 10_000


def test_latest_commit_lookup_uses_few_filesystem_calls(spark, output):
    table = output.table("log")
    for batch_id in range(200):
        table.commit(last_batch=batch_id)
    for reader, max_calls in ((table, 1), (output.table("log"), 30)):
        with patch.object(
            outputs, "path_exists", wraps=outputs.path_exists
        ) as spy_path_exists:
            assert reader.has_batch(199)
        assert spy_path_exists.call_count <= max_calls and not reader.has_batch(200)


def test_totals_are_correct_after_compaction_and_replayed_batches(frame, output):
    totals = KeyedTable(output.table("totals"), ["key"], max_parts=2)
    for batch_id in (1, 2, 3, 1, 4, 4):
        totals.add_totals(
            frame([(0, 1), (0, 1), (batch_id, 5)], "key INT, n BIGINT"), batch_id
        )
    assert sorted(totals.read().collect()) == [(0, 8), (1, 5), (2, 5), (3, 5), (4, 5)]
    assert (
        max(
            Counter(
                bucket
                for part in totals.table.last_commit().parts
                for bucket in part.buckets
            ).values()
        )
        == 2
    )


def test_small_merge_reads_and_rewrites_only_affected_bucket(spark, frame, output):
    totals = KeyedTable(output.table("totals"), ["key"], max_parts=1, n_buckets=8)
    totals.initialise(lambda: spark.range(400).selectExpr("id AS key", "1L AS n"))
    totals.add_totals(frame([(7, 1)], "key BIGINT, n BIGINT"), 1)
    base_part, rewritten_part = totals.table.last_commit().parts
    assert (len(base_part.buckets), len(rewritten_part.buckets)) == (7, 1)

    # Corrupt the other buckets so that reading any of them fails.
    files = {
        path: path.read_bytes()
        for path in Path(totals.table.path_of(base_part)).rglob("*.parquet")
    }
    for path in files:
        path.write_bytes(b"damaged by the test")
    totals.add_totals(frame([(7, 1)], "key BIGINT, n BIGINT"), 2)
    for path, content in files.items():
        path.write_bytes(content)
    assert dict(totals.read().collect()) == dict.fromkeys(range(400), 1) | {7: 3}


@pytest.fixture
def scanned(monkeypatch) -> list[int]:
    """Record the number of rows read by each keyed-table scan during batch lookups."""
    counts = []
    original_matching_rows = keyed.matching_rows

    def spy_matching_rows(rows, lookup_keys):
        counts.append(count_scanned_rows(rows))
        return original_matching_rows(rows, lookup_keys)

    monkeypatch.setattr(keyed, "matching_rows", spy_matching_rows)
    return counts


def test_sparse_merge_scans_similar_row_count_on_10x_larger_table(
    spark, output, scanned
):
    for n_rows in (400_000, 4_000_000):
        totals = KeyedTable(output.table(f"totals_{n_rows}"), ["key"], n_buckets=8)
        totals.initialise(
            lambda: spark.range(n_rows).selectExpr("id AS key", "id AS n")
        )
        batch = spark.range(0, n_rows, n_rows // 1000).selectExpr(
            "id AS key", "1L AS n"
        )
        totals.add_totals(batch, 1)
        assert dict(totals.read().groupBy(F.expr("n - key")).count().collect()) == {
            0: n_rows - 1000,
            1: 1000,
        }
    n_scanned_small, n_scanned_large = scanned
    assert 1000 <= n_scanned_large <= min(1.3 * n_scanned_small, 1000 * PAGE_ROWS)


def test_lookup_with_page_skipping_returns_latest_values(
    spark, frame, output, scanned, monkeypatch, either_join
):
    def make_rows(ids, value):
        return ids.selectExpr(
            "concat('k', id % 7) AS name",
            "date_from_unix_date(int(id)) AS day",
            f"{value} AS value",
        )

    monkeypatch.setattr(keyed, "_KEYS_PER_SCAN", 150)
    original_conf = spark.conf.getAll
    table = KeyedTable(output.table("days"), ["name", "day"], n_buckets=3)
    for step, value in ((1, "1"), (2, "2"), (3, "int(NULL)")):
        table.upsert(make_rows(spark.range(0, 90_000, step), value))
    lookup_keys = make_rows(spark.range(-401, 90_000, 401), 0)
    result = table.look_up(
        lookup_keys.union(lookup_keys).union(
            frame([(None, None, 0)], lookup_keys.schema.toNullable())
        )
    )
    assert row_multiset(result.rows) == row_multiset(
        make_rows(spark.range(0, 90_000, 401), "IF(id % 3 = 0, NULL, 2 - id % 2)")
    )
    assert sum(scanned) <= 3 * 226 * PAGE_ROWS and spark.conf.getAll == original_conf


def test_lookup_returns_same_rows_when_keys_exceed_pushdown_limit(
    spark, output, scanned, monkeypatch
):
    table = KeyedTable(output.table("numbers"), ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "-id AS value"))
    pushdown_rows = row_multiset(table.look_up(spark.range(0, 50_000, 999)).rows)
    monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", 10)
    assert (
        row_multiset(table.look_up(spark.range(0, 50_000, 999)).rows) == pushdown_rows
        and len(pushdown_rows) == 51
    )
    assert (
        scanned[0] < scanned[1] == 50_000 and table.look_up(spark.range(0)).n_rows == 0
    )


def test_upsert_can_set_value_to_null(frame, output):
    table = KeyedTable(output.table("names"), ["key"])
    for name in ("first", "second", None):
        table.upsert(frame([(1, name)], "key INT, name STRING"))
    assert table.read().collect() == [(1, None)]


def test_current_ratings_handle_out_of_order_events_replays_and_failed_merges(
    frame, output
):
    current = CurrentRatings(output.table("current"))
    current.start_from(
        frame(
            [(1, 1, 2.0, 50), (1, 1, 3.0, 50), (1, 2, 5.0, 50), (1, 3, 1.0, 2**32 - 1)],
            RATINGS,
        )
    )
    rows_before = row_multiset(current.read())
    early_events = frame([(9, 1, 2, 1.0, 50), (7, 2, 2, 4.0, 60)], EVENTS)
    late_events = frame(
        [(8, 1, 2, 4.5, 50), (10, 2, 2, 0.5, 59), (11, 1, 1, 5.0, 49)], EVENTS
    )
    with pytest.raises(Exception, match="stopped by the test"):
        current.merge(failing(early_events))
    assert row_multiset(current.read()) == rows_before
    for events in (early_events, late_events, early_events):
        current.merge(events)
    assert sorted(current.read().collect()) == [
        (1, 1, 3.0, 50, "kept"),
        (1, 2, 1.0, 50, "updated"),
        (1, 3, 1.0, 2**32 - 1, "kept"),
        (2, 2, 4.0, 60, "inserted"),
    ]


def test_only_newer_update_restores_deleted_movie(frame, output):
    catalogue = MovieCatalogue(output.table("catalogue"))
    catalogue.start_from(
        frame([(1, "One", "A"), (2, "Two", "B"), (3, "Three", "C")], MOVIES)
    )
    deletes = [
        (10, 1, None, None, True, utc_datetime(200)),
        (11, 2, None, None, True, utc_datetime(200)),
    ]
    upserts = [
        (12, 1, "Older", "A", False, utc_datetime(100)),
        (13, 2, "Newer", None, False, utc_datetime(200)),
    ]
    for updates in (deletes, upserts, deletes):
        catalogue.merge(frame(updates, INPUT_TABLES["movie_updates"]))
    assert sorted(catalogue.read().collect()) == [
        (2, "Newer", None, 13),
        (3, "Three", "C", None),
    ]


def test_refresh_resumes_mid_month_without_rereading_history(spark, odd_dir, output):
    history = read_valid(spark, odd_dir)
    events = read_valid(spark, odd_dir, "rating_feed")
    interrupted = MovieTotals(output.table("totals"))
    interrupted.start_from(history)
    interrupted.add_months(
        events.where("received_at < TIMESTAMP '2024-02-10 00:00:00Z'")
    )

    resumed = MovieTotals(output.table("totals"))
    resumed.start_from(failing(history))
    resumed.add_months(events)
    assert_same_rows(
        resumed.effects().toArrow(),
        updating.refresh_movie_effects(spark, odd_dir).toArrow(),
    )
