"""Tests for data skipping: pruning time ranges of a history table that cannot contain a match."""

from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.operators import joins
from halfstar.operators.periods import build_period_filter, merge_nearest_periods
from tests.compare import row_multiset, count_scanned_rows


@given(st.sets(st.integers(-50, 50), min_size=1, max_size=9), st.integers(1, 4))
def test_merged_periods_cover_timestamps_with_minimum_total_length(
    timestamps, max_periods
):
    sorted_timestamps = sorted(timestamps)
    periods = merge_nearest_periods([(ts, ts) for ts in sorted_timestamps], max_periods)
    assert len(periods) <= max_periods and all(
        any(start <= ts <= end for start, end in periods) for ts in timestamps
    )
    candidate_lengths = (
        sum(
            sorted_timestamps[stop - 1] - sorted_timestamps[start]
            for start, stop in pairwise([0, *splits, len(timestamps)])
        )
        for splits in combinations(
            range(1, len(timestamps)), min(max_periods, len(timestamps)) - 1
        )
    )
    assert sum(end - start for start, end in periods) == min(candidate_lengths)


@pytest.mark.parametrize(
    "times", [[], [None], [None, -(2**63), -1, 0, 0, 1_500_000_000, 2**32, 2**63 - 1]]
)
def test_period_filter_isolates_null_and_out_of_range_timestamps(frame, times):
    batch = frame(zip(times), "ts BIGINT")
    unrelated = frame([(1_000_000_000,)], "ts BIGINT")
    assert row_multiset(
        batch.union(unrelated).where(build_period_filter(batch, "ts"))
    ) == row_multiset(batch)
    assert row_multiset(
        batch.where(build_period_filter(batch, "ts", max_periods=2))
    ) == row_multiset(batch)


def test_anti_join_scans_only_periods_in_incoming_batch(
    spark, tmp_path, monkeypatch, either_join
):
    def make_rows(ids):
        return ids.selectExpr(
            "id % 1000 AS user_id", "nullif(1300000000 + 200 * id, 1300000000) AS ts"
        )

    def matching_rows_spy(history, lookup):
        scanned_row_counts.append(count_scanned_rows(history))
        return original_matching_rows(history, lookup)

    scanned_row_counts = []
    original_matching_rows = joins.matching_rows
    monkeypatch.setattr(joins, "matching_rows", matching_rows_spy)
    make_rows(spark.range(2_000_000)).write.parquet(str(tmp_path / "history"))
    batch = make_rows(
        spark.range(1_999_500, 2_000_500).union(spark.range(0, 2_000_000, 900_000))
    )
    new_rows = joins.anti_join(
        batch, spark.read.parquet(str(tmp_path / "history")), time="ts"
    )
    assert row_multiset(new_rows) == row_multiset(
        make_rows(spark.range(2_000_000, 2_000_500))
    )
    assert 503 <= scanned_row_counts[0] < 100_000
