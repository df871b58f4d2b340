from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from xxhash import xxh64_digest

from halfstar.llm.sharding import assign_shards, assign_slots, write_shards
from tests.compare import row_multiset, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS


def test_slots_are_balanced_and_stable_when_a_shard_is_removed():
    before = assign_slots(range(20))
    after = assign_slots(set(range(20)) - {7})
    assert set(Counter(before).values()) == {3276, 3277}
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )
    assert assign_slots([3, 1, 2, 1], 101) == assign_slots([1, 2, 3], 101)


@pytest.mark.parametrize(
    ("shards", "n_slots"), [(range(5), 101), ([9, 2, 40], 7), (range(13), 13)]
)
def test_slot_table_matches_round_robin_over_full_preference_lists(shards, n_slots):
    preferences, slot_to_shard = {}, {}
    for shard in sorted(shards):
        shard_hash = int(hashlib.sha256(str(shard).encode()).hexdigest(), 16)
        preferences[shard] = [
            (shard_hash + i * (1 + shard_hash // n_slots % (n_slots - 1))) % n_slots
            for i in range(n_slots)
        ]
        assert sorted(preferences[shard]) == list(range(n_slots))
    for shard in (list(preferences) * n_slots)[:n_slots]:
        slot_to_shard[
            [slot for slot in preferences[shard] if slot not in slot_to_shard][0]
        ] = shard
    assert assign_slots(shards, n_slots) == [
        slot_to_shard[slot] for slot in range(n_slots)
    ]


@pytest.mark.parametrize(
    ("shards", "n_slots"),
    [([1], 100), ([1], 1), ([], 7), (range(8), 7), ([1], 2**31 - 1)],
)
def test_rejects_invalid_shard_or_slot_count(shards, n_slots):
    with pytest.raises(ValueError, match="slot"):
        assign_slots(shards, n_slots)


def test_rows_are_sharded_by_slot_without_python_udfs_or_shuffle(frame):
    rows = [
        (i % 9 or None, text, "old", "old")
        for i, text in enumerate([*EDGE_CASE_TEXTS * 2, "long " * 10**6])
    ]
    sharded = assign_shards(
        frame(rows, f"{TEXTS}, slot STRING, shard STRING"), "doc_id", range(5), 101
    )

    def get_slot(doc_id):
        return (
            42
            if doc_id is None
            else int.from_bytes(xxh64_digest(str(doc_id).encode(), 42), signed=True)
            % 101
        )

    slot_to_shard = assign_slots(range(5), 101)
    assert row_multiset(sharded) == Counter(
        (doc_id, text, get_slot(doc_id), slot_to_shard[get_slot(doc_id)])
        for doc_id, text, *_ in rows
    )
    assert not [
        node
        for node in ("Python", "Arrow", "RDD", "Exchange hash")
        if node in physical_plan(sharded)
    ]
    assert assign_shards(frame([], TEXTS), "doc_id", range(5)).collect() == []


def test_each_shard_is_written_to_its_own_folder(spark, tmp_path):
    sharded = assign_shards(spark.range(100), "id", range(3), 101)
    write_shards(sharded, str(tmp_path / "shards"))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    ) == row_multiset(sharded.where("shard = 1").drop("shard"))
