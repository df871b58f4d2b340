"""Shard rows with a consistent-hashing lookup table (Eisenbud et al., "Maglev", 2016), using only Spark built-ins.

Slot counts per shard differ by at most one, and adding or removing a shard reassigns few of the other slots.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_SLOTS = 65_537
# Limits the broadcast lookup table to a few tens of megabytes.
MAX_SLOTS = 1 << 21


def assign_shards(
    df: DataFrame, key: str, shards: Iterable[int], n_slots: int = N_SLOTS
) -> DataFrame:
    """Add each row's ``slot`` (a hash of its ``key``) and the ``shard`` that owns the slot, without a shuffle.

    Keys are cast to string before hashing, so their type doesn't matter. Equal keys, including nulls, map to the same
    shard. All rows and other columns are preserved regardless of content or size, and empty input produces no rows.
    Existing ``slot`` and ``shard`` columns are replaced. Keep ``n_slots`` fixed when the shards change, and set it to
    at least 100 times the shard count.
    """
    slot_to_shard = F.from_json(
        F.lit(json.dumps(assign_slots(shards, n_slots))), "ARRAY<INT>"
    )
    lookup = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(df[key].cast("string")), n_slots).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. Large shards are written by multiple tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def assign_slots(shards: Iterable[int], n_slots: int = N_SLOTS) -> list[int]:
    """Build the slot-to-shard table round-robin, giving each shard the next free slot in its preference list."""
    shards = sorted(set(shards))
    if not 2 <= n_slots <= MAX_SLOTS or not all(
        n_slots % factor for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 1 <= len(shards) <= n_slots:
        raise ValueError("There must be at least one shard, and a slot for each")
    slot_to_shard: list[int | None] = [None] * n_slots
    preferences = {shard: _slot_preferences(shard, n_slots) for shard in shards}
    for shard in islice(cycle(shards), n_slots):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def _slot_preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Return a slot permutation independent of other shards. Any stride covers all slots, as ``n_slots`` is prime."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    stride, offset = divmod(digest, n_slots)
    return (
        position % n_slots for position in count(offset, 1 + stride % (n_slots - 1))
    )
