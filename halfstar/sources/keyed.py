"""Tables with one row per key, optimized for small batches of upserts.

Rows are sorted by key hash and stored in small Parquet pages. Each batch pushes its key hashes down to the scan, where
Parquet page statistics prune the non-matching pages. A merge therefore reads about one page per key per stored part,
regardless of table size or key distribution.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import is_in
from halfstar.operators.joins import Lookup, matching_rows
from halfstar.runtime import fixed_partitions, holding, small_frame
from halfstar.sources.outputs import (
    MAX_PARTS,
    Commit,
    Part,
    Table,
    count_parts_to_compact,
)

PAGE_ROWS = 128
# Pushed-down hashes are collected to the driver. Larger batches fall back to bucket pruning only.
MAX_PUSHED_KEYS = 65_536

_BUCKET = "key_bucket"
_HASH = "key_hash"
_HASH_BITS = 31
_WRITE = "write_number"

# Above this threshold Spark pushes an IN list down as one predicate, and Parquet only prunes by its min/max range.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_LIST = 128
# Capped because every file in a scan is tested against all of that scan's hashes.
_KEYS_PER_SCAN = 2048
_LEAST_ROW_BYTES = 4

type Histories = Mapping[int, Sequence[Part]]


class KeyedTable:
    """A merge-on-read table keyed by non-null ``keys``. Batches write only changed rows; the latest row per key wins.

    Rows are bucketed by hash range. The bucket count is fixed at the first write and defaults to the number of shuffle
    partitions. When a bucket exceeds ``max_parts`` parts, its newer parts are compacted; its base data is rewritten
    only once the deltas outgrow it.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
        n_buckets: int | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self._max_parts = max_parts
        self._n_buckets = n_buckets or fixed_partitions(table.spark)

    def initialise(self, build: Callable[[], DataFrame]) -> None:
        """Write the initial rows, one per key. Does nothing if the table exists, so reruns preserve later updates."""
        if not self.table.exists():
            self.upsert(build())

    def rebase(
        self, rows: DataFrame, base_columns: Sequence[str], made_from: str
    ) -> None:
        """Like :meth:`initialise`, but update ``base_columns`` if the table was built from different input.

        The base columns are set to null for keys missing from ``rows``. Other columns keep their merged values, and
        only changed keys are written.
        """
        if self.table.holds(made_from):
            return
        if self.table.exists():
            joined = rows.alias("new").join(self.read().alias("old"), self.keys, "full")
            is_unchanged = F.expr(
                " AND ".join(f"new.`{name}` <=> old.`{name}`" for name in base_columns)
            )
            values = (
                f"{'new' if name in base_columns else 'old'}.`{name}`"
                for name in rows.drop(*self.keys).columns
            )
            rows = joined.where(~is_unchanged).select(*self.keys, *values)
        self._store(rows, made_from=made_from)

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.table.read_or_empty()
        commit = self.table.last_commit()
        return self._newest_rows(commit, _group_by_bucket(commit.parts))

    def look_up(self, rows: DataFrame) -> Lookup:
        """Return the stored rows for the keys in ``rows``. The table must exist."""
        with self._stored_for(rows.select(*self.keys).dropna().distinct()) as (
            _,
            existing,
        ):
            return Lookup.of(existing, *self.keys)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, one per key. Batch ids must increase: an id at or below the last committed is skipped."""
        if batch_id is None:
            self._store(rows)
        elif not self.table.has_batch(batch_id):
            self._store(rows, last_batch=batch_id)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Apply ``combine`` to the union of ``rows`` and the stored rows with the same keys, and upsert the result.

        ``combine`` must reduce its input to one row per key and accept its own output. It pre-aggregates the batch, so
        a hot key is reduced to a single row before it is merged with the table.
        """
        if not self.table.last_commit().parts:
            self.upsert(combine(rows), batch_id)
            return
        with self._stored_for(combine(rows)) as (batch, existing):
            self.upsert(combine(existing.unionByName(batch)), batch_id)

    def add_totals(self, rows: DataFrame, batch_id: int) -> None:
        """Add the values in ``rows`` to the stored totals. Idempotent per ``batch_id``."""
        sums = [
            F.sum(name).alias(name) for name in rows.columns if name not in self.keys
        ]
        self.merge(rows, lambda parts: parts.groupBy(*self.keys).agg(*sums), batch_id)

    def _store(self, rows: DataFrame, **commit_fields: int | str) -> None:
        """Write ``rows``, compact buckets with too many parts, and commit the result along with ``commit_fields``."""
        commit = self.table.last_commit()
        commit = replace(
            commit, columns=commit.columns or rows.schema.toNullable().toDDL()
        )
        parts = [*commit.parts, self._write(rows)]
        to_compact = {
            bucket: history[-n_to_compact:]
            for bucket, history in _group_by_bucket(parts).items()
            if (n_to_compact := count_parts_to_compact(history, self._max_parts))
        }
        if to_compact:
            parts = [
                *(_without(p, to_compact) for p in parts),
                self._write(self._newest_rows(commit, to_compact)),
            ]
        self.table.commit(
            parts=[part for part in parts if part.buckets],
            n_buckets=commit.n_buckets or self._n_buckets,
            columns=commit.columns,
            **commit_fields,
        )

    @contextmanager
    def _stored_for(
        self, deduplicated: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the materialized batch and its matching stored rows. Page pruning applies to actions in the block."""
        commit = self.table.last_commit()
        batch, metrics = Lookup.with_totals(
            deduplicated, self.keys, buckets=F.collect_set(self._bucket())
        )
        histories = _group_by_bucket(commit.parts)
        affected = {bucket: histories[bucket] for bucket in metrics["buckets"]}
        max_pages = sum(
            part.n_bytes for parts in affected.values() for part in parts
        ) / (PAGE_ROWS * _LEAST_ROW_BYTES)
        hashes = None
        if 0 < batch.n_rows <= min(MAX_PUSHED_KEYS, max_pages):
            hashes = sorted(
                {key_hash for (key_hash,) in batch.rows.select(self._hash()).collect()}
            )
        with holding(self.table.spark, _LIST_SETTING, _KEYS_PER_LIST):
            yield batch.rows, self._newest_rows(commit, affected, batch, hashes)

    def _hash(self) -> Column:
        """Hash the key columns as strings, so that the result doesn't depend on their data types."""
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in self.keys))
        return F.shiftrightunsigned(key_hash, 64 - _HASH_BITS).cast("int")

    def _bucket(self) -> Column:
        n_buckets = self.table.last_commit().n_buckets or self._n_buckets
        return F.shiftright(self._hash().cast("bigint") * n_buckets, _HASH_BITS)

    def _write(self, rows: DataFrame) -> Part:
        meta = {
            _HASH: self._hash(),
            _BUCKET: self._bucket(),
            _WRITE: F.lit(self.table.count_commits()).cast("bigint"),
        }
        sorted_rows = (
            rows.withColumns(meta)
            .hint("rebalance", _BUCKET)
            .sortWithinPartitions(_BUCKET, _HASH)
        )
        return self.table.write_buckets(
            sorted_rows, _BUCKET, **{"parquet.page.row.count.limit": PAGE_ROWS}
        )

    def _newest_rows(
        self,
        commit: Commit,
        histories: Histories,
        lookup: Lookup | None = None,
        hashes: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return the latest row per key from each bucket's given parts, optionally only for keys in ``lookup``."""

        def scan(part_range: slice) -> DataFrame:
            selected = {
                bucket: history[part_range] for bucket, history in histories.items()
            }
            rows = (
                self._pages(commit, selected, hashes)
                if hashes
                else self._files(commit, selected)
            )
            return (matching_rows(rows, lookup) if lookup else rows).drop(_HASH)

        base = scan(slice(1))
        columns = base.drop(_WRITE).columns
        if all(len(history) <= 1 for history in histories.values()):
            return base.select(*columns)
        deltas = scan(slice(1, None))
        latest_values = [
            F.max_by(name, _WRITE).alias(name)
            for name in columns
            if name not in self.keys
        ]
        if lookup:
            return (
                base.unionByName(deltas)
                .groupBy(*self.keys)
                .agg(*latest_values)
                .select(*columns)
            )
        unchanged = base.select(*columns).join(
            deltas.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            deltas.groupBy(*self.keys).agg(*latest_values)
        ).select(*columns)

    def _pages(
        self, commit: Commit, histories: Histories, sorted_hashes: Sequence[int]
    ) -> DataFrame:
        scans = []
        for hashes in batched(sorted_hashes, _KEYS_PER_SCAN):
            buckets = {key_hash * commit.n_buckets >> _HASH_BITS for key_hash in hashes}
            predicate = reduce(
                operator.or_,
                (is_in(_HASH, chunk) for chunk in batched(hashes, _KEYS_PER_LIST)),
            )
            scans.append(
                self._files(
                    commit, {bucket: histories[bucket] for bucket in buckets}
                ).where(predicate)
            )
        return reduce(DataFrame.union, scans)

    def _files(self, commit: Commit, histories: Histories) -> DataFrame:
        buckets_by_path = defaultdict(list)
        for bucket, history in histories.items():
            for part in history:
                buckets_by_path[self.table.path_of(part)].append(str(bucket))
        globs = [
            f"{folder}/{_BUCKET}={{{','.join(buckets)}}}"
            for folder, buckets in buckets_by_path.items()
        ]
        spark = self.table.spark
        schema = f"{commit.columns}, {_HASH} INT, {_WRITE} BIGINT"
        return (
            spark.read.schema(schema).parquet(*globs)
            if globs
            else small_frame(spark, [], schema)
        )


def _without(part: Part, compacted: Histories) -> Part:
    return replace(
        part,
        buckets=[
            bucket for bucket in part.buckets if part not in compacted.get(bucket, ())
        ],
    )


def _group_by_bucket(parts: Iterable[Part]) -> Histories:
    histories = defaultdict(list)
    for part in parts:
        for bucket in part.buckets:
            histories[bucket].append(part)
    return histories
