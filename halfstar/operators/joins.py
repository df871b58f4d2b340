"""Skew-resistant many-to-one joins.

A :class:`Lookup` is a table with one row per key and known size statistics. It is broadcast if it fits within
``spark.halfstar.broadcastLimitBytes``. A larger lookup is pruned to the required keys if there are few of them,
and otherwise uses a shuffle join with salted hot keys. All joins are null-safe.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from halfstar.operators.bloom import apply_bloom_filter
from halfstar.operators.periods import build_period_filter
from halfstar.runtime import (
    fixed_partitions,
    materialize,
    observe_metrics,
    shuffle_partitions,
    small_frame,
)

BROADCAST_LIMIT_SETTING = "spark.halfstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
FILTER_LIMIT_SETTING = "spark.halfstar.bloomFilterLimitBytes"
DEFAULT_FILTER_LIMIT = "256m"

# Spark's threshold is compared with compressed file sizes, while a lookup is measured uncompressed.
_USUAL_COMPRESSION = 8
_ROW_OVERHEAD_BYTES = 24
_SKEW_SAMPLE = 0.01
_MIN_HOT_SAMPLE_ROWS = 10
_SLICES_PER_PARTITION = 4
_WEIGHT_WORTH_A_FILTER = 2
_SALT = "_salt"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. The default scales down with Spark's threshold and is disabled with it."""
    if configured := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return _parse_byte_size(configured)
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    return min(DEFAULT_BROADCAST_LIMIT, _USUAL_COMPRESSION * threshold)


def lookup_size_stats(
    rows: DataFrame, keys: Sequence[str], within: str = "true"
) -> Column:
    """Build an aggregate of the :class:`Lookup` size statistics for rows matching the ``within`` predicate."""
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, rows.schema)]
    )
    null_key_sql = " OR ".join(f"`{key}` IS NULL" for key in keys)
    return F.expr(f"""struct(count_if({within}) AS n_rows,
                   coalesce(sum(IF({within}, {row_size_sql}, 0)), 0) AS n_bytes,
                   count_if(({within}) AND ({null_key_sql})) > 0 AS has_null_key)""")


@dataclass(frozen=True)
class Lookup:
    """A materialized table that is unique on ``keys``, with an upper bound on its uncompressed size."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    has_null_key: bool

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> Lookup:
        """Materialize ``rows`` and collect size statistics in one pass."""
        return cls.with_totals(rows, keys)[0]

    @classmethod
    def with_totals(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        store: Callable[[DataFrame], DataFrame] = materialize,
        **totals: Column,
    ) -> tuple[Lookup, dict[str, Any]]:
        """Build a lookup as in :meth:`of` and also compute the named aggregates over the table."""
        observed_df, observation = observe_metrics(
            rows, lookup_size=lookup_size_stats(rows, keys), **totals
        )
        stored_df = store(observed_df)
        metrics = observation.get
        return cls(stored_df, tuple(keys), *metrics["lookup_size"]), {
            name: metrics[name] for name in totals
        }

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def null_keys(self) -> tuple[str, ...]:
        """The key columns that may contain nulls."""
        return self.keys if self.has_null_key else ()

    def select(self, *columns: Column | str) -> Lookup:
        """Select the keys and ``columns``, which must be no wider than the columns originally measured."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def where(self, condition: Column | str) -> Lookup:
        """Filter the rows, keeping the existing size statistics as an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def renamed(self, **renames: str) -> Lookup:
        """Rename columns, including key columns."""
        rows = self.rows.toDF(*(renames.get(name, name) for name in self.rows.columns))
        return replace(
            self, rows=rows, keys=tuple(renames.get(key, key) for key in self.keys)
        )


def attach(facts: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to ``facts`` without fan-out. ``how`` is left, inner, left_semi or left_anti."""
    salting_plans = {
        keys: _Salting.plan(facts, keys) for keys in _large_lookup_keys(lookups)
    }
    lookups = [
        _prune_lookup(lookup, facts, salting_plans.get(lookup.keys))
        for lookup in lookups
    ]
    joined_df = facts
    # Run shuffle joins first, while the rows are narrow. Lookups with the same keys share one shuffle of the facts.
    for keys in _large_lookup_keys(lookups):
        joined_df = salting_plans[keys].scatter(joined_df)
        for lookup in lookups:
            if lookup.keys == keys and not lookup.fits_broadcast:
                joined_df = salting_plans[keys].join(joined_df, lookup, how)
        joined_df = joined_df.drop(_SALT)
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = equi_join(
                joined_df, F.broadcast(lookup.rows), lookup.keys, lookup.null_keys, how
            )
    return joined_df


def screened(rows: DataFrame, sought: Lookup) -> DataFrame:
    """Apply a Bloom filter of the ``sought`` keys, capped at the session's size limit. False positives may remain."""
    max_bytes = _parse_byte_size(
        rows.sparkSession.conf.get(FILTER_LIMIT_SETTING, DEFAULT_FILTER_LIMIT)
    )
    return apply_bloom_filter(rows, sought.rows, sought.keys, sought.n_rows, max_bytes)


def matching_rows(rows: DataFrame, sought: Lookup) -> DataFrame:
    """Run a selective semi-join against ``sought``, applying a Bloom filter first if a shuffle is needed."""
    return attach(
        rows if sought.fits_broadcast else screened(rows, sought),
        sought.select(),
        how="left_semi",
    )


def prune_lookups(facts: DataFrame, *lookups: Lookup) -> list[Lookup]:
    """Prune non-broadcastable lookups to roughly the keys in ``facts`` if they are much larger than those keys.

    Shuffle volume then scales with the facts, such as a streaming micro-batch, rather than with the lookups.
    """
    pruned = list(lookups)
    for keys in _large_lookup_keys(lookups):
        oversized = {
            i: lookup
            for i, lookup in enumerate(pruned)
            if lookup.keys == keys and not lookup.fits_broadcast
        }
        key_bytes = _Salting.plan(facts, keys).estimated_facts * (
            _ROW_OVERHEAD_BYTES + 8 * len(keys)
        )
        if (
            sum(lookup.n_bytes for lookup in oversized.values())
            > _WEIGHT_WORTH_A_FILTER * key_bytes
        ):
            fact_keys = Lookup.of(facts.select(*keys).distinct(), *keys)
            filter_fn = matching_rows if fact_keys.fits_broadcast else screened
            for i, lookup in oversized.items():
                pruned[i] = Lookup.of(filter_fn(lookup.rows, fact_keys), *keys)
    return pruned


def anti_join(rows: DataFrame, other: DataFrame, time: str | None = None) -> DataFrame:
    """Anti-join ``rows`` against ``other`` on all shared columns, preserving duplicates.

    ``other`` may be much larger, so it is filtered before any shuffle: with a broadcast semi-join if the keys of
    ``rows`` fit, and with a Bloom filter otherwise. If it is stored roughly sorted by a shared epoch-seconds column,
    pass that column as ``time`` to scan only the periods covered by ``rows``.
    """
    join_keys = [name for name in rows.columns if name in other.columns]
    key_lookup = Lookup.of(rows.select(*join_keys).distinct(), *join_keys)
    candidates_df = (
        other
        if time is None
        else other.where(build_period_filter(key_lookup.rows, time))
    )
    matched_keys = Lookup.of(
        matching_rows(candidates_df.select(*join_keys), key_lookup).distinct(),
        *join_keys,
    )
    return attach(rows, matched_keys, how="left_anti").select(*rows.columns)


def cluster_by(rows: DataFrame, keys: Sequence[str], facts: DataFrame) -> DataFrame:
    """Repartition ``rows`` by ``keys``, salting hot keys. Skew is estimated from ``facts``, the source of ``rows``.

    Useful before an aggregation whose partial results would be much wider than the input rows.
    """
    salting = _Salting.plan(facts, tuple(keys))
    return (
        salting.scatter(rows)
        .repartition(fixed_partitions(rows.sparkSession), *salting.join_keys)
        .drop(_SALT)
    )


def with_salt(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a salt column that splits hot keys into buckets and is 0 for all other keys."""
    salting = _Salting.plan(rows, tuple(keys))
    salted_df = (
        rows.withColumn(_SALT, F.lit(0))
        if salting.hot_keys is None
        else salting.scatter(rows)
    )
    return salted_df.withColumnRenamed(_SALT, name)


def choose_shuffle_join_hint(partition_bytes: float) -> str:
    """Choose a shuffle hash join, which avoids sorting, if a build-side partition fits in memory; else sort-merge."""
    return "shuffle_hash" if partition_bytes <= DEFAULT_BROADCAST_LIMIT else "merge"


def equi_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    null_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on ``keys``, using null-safe equality for those in ``null_keys``."""
    if not null_keys:
        return facts.join(table, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = (
        f"`{key}` {'<=>' if key in null_keys else '='} `{alias}`"
        for key, alias in aliases.items()
    )
    return facts.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


class RepeatedJoin:
    """Context manager for joining the same facts to a new lookup in each iteration of a job.

    Once a lookup exceeds the broadcast limit, the facts are salted, partitioned by the join keys and cached, so that
    later iterations shuffle only the lookup. Lost cached partitions are recomputed from the checkpoint.
    """

    def __init__(self, facts: DataFrame):
        self.facts = materialize(facts)
        self._layouts: dict[tuple[str, ...], tuple[_Salting, DataFrame]] = {}

    def __enter__(self) -> RepeatedJoin:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for _, partitioned_df in self._layouts.values():
            partitioned_df.unpersist()

    def matching(self, lookup: Lookup) -> DataFrame:
        """Inner-join the facts to ``lookup``."""
        if lookup.fits_broadcast:
            return attach(self.facts, lookup, how="inner")
        if lookup.keys not in self._layouts:
            salting = _Salting.plan(self.facts, lookup.keys)
            n_partitions = shuffle_partitions(self.facts.sparkSession)
            partitioned_df = salting.scatter(self.facts).repartition(
                n_partitions, *salting.join_keys
            )
            self._layouts[lookup.keys] = salting, partitioned_df.persist()
            # The planner only uses a cache's partitioning once the cache is materialized.
            partitioned_df.count()
        salting, partitioned_df = self._layouts[lookup.keys]
        return salting.join(partitioned_df, lookup, "inner").drop(_SALT)


@dataclass(frozen=True)
class _Salting:
    """The number of salt buckets for each hot key. Sampling affects only partition balance, never the result."""

    keys: tuple[str, ...]
    key_hash: Column
    hot_keys: DataFrame | None
    estimated_facts: float

    @classmethod
    def plan(cls, facts: DataFrame, keys: tuple[str, ...]) -> _Salting:
        """Sample ``facts`` for keys that exceed the target bucket size. The bucket count bounds their number."""
        n_buckets = _SLICES_PER_PARTITION * shuffle_partitions(facts.sparkSession)
        # Equal values of different types hash differently, so cast the keys on both sides to the fact table's types.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
        )
        sample = facts.sample(fraction=_SKEW_SAMPLE, seed=0).select(
            key_hash.alias("_key_hash")
        )
        counts = _count_top_keys(sample, n_buckets)
        n_sampled = counts.pop(None, 0)
        bucket_size = max(n_sampled / n_buckets, _MIN_HOT_SAMPLE_ROWS)
        salt_counts = [
            (hash_value, math.ceil(n / bucket_size))
            for hash_value, n in counts.items()
            if n > bucket_size
        ]
        hot_keys = (
            small_frame(
                facts.sparkSession, salt_counts, "_key_hash BIGINT, _slices INT"
            )
            if salt_counts
            else None
        )
        return cls(keys, key_hash, hot_keys, (n_sampled + 1) / _SKEW_SAMPLE)

    @property
    def join_keys(self) -> tuple[str, ...]:
        return self.keys if self.hot_keys is None else (*self.keys, _SALT)

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Salt rows by hashing their bigint columns (IDs and timestamps) and partition ID.

        The partition ID spreads duplicate rows across buckets. The salt is deterministic across task retries.
        """
        bigint_cols = [name for name, dtype in facts.dtypes if dtype == "bigint"]
        return self._salted(
            facts,
            F.pmod(F.xxhash64(F.spark_partition_id(), *bigint_cols), "_slices").cast(
                "int"
            ),
        )

    def join(self, salted_df: DataFrame, lookup: Lookup, how: str) -> DataFrame:
        replicated = self._salted(
            lookup.rows, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )
        hinted = replicated.hint(
            choose_shuffle_join_hint(
                lookup.n_bytes / shuffle_partitions(replicated.sparkSession)
            )
        )
        return equi_join(salted_df, hinted, self.join_keys, lookup.null_keys, how)

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.hot_keys is None:
            return rows
        hashed_df = rows.withColumn("_key_hash", self.key_hash)
        hashed_df = hashed_df.join(
            F.broadcast(self.hot_keys), "_key_hash", "left"
        ).fillna({"_slices": 1})
        return hashed_df.select(*rows.columns, salt.alias(_SALT))


def _count_top_keys(sample: DataFrame, n_keys: int) -> dict[int | None, int]:
    """Count the most frequent key hashes, with the total row count under ``None``. Cached per query plan."""
    counts = _get_key_count_cache(sample.semanticHash(), n_keys)
    if not counts:
        counts.update(
            dict(
                sample.rollup("_key_hash")
                .count()
                .orderBy(F.desc("count"))
                .take(n_keys + 1)
            )
        )
    return dict(counts)


@lru_cache(maxsize=64)
def _get_key_count_cache(plan_hash: int, n_keys: int) -> dict[int | None, int]:
    return {}


def _large_lookup_keys(lookups: Sequence[Lookup]) -> list[tuple[str, ...]]:
    return sorted({lookup.keys for lookup in lookups if not lookup.fits_broadcast})


def _prune_lookup(lookup: Lookup, facts: DataFrame, salting: _Salting | None) -> Lookup:
    """Prune a large lookup when ``facts`` is small, such as a micro-batch. Filtering is far cheaper than shuffling."""
    if lookup.fits_broadcast:
        return lookup
    if (
        salting.estimated_facts * lookup.n_bytes
        >= get_broadcast_limit(lookup.rows.sparkSession) * lookup.n_rows
    ):
        return lookup
    fact_keys = Lookup.of(facts.select(*lookup.keys).distinct(), *lookup.keys)
    return (
        Lookup.of(attach(lookup.rows, fact_keys, how="left_semi"), *lookup.keys)
        if fact_keys.fits_broadcast
        else lookup
    )


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as -1, 10485760b, 64m or 1GB, into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _field_size_sql(field: StructField) -> str:
    dtype = field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"24 + 9 * coalesce(array_size(`{field.name}`), 0)"
    if isinstance(dtype, AtomicType):
        return "8"
    raise TypeError(
        f"Can't bound the size of the {dtype.simpleString()} column {field.name!r}"
    )
