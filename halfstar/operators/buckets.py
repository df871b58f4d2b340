"""Fact tables that are bucketed once and then joined to any number of large lookups without being reshuffled.

Only the lookups are shuffled. A lookup on the bucket key is partitioned directly into the matching buckets. A lookup on
any other key is replicated using a routing table that maps each key value to the buckets containing it. The values with
the highest fan-out would need the most replicas, so a bounded number of them are broadcast instead. Aggregates by the
bucket key are computed and reused within each bucket. Hot bucket keys are salted across several buckets. Appended rows
go to a separate table with the same bucket layout, so they are also shuffled once, without touching existing rows.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_literal
from halfstar.operators.joins import (
    Lookup,
    attach,
    get_broadcast_limit,
    equi_join,
    choose_shuffle_join_hint,
    lookup_size_stats,
    with_salt,
)
from halfstar.runtime import (
    available_cores,
    fixed_partitions,
    folder_bytes,
    holding,
    materialize,
    materialize_columnar,
    observe_metrics,
    create_scratch_folder,
    shuffle_partitions,
)
from halfstar.sources.outputs import Part, Table

# Groups a DataFrame by the given columns, and optionally others, and aggregates it.
Aggregation = Callable[[DataFrame, Sequence[str]], DataFrame]

# Size of a lookup row with a key, a count and one sum.
BYTES_PER_TOTAL = 48

_BUCKET_LABEL_COL = "bucket_label"
_BUCKET_LABELS_COL = "bucket_labels"
# By default, Spark still shuffles a bucketed table if the join has other keys besides the bucket column.
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
# Without concurrent file writers, Spark sorts each task's rows by bucket, even if they are all in the same bucket.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_TRIES_PER_BUCKET = 32
_ROWS_PER_BUCKET = 6_000_000


def needs_buckets(spark: SparkSession, n_rows: int) -> bool:
    """Return whether per-key aggregates could exceed the broadcast limit, assuming only a row or two per key."""
    return n_rows * BYTES_PER_TOTAL > get_broadcast_limit(spark)


def choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Choose enough buckets to use the cores and bound the rows per task. More would only add lookup replicas."""
    parallelism = min(shuffle_partitions(spark), available_cores(spark))
    return parallelism * max(1, math.ceil(n_rows / _ROWS_PER_BUCKET / parallelism))


def create_layout(df: DataFrame, key: str, n_rows: int) -> Layout:
    """Materialize ``df`` for repeated aggregation by ``key``, bucketing it unless the estimated ``n_rows`` is small."""
    spark = df.sparkSession
    if needs_buckets(spark, n_rows):
        return BucketedRows.of(df, key, n_buckets=choose_bucket_count(spark, n_rows))
    return UnbucketedRows(materialize(df), key)


@dataclass
class UnbucketedRows:
    """The :class:`BucketedRows` interface for small datasets, implemented with plain joins and aggregations."""

    rows: DataFrame
    key: str

    def by(self, key: str) -> UnbucketedRows:
        return UnbucketedRows(self.rows, key)

    def beside(self, df: DataFrame) -> UnbucketedRows:
        return UnbucketedRows(df, self.key)

    def subset(self, condition: str, columns: Sequence[str]) -> UnbucketedRows:
        return UnbucketedRows(self.rows.where(condition).select(*columns), self.key)

    @contextmanager
    def labelled(self, *lookups: Lookup, once: bool = False) -> Iterator[DataFrame]:
        yield attach(self.rows, *lookups)

    def add_columns(self, labelled_df: DataFrame, *names: str) -> None:
        self.rows = labelled_df.select(*self.rows.columns, *names)

    def totals(self, labelled_df: DataFrame, aggregate: Aggregation) -> DataFrame:
        return aggregate(labelled_df, [self.key])

    def resident(
        self,
        labelled_df: DataFrame,
        aggregate: Aggregation,
        bytes_per_key: int,
        store: bool,
    ) -> Lookup:
        return Lookup.of(self.totals(labelled_df, aggregate), self.key)


@dataclass(frozen=True)
class _RoutedLookup:
    """A lookup split into ``local`` rows, labelled with their target bucket, and ``common`` rows to broadcast."""

    local: DataFrame
    common: DataFrame | None = None

    def join(self, table: DataFrame, lookup: Lookup) -> DataFrame:
        df = equi_join(
            table,
            self.local,
            [_BUCKET_LABEL_COL, *lookup.keys],
            lookup.null_keys,
            "left",
        )
        if self.common is None:
            return df
        aliases = {
            name: f"_common_{name}"
            for name in self.common.columns
            if name not in lookup.keys
        }
        broadcast_df = F.broadcast(self.common.withColumnsRenamed(aliases))
        joined_df = equi_join(df, broadcast_df, lookup.keys, lookup.null_keys, "left")
        return joined_df.select(
            *(
                F.coalesce(aliases[col], col).alias(col) if col in aliases else col
                for col in df.columns
            )
        )


class BucketedRows:
    """Bucketed Parquet tables that share the same ``n_buckets`` and co-locate rows by ``key``."""

    def __init__(self, tables: Sequence[DataFrame], key: str, n_buckets: int):
        self.key = key
        self.n_buckets = n_buckets
        self._spark = tables[0].sparkSession
        self._tables = tables
        self._routes: dict[tuple[str, ...], tuple[DataFrame, dict[int, int]]] = {}
        self._deliveries: dict[DataFrame, _RoutedLookup] = {}
        self._residents: dict[DataFrame, tuple[BucketedRows, _RoutedLookup]] = {}

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        folder: str | None = None,
        n_buckets: int | None = None,
    ) -> BucketedRows:
        """Bucket ``df`` with one shuffle. Defaults to a scratch folder and one bucket per shuffle partition."""
        spark = df.sparkSession
        folder = folder or create_scratch_folder(spark)
        n_buckets = n_buckets or fixed_partitions(spark)
        label = _bucket_label_expr(
            spark, n_buckets, F.col(key), F.col(_BUCKET_LABEL_COL)
        )
        _write_buckets(
            with_salt(df, [key], _BUCKET_LABEL_COL).withColumn(
                _BUCKET_LABEL_COL, label
            ),
            folder,
            n_buckets,
        )
        return cls._read(spark, folder, df.schema.toNullable().toDDL(), key, n_buckets)

    @classmethod
    def read_or_build(
        cls,
        table: Table,
        df: DataFrame,
        key: str,
        made_from: str,
        n_buckets: int | None = None,
    ) -> BucketedRows:
        """Reuse the buckets in ``table`` if a previous run built them from the same input; otherwise build them."""
        fingerprint = f"{made_from} by {key}"
        last_commit = table.last_commit()
        if last_commit.made_from != fingerprint or n_buckets not in (
            None,
            last_commit.n_buckets,
        ):
            part = Part(table.new_folder(), 0)
            bucketed = cls.of(df, key, table.path_of(part), n_buckets)
            parts = [Part(part.folder, folder_bytes(table.spark, table.path_of(part)))]
            table.commit(
                parts=parts,
                made_from=fingerprint,
                n_buckets=bucketed.n_buckets,
                columns=bucketed.rows.schema.toDDL(),
            )
            return bucketed
        return cls._read(
            table.spark,
            *table.current_folders(),
            last_commit.columns,
            key,
            last_commit.n_buckets,
        )

    def extended(self, table: Table, df: DataFrame, made_from: str) -> BucketedRows:
        """Return a layout with ``df`` appended, storing the new rows in ``table`` via :meth:`read_or_build`.

        ``df`` must have the same columns. Existing rows are neither read nor rewritten.
        """
        aligned_df = df.to(self.rows.schema.toNullable())
        appended = self.read_or_build(
            table, aligned_df, self.key, made_from, self.n_buckets
        )
        return BucketedRows(
            [*self._tables, *appended._tables], self.key, self.n_buckets
        )

    def by(self, key: str) -> BucketedRows:
        """Return a scratch copy rebucketed by ``key``, with the same bucket count."""
        return self.of(self.rows, key, n_buckets=self.n_buckets)

    def beside(self, df: DataFrame) -> Layout:
        """Co-partition ``df``, e.g. a test set, in scratch buckets that share this layout's :meth:`resident` totals."""
        if df.schema[self.key].dataType != self.rows.schema[self.key].dataType:
            return UnbucketedRows(df, self.key)
        copartitioned = self.of(df, self.key, n_buckets=self.n_buckets)
        copartitioned._residents = self._residents
        return copartitioned

    def subset(self, condition: str, columns: Sequence[str]) -> BucketedRows:
        """Filter rows and select columns without a shuffle. Cached routing tables remain valid for the subset."""
        tables = [
            table.where(condition).select(*columns, _BUCKET_LABEL_COL)
            for table in self._tables
        ]
        filtered = BucketedRows(tables, self.key, self.n_buckets)
        filtered._routes = dict(self._routes)
        return filtered

    @property
    def rows(self) -> DataFrame:
        return reduce(
            DataFrame.union, (table.drop(_BUCKET_LABEL_COL) for table in self._tables)
        )

    @contextmanager
    def joined(self, *lookups: Lookup) -> Iterator[DataFrame]:
        """Yield the rows left-joined to each lookup. Actions inside the block don't shuffle the bucketed rows."""
        with self.labelled(*lookups) as df:
            yield df.drop(_BUCKET_LABEL_COL)

    @contextmanager
    def labelled(self, *lookups: Lookup, once: bool = False) -> Iterator[DataFrame]:
        """Like :meth:`joined`, but keep the bucket label column. With ``once``, routed lookups are not cached."""
        with holding(self._spark, _ALL_KEYS_SETTING, "false"):
            tables, broadcast_lookups = self._tables, []
            # Aggregates by the bucket key are most likely to need a sort, so join them while the rows are still narrow.
            for lookup in sorted(
                lookups, key=lambda lookup: lookup.keys != (self.key,)
            ):
                if lookup.fits_broadcast and lookup.rows not in self._residents:
                    broadcast_lookups.append(lookup)
                else:
                    routed = self._delivery(lookup, once)
                    tables = [routed.join(table, lookup) for table in tables]
            yield attach(reduce(DataFrame.union, tables), *broadcast_lookups)

    def add_columns(self, labelled_df: DataFrame, *names: str) -> None:
        """Replace the tables with a scratch copy that adds the named columns of ``labelled_df``, without a shuffle."""
        self._tables = [
            self._stored(
                labelled_df.select(*self.rows.columns, *names, _BUCKET_LABEL_COL)
            )
        ]

    def totals(self, labelled_df: DataFrame, aggregate: Aggregation) -> DataFrame:
        """Aggregate ``labelled_df`` by the bucket key. For a single table, only hot-key results are shuffled."""
        routed = self._totals(labelled_df, aggregate)
        return _union_optional(routed.local.drop(_BUCKET_LABEL_COL), routed.common)

    def resident(
        self,
        labelled_df: DataFrame,
        aggregate: Aggregation,
        bytes_per_key: int,
        store: bool,
    ) -> Lookup:
        """Return :meth:`totals` as a lookup co-located with the buckets, with about ``bytes_per_key`` per row.

        Unless ``store`` is set, each join recomputes the aggregates, which is preferable when they are used only once
        or are larger than their input.
        """
        routed, (_, metrics) = self._totals(labelled_df, aggregate), self._census
        local_df = self._stored(routed.local) if store else routed.local
        broadcast_df = None if routed.common is None else materialize(routed.common)
        totals_df = _union_optional(local_df.drop(_BUCKET_LABEL_COL), broadcast_df)
        self._residents[totals_df] = self, _RoutedLookup(local_df, broadcast_df)
        return Lookup(
            totals_df,
            (self.key,),
            metrics["n_visits"],
            metrics["n_visits"] * bytes_per_key,
            metrics["n_null"] > 0,
        )

    @classmethod
    def _read(
        cls, spark: SparkSession, folder: str, schema_ddl: str, key: str, n_buckets: int
    ) -> BucketedRows:
        return cls(
            [
                _read_buckets(
                    spark,
                    folder,
                    f"{schema_ddl}, {_BUCKET_LABEL_COL} BIGINT",
                    n_buckets,
                )
            ],
            key,
            n_buckets,
        )

    def _stored(self, labelled_df: DataFrame) -> DataFrame:
        folder = create_scratch_folder(self._spark)
        _write_buckets(labelled_df, folder, self.n_buckets)
        return _read_buckets(
            self._spark, folder, labelled_df.schema.toNullable().toDDL(), self.n_buckets
        )

    def _visits(self, keys: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of bucket label and ``keys``. Per-table deduplication needs no shuffle."""
        return reduce(
            DataFrame.union,
            (
                table.select(_BUCKET_LABEL_COL, *keys).distinct()
                for table in self._tables
            ),
        ).distinct()

    def _totals(self, labelled_df: DataFrame, aggregate: Aggregation) -> _RoutedLookup:
        if len(self._tables) > 1:
            # Spark may rely on a union's bucketing but then scan its tables unbucketed, which splits the groups.
            # Recomputing the label forces it to shuffle the partial aggregates instead.
            labelled_df = labelled_df.withColumn(_BUCKET_LABEL_COL, self._home)
        if self._strays is None:
            return _RoutedLookup(aggregate(labelled_df, [_BUCKET_LABEL_COL, self.key]))
        unsalted_df, salted_df = (
            self._against_hot_keys(labelled_df, how)
            for how in ("left_anti", "left_semi")
        )
        return _RoutedLookup(
            aggregate(unsalted_df, [_BUCKET_LABEL_COL, self.key]),
            aggregate(salted_df, [self.key]),
        )

    def _against_hot_keys(self, df: DataFrame, how: str) -> DataFrame:
        return equi_join(df, self._strays.select(self.key), [self.key], [self.key], how)

    def _delivery(self, lookup: Lookup, once: bool) -> _RoutedLookup:
        if lookup.rows in self._deliveries:
            return self._deliveries[lookup.rows]
        if lookup.rows in self._residents:
            routed = self._in_place(lookup)
        else:
            routed = (
                _RoutedLookup(self._at_home(lookup))
                if lookup.keys == (self.key,)
                else self._routed(lookup, once)
            )
        if not once:
            self._deliveries[lookup.rows] = routed
        return routed

    def _in_place(self, lookup: Lookup) -> _RoutedLookup:
        owner, routed = self._residents[lookup.rows]
        broadcast_df = routed.common
        if owner is not self and self._strays is not None:
            broadcast_df = _union_optional(
                materialize(
                    self._against_hot_keys(
                        routed.local.drop(_BUCKET_LABEL_COL), "left_semi"
                    )
                ),
                broadcast_df,
            )
        return _RoutedLookup(
            routed.local.hint(
                choose_shuffle_join_hint(lookup.n_bytes / self.n_buckets)
            ),
            broadcast_df,
        )

    def _at_home(self, lookup: Lookup) -> DataFrame:
        replicas = lookup.rows.withColumn(_BUCKET_LABEL_COL, self._home)
        if self._strays is not None:
            replicas = replicas.unionByName(
                equi_join(
                    lookup.rows, self._strays, lookup.keys, lookup.null_keys, "inner"
                )
            )
        return replicas.hint(choose_shuffle_join_hint(lookup.n_bytes / self.n_buckets))

    def _routed(self, lookup: Lookup, once: bool) -> _RoutedLookup:
        """Route lookup rows to the buckets containing their keys, broadcasting those with the highest fan-out.

        Unless ``once`` is set, the replicas are stored with the same bucketing, so later passes need no shuffle.
        """
        routes, fanout_counts = self._routes_of(lookup.keys)
        row_bytes = max(1, lookup.n_bytes / max(1, lookup.n_rows))
        broadcast_limit = get_broadcast_limit(self._spark)
        max_broadcast_keys = broadcast_limit / row_bytes
        broadcast_df = None
        # Rows for high-fan-out keys may be wider than average, so measure them and take fewer until they fit.
        while broadcast_df is None:
            max_broadcast_keys /= 2
            max_fanout = _fanout_threshold(fanout_counts, max_broadcast_keys)
            local_routes = routes.withColumn(
                _BUCKET_LABELS_COL,
                F.when(
                    F.array_size(_BUCKET_LABELS_COL) <= max_fanout,
                    F.col(_BUCKET_LABELS_COL),
                ),
            )
            routed_df = equi_join(
                local_routes,
                lookup.rows.hint("merge"),
                lookup.keys,
                lookup.null_keys,
                "inner",
            )
            if max_fanout == max(fanout_counts, default=0):
                break
            routed_df, observation = observe_metrics(
                routed_df,
                size=lookup_size_stats(
                    lookup.rows, lookup.keys, f"{_BUCKET_LABELS_COL} IS NULL"
                ),
            )
            routed_df = materialize_columnar(routed_df)
            if observation.get["size"]["n_bytes"] <= broadcast_limit:
                broadcast_df = routed_df.where(F.isnull(_BUCKET_LABELS_COL)).drop(
                    _BUCKET_LABELS_COL
                )
        # Sort so that equal strings are adjacent and compress well in the shuffle, regardless of the replica count.
        if string_cols := [
            name for name, dtype in routed_df.dtypes if dtype == "string"
        ]:
            routed_df = routed_df.sortWithinPartitions(*string_cols)
        replicas = routed_df.withColumn(
            _BUCKET_LABEL_COL, F.explode(_BUCKET_LABELS_COL)
        ).drop(_BUCKET_LABELS_COL)
        bucket_bytes = (
            row_bytes
            * sum(
                fanout * n
                for fanout, n in fanout_counts.items()
                if fanout <= max_fanout
            )
            / self.n_buckets
        )
        local_df = (
            replicas.repartition(self.n_buckets, _BUCKET_LABEL_COL)
            if once
            else self._stored(replicas)
        )
        return _RoutedLookup(
            local_df.hint(choose_shuffle_join_hint(bucket_bytes)), broadcast_df
        )

    def _routes_of(self, keys: tuple[str, ...]) -> tuple[DataFrame, dict[int, int]]:
        """Return the routing table from key values to bucket labels, and the number of key values per fan-out."""
        if keys not in self._routes:
            grouped = self._visits(keys).repartition(*keys).groupBy(*keys)
            routes = materialize(
                grouped.agg(
                    F.sort_array(F.collect_list(_BUCKET_LABEL_COL)).alias(
                        _BUCKET_LABELS_COL
                    )
                )
            )
            self._routes[keys] = routes, dict(
                routes.groupBy(F.array_size(_BUCKET_LABELS_COL)).count().collect()
            )
        return self._routes[keys]

    @cached_property
    def _home(self) -> Column:
        key_type = self.rows.schema[self.key].dataType
        return _bucket_label_expr(
            self._spark, self.n_buckets, F.col(self.key).try_cast(key_type), F.lit(0)
        )

    @cached_property
    def _strays(self) -> DataFrame | None:
        """The extra buckets that hot keys are salted into. With at most a few rows per bucket, it can be broadcast."""
        salted_buckets, metrics = self._census
        return F.broadcast(salted_buckets) if metrics["n_strays"] else None

    @cached_property
    def _census(self) -> tuple[DataFrame, dict[str, int]]:
        is_salted = F.col(_BUCKET_LABEL_COL) != self._home
        count_exprs = {
            "n_visits": F.count("*"),
            "n_null": F.count_if(F.isnull(self.key)),
            "n_strays": F.count_if(is_salted),
        }
        key_buckets, observation = observe_metrics(
            self._visits([self.key]), **count_exprs
        )
        return materialize(key_buckets.where(is_salted)), observation.get


Layout = BucketedRows | UnbucketedRows


def _union_optional(df: DataFrame, other_df: DataFrame | None) -> DataFrame:
    return df if other_df is None else df.unionByName(other_df)


def _fanout_threshold(fanout_counts: Mapping[int, int], max_keys: float) -> int:
    """Return the smallest fan-out (buckets per key) that at most ``max_keys`` keys exceed."""
    fanouts = sorted(fanout_counts, reverse=True)
    return next(
        (
            fanout
            for fanout, n in zip(fanouts, accumulate(map(fanout_counts.get, fanouts)))
            if n > max_keys
        ),
        0,
    )


def _bucket_label_expr(
    spark: SparkSession, n_buckets: int, key: Column, salt: Column
) -> Column:
    """Map a key and salt to a bucket label.

    Spark assigns buckets by hashing the label, so the labels are chosen to hash to distinct buckets and avoid skew.
    """
    candidates = spark.range(0, _TRIES_PER_BUCKET * n_buckets, numPartitions=1)
    labels = sorted(
        label
        for _, label in candidates.groupBy(F.pmod(F.hash("id"), n_buckets))
        .min("id")
        .collect()
    )
    label_index = (F.pmod(F.xxhash64(key), len(labels)) + salt) % len(labels)
    return F.get(
        F.from_json(F.lit(json.dumps(labels)), "ARRAY<BIGINT>"), label_index.cast("int")
    )


def _write_buckets(labelled_df: DataFrame, folder: str, n_buckets: int) -> None:
    spark = labelled_df.sparkSession
    with _temp_table_name(spark) as name, holding(spark, _OPEN_FILES_SETTING, 4):
        writer = labelled_df.repartition(n_buckets, _BUCKET_LABEL_COL).write.bucketBy(
            n_buckets, _BUCKET_LABEL_COL
        )
        writer.saveAsTable(name, "parquet", path=folder, compression="zstd")


def _read_buckets(
    spark: SparkSession, folder: str, schema_ddl: str, n_buckets: int
) -> DataFrame:
    with _temp_table_name(spark) as name:
        bucket_spec = f"CLUSTERED BY ({_BUCKET_LABEL_COL}) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {sql_literal(folder)}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog. The entry is needed just for planning, and dropping it leaves
    the data files in place.
    """
    name = f"halfstar_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
