"""Incrementally refreshed derived tables: a rerun rebuilds only the partitions (slices) whose input has changed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import is_in
from halfstar.runtime import small_frame
from halfstar.sources.outputs import Table
from halfstar.sources.versions import fingerprint

MAX_SLICES = 50_000

_FOLDER = "slice"


class SlicedTable:
    """A derived table partitioned by the integer column ``slice_by``, such as a month.

    Each partition is built from the matching input rows, whose fingerprint is stored in the commit. Late-arriving,
    updated and deleted rows are therefore detected in any partition without a change log, and an incremental refresh
    always gives the same result as a full rebuild.
    """

    def __init__(self, table: Table, slice_by: str):
        self.table = table
        self._slice_by = slice_by

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.table.read_or_empty()
        spark = self.table.spark
        commit = self.table.last_commit()
        folders = [
            f"{self.table.path_of(part)}/{_FOLDER}={key}"
            for part in commit.parts
            for key in part.buckets
        ]
        reader = spark.read.schema(commit.columns)
        return (
            reader.parquet(*folders)
            if folders
            else small_frame(spark, [], commit.columns)
        )

    def refresh(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        made_with: str = "",
    ) -> DataFrame:
        """Refresh the table to ``transform(df)``. Return each partition's ``action``: added, rebuilt, kept or removed.

        ``transform`` must preserve ``slice_by`` and process each partition independently. ``made_with`` identifies its
        other dependencies, such as the digest of another table; changing it triggers a full rebuild. The new partitions
        are committed atomically.
        """
        commit = self.table.last_commit()
        previous = dict(commit.fingerprints)
        current = self._fingerprints(df)
        unchanged = {
            key
            for key in current
            if previous.get(key) == current[key] and commit.made_from == made_with
        }
        if not self.table.exists() or len(unchanged) < len(previous | current):
            derived = transform(
                df.where(is_in(self._slice_by, current.keys() - unchanged))
                if unchanged
                else df
            )
            rebalanced = derived.withColumn(_FOLDER, F.col(self._slice_by)).hint(
                "rebalance", _FOLDER
            )
            parts = [
                replace(part, buckets=sorted(unchanged.intersection(part.buckets)))
                for part in commit.parts
            ]
            self.table.commit(
                parts=[
                    part
                    for part in (*parts, self.table.write_buckets(rebalanced, _FOLDER))
                    if part.buckets
                ],
                made_from=made_with,
                columns=derived.schema.toNullable().toDDL(),
                fingerprints=sorted(current.items()),
            )

        actions = dict.fromkeys(previous, "removed") | {
            k: "rebuilt" if k in previous else "added" for k in current
        }
        actions |= dict.fromkeys(unchanged, "kept")
        return small_frame(
            self.table.spark,
            actions.items(),
            f"`{self._slice_by}` BIGINT, action STRING",
        )

    def _fingerprints(self, df: DataFrame) -> dict[int, str]:
        fingerprints = dict(
            df.groupBy(self._slice_by).agg(fingerprint(df)).take(MAX_SLICES + 1)
        )
        if len(fingerprints) > MAX_SLICES or not all(
            isinstance(key, int) for key in fingerprints
        ):
            raise ValueError(
                f"{self._slice_by} must be an integer, never null, with at most {MAX_SLICES} values"
            )
        return fingerprints
