"""Output tables with atomic commits.

Every write goes to a new directory of plain Parquet and becomes visible once a small numbered commit file references
it. Nothing is overwritten or deleted, so a failed job leaves the previous version readable, and a rerun replaces it
atomically. Only the latest commit is read, so metadata overhead stays low even after a million batches::

    ratings/000001-5c1f09a2/     superseded by the next write
    ratings/000002-e07b44d1/     the current contents...
    ratings/000003-9a3d6f10/     ...and a batch appended to them
    ratings/_commits/3.json      references those two parts and records the batch id
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.runtime import (
    run_concurrently,
    folder_bytes,
    new_shared_path,
    list_names,
    path_exists,
    read_text,
    small_frame,
    write_text,
)

MAX_PARTS = 12


class InputMismatchError(ValueError):
    """Existing output was built from different input and can't be reconciled with the current run."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} was made from other input files or rows; choose a new output folder"
        )


@dataclass(frozen=True)
class Part:
    """The directory of one write. In a bucketed table only ``buckets`` are still live and ``n_bytes`` is per bucket."""

    folder: str
    n_bytes: int
    buckets: Sequence[int] = ()


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its ``parts`` (oldest first), the last committed batch id, and the version of its input."""

    parts: Sequence[Part] = ()
    last_batch: int = -1
    made_from: str | None = None
    # Only used by bucketed and sliced tables.
    n_buckets: int | None = None
    columns: str | None = None
    fingerprints: Sequence[tuple[int, str]] = ()


class Table:
    """A single-writer table. If ``schema`` is omitted, it is inferred from the stored files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._format = file_format
        self._n_commits = 0

    def exists(self) -> bool:
        return self.count_commits() > 0

    def read(self) -> DataFrame:
        if folders := self.current_folders():
            return self._read_folders(folders)
        raise FileNotFoundError(f"Nothing has been written to the table {self.path}")

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table has a declared schema and no commits yet."""
        return (
            self.read()
            if self.schema is None or self.exists()
            else small_frame(self.spark, [], self.schema)
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: str | None = None,
        **options: str | int,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back. ``options`` are passed to the writer."""
        self.commit(
            parts=[self.write_part(rows, partition_by, **options)], made_from=made_from
        )
        return self.read()

    def read_or_build(
        self,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        made_from: str | None = None,
    ) -> DataFrame:
        """Return the table's contents, calling ``build`` only if it is missing or was built from different input."""
        return (
            self.read()
            if self.holds(made_from)
            else self.replace(build(), partition_by, made_from)
        )

    def holds(self, made_from: str | None) -> bool:
        return self.exists() and self.last_commit().made_from == made_from

    def refuse_other_input(self, made_from: str | None) -> None:
        if self.exists() and not self.holds(made_from):
            raise InputMismatchError(self.path)

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self.last_commit().last_batch

    def add_batch(
        self,
        rows: DataFrame,
        batch_id: int,
        max_parts: int = MAX_PARTS,
        **options: str | int,
    ) -> None:
        """Append ``rows`` unless this batch or a later one is already committed. Compact small parts as needed."""
        if self.has_batch(batch_id):
            return
        parts = [*self.last_commit().parts, self.write_part(rows, **options)]
        if n_to_compact := count_parts_to_compact(parts, max_parts):
            rows_to_compact = self._read_folders(
                list(map(self.path_of, parts[-n_to_compact:]))
            )
            parts[-n_to_compact:] = [self.write_part(rows_to_compact, **options)]
        self.commit(parts=parts, last_batch=batch_id)

    def current_folders(self) -> list[str]:
        """Return the data directories of the current snapshot, oldest first. All others are safe to delete."""
        return list(map(self.path_of, self.last_commit().parts))

    def path_of(self, part: Part) -> str:
        return f"{self.path}/{part.folder}"

    def new_folder(self) -> str:
        return f"{self.count_commits() + 1:06d}-{uuid.uuid4().hex[:8]}"

    def write_part(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        folder: str | None = None,
        **options: str | int,
    ) -> Part:
        """Write ``rows`` to a new directory, which is not visible to readers until it is committed."""
        folder = folder or self.new_folder()
        rows.write.save(
            f"{self.path}/{folder}",
            self._format,
            partitionBy=list(partition_by) or None,
            **options,
        )
        self.schema = rows.schema
        return Part(folder, folder_bytes(self.spark, f"{self.path}/{folder}"))

    def write_buckets(
        self, rows: DataFrame, bucket_col: str, **options: str | int
    ) -> Part:
        """Like :meth:`write_part`, but partitioned by the integer column ``bucket_col``."""
        part = self.write_part(rows, [bucket_col], **options)
        names = list_names(self.spark, self.path_of(part))
        buckets = sorted(
            int(name.partition("=")[2]) for name in names if name.startswith(bucket_col)
        )
        return replace(
            part, n_bytes=part.n_bytes // max(1, len(buckets)), buckets=buckets
        )

    def last_commit(self) -> Commit:
        if not self.exists():
            return Commit()
        fields = json.loads(read_text(self.spark, self._commit_path(self._n_commits)))
        return Commit(**fields | {"parts": [Part(**part) for part in fields["parts"]]})

    def commit(self, **changes: object) -> None:
        """Atomically write a new :class:`Commit` by applying ``changes`` to the latest one."""
        new_commit = replace(self.last_commit(), **changes)
        write_text(
            self.spark,
            self._commit_path(self._n_commits + 1),
            json.dumps(asdict(new_commit)),
        )
        self._n_commits += 1

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.load(list(folders), self._format)

    def count_commits(self) -> int:
        """Count commits by exponential search. They are numbered without gaps, so no directory listing is needed."""
        step = 1
        while step:
            if path_exists(self.spark, self._commit_path(self._n_commits + step)):
                self._n_commits, step = self._n_commits + step, 2 * step
            else:
                step //= 2
        return self._n_commits

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version}.json"


def count_parts_to_compact(parts: Sequence[Part], max_parts: int) -> int:
    """Return how many of the newest parts to compact into one, or 0 if there are at most ``max_parts``.

    Picks the suffix whose largest part is the smallest fraction of its total size. As in size-tiered compaction, this
    merges parts of similar size, so each row is rewritten a logarithmic number of times.
    """
    if len(parts) <= max_parts:
        return 0
    sizes = [1 + part.n_bytes for part in parts]
    return min(
        range(2, len(parts) + 1),
        key=lambda n_parts: max(sizes[-n_parts:]) / sum(sizes[-n_parts:]),
    )


class OutputFolder:
    """The root directory for a job's output tables. Defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = new_shared_path(spark, "output") if path is None else str(path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table ``name`` and return its new contents."""
        return self.table(name).replace(rows, partition_by)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return their new contents, keyed by name."""
        writes = [lambda name=name: self.publish(name, tables[name]) for name in tables]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
