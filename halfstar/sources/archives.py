"""Read text exports from zip archives."""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ranking import with_position
from halfstar.runtime import fixed_partitions, input_files, materialize_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Zip members of an export, matched by base name.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

BLOCK_CHARS = 256 * 1024

_BLOCKS = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
        ("reason", pa.string()),
    ]
)
_BLOCKS_PER_BATCH = 64
# Sentinel for members that are integrity-checked but not extracted. It can't collide with a real base name.
_OTHER_MEMBERS = "/"


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, directory or glob of zip files as ``(archive_id, file_name, uri, length, modified_at)``.

    Files are numbered from 1 in path order, so with dated exports the latest record of a movie takes precedence.
    File contents are not loaded here: tasks later stream each file from its ``uri``, so there is no size limit.
    """
    files = spark.read.format("binaryFile").load(str(path))
    metadata = files.selectExpr(
        "_metadata.file_path", "length", "modificationTime AS modified_at"
    )
    join_condition = F.parse_url("uri", F.lit("PATH")) == F.parse_url(
        "file_path", F.lit("PATH")
    )
    # Escape "+" before decoding: it is a literal in a path, not a space as in a query string.
    decoded_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    numbered = with_position(
        input_files(files).join(metadata, join_condition, "left"), decoded_path
    )
    file_name = F.substring_index(decoded_path, "/", -1).alias("file_name")
    return numbered.select(
        F.col("position").alias("archive_id"), file_name, "uri", "length", "modified_at"
    )


def archive_checksums(archives: DataFrame) -> DataFrame:
    """Return each archive's SHA-256 as ``(archive_id, file_name, checksum)``, streaming the file if needed."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = pa.array(
                map(_file_checksum, batch["uri"].to_pylist()), pa.string()
            )
            yield batch.drop_columns("uri").append_column("checksum", checksums)

    if "zip_bytes" in archives.columns:
        return archives.select(
            "archive_id", "file_name", F.sha2("zip_bytes", 256).alias("checksum")
        )
    files = archives.select("archive_id", "file_name", "uri").repartition(
        fixed_partitions(archives.sparkSession)
    )
    return files.mapInArrow(
        compute_checksums, "archive_id BIGINT, file_name STRING, checksum STRING"
    )


def extract_archives(
    archives: DataFrame,
    members: Collection[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
    block_chars: int = BLOCK_CHARS,
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of the requested members, and the archives that can't be read in full.

    ``archives`` must have ``archive_id``, ``file_name``, and either ``zip_bytes`` or ``uri``. Lines are
    ``(archive_id, member, line_no, line_text)``; line numbers continue across members of an archive that have the same
    path. Unreadable archives are ``(archive_id, file_name, reason)`` and contribute no lines.

    Python only handles decompression, in a single pass that streams each member as blocks of whole lines. When reading
    from a ``uri``, each requested member gets its own task. The blocks are then repartitioned, so even a single large
    archive is split and parsed in parallel across all executors.
    """
    n_partitions = fixed_partitions(archives.sparkSession)
    names = [*members, _OTHER_MEMBERS]
    if "zip_bytes" in archives.columns:
        sources = archives.select(
            "archive_id", "file_name", "zip_bytes", F.lit(names).alias("share")
        )
    else:
        task_members = F.explode(
            F.lit([*([name] for name in names[:-2]), names[-2:]])
        ).alias("share")
        sources = archives.select(
            "archive_id", "file_name", "uri", task_members
        ).repartition(n_partitions)
    decompress = partial(
        _decompress_batches, members=frozenset(members), block_chars=block_chars
    )
    decompressed = sources.mapInArrow(decompress, from_arrow_schema(_BLOCKS))
    blocks, metrics = materialize_with_metrics(
        decompressed.repartition(n_partitions, "archive_id", "member", "first_line_no"),
        n_unreadable=F.count("reason"),
    )
    unreadable = blocks.where(F.isnotnull("reason")).select(
        "archive_id", "file_name", "reason"
    )
    if metrics["n_unreadable"]:
        # Corruption may only be detected at the end of an archive, so drop the blocks it has already emitted.
        corrupt = Lookup.of(unreadable.dropDuplicates(["archive_id"]), "archive_id")
        blocks = attach(blocks, corrupt.select(), how="left_anti")
        unreadable = corrupt.rows
    lines = (
        blocks.select(
            "*", F.posexplode(F.split("text", "\n")).alias("offset", "line_text")
        )
        .withColumn("line_no", F.col("first_line_no") + F.col("offset"))
        .select("archive_id", "member", "line_no", "line_text")
    )
    return lines, unreadable if metrics["n_unreadable"] else unreadable.limit(0)


def is_member(name: str) -> Column:
    """Return whether a line comes from a member with this base name, in any directory of its archive."""
    return F.substring_index("member", "/", -1) == name


def _file_checksum(uri: str) -> str:
    with _StoredFile(uri) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _decompress_batches(
    batches: Iterable[pa.RecordBatch], members: Collection[str], block_chars: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for archive_id, file_name, source, task_members in zip(*batch.columns):
            metadata = {
                "archive_id": archive_id.as_py(),
                "file_name": file_name.as_py(),
            }
            for block in _read_archive_blocks(
                source.as_py(), members, task_members.as_py(), block_chars
            ):
                pending.append(metadata | block)
                if len(pending) == _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pending, _BLOCKS)
                    pending = []
    if pending:
        yield pa.RecordBatch.from_pylist(pending, _BLOCKS)


def _read_archive_blocks(
    source: bytes | str | None,
    members: Collection[str],
    task_members: Collection[str],
    block_chars: int,
) -> Iterator[dict]:
    """Yield blocks of ``task_members`` from an archive's bytes or URI, ending with a ``reason`` if it is corrupt."""
    with (
        io.BufferedReader(_StoredFile(source), block_chars)
        if isinstance(source, str)
        else io.BytesIO(source)
    ) as file:
        if not file.read(1):
            yield {"reason": "empty file"}
            return
        try:
            with zipfile.ZipFile(file) as archive:
                yield from _read_member_blocks(
                    archive, members, task_members, block_chars
                )
        except (MemoryError, StorageError):
            raise
        except Exception as error:
            # Corrupt data raises many unrelated exception types, depending on the codec and where the corruption is.
            yield {"reason": f"{type(error).__name__}: {error}"}


def _read_member_blocks(
    archive: zipfile.ZipFile,
    members: Collection[str],
    task_members: Collection[str],
    block_chars: int,
) -> Iterator[dict]:
    line_counts = Counter()
    for entry in archive.infolist():
        path = entry.filename
        name = entry.filename.rpartition("/")[2]
        if (name if name in members else _OTHER_MEMBERS) not in task_members:
            continue
        with archive.open(entry) as content:
            if name not in members:
                # Read the member to the end to trigger its CRC check.
                while content.read(block_chars):
                    pass
                continue
            decoded = io.TextIOWrapper(content, encoding="utf-8", errors="replace")
            while text := decoded.read(block_chars) + decoded.readline():
                text = text.removesuffix("\n")
                yield {
                    "member": path,
                    "first_line_no": line_counts[path] + 1,
                    "text": text,
                }
                line_counts[path] += text.count("\n") + 1


class StorageError(RuntimeError):
    """A storage read failed. This doesn't mean the archive is corrupt, so the task fails and is retried."""


class _StoredFile(io.RawIOBase):
    """A seekable, read-only file on any filesystem that Arrow supports: a shared disk, HDFS or an object store."""

    def __init__(self, uri: str):
        filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://"))
        self._file = filesystem.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(error) from error
