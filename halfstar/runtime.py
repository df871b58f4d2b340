"""Spark runtime utilities for shared storage, checkpointing and parallelism."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()
_scratch_tables: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "scratch_tables"
)

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def holding(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark setting. If contexts overlap, the last to exit restores the original value.

    The override is visible to other threads in the session, so use it only for performance settings.
    """
    with _settings_lock:
        _original_settings.setdefault((spark, setting), spark.conf.get(setting, None))
        spark.conf.set(setting, value)
        _setting_ref_counts[spark, setting] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[spark, setting] -= 1
            if not _setting_ref_counts[spark, setting]:
                del _setting_ref_counts[spark, setting]
                if (original_value := _original_settings.pop((spark, setting))) is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action in the context finishes, instead of waiting for garbage collection."""
    return holding(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out. It gets a temporary folder of its own, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="halfstar-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the named aggregate metrics during the first action."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` with :func:`materialize` and collect the named aggregate metrics in the same pass."""
    observed, observation = observe_metrics(frame, **metrics)
    return materialize(observed), observation.get


def materialize_columnar(
    frame: DataFrame, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table that is deleted on application exit.

    Writes are slower than with :func:`materialize` but reads are much faster, which suits large tables that are
    scanned repeatedly with column or partition pruning. ``options`` are passed to the writer.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_folder(spark)
    # Dictionary-encode only strings; for IDs and timestamps the writer would build a dictionary and then discard it.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": dtype == "string"
        for name, dtype in frame.dtypes
    }
    frame.write.options(**encoding_options, **options).parquet(
        scratch_dir, "append", list(partition_by) or None
    )
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def materialize_sequentially(
    spark: SparkSession, frames: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Append ``frames`` to a single scratch table, writing each one before consuming the next."""
    scratch_dir = create_scratch_folder(spark)
    for frame in frames:
        frame.write.parquet(scratch_dir, "append")
    return spark.read.schema(schema).parquet(scratch_dir)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted on application exit."""
    scratch_dir = new_shared_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scratch_tables.get([]).append((fs, hadoop_path))
    return scratch_dir


def store_and_clean_up(
    build: Callable[[], DataFrame], write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pass the result of ``build`` to ``write``, then delete the scratch tables created by ``build``."""
    with _track_scratch_tables() as scratch_tables:
        frame = build()
    stored = write(frame)
    _delete_scratch_tables(scratch_tables)
    return stored


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch tables created in the context when it exits normally. Checkpoints are retained."""
    with _track_scratch_tables() as scratch_tables:
        yield
    _delete_scratch_tables(scratch_tables)


class IterationMaterializer:
    """Materialize each iteration's result as a scratch table, then delete the previous iteration's table.

    Unlike a checkpoint, a scratch table also resets Spark's size estimate. Each self-join doubles the number of
    digits in that estimate, so query planning would otherwise soon take longer than execution.
    """

    def __init__(self) -> None:
        self._previous: list[tuple[JavaObject, JavaObject]] = []

    def store(self, frame: DataFrame, **options: str | int) -> DataFrame:
        with _track_scratch_tables() as scratch_tables:
            materialized = materialize_columnar(frame, **options)
        _delete_scratch_tables(self._previous)
        self._previous = scratch_tables
        return materialized


@contextmanager
def _track_scratch_tables() -> Iterator[list[tuple[JavaObject, JavaObject]]]:
    token = _scratch_tables.set([])
    try:
        yield _scratch_tables.get()
    finally:
        _scratch_tables.reset(token)


def _delete_scratch_tables(
    scratch_tables: Iterable[tuple[JavaObject, JavaObject]],
) -> None:
    for fs, hadoop_path in scratch_tables:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` (local, HDFS or an object store) and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return [path.rpartition("/")[2] for path in _to_string_list(spark, paths)]


def input_files(frame: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``frame``, including empty files, which Spark lists but never opens.

    The DataFrame is built from Spark's file listing in the JVM, without transferring it to Python.
    """
    spark = frame.sparkSession
    uris = _to_scala_seq(spark, frame._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.Predef").genericWrapArray(array).toSeq()


def _to_string_list(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings, transferring it as one string to avoid a Py4J call per element."""
    return _to_scala_seq(spark, array).mkString("\n").splitlines()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex[:8]}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if path_exists(spark, path) or not fs.rename(
        temp_path, resolve_hadoop_path(spark, path)[1]
    ):
        raise FileExistsError(f"Another writer has made {path}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def available_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution cannot coalesce.

    In local mode, the count is capped at the number of cores because extra partitions only add overhead.
    """
    num_partitions = shuffle_partitions(spark)
    return (
        min(num_partitions, available_cores(spark))
        if is_local_mode(spark)
        else num_partitions
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a parameter grid, from tuples. Uses Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
