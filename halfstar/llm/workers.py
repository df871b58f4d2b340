"""Helpers for distributing code and fitted models to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.runtime import new_shared_path, holding, resolve_hadoop_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20
# With large rows, the Parquet writer must check the buffered size after every row instead of every 100 rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

type Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Use smaller Arrow batches for actions run in this context, unless the session already configures a size.

    Spark's default suits narrow rows. A batch of texts is held in several copies, in both the JVM and the Python worker.
    """
    return holding(
        spark, BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES))
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers so that it does not have to be installed on the cluster."""
    sc = spark.sparkContext
    with _prepare_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_shared_path(spark, _PACKAGE_DIR.name)}.zip"
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(path)
        _prepared_contexts.add(sc)


def apply_model[Model](
    spark: SparkSession,
    model: Model,
    method: Callable[[Model, pa.Array], pa.Array],
    column: Column,
    returns: str,
) -> Column:
    """Broadcast ``model`` and apply ``method(model, column)`` as an Arrow UDF. The caller must bound the model's size.

    Each worker deserializes the model once and reuses it, along with anything it caches, across the job's tasks.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return method(broadcast_model.value, values)

    # Mark the UDF nondeterministic, or Spark would inline it into each filter on its result and evaluate it twice.
    return F.arrow_udf(apply_to_batch, returns).asNondeterministic()(column)


@contextmanager
def mapped_with[Model](
    model: Model,
    method: Callable[[Model, Batches], Batches],
    rows: DataFrame,
    returns: StructType | str,
) -> Iterator[DataFrame]:
    """Apply ``method(model, batches)`` to each partition of ``rows``. The caller must bound the model's size.

    The broadcast model is destroyed on exit, so the result must be materialized inside the ``with`` block.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    with limit_arrow_batch_size(spark):
        yield rows.mapInArrow(
            lambda batches: method(broadcast_model.value, batches), returns
        )
    broadcast_model.destroy()
