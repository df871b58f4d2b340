"""Run checkpointed streaming jobs that can be stopped at any point and resumed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.runtime import fixed_partitions, holding, is_local_mode, materialize
from halfstar.sources.outputs import OutputFolder

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and a reader for the output table.

    After a restart, Spark replays the unfinished micro-batch with the same id. The tables skip batch ids that are
    already committed, which gives exactly-once semantics.
    """

    name: str
    output: OutputFolder
    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. '1 minute'), or stop once caught up if unset."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Computing the batch commits its state, so materialize it exactly once, even if the tables then skip it.
            self.store(materialize(batch_df), batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        spark = self.stream.sparkSession
        with _start_lock, holding(spark, *_state_setting(spark)):
            return writer.option(
                "checkpointLocation", self.output.path(f"checkpoints/{self.name}")
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, no matter how late a duplicate arrives.

    This rules out a watermark, so the state store keeps every id. Streaming deduplication has no map-side step, so
    each Arrow batch is deduplicated before the shuffle. Otherwise a burst of redeliveries of one event would all go
    to the same task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["event_id"].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def _state_setting(spark: SparkSession) -> tuple[str, str | int]:
    """Return the config key and value for a query's state store. The checkpoint pins them when it first starts."""
    if is_local_mode(spark):
        # Limit the partition count: each partition commits its own state files in every micro-batch.
        return "spark.sql.shuffle.partitions", fixed_partitions(spark)
    # Default to RocksDB on a cluster, where the state quickly outgrows the executor heap.
    return STATE_STORE_SETTING, spark.conf.get(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
