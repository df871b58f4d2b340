"""Storage for a tokenized corpus, as grammar-compressed shards with random access to any document or token span.

The corpus is stored as two Parquet tables, so it works on any file system and failed tasks leave no partial output:

``shards``
    One row per shard: its ``grammar`` (see :class:`~halfstar.llm.grammar.Grammar`), its document ids and lengths, and
    its token offset within its ``part``, the partition written by a single task.
``parts``
    The global token offset of each partition. Written last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.blocks import BLOCK_BYTES, row_slices
from halfstar.llm.grammar import Grammar
from halfstar.llm.tokens import Encoder, ids_to_binary
from halfstar.llm.workers import (
    LARGE_ROW_PARQUET_OPTIONS,
    prepare_workers,
    limit_arrow_batch_size,
)
from halfstar.runtime import small_frame

SHARD_TOKENS = 1 << 20

_SHARD_SCHEMA = """start_in_part BIGINT, n_tokens BIGINT, first_id BIGINT, last_id BIGINT,
            doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, grammar BINARY"""
_PART_SCHEMA = "part INT, part_start BIGINT"


def write_token_files(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Tokenize each full ``text``, append ``eos_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    A shard ends at a document boundary soon after reaching ``shard_tokens``, so documents never span shards. Null or
    empty texts produce only ``eos_id``. Null document ids sort last. Rows with duplicate ids are all written, ordered
    by text hash. Other columns are ignored, and empty input produces a folder with no shards.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer))

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start = 0
        for doc_ids, token_ids, lengths in _encode_shards(
            batches, encoder.value, eos_id, shard_tokens
        ):
            yield _build_shard_row(start, doc_ids, token_ids, lengths)
            start += len(token_ids)

    # The last sort key mitigates skew: it lets range partitioning split up the copies of a heavily duplicated row.
    input_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "spark_partition_id() AS origin",
    )
    sorted_df = input_df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    ).drop("origin")
    shards = sorted_df.mapInArrow(compress_partition, _SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    with limit_arrow_batch_size(spark):
        shards.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(f"{folder}/shards")

    files = TokenFiles(spark, folder)
    part_sizes = sorted(
        files.stored_shards().groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_offsets = zip(
        (part for part, _ in part_sizes),
        accumulate((n_tokens for _, n_tokens in part_sizes), initial=0),
    )
    small_frame(spark, part_offsets, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/parts"
    )
    return files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder of token shards. ``ids`` columns are binary, packed as little-endian uint32 values."""

    spark: SparkSession
    folder: str

    def stored_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, part INT").parquet(
            f"{self.folder}/shards"
        )

    def shards(self) -> DataFrame:
        """Return the shards with their global ``start`` offsets. ``parts`` has one row per task, so it is broadcast."""
        parts = self.spark.read.schema(_PART_SCHEMA).parquet(f"{self.folder}/parts")
        joined_df = self.stored_shards().join(F.broadcast(parts), "part")
        return joined_df.withColumn(
            "start", F.col("part_start") + F.col("start_in_part")
        )

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return ``(doc_id, start, ids)`` per document, optionally filtered to the inclusive id range ``between``."""

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                doc_ids = shard["doc_ids"].values
                offsets = lengths_to_offsets(shard["doc_lengths"].values.to_numpy())
                start_idx, stop_idx = 0, len(doc_ids)
                if between:
                    non_null_ids = doc_ids.drop_null().to_numpy()
                    start_idx = np.searchsorted(non_null_ids, between[0])
                    stop_idx = np.searchsorted(non_null_ids, between[1], "right")
                if start_idx < stop_idx:
                    token_ids = Grammar.from_bytes(shard["grammar"].as_py()).expand(
                        offsets[start_idx], offsets[stop_idx]
                    )
                    starts = shard["start"].as_py() + offsets[start_idx:stop_idx]
                    packed_ids = ids_to_binary(
                        token_ids,
                        offsets[start_idx : stop_idx + 1] - offsets[start_idx],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[start_idx:stop_idx],
                            "start": starts,
                            "ids": packed_ids,
                        }
                    )

        prepare_workers(self.spark)
        shards = self.shards()
        if between:
            shards = shards.where(
                (F.col("last_id") >= between[0]) & (F.col("first_id") <= between[1])
            )
        projected_df = shards.select("start", "doc_ids", "doc_lengths", "grammar")
        return projected_df.mapInArrow(
            decode, "doc_id BIGINT, start BIGINT, ids BINARY"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return ``(start, ids)`` for the global token range ``[start, stop)``, with one row per overlapping shard."""

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                shard_start, slice_start, slice_stop = (
                    shard[name].as_py() for name in ("start", "first", "last")
                )
                token_ids = Grammar.from_bytes(shard["grammar"].as_py()).expand(
                    slice_start - shard_start, slice_stop - shard_start
                )
                yield pa.record_batch(
                    {"start": [slice_start], "ids": [token_ids.tobytes()]}
                )

        prepare_workers(self.spark)
        slice_start = F.greatest("start", F.lit(start))
        slice_stop = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        projected_df = self.shards().select(
            "start", slice_start.alias("first"), slice_stop.alias("last"), "grammar"
        )
        return projected_df.where("first < last").mapInArrow(
            decode, "start BIGINT, ids BINARY"
        )


def _encode_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    buffer = []
    for batch in batches:
        for rows in row_slices(batch["text"], min(BLOCK_BYTES, 4 * shard_tokens)):
            buffer.append(
                (batch["doc_id"][rows], *encoder.encode(batch["text"][rows], eos_id))
            )
            if sum(len(token_ids) for _, token_ids, _ in buffer) >= shard_tokens:
                yield flush()
    if buffer:
        yield flush()


def _build_shard_row(
    start: int, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "start_in_part": [start],
            "n_tokens": [len(token_ids)],
            "first_id": pa.array([pc.min(doc_ids)]),
            "last_id": pa.array([pc.max(doc_ids)]),
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_lengths": pa.ListArray.from_arrays([0, len(doc_ids)], lengths),
            "grammar": [Grammar.compress(token_ids).to_bytes()],
        }
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())
