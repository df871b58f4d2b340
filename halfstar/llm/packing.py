"""Pack documents into fixed-size training sequences, splitting only those that exceed the sequence capacity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.arrays import lengths_to_offsets, concat_ranges, iter_slices
from halfstar.llm.blocks import BLOCK_BYTES, row_slices
from halfstar.llm.complements import pack_lengths
from halfstar.llm.tokens import Encoder, ids_to_binary
from halfstar.llm.workers import prepare_workers, limit_arrow_batch_size
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize_with_metrics
from halfstar.sources.versions import row_hash

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, doc_ids ARRAY<BIGINT>, offsets ARRAY<BIGINT>, ids BINARY"
)
_SEQUENCE_BITS = 32
_SEQUENCES_PER_BATCH = 512
_COPIES_PER_RUN = 16
_COPIES_PER_ROW = 1 << 20


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids, ids_crc32)``, with the ids as little-endian unsigned 32-bit integers.
    Null or empty text produces one piece with only the EOS token, and long text produces as many pieces as needed.
    Every row produces its own pieces, including rows with null or duplicate ids. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(batch["text"], BLOCK_BYTES):
                ids, n_tokens = encoder.value.encode(batch["text"][row_slice], eos_id)
                n_pieces = -(-n_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
                piece_idx = concat_ranges(np.zeros_like(n_tokens), n_pieces)
                lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": lengths,
                        "ids": ids_to_binary(ids, lengths_to_offsets(lengths)),
                    }
                )

    pieces = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (contiguous from 0) and ``copy`` to each ``(doc_id, piece, length)`` row.

    Pieces are hash-partitioned into groups of about ``group_pieces``, so each group reflects the length distribution of
    the corpus and is packed independently (see :mod:`halfstar.llm.complements`). Within a group, pieces of equal length
    are placed in id order. Duplicate rows are all packed and numbered from 0 in ``copy``. The layout is independent of
    row order and partitioning.

    Other columns pass through the shuffle, so drop ``ids`` first if only the layout is needed. Existing
    ``sequence_id``, ``offset`` and ``copy`` columns are replaced. Empty input produces no rows. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    layout_columns = "sequence_id", "offset", "copy"
    pieces = pieces.drop(*layout_columns)

    def pack_group(group: pa.Table) -> pa.Table:
        row_idx, *layout = _compute_layout(group, capacity)
        ordered_pieces = pa.Table.from_struct_array(group["row"].take(row_idx))
        return pa.table(
            [*ordered_pieces.columns, *layout],
            [*ordered_pieces.column_names, *layout_columns],
        )

    schema = StructType(
        [
            *pieces.schema,
            *StructType.fromDDL(", ".join(f"{name} BIGINT" for name in layout_columns)),
        ]
    )
    return _group_pieces(pieces, capacity, group_pieces).applyInArrow(
        pack_group, schema
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Return ``(sequence_id, doc_ids, offsets, ids)`` in the :func:`pack_pieces` layout, shuffling the ids once."""

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).combine_chunks()
        row_idx, sequence_ids, offsets, _ = _compute_layout(group, capacity)
        starts = np.append(np.flatnonzero(offsets == 0), len(row_idx))
        for seq_slice in iter_slices(len(starts) - 1, _SEQUENCES_PER_BATCH):
            piece_slice = slice(starts[seq_slice.start], starts[seq_slice.stop])
            ordered_pieces, bounds = (
                group["row"].chunk(0).take(row_idx[piece_slice]),
                starts[seq_slice.start : seq_slice.stop + 1] - piece_slice.start,
            )
            columns = (
                ordered_pieces.field("doc_id").cast(pa.int64()),
                offsets[piece_slice],
                ordered_pieces.field("ids"),
            )
            *list_arrays, ids = (
                pa.ListArray.from_arrays(bounds, column) for column in columns
            )
            names = ["sequence_id", "doc_ids", "offsets", "ids"]
            yield pa.record_batch(
                [
                    sequence_ids[starts[seq_slice]],
                    *list_arrays,
                    pc.binary_join(ids, b""),
                ],
                names,
            )

    return _group_pieces(
        pieces.drop("sequence_id", "offset", "copy"), capacity, group_pieces
    ).applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def _group_pieces(pieces: DataFrame, capacity: int, group_pieces: int) -> GroupedData:
    """Group pieces by hash. Each ``row`` represents a run of ``n_copies`` duplicates numbered from ``first_copy``.

    Rows with few duplicates land in the same group and are numbered there. Hot keys are aggregated to a count instead,
    then spread across groups in runs to avoid skew.
    """
    prepare_workers(pieces.sparkSession)
    piece_hash = row_hash(pieces, pieces.drop("ids").columns).alias("identity")
    with limit_arrow_batch_size(pieces.sparkSession):
        materialized, metrics = materialize_with_metrics(
            pieces.select(F.struct("*").alias("row"), piece_hash),
            n_pieces=F.count("*"),
            n_fitting=F.count_if(F.col("row.length").between(1, capacity)),
        )
    if metrics["n_fitting"] < metrics["n_pieces"]:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    runs = materialized.selectExpr("*", "0L AS first_copy", "1L AS n_copies")
    hot_keys = Lookup.of(
        materialized.groupBy("identity")
        .count()
        .where(F.col("count") > _COPIES_PER_RUN),
        "identity",
    ).select()
    if hot_keys.n_rows:
        hot_counts = (
            attach(materialized, hot_keys, how="left_semi")
            .groupBy("row", "identity")
            .count()
        )
        copy_ranges = hot_counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_COPIES_PER_ROW})) AS stretch"
        )
        run_starts_sql = f"sequence(stretch, least(stretch + {_COPIES_PER_ROW}, count) - 1, {_COPIES_PER_RUN})"
        run_starts = copy_ranges.repartition("identity", "stretch").selectExpr(
            "*", f"explode({run_starts_sql}) AS first_copy"
        )
        hot_runs = run_starts.selectExpr(
            "row",
            "identity",
            "first_copy",
            f"least({_COPIES_PER_RUN}, count - first_copy)",
        )
        runs = (
            attach(runs, hot_keys, how="left_anti")
            .select(*runs.columns)
            .union(hot_runs)
        )
    n_groups = max(1, math.ceil(metrics["n_pieces"] / group_pieces))
    return runs.withColumn(
        "lot", F.pmod(F.xxhash64("identity", "first_copy"), n_groups)
    ).groupBy("lot")


def _compute_layout(group: pa.Table, capacity: int) -> tuple[np.ndarray, ...]:
    """Return each piece's row index in the group, sequence id, offset and copy number, in sequence order."""
    columns = {
        name: pc.struct_field(group["row"], name)
        for name in ("doc_id", "piece", "length")
    }
    columns |= {name: group[name] for name in ("identity", "first_copy")}
    order = pc.sort_indices(
        pa.table(columns), [(name, "ascending") for name in columns]
    ).to_numpy()
    row_idx = np.repeat(order, group["n_copies"].to_numpy()[order])
    lengths, hashes, first_copies = (
        columns[name].to_numpy()[row_idx]
        for name in ("length", "identity", "first_copy")
    )
    run_starts = np.flatnonzero(
        np.append(
            True, (hashes[1:] != hashes[:-1]) | (first_copies[1:] != first_copies[:-1])
        )
    )
    copy_numbers = concat_ranges(
        first_copies[run_starts], np.diff(run_starts, append=len(row_idx))
    )
    bins, offsets = pack_lengths(lengths, capacity)
    seq_order = np.lexsort((offsets, bins))
    return (
        row_idx[seq_order],
        group["lot"][0].as_py() << _SEQUENCE_BITS | bins[seq_order],
        offsets[seq_order],
        copy_numbers[seq_order],
    )
