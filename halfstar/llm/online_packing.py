"""Bounded-space online bin packing of documents (Csirik and Johnson, "Best is better than first", 2001).

Each task keeps a fixed number of open windows and assigns documents to them by best fit. If no window has room, the
fullest is emitted and a new one is opened. The only tokens shuffled are those in the few windows still open when the
tasks finish, which are merged in a second stage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import lengths_to_offsets, concat_ranges, iter_slices
from halfstar.llm.blocks import BLOCK_BYTES, row_slices
from halfstar.llm.tokens import ID_TYPE, Encoder
from halfstar.llm.workers import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    mapped_with,
    prepare_workers,
)
from halfstar.runtime import materialize_columnar, observe_metrics

WINDOW_TOKENS = 4096
OPEN_WINDOWS = 64
MAX_PADDING = 1 / 128
WINDOWS_PER_MERGE = 128

_SEQUENCES_PER_BATCH = 256
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOW_SCHEMA = pa.schema(
    {"is_open": pa.bool_(), "pieces": pa.list_(_PIECE_TYPE), "ids": pa.binary()}
)
_MODEL_INPUTS = ("input_ids", "position_ids", "segment_ids")


def pack_online(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = WINDOW_TOKENS,
    n_open: int = OPEN_WINDOWS,
    max_padding: float = MAX_PADDING,
    windows_per_merge: int = WINDOWS_PER_MERGE,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and pack into ``(sequence_id, pieces, ids, padding)`` rows.

    ``pieces`` holds ``(doc_id, start, length, doc_tokens, offset)`` in the same order as ``ids``, which are
    little-endian unsigned 32-bit integers. ``padding`` is the number of tokens needed to reach ``capacity``, or 0 if
    the sequence length is a power of two. A document is split if it exceeds the capacity, or to fill a window whose
    unused fraction would otherwise exceed ``max_padding``. Only the last sequence of each merge can exceed that limit.
    With ``max_padding=1``, documents that fit in a window are never split.

    Null or empty text produces only the EOS token, and long text spans as many sequences as needed. Every row is
    packed, including those with null or duplicate ids. Best-fit ties go to the most recent window, so the layout
    depends on row order and is materialized to keep it stable. Other columns are ignored, and empty input produces no
    sequences.
    """
    if capacity < 1 or n_open < 1:
        raise ValueError("There must be a window, and room in it")
    max_gap = int(max_padding * capacity)
    schema = from_arrow_schema(_WINDOW_SCHEMA)

    def pack_partition(encoder: Encoder, batches: Batches) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(capacity, n_open, max_gap)
        yield from _windows_to_batches(
            packer.place_all(_encode_documents(encoder, batches, eos_id)), is_open=False
        )
        yield from _windows_to_batches(packer.still_open, is_open=True)

    def merge_windows(group: pa.Table) -> pa.Table:
        packer = WindowPacker(capacity, n_open, max_gap)
        longest_first = sorted(
            _iter_pieces(group.sort_by("sequence_id")),
            key=lambda piece: -len(piece.ids),
        )
        emitted = [*packer.place_all(longest_first), *packer.drain()]
        return pa.Table.from_batches(
            _windows_to_batches(emitted, is_open=False), _WINDOW_SCHEMA
        )

    # Packing assigns even sequence ids and merging assigns odd ones, so they never collide.
    even_id = F.monotonically_increasing_id() * 2
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    with mapped_with(Encoder(tokenizer), pack_partition, texts, schema) as windows:
        observed, metrics = observe_metrics(
            windows.withColumn("sequence_id", even_id), n_open=F.count_if("is_open")
        )
        materialized = materialize_columnar(observed, **LARGE_ROW_PARQUET_OPTIONS)
    n_merges = max(1, math.ceil(metrics.get["n_open"] / windows_per_merge))
    open_windows = materialized.where("is_open").withColumn(
        "lot", F.pmod(F.xxhash64("sequence_id"), n_merges).cast("int")
    )
    merge_groups = open_windows.repartitionById(n_merges, "lot").groupBy("lot")
    merged = merge_groups.applyInArrow(merge_windows, schema).withColumn(
        "sequence_id", even_id + 1
    )
    sequences = materialized.where("NOT is_open").union(
        materialize_columnar(merged, **LARGE_ROW_PARQUET_OPTIONS)
    )

    length = F.expr("element_at(pieces, -1).offset + element_at(pieces, -1).length")
    padding = F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)
    return sequences.select("sequence_id", "pieces", "ids", padding.alias("padding"))


def to_model_inputs(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Convert :func:`pack_online` output to padded ``(sequence_id, input_ids, position_ids, segment_ids)`` rows.

    Position ids restart at 0 in each piece, and segment ids number the pieces from 1, so a model can mask attention
    across documents. Padding uses ``pad_id``, position 0 and segment 0. No shuffle is required.
    """

    def pad_sequences(batches: Batches) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(len(batch), _SEQUENCES_PER_BATCH)
        ):
            n_pieces = pc.list_value_length(rows["length"]).to_numpy()
            lengths = rows["length"].flatten().to_numpy()
            n_tokens = pc.binary_length(rows["ids"]).to_numpy() // ID_TYPE.itemsize
            offsets = lengths_to_offsets(n_tokens + rows["padding"].to_numpy())
            inputs = np.repeat(
                np.array([[pad_id], [0], [0]], np.int32), offsets[-1], axis=1
            )
            inputs[:, concat_ranges(offsets[:-1], n_tokens)] = (
                np.frombuffer(b"".join(rows["ids"].to_pylist()), ID_TYPE),
                concat_ranges(np.zeros_like(lengths), lengths),
                np.repeat(concat_ranges(np.ones_like(n_pieces), n_pieces), lengths),
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values) for values in inputs
            )
            yield pa.record_batch(
                [rows["sequence_id"], *list_arrays], ["sequence_id", *_MODEL_INPUTS]
            )

    prepare_workers(sequences.sparkSession)
    schema = ", ".join(
        ["sequence_id BIGINT", *(f"{name} ARRAY<INT>" for name in _MODEL_INPUTS)]
    )
    return sequences.select(
        "sequence_id", "pieces.length", "ids", "padding"
    ).mapInArrow(pad_sequences, schema)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class WindowPacker:
    """Best-fit packer with at most ``n_open`` open windows, ordered fullest first.

    Emitted windows have at most ``max_gap`` unused positions, except for the last one from :meth:`drain`.
    """

    def __init__(self, capacity: int, n_open: int, max_gap: int):
        self._capacity = capacity
        self._n_open = n_open
        self._max_gap = max_gap
        self._gaps: list[int] = []
        self.still_open: list[list[Piece]] = []

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, yielding windows as they close."""
        for piece in pieces:
            while len(piece.ids) >= self._capacity:
                full_piece, piece = piece.cut(self._capacity)
                yield [full_piece]
            if len(self._gaps) == self._n_open and len(piece.ids) > self._gaps[-1]:
                gap, fullest_window = self._take(0)
                if gap > self._max_gap:
                    prefix, piece = piece.cut(gap)
                    fullest_window.append(prefix)
                yield fullest_window
            if len(piece.ids):
                yield from self._fit_best(piece)

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all windows by repeatedly repacking the emptiest into the others. The last may exceed ``max_gap``."""
        while len(self.still_open) > 1:
            _, emptiest_window = self._take(-1)
            self._n_open = len(self.still_open)
            yield from self.place_all(emptiest_window)
        if self.still_open:
            yield self._take(0)[1]

    def _fit_best(self, piece: Piece) -> Iterator[list[Piece]]:
        best_idx = bisect_left(self._gaps, len(piece.ids))
        gap, window = (
            self._take(best_idx) if best_idx < len(self._gaps) else (self._capacity, [])
        )
        # Copy the ids, since a view would keep the whole batch in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        if gap := gap - len(piece.ids):
            insert_idx = bisect_left(self._gaps, gap)
            self._gaps.insert(insert_idx, gap)
            self.still_open.insert(insert_idx, window)
        else:
            yield window

    def _take(self, index: int) -> tuple[int, list[Piece]]:
        return self._gaps.pop(index), self.still_open.pop(index)


def _encode_documents(
    encoder: Encoder, batches: Batches, eos_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in row_slices(batch["text"], BLOCK_BYTES):
            ids, lengths = encoder.encode(batch["text"][row_slice], eos_id)
            for doc_id, tokens in zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(ids, lengths_to_offsets(lengths)[1:-1]),
            ):
                yield Piece(doc_id, len(tokens), 0, tokens)


def _iter_pieces(windows: pa.Table) -> Iterator[Piece]:
    for pieces, ids in zip(windows["pieces"].to_pylist(), windows["ids"]):
        ids = np.frombuffer(ids.as_buffer(), ID_TYPE)
        for piece in pieces:
            yield Piece(
                piece["doc_id"],
                piece["doc_tokens"],
                piece["start"],
                ids[piece["offset"] :][: piece["length"]],
            )


def _windows_to_batches(
    windows: Iterable[list[Piece]], is_open: bool
) -> Iterator[pa.RecordBatch]:
    def build_layout(window: list[Piece]) -> list[tuple]:
        offsets = accumulate((len(piece.ids) for piece in window), initial=0)
        return [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ]

    for batch in batched(windows, _SEQUENCES_PER_BATCH):
        ids = [
            b"".join(piece.ids.astype(ID_TYPE, copy=False) for piece in window)
            for window in batch
        ]
        yield pa.record_batch(
            [[is_open] * len(batch), list(map(build_layout, batch)), ids],
            _WINDOW_SCHEMA,
        )
