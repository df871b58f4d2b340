"""BM25 ranked search using integer arithmetic, so scores don't depend on summation order.

The inverted index is partitioned by document. Each segment is built and searched within its partition, so no texts or
postings are shuffled, and a term that occurs in every document causes no skew. For each query block, document
frequencies are summed across all segments, then the term and term-pair impact lists are materialized and searched
(see :mod:`halfstar.llm.max_score`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import lengths_to_offsets, concat_ranges, iter_slices
from halfstar.llm.blocks import row_slices, strings_from_buffers, text_blocks
from halfstar.llm.max_score import (
    DOC_TYPE,
    MAX_SEGMENT_DOCS,
    ImpactSegment,
    PostingLists,
    intersect,
)
from halfstar.llm.query_blocks import TopK, iter_query_blocks
from halfstar.llm.workers import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    mapped_with,
    prepare_workers,
    limit_arrow_batch_size,
)
from halfstar.operators.joins import Lookup, attach, matching_rows
from halfstar.operators.ranking import top_rows_per_group
from halfstar.runtime import (
    IterationMaterializer,
    materialize_with_metrics,
    materialize_columnar,
    materialize_sequentially,
    observe_metrics,
)
from halfstar.sources.outputs import MAX_PARTS, Part, Table

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 16 << 20
QUERY_BLOCK_BYTES = 1 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_COUNT_TYPE = np.dtype("<u4")
_BLOCKS_PER_SEGMENT = 8
_BYTES_PER_QUERY_TERM = 16

_SEGMENT_SCHEMA = "doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, terms STRING, n_docs BINARY, docs BINARY, counts BINARY"
_IMPACTS_SCHEMA = "doc_ids ARRAY<BIGINT>, terms BINARY, pairs BINARY"
_MATCH_SCHEMA = "query_id BIGINT, doc_id BIGINT, score BIGINT"
# File metadata columns that uniquely identify a segment within a directory.
_LOCATION_COLUMNS = ("file_name", "row_index")


@dataclass(frozen=True)
class BM25Params:
    """Fixed-point BM25: ``k1`` in tenths, ``b`` in percent, IDF weights in thousandths, TF saturations in millionths."""

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weights(doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
        return np.floor(
            1000 * np.log((2 * n_documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def dampings(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def saturations(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: materialized ``segments``, the number of documents with any term, and the total token count."""

    segments: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> LexicalIndex:
        """Index the full text of each ``(doc_id, text)`` row, in segments of at most ``segment_bytes`` of text.

        A longer text gets its own segment and is read block by block. Null and empty texts have no terms, and rows
        with a null id are dropped. Duplicate rows are indexed as separate documents. Other columns are ignored, and
        empty input produces an empty index.
        """
        segments, metrics = observe_metrics(
            _index_documents(documents, segment_bytes), **_corpus_size_aggregates()
        )
        with limit_arrow_batch_size(documents.sparkSession):
            materialized = materialize_columnar(segments, **LARGE_ROW_PARQUET_OPTIONS)
        return cls(
            materialized, metrics.get["n_documents"] or 0, metrics.get["n_terms"] or 0
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        bm25_params: BM25Params = BM25Params(),
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` documents for each ``(query_id, text)`` as ``(query_id, rank, doc_id, score)``.

        Only positive scores are returned, with ties broken by ascending id. Query terms are deduplicated, and rows with
        the same id (including null) are merged into one query. Queries without terms match nothing, and long queries
        are not truncated. Other columns are ignored, and empty input returns no rows. Queries are broadcast in blocks
        of about ``block_bytes``.
        """
        lowercase_text = F.translate(
            F.col("text").cast("string"), ascii_uppercase, ascii_lowercase
        )
        term = F.explode(F.regexp_extract_all(lowercase_text, F.lit(TERM), 0))
        query_terms, metrics = materialize_with_metrics(
            queries.select(
                F.col("query_id").cast("bigint"), term.alias("term")
            ).distinct(),
            n_bytes=F.sum(F.octet_length("term") + _BYTES_PER_QUERY_TERM),
        )

        def iter_block_results() -> Iterator[DataFrame]:
            materializer = IterationMaterializer()
            for rows in iter_query_blocks(
                query_terms, "query_id", metrics["n_bytes"], block_bytes
            ):
                block = _QueryBlock.of(rows, self, bm25_params, k)
                with mapped_with(
                    block, _QueryBlock.impacts, self.segments, _IMPACTS_SCHEMA
                ) as impacts:
                    materialized = materializer.store(
                        impacts, **LARGE_ROW_PARQUET_OPTIONS
                    )
                with mapped_with(
                    block, _QueryBlock.search, materialized, _MATCH_SCHEMA
                ) as matches:
                    top_k = top_rows_per_group(
                        matches, ["query_id"], k, F.desc("score"), "doc_id"
                    )
                    yield top_k.withColumnRenamed("position", "rank")

        result_schema = "query_id BIGINT, rank INT, doc_id BIGINT, score BIGINT"
        return materialize_sequentially(
            queries.sparkSession, iter_block_results(), result_schema
        )

    def count_documents(self, vocabulary: pa.Array) -> np.ndarray:
        """Return document frequencies for a bounded vocabulary, reading only the segments' term dictionaries."""
        dictionaries = self.segments.select("terms", "n_docs")
        with mapped_with(
            vocabulary,
            _count_document_frequencies,
            dictionaries,
            "term BIGINT, n BIGINT",
        ) as partial_counts:
            totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        doc_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
        return doc_freqs


class StoredIndex:
    """An index persisted to a directory, supporting batch inserts and deletes across sessions.

    Segments store counts rather than scores, so each batch is indexed independently and search results are identical
    to those of a full rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_bytes: int = SEGMENT_BYTES,
        max_parts: int = MAX_PARTS,
    ):
        self._table = Table(spark, path, _SEGMENT_SCHEMA)
        self._segment_bytes = segment_bytes
        self._max_parts = max_parts

    def add(self, documents: DataFrame, batch_id: int) -> None:
        """Atomically add a batch of documents, indexed as in :meth:`LexicalIndex.build`.

        Batch ids increase from 0. Ids at or below the last committed one are ignored, so reruns are idempotent.
        """
        segments = _index_documents(documents, self._segment_bytes)
        with limit_arrow_batch_size(documents.sparkSession):
            self._table.add_batch(
                segments, batch_id, self._max_parts, **LARGE_ROW_PARQUET_OPTIONS
            )

    def remove(self, deletes: DataFrame, batch_id: int) -> None:
        """Atomically delete every document whose ``doc_id`` is in ``deletes``. The text is not required.

        The index then ranks as if the documents had never been added, and their ids can be reused. Null, duplicate and
        unknown ids and other columns are ignored, and empty input deletes nothing. Batch ids are shared with
        :meth:`add`. Only directories containing a deleted document are rewritten.
        """
        if not self._table.has_batch(batch_id):
            delete_ids = Lookup.of(
                deletes.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct(),
                "doc_id",
            )
            parts = [
                self._without(part, delete_ids)
                for part in self._table.last_commit().parts
            ]
            self._table.commit(
                parts=parts or [self._table.write_part(self.open().segments)],
                last_batch=batch_id,
            )

    def open(self) -> LexicalIndex:
        """Return a snapshot of the index, unaffected by later batches. It is empty before the first commit."""
        segments = self._table.read_or_empty()
        return LexicalIndex(
            segments,
            *(
                total or 0
                for total in segments.agg(*_corpus_size_aggregates().values()).first()
            ),
        )

    def _without(self, part: Part, delete_ids: Lookup) -> Part:
        """Return ``part`` without ``delete_ids``. Matching scans only ids; a segment's size bounds its match list."""
        spark = self._table.spark
        part_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(self._table.path_of(part))
        segments = part_df.select(
            "*", *(f"_metadata.{name}" for name in _LOCATION_COLUMNS)
        )
        matches = matching_rows(
            segments.select(*_LOCATION_COLUMNS, F.explode("doc_ids").alias("doc_id")),
            delete_ids,
        )
        segment_deletes = Lookup.of(
            matches.groupBy(*_LOCATION_COLUMNS).agg(
                F.collect_set("doc_id").alias("unwanted")
            ),
            *_LOCATION_COLUMNS,
        )
        if not segment_deletes.n_rows:
            return part
        prepare_workers(spark)
        with limit_arrow_batch_size(spark):
            return self._table.write_part(
                attach(segments, segment_deletes).mapInArrow(
                    _purge_documents, _SEGMENT_SCHEMA
                ),
                **LARGE_ROW_PARQUET_OPTIONS,
            )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries encoded against a ``vocabulary`` sorted from most to least frequent term.

    ``terms`` holds each query's term ids in that order. ``pairs`` maps each adjacent pair to its row in ``all_pairs``.
    """

    query_ids: pa.Array
    terms: list[np.ndarray]
    pairs: list[np.ndarray]
    all_pairs: np.ndarray
    vocabulary: pa.Array
    weights: np.ndarray
    weighting: BM25Params
    corpus_size: tuple[int, int]
    k: int

    @classmethod
    def of(
        cls, rows: pa.Table, index: LexicalIndex, bm25_params: BM25Params, k: int
    ) -> _QueryBlock:
        vocabulary = rows["term"].unique().sort()
        weights = bm25_params.weights(
            index.count_documents(vocabulary), index.n_documents
        )
        vocabulary = vocabulary.take(np.argsort(weights, kind="stable"))
        weights = np.sort(weights)
        queries = (
            rows["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        keys = (
            queries.indices.to_numpy().astype(np.int64) << 32
            | pc.index_in(rows["term"], vocabulary).to_numpy()
        )
        query_idx, term_ids = np.divmod(np.sort(keys), 1 << 32)
        adjacent_pairs = np.column_stack([term_ids[:-1], term_ids[1:]])[
            query_idx[:-1] == query_idx[1:]
        ]
        all_pairs, pair_ids = np.unique(adjacent_pairs, axis=0, return_inverse=True)
        n_terms = np.bincount(query_idx)
        terms = np.split(term_ids, lengths_to_offsets(n_terms)[1:-1])
        pairs = np.split(pair_ids, lengths_to_offsets(n_terms - 1)[1:-1])
        corpus_size = index.n_documents, index.n_terms
        return cls(
            queries.dictionary,
            terms,
            pairs,
            all_pairs,
            vocabulary,
            weights,
            bm25_params,
            corpus_size,
            k,
        )

    def impacts(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each segment's impact lists for the block's terms and term pairs, skipping zero-weight terms."""
        for segment in _iter_rows(batches):
            starts, doc_freqs = _locate_postings(self.vocabulary, segment)
            doc_freqs[self.weights == 0] = 0
            posting_idx = concat_ranges(starts, doc_freqs)
            docs = np.frombuffer(segment["docs"].as_buffer(), DOC_TYPE)[posting_idx]
            term_freqs = np.frombuffer(segment["counts"].as_buffer(), _COUNT_TYPE)[
                posting_idx
            ].astype(np.int64)
            length_norms = self.weighting.dampings(
                segment["doc_lengths"].values.to_numpy(), *self.corpus_size
            )
            impacts = np.repeat(self.weights, doc_freqs) * self.weighting.saturations(
                term_freqs, length_norms[docs]
            )
            postings = PostingLists(lengths_to_offsets(doc_freqs), docs, impacts)
            serialized = {
                "terms": [postings.to_bytes()],
                "pairs": [intersect(postings, self.all_pairs, self.k).to_bytes()],
            }
            yield pa.record_batch(
                {"doc_ids": _single_list_array(segment["doc_ids"].values), **serialized}
            )

    def search(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k``. Score thresholds carry across segments, so fewer terms need a full scan."""
        top_k = TopK(np.ones(len(self.query_ids), np.int64), self.k)
        for row in _iter_rows(batches):
            doc_ids, matches = row["doc_ids"].values.to_numpy(), []
            segment = ImpactSegment(
                len(doc_ids),
                PostingLists.from_bytes(row["terms"].as_py(), len(self.vocabulary)),
                PostingLists.from_bytes(row["pairs"].as_py(), len(self.all_pairs)),
            )
            for terms, pairs, threshold in zip(
                self.terms, self.pairs, top_k.floors().tolist()
            ):
                min_score = (
                    threshold
                    if threshold > 1
                    else segment.first_floor(terms, pairs, self.k)
                )
                matches.append(segment.search(terms, pairs, min_score))
            docs, scores = map(np.concatenate, zip(*matches))
            top_k.offer(
                np.repeat(
                    np.arange(len(matches)),
                    [len(query_docs) for query_docs, _ in matches],
                ),
                scores,
                doc_ids[docs],
            )
        query_idx, scores, doc_ids = top_k.entries()
        yield pa.record_batch(
            {
                "query_id": self.query_ids.take(query_idx),
                "doc_id": doc_ids,
                "score": scores,
            }
        )


def _index_documents(documents: DataFrame, segment_bytes: int) -> DataFrame:
    prepare_workers(documents.sparkSession)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).dropna()
    return texts.mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes), _SEGMENT_SCHEMA
    )


def _corpus_size_aggregates() -> dict[str, Column]:
    return {
        "n_documents": F.sum(F.array_size(F.array_remove("doc_lengths", 0))),
        "n_terms": F.sum(F.expr("aggregate(doc_lengths, 0L, (total, n) -> total + n)")),
    }


def _build_segments(batches: Batches, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in iter_slices(len(batch), MAX_SEGMENT_DOCS)
    ):
        for rows in row_slices(batch["text"], segment_bytes):
            vocabulary, *postings = _build_postings(
                batch["text"][rows], segment_bytes // _BLOCKS_PER_SEGMENT
            )
            if len(vocabulary):
                yield _build_segment_batch(batch["doc_id"][rows], vocabulary, *postings)


def _purge_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Remove the documents in each segment's ``unwanted`` column, along with any terms left without postings."""
    for batch in batches:
        yield batch.filter(batch["unwanted"].is_null()).drop_columns(
            [*_LOCATION_COLUMNS, "unwanted"]
        )
        for segment in _iter_rows([batch.filter(batch["unwanted"].is_valid())]):
            doc_ids = segment["doc_ids"].values.to_numpy()
            is_live_doc = ~np.isin(doc_ids, segment["unwanted"].values.to_numpy())
            doc_freqs, term_freqs = (
                np.frombuffer(segment[name].as_buffer(), _COUNT_TYPE)
                for name in ("n_docs", "counts")
            )
            docs = np.frombuffer(segment["docs"].as_buffer(), DOC_TYPE)
            is_live_posting = is_live_doc[docs]
            live_terms, term_ids = np.unique(
                np.repeat(np.arange(len(doc_freqs)), doc_freqs)[is_live_posting],
                return_inverse=True,
            )
            if len(live_terms):
                vocabulary = pc.split_pattern(segment["terms"], " ").values.take(
                    live_terms
                )
                yield _build_segment_batch(
                    doc_ids[is_live_doc],
                    vocabulary,
                    term_ids,
                    is_live_doc.cumsum()[docs[is_live_posting]] - 1,
                    term_freqs[is_live_posting],
                )


def _build_segment_batch(
    doc_ids: pa.Array | np.ndarray,
    vocabulary: pa.Array,
    term_ids: np.ndarray,
    docs: np.ndarray,
    term_freqs: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_ids": _single_list_array(doc_ids),
            "doc_lengths": _single_list_array(
                np.bincount(docs, term_freqs, len(doc_ids)).astype(np.int64)
            ),
            "terms": pc.binary_join(
                _single_list_array(vocabulary.cast(pa.string())), " "
            ),
            "n_docs": [np.bincount(term_ids).astype(_COUNT_TYPE).tobytes()],
            "docs": [docs.astype(DOC_TYPE).tobytes()],
            "counts": [term_freqs.astype(_COUNT_TYPE).tobytes()],
        }
    )


def _build_postings(
    texts: pa.Array, block_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term id, text index and term frequency, sorted by term id and text."""
    vocabularies = []
    keys = []
    counts = []
    term_offset = 0
    for block in text_blocks(texts, block_bytes):
        tokens = pc.ascii_split_whitespace(
            strings_from_buffers(
                block.data.tobytes().translate(_NORMALIZATION_TABLE), block.offsets
            )
        )
        is_term = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_term).dictionary_encode()
        text_idx = pc.list_parent_indices(tokens).filter(is_term)
        term_ids = term_offset + encoded.indices.to_numpy().astype(np.int64)
        keys_and_counts = np.unique(
            term_ids * MAX_SEGMENT_DOCS + block.rows.start + text_idx.to_numpy(),
            return_counts=True,
        )
        vocabularies.append(encoded.dictionary)
        keys.append(keys_and_counts[0])
        counts.append(keys_and_counts[1])
        term_offset += len(encoded.dictionary)

    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    term_ids, docs = np.divmod(np.concatenate(keys), MAX_SEGMENT_DOCS)
    remapped_keys = (
        merged.indices.to_numpy().astype(np.int64)[term_ids] * MAX_SEGMENT_DOCS + docs
    )
    postings, posting_idx = np.unique(remapped_keys, return_inverse=True)
    return (
        merged.dictionary,
        *np.divmod(postings, MAX_SEGMENT_DOCS),
        np.bincount(posting_idx, np.concatenate(counts)),
    )


def _locate_postings(
    vocabulary: pa.Array, segment: dict[str, pa.Scalar]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each term's posting list in the segment."""
    term_ids = pc.index_in(pc.split_pattern(segment["terms"], " ").values, vocabulary)
    is_matched = term_ids.is_valid().to_numpy(zero_copy_only=False)
    matched_ids = term_ids.drop_null().to_numpy()
    all_lengths = np.frombuffer(segment["n_docs"].as_buffer(), _COUNT_TYPE).astype(
        np.int64
    )
    starts, lengths = np.zeros((2, len(vocabulary)), np.int64)
    starts[matched_ids], lengths[matched_ids] = (
        lengths_to_offsets(all_lengths)[:-1][is_matched],
        all_lengths[is_matched],
    )
    return starts, lengths


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Batches
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    for segment in _iter_rows(batches):
        doc_freqs += _locate_postings(vocabulary, segment)[1]
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
    )


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    return (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )


def _single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
