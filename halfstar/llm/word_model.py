"""Word-level text scoring with a model of any size.

The model is a stored table with one entry per ``key``, and it is never pruned. Only its most frequent entries (the
head) are broadcast, which is enough to score nearly all words without a shuffle. The remaining words are grouped into
buckets (the ``lot`` column), and each bucket fetches its missing entries by joining with the stored table. Scores
therefore never depend on the size of the head.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from halfstar.llm.arrays import as_lists, as_matrix, distinct, find, lengths_to_offsets
from halfstar.llm.words import WORD_BLOCK_BYTES, Words, word_blocks
from halfstar.llm.workers import Batches, prepare_workers, limit_arrow_batch_size
from halfstar.operators.joins import (
    Lookup,
    attach,
    choose_shuffle_join_hint,
    lookup_size_stats,
)
from halfstar.runtime import (
    fixed_partitions,
    materialize_columnar,
    observe_metrics,
    shuffle_partitions,
)

# Word values are rounded to a multiple of this step so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-30
_RANKS_PER_DOUBLING = 32


@dataclass(frozen=True)
class MemoryBudget:
    """Byte budgets for the broadcast head, a bucket of words and a text block. None of them affects the scores."""

    head_bytes: int = 32 << 20
    lot_bytes: int = 8 << 20
    block_bytes: int = WORD_BLOCK_BYTES


@dataclass(frozen=True)
class ModelEntries:
    """A subset of a model's entries, sorted by key."""

    table: pa.Table

    @classmethod
    def of(cls, *tables: pa.Table) -> ModelEntries:
        return cls(
            pa.concat_tables(table.cast(tables[0].schema) for table in tables)
            .sort_by("key")
            .combine_chunks()
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        return find(self._keys, keys)

    def lists(
        self, column: str, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values and the lengths of a list column at the given rows."""
        selected = self.table[column].take(row_indices)
        return (
            pc.list_flatten(selected).to_numpy(),
            pc.list_value_length(selected).to_numpy(),
        )

    def matrix(self, column: str, shape: tuple[int, ...]) -> np.ndarray:
        """Return a column of equal-length lists as an array, with each list reshaped to ``shape``."""
        return pc.list_flatten(self.table[column]).to_numpy().reshape(-1, *shape)

    @cached_property
    def _keys(self) -> np.ndarray:
        return self.table["key"].to_numpy()


class WordScorer(Protocol):
    n_values: int

    def lacking(
        self, words: Words, entries: ModelEntries
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the distinct words that may need keys missing from ``entries``, and those keys."""

    def values(self, words: Words, entries: ModelEntries) -> Iterable[np.ndarray]:
        """Compute each value for every distinct word, assuming ``entries`` holds all relevant model entries."""


@dataclass(frozen=True)
class WordModel:
    entries: Lookup
    head: ModelEntries
    scorer: WordScorer
    budget: MemoryBudget

    @classmethod
    def of(
        cls, model_df: DataFrame, scorer: WordScorer, budget: MemoryBudget
    ) -> WordModel:
        """Build a model from one row per ``key``, with its frequency (``used``) and the scorer's list columns."""
        # Add a fraction derived from the key's hash to break ties between the many equally frequent entries.
        frequency = F.col("used") + F.pmod(F.xxhash64("key"), 1000) / 1000
        ranked = model_df.withColumn(
            "rank", F.floor(_RANKS_PER_DOUBLING * F.log2(frequency))
        ).drop("used")
        entries = ranked.drop("rank")
        sizes = sorted(
            ranked.groupBy("rank").agg(lookup_size_stats(entries, ["key"])).collect(),
            reverse=True,
        )
        cumulative_bytes = list(
            accumulate((size.n_bytes for _, size in sizes), initial=0)
        )
        tail_ranks = [
            rank
            for (rank, _), n_bytes in zip(sizes, cumulative_bytes[1:])
            if n_bytes > budget.head_bytes
        ]
        head = (
            ranked.where(F.col("rank") > max(tail_ranks, default=-1))
            .drop("rank")
            .toArrow()
        )
        lookup = Lookup(
            entries,
            ("key",),
            sum(size.n_rows for _, size in sizes),
            cumulative_bytes[-1],
            has_null_key=False,
        )
        return cls(lookup, ModelEntries.of(head), scorer, budget)

    def totals(self, documents: DataFrame, row_col: Column) -> DataFrame:
        """Return ``(row, totals)`` for each document: ``row_col`` and each value summed over the words of its text."""
        spark = documents.sparkSession
        is_fully_broadcast = len(self.head.table) == self.entries.n_rows
        prepare_workers(spark)
        scoring = spark.sparkContext.broadcast(
            _Scoring(
                self.head, is_fully_broadcast, self.scorer, self.budget.block_bytes
            )
        )
        texts = documents.select(row_col.alias("row"), F.col("text").cast("string"))
        totals_schema = (
            StructType([texts.schema["row"]])
            .toNullable()
            .add("totals", ArrayType(DoubleType()))
        )
        partial_schema = (
            StructType(list(totals_schema)).add("rest", "string").add("n_bytes", "long")
        )
        partial_scores = texts.mapInArrow(
            lambda batches: scoring.value.settle(batches), partial_schema
        )
        partial_scores, metrics = observe_metrics(
            partial_scores.withColumn("serial", F.monotonically_increasing_id()),
            size=F.sum("n_bytes"),
        )
        with limit_arrow_batch_size(spark):
            partial_scores = materialize_columnar(partial_scores, compression="zstd")
        if not metrics.get["size"]:
            return partial_scores.select("row", "totals")

        n_buckets = math.ceil(metrics.get["size"] / self.budget.lot_bytes)
        bucket_id = F.pmod(F.xxhash64("serial"), n_buckets).cast("int").alias("lot")
        unresolved = partial_scores.where("n_bytes > 0").select(
            bucket_id, "row", "totals", "rest"
        )
        unresolved = unresolved.repartition(fixed_partitions(spark), "lot")
        missing_keys = unresolved.groupBy("lot").applyInArrow(
            lambda bucket: scoring.value.ask(bucket), "lot INT, key BIGINT"
        )
        # Keys are deduplicated within each bucket, so the join has no hot keys.
        model_df = self.entries.rows.hint(
            choose_shuffle_join_hint(self.entries.n_bytes / shuffle_partitions(spark))
        )
        fetched = (
            missing_keys.join(model_df, "key")
            .withColumnRenamed("lot", "asking_lot")
            .groupBy("asking_lot")
        )
        resolved = (
            unresolved.groupBy("lot")
            .cogroup(fetched)
            .applyInArrow(
                lambda bucket, entries: scoring.value.finish(
                    bucket, entries.drop_columns("asking_lot")
                ),
                totals_schema,
            )
        )
        return (
            partial_scores.where("n_bytes = 0").select("row", "totals").union(resolved)
        )


def exclude_texts(
    documents: DataFrame, select_excluded: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop rows whose text ``select_excluded`` selects from ``(text_key, text)``, leaving the others unchanged."""
    text_key = F.substring(
        F.unhex(F.sha2(F.col("text").cast("string"), 256)), 1, 16
    ).alias("text_key")
    excluded_keys = Lookup.of(
        select_excluded(documents.select(text_key, "text"))
        .select("text_key")
        .distinct(),
        "text_key",
    )
    return attach(
        documents.select(text_key, F.struct("*").alias("row")),
        excluded_keys,
        how="left_anti",
    ).select("row.*")


@dataclass(frozen=True)
class _Scoring:
    head: ModelEntries
    is_whole: bool
    scorer: WordScorer
    block_bytes: int

    def settle(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each text's partial totals, its unresolved words (``rest``) and, if it has any, the row's size."""
        for batch in batches:
            totals = np.zeros((len(batch), self.scorer.n_values))
            n_unresolved = np.zeros(len(batch))
            unresolved_words = [pa.array([], pa.large_string())]
            for words in word_blocks(batch["text"], self.block_bytes):
                is_unresolved = np.zeros(len(words.lengths), bool)
                if not self.is_whole:
                    is_unresolved = self.scorer.lacking(words, self.head)[0]
                    unresolved_words.append(
                        words.spellings.take(
                            words.word_of[is_unresolved[words.word_of]]
                        )
                    )
                    words.add_by_text(n_unresolved, is_unresolved)
                self._add(totals, words, self.head, ~is_unresolved)
            words_by_text = pa.ListArray.from_arrays(
                lengths_to_offsets(n_unresolved.astype(int)),
                pa.concat_arrays(unresolved_words),
            )
            unresolved_texts = pc.binary_join(
                words_by_text.cast(pa.list_(pa.string())), " "
            )
            n_bytes = pc.binary_length(unresolved_texts).to_numpy() + (
                totals.nbytes + batch["row"].nbytes
            ) // max(1, len(batch))
            columns = [
                batch["row"],
                as_lists(totals),
                unresolved_texts,
                np.where(n_unresolved, n_bytes, 0).astype(np.int64),
            ]
            yield pa.record_batch(columns, ["row", "totals", "rest", "n_bytes"])

    def ask(self, bucket: pa.Table) -> pa.Table:
        blocks = word_blocks(bucket["rest"].combine_chunks(), self.block_bytes)
        missing_keys = distinct(
            np.concatenate(
                [self.scorer.lacking(words, self.head)[1] for words in blocks]
            )
        )
        return pa.table(
            {"lot": pa.repeat(bucket["lot"][0], len(missing_keys)), "key": missing_keys}
        )

    def finish(self, bucket: pa.Table, fetched: pa.Table) -> pa.Table:
        entries = ModelEntries.of(self.head.table, fetched)
        totals = as_matrix(bucket["totals"], np.float64)
        for words in word_blocks(bucket["rest"].combine_chunks(), self.block_bytes):
            self._add(totals, words, entries, True)
        return pa.table(
            {"row": bucket["row"], "totals": as_lists(totals)}
        ).combine_chunks()

    def _add(
        self,
        totals: np.ndarray,
        words: Words,
        entries: ModelEntries,
        mask: np.ndarray | bool,
    ) -> None:
        for column, values in zip(
            totals.T, self.scorer.values(words, entries), strict=True
        ):
            words.add_by_text(
                column, np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP * mask
            )
