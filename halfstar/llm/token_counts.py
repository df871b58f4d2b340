"""Exact token counting with a compiled finite-state tokenizer, without materializing the tokens."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.blocks import BLOCK_BYTES, text_blocks
from halfstar.llm.state_scan import CHUNK_BYTES, TransitionTable
from halfstar.llm.transducer import TEXT_END, TokenTransducer, check_supported
from halfstar.llm.workers import apply_model

MAX_STATES = 150_000


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, in a single pass without a shuffle.

    ``tokenizer`` is the JSON definition of a BPE tokenizer over lowercase words. Special tokens are not added, but any
    already in the text count as one token each. Null or empty texts have 0 tokens, and very long texts are processed
    in blocks. All rows, including duplicates, and all other columns are preserved. Empty input gives empty output. An
    existing ``n_tokens`` column is overwritten.
    """
    counts = apply_model(
        documents.sparkSession,
        TokenCounter(tokenizer),
        TokenCounter.count,
        F.col("text"),
        "BIGINT",
    )
    return documents.withColumn("n_tokens", counts)


class TokenCounter:
    """Counts tokens within a task. To bound memory, the transition table is rebuilt once it exceeds ``max_states``."""

    def __init__(
        self,
        definition: str,
        max_states: int = MAX_STATES,
        block_bytes: int = BLOCK_BYTES // 4,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        check_supported(definition)
        self._definition = definition
        self._max_states = max_states
        self._block_bytes = block_bytes
        self._chunk_bytes = chunk_bytes

    def count(self, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for block in text_blocks(texts, self._block_bytes):
            inputs = [
                self._transducer.prepare(text)
                for text in block.texts.cast(pa.large_binary()).to_pylist()
            ]
            counts[block.rows] += self._table.totals(
                inputs, TEXT_END, self._chunk_bytes
            )
            if self._table.n_states > self._max_states:
                del self._table, self._transducer
        return pa.array(counts)

    @cached_property
    def _transducer(self) -> TokenTransducer:
        return TokenTransducer(self._definition)

    @cached_property
    def _table(self) -> TransitionTable:
        return TransitionTable(self._transducer)
