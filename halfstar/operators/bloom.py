"""A Bloom filter stored as a small table, used to prefilter a large table before a shuffle.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one row of eight 64-bit words
and sets one bit per word. It is built with a ``bit_or`` aggregation and probed with a broadcast join, both of which run
in generated code. It takes about three bytes per key, compared with fifty for the keys themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from halfstar.runtime import materialize

# The false positive rate is about 0.1% at BITS_PER_KEY and about 50% at MIN_BITS_PER_KEY.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 3

_WORD_INDICES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDICES)
_BLOCK_BYTES = 96


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    n_build_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return the rows of ``probe_df`` that match ``build_df`` on ``keys``, plus some false positives.

    Matching is null-safe, and ``probe_df`` is not shuffled. The filter is sized for ``n_build_rows``, capped at
    ``max_bytes`` and broadcast. At the cap, more keys raise the false positive rate; once the filter would be
    ineffective, all rows are returned.
    """
    n_blocks = min(
        math.ceil((n_build_rows + 1) * BITS_PER_KEY / _BLOCK_BITS),
        max_bytes // _BLOCK_BYTES,
    )
    normalized_keys = (
        _normalize_hash_key(
            key, probe_df.schema[key].dataType, build_df.schema[key].dataType
        )
        for key in keys
    )
    hash_cols = [column for column in normalized_keys if column is not None]
    if not hash_cols or n_blocks * _BLOCK_BITS <= n_build_rows * MIN_BITS_PER_KEY:
        return probe_df

    position_cols = {
        "_block": F.pmod(F.xxhash64(*hash_cols), n_blocks),
        "_bits": F.xxhash64(F.xxhash64(*hash_cols)),
    }
    masks = [
        f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
        for word in _WORD_INDICES
    ]
    word_aggs = (
        F.expr(f"bit_or({masks[word]}) AS _word_{word}") for word in _WORD_INDICES
    )
    blocks = materialize(
        build_df.withColumns(position_cols)
        .groupBy(F.col("_block").alias("_filled_block"))
        .agg(*word_aggs)
    )
    join_condition = " AND ".join(
        [
            "_block = _filled_block",
            *(f"_word_{word} & {masks[word]} != 0" for word in _WORD_INDICES),
        ]
    )
    return (
        probe_df.withColumns(position_cols)
        .join(F.broadcast(blocks), F.expr(join_condition), "left_semi")
        .drop(*position_cols)
    )


def _normalize_hash_key(
    key: str, probe_type: DataType, build_type: DataType
) -> Column | None:
    """Return a key expression that hashes consistently on both sides, or None if the filter must skip this key."""
    if isinstance(probe_type, IntegralType) and isinstance(build_type, IntegralType):
        return F.col(key).cast("bigint")
    has_collation = isinstance(probe_type, StringType) and probe_type != StringType()
    return F.col(key) if probe_type == build_type and not has_collation else None
