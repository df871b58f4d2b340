"""Detect input changes between runs with content fingerprints.

A fingerprint combines the row count and the sum of the row hashes, computed in one pass without shuffling the rows.
File listings are unreliable for this: a filtered or transformed DataFrame has the same files, while a copied or
compacted table has different ones. Fingerprints ignore row order and partitioning but include column names and types.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Hash a row's ``columns`` (default: all) of any type. Unlike Spark's hash, this is sensitive to null positions."""
    hash_inputs = []
    for name in sorted(df.columns if columns is None else columns):
        column = F.col(f"`{name}`")
        is_atomic = isinstance(df.schema[name].dataType, AtomicType)
        hash_inputs += [
            (
                column
                if is_atomic
                else F.to_json(F.struct(column), _LOSSLESS_JSON_OPTIONS)
            ),
            column.isNull(),
        ]
    return F.xxhash64(*hash_inputs)


def fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return an aggregate checksum that changes when a row is inserted, deleted or updated in these ``columns``."""
    schema = sorted(
        f"{name} {dtype}"
        for name, dtype in df.dtypes
        if columns is None or name in columns
    )
    hash_sum = F.sum(row_hash(df, columns).cast("decimal(28)"))
    return F.md5(F.concat_ws(" ", F.lit(", ".join(schema)), F.count("*"), hash_sum))


def input_digest(*inputs: DataFrame) -> str:
    """Return a single digest of the contents of all ``inputs``."""
    return compute_digest(*fingerprints(*inputs))


def fingerprints(*inputs: DataFrame) -> list[str]:
    """Fingerprint each input in a single job. A table that depends on a subset is versioned by that subset's digest."""
    aggregates = (
        df.agg(F.lit(index), fingerprint(df)) for index, df in enumerate(inputs)
    )
    return [
        checksum
        for _, checksum in sorted(reduce(DataFrame.union, aggregates).collect())
    ]


def compute_digest(*values: str) -> str:
    return hashlib.sha256(" ".join(values).encode()).hexdigest()[:32]


def source_file(df: DataFrame) -> Column:
    """Return each row's source file path, or an empty string if the DataFrame has no file metadata."""
    try:
        return df.metadataColumn("_metadata")["file_path"].alias("source_file")
    except AnalysisException:
        return F.lit("").alias("source_file")
