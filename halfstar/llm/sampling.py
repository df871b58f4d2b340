"""Deterministic, size-bounded sampling for fitting or auditing a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, n_rows: int, size: int, key: str, salt: str
) -> DataFrame:
    """Sample at most ``size`` rows by a salted hash of a unique ``key``. Return all rows if ``n_rows <= size``."""
    if n_rows <= size:
        return df
    hash_bucket = F.pmod(F.xxhash64(F.lit(salt), key), F.lit(n_rows))
    # Pre-filter so that each partition doesn't send a full ``size`` rows to the global limit.
    return (
        df.where(hash_bucket < 2 * size + 32)
        .orderBy(hash_bucket, F.xxhash64(key))
        .limit(size)
    )
