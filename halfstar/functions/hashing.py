"""Deterministic hash-based sampling. Draws depend on row values, not row order, so task retries reproduce them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_POISSON_OUTCOMES = 16_384


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Return the hex MD5 of ``seed|value|...``. Use integer or string columns, whose string form is unambiguous."""
    return F.md5(F.concat_ws("|", F.lit(seed), *cols))


def rating_hash(seed: int) -> Column:
    """Return the seeded hash of a full rating row, encoding the rating as an integer number of half stars."""
    return seeded_hash(
        seed, "user_id", "movie_id", "ts", (F.col("rating") * 2).cast("int")
    )


def hex_prefix_to_int(hex_digest: Column, n_digits: int) -> Column:
    """Convert the first ``n_digits`` of a hex digest to an integer."""
    return F.conv(F.substring(hex_digest, 1, n_digits), 16, 10).cast("bigint")


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """Return a uniform draw in [0, 1) determined by the seed and column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)


def poisson_draw(*cols: Column | str) -> Column:
    """Return a Poisson(1) draw by hashing the column values into a lookup table of equally likely outcomes."""
    frequencies = {
        count: round(_POISSON_OUTCOMES / math.e / math.factorial(count))
        for count in range(10)
    }
    outcomes = F.concat(
        *(
            F.array_repeat(F.lit(count), freq)
            for count, freq in frequencies.items()
            if freq
        )
    )
    return F.get(
        outcomes,
        F.pmod(F.xxhash64(*cols), F.lit(sum(frequencies.values()))).cast("int"),
    )
