"""Embeddings as matrices inside tasks, and which of them take part at all."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.arrays import iter_slices

_VALUES_PER_BATCH = 1 << 18


def max_abs_component(vector: Column | str) -> Column:
    """The largest absolute value in a vector, or 0 if it is empty; null if it is null or holds null or NaN."""
    # The search gives null instead of false if a component is null.
    is_complete = ~F.array_contains(vector, F.lit(math.nan))
    return F.when(
        is_complete, F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
    )


def is_valid_vector(vector: Column | str) -> Column:
    """Whether a vector is neither null nor zero, and has no null or non-finite component."""
    largest = max_abs_component(vector)
    return F.coalesce((largest > 0) & (largest < math.inf), F.lit(False))


def row_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The dot product of each pair of rows. Equal rows give equal bits, wherever they stand."""
    products = np.empty(len(left_rows), left.dtype)
    for part in iter_slices(len(products), 1 + _VALUES_PER_BATCH // left.shape[1]):
        products[part] = (
            left.take(left_rows[part], axis=0) * right.take(right_rows[part], axis=0)
        ).sum(axis=1)
    return products


@dataclass(frozen=True)
class Vectors:
    """Vectors in double precision, each scaled by a power of two, which changes no cosine and prevents overflow."""

    values: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, dimension: int) -> Vectors:
        """A vector shorter than ``dimension`` is continued with zeros."""
        values = np.zeros((len(column), dimension))
        values[
            np.arange(dimension) < np.array(pc.list_value_length(column))[:, None]
        ] = pc.list_flatten(column)
        return cls(
            np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
        )

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt((self.values * self.values).sum(axis=1))

    @cached_property
    def directions(self) -> np.ndarray:
        """Unit vectors in single precision, for searching."""
        return (self.values / self.norms[:, None]).astype(np.float32)

    def cosines(
        self, rows: np.ndarray, other: Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        """The cosine of each pair, in double precision."""
        return row_dot_products(self.values, rows, other.values, other_rows) / (
            self.norms[rows] * other.norms[other_rows]
        )
