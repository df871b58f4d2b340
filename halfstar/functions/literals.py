"""Python values as SQL text. Wide expressions are far quicker to build as one string than column by column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float


def sql_double(value: float | None) -> str:
    """The exact spelling of a finite double. A bare decimal number would be a DECIMAL."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def sql_literal(value: Scalar) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return sql_double(value) if isinstance(value, float) else f"({value})"


def sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def is_in(column: str, values: Iterable[Scalar]) -> Column:
    """Like ``isin``, which would make a call to the JVM for every value."""
    listed = ", ".join(map(sql_literal, values))
    return F.expr(f"`{column}` IN ({listed})" if listed else "false")


def sql_lookup(key: str, mapping: Mapping[Scalar, Scalar], result_type: str) -> str:
    """SQL that translates the expression ``key`` through a small mapping, and gives null for other values."""
    cases = " ".join(
        f"WHEN {sql_literal(value)} THEN {sql_literal(mapping[value])}"
        for value in sorted(mapping)
    )
    return f"CAST({f'CASE {key} {cases} END' if cases else 'NULL'} AS {result_type})"
