"""Helpers for comparing results with reference SQL or expected tuples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of plain tuples."""
    return Counter(map(tuple, df.collect()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_nodes(df: DataFrame) -> Iterator[JavaObject]:
    """Execute ``df`` and yield the nodes of its final physical plan."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows scanned from Parquet files."""
    scans = (
        node
        for node in executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and row count of each shuffle."""
    return [
        (
            list(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in executed_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the input tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = TOLERANCE
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by ``tolerance``; null is not NaN."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sorted(actual), _sorted(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"The nulls in {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
