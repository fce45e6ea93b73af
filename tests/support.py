"""Test helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


class QueryResult(NamedTuple):
    """A query's output and the directory containing its input tables."""

    table: pa.Table
    data_dir: str

    @property
    def rows(self) -> list[tuple]:
        return to_tuples(self.table)

    def sql(self, query: str) -> list[tuple]:
        """Run a DuckDB query against the same input tables and return its rows."""
        return to_tuples(run_sql(query, self.data_dir))


def parametrize_query(query: Callable, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test by dataset, passing the query result through the ``outcome`` fixture."""
    cases = [(query, dataset) for dataset in datasets]
    return pytest.mark.parametrize("outcome", cases, ids=datasets, indirect=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB database with the input tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return a table's rows as a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return list(table)


def get_output_row_counts(df: DataFrame, operator_name: str) -> list[int]:
    """Return the output row count of each matching plan operator. Collect ``df`` first."""
    nodes = [node for node in _iter_plan_nodes(df) if operator_name in node.nodeName()]
    return [node.metrics().apply("numOutputRows").value() for node in nodes]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. Collect ``df`` first."""
    nodes = [node for node in _iter_plan_nodes(df) if node.nodeName() == "Exchange"]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in nodes]


def _iter_plan_nodes(df: DataFrame) -> Iterator:
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            yield node
        nodes += [node.children().apply(n) for n in range(node.children().size())]


def rank_top_k(rows: Iterable[tuple], k: int, ascending: bool = False) -> list[tuple]:
    """Return the top k ``(key, candidate, ..., score)`` rows per key, with the rank appended.

    Scores are compared to nine decimal places, and ties are broken by the lower ``candidate``.
    """
    rows_by_key = defaultdict(list)
    sign = 1 if ascending else -1
    for row in sorted(rows, key=lambda row: (sign * round(row[-1], 9), row[1])):
        rows_by_key[row[0]].append(row)
    return [
        (*row, rank)
        for group in rows_by_key.values()
        for rank, row in enumerate(group[:k], start=1)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: Iterable[tuple],
    error: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats with relative tolerance ``error``."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, error
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    expected = run_sql(sql, data_dir)
    assert _get_schema_signature(actual) == _get_schema_signature(
        expected
    ), f"found {actual.schema}, wanted {expected.schema}"
    assert_same_rows(actual, expected)


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if v is None else (1, round(v, 6) if type(v) is float else v)
        for v in row
    )


def _is_close(actual, expected, error: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, b, error) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=error, abs_tol=1e-9)
    return actual == expected
