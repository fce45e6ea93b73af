"""Check every query that has reference SQL against the result of that SQL in DuckDB."""

import pytest

from tests.sql_cases import REFERENCE_SQL
from tests.support import assert_matches_sql

CASES = [
    pytest.param((query, dataset), sql, id=f"{query.__name__}-{dataset}")
    for query, sql in REFERENCE_SQL.items()
    for dataset in ("sf0.001", "odd", "empty")
]


@pytest.mark.parametrize(("outcome", "sql"), CASES, indirect=["outcome"])
def test_query_matches_reference_sql(outcome, sql):
    assert len(outcome.table) or not outcome.data_dir.endswith("sf0.001")
    assert_matches_sql(outcome.table, sql, outcome.data_dir)
