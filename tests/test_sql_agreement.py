"""Tests that every query expressible in SQL matches its DuckDB reference on sample and edge-case data."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from airledger.cli import get_named_queries
from airledger.plans import sql as job_sql
from tests.support import assert_same_rows, query_expected_rows

# Queries with one column that SQL cannot reproduce, mapped to (reference SQL, excluded column).
PARTIAL_SQL_REFERENCES = {
    "bronze_ingest": (job_sql.LOADED_RECORDS, "_ingest_ts"),
    "bronze_schema_evolution": (job_sql.ADDED_FIELDS, "stored_type"),
}


def _find_sql_statements() -> dict[str, tuple[str, ...]]:
    """Map each query to its reference SQL, the constant of the same name in its package's `sql` module."""
    statements = dict(PARTIAL_SQL_REFERENCES)
    for package in ("plans", "layers", "streaming", "monitoring", "analytics"):
        constants = vars(importlib.import_module(f"airledger.{package}.sql"))
        statements |= {
            name: (constants[name.upper()],)
            for name in get_named_queries()
            if name.upper() in constants
        }
    return statements


STATEMENTS = _find_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each mostly waits for tiny Spark jobs."""

    def compare(name: str, data_dir: str) -> None:
        statement, *excluded_cols = STATEMENTS[name]
        actual = get_named_queries()[name](spark, data_dir).drop(*excluded_cols)
        assert_same_rows(actual, query_expected_rows(data_dir, statement))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_named_queries() if f"`{name}`" not in query_docs] == []
