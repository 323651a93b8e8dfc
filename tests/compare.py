"""Helpers for comparing query results against their reference SQL."""

import importlib.util
import math
from pathlib import Path

import duckdb

from wattmill.plans.catalog import named_queries

QUERIES = named_queries()

# Queries that guarantee row order.
ORDERED_QUERIES = {
    "daily_generation_by_fuel",
    "generation_vs_sales",
    "latest_generation_page",
    "mean_sales_by_state",
    "monthly_generation_by_fuel",
    "monthly_sales_summary",
    "national_generation",
    "national_sales",
    "pivot_generation_by_fuel",
    "pivot_state_sales",
    "sales_by_sector",
}


def _get_reference_sql(query_name):
    module = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query_name.upper(), None)


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_same_table(actual, expected, ordered=False):
    """Assert that two Arrow tables match in column names, types and rows (doubles to 10 digits)."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_columns = sorted(
            actual.schema.names, key=lambda name: actual[name].type == "double"
        )
        sort_keys = [(name, "ascending") for name in sort_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for i, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if not _is_close(*pair):
                assert (
                    actual.slice(i, 1).to_pylist() == expected.slice(i, 1).to_pylist()
                )


def assert_matches_sql(result, query_name, data_dir):
    """Assert that a result matches the named query's reference SQL run on a data directory."""
    expected = connect_duckdb(data_dir).sql(REFERENCE_SQL[query_name]).to_arrow_table()
    assert_same_table(result.toArrow(), expected, query_name in ORDERED_QUERIES)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
