"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from forgelake.definitions import build_sql_definition
from forgelake.sources.schemas import INPUT_TABLES


def to_multiset(df, *columns):
    """Count the occurrences of each row, projected to the given columns (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def collect_by_key(df, key, *columns):
    """Collect a dict from a unique key to one column's value, or to a tuple of several."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} is not unique"
    return values


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir, query):
    return _to_tuples(run_sql(data_dir, query))


def assert_matches_sql(df, data_dir, query):
    """Assert that columns and rows match the query result, ignoring row order and float error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names, actual.column_names
    actual_rows, expected_rows = (
        sorted(_to_tuples(table), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            list(actual_row) == approx_row
        ), f"found {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_definition(df, data_dir, name):
    assert_matches_sql(df, data_dir, build_sql_definition(name))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row):
    """Return a sort key that compares floats last, so rounding errors do not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
