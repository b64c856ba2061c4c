"""Helpers for collecting results and comparing them with DuckDB queries over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from levybook.definitions import build_definition_sql
from levybook.sources.schemas import SOURCE_SCHEMAS


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as tuples sorted ascending, nulls first."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_nulls_first_sort_key
    )


def collect_by_key(df, key):
    """Collect rows into a dict keyed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def list_parquet_files(directory):
    """List Parquet files recursively. Spark gives every file it writes a unique name."""
    return set(Path(directory).rglob("*.parquet"))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for source in SOURCE_SCHEMAS:
        path = Path(data_dir, f"{source}.parquet")
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {source} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns and rows, including duplicates, match ``sql``. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected_rows = relation.fetchall()
    assert sorted(columns) == sorted(result_df.columns)
    actual_rows = sorted(
        (tuple(row) for row in result_df.select(columns).collect()),
        key=_nulls_first_sort_key,
    )
    assert actual_rows == [
        tuple(map(_approx_if_float, row))
        for row in sorted(expected_rows, key=_nulls_first_sort_key)
    ]
    return len(expected_rows)


def assert_matches_definition(result_df, name, data_dir):
    """Run `assert_matches_sql` against one of the library's SQL definitions."""
    return assert_matches_sql(result_df, build_definition_sql(name), data_dir)


def _nulls_first_sort_key(row):
    return [(value is not None, value) for value in row]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
