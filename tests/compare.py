"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, ignoring row order. Only floats use a tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, source_dir)
    assert _columns(actual) == _columns(expected)
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not any(map(pa.types.is_floating, actual.schema.types)):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"surplus: {extra.most_common(3)}, missing: {missing.most_common(3)}"
        return
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.schema.names, table.schema.types))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(actual, expected) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return (
        isclose(actual, expected, rel_tol=1e-9) if both_floats else actual == expected
    )
