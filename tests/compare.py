"""Helpers for comparing results with each other and with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from snaptally.sources.schemas import RAW_TABLES


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB over a folder of raw tables."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = [
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    ]
    assert _describe_schema(actual) == _describe_schema(
        expected
    ), f"{_describe_schema(actual)} != {_describe_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted
