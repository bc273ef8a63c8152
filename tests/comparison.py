"""Helpers for running DuckDB queries over Parquet tables and comparing results row by row."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_column_values(table: pa.Table, columns: str, expected: list[tuple]) -> None:
    """Assert that the named columns contain exactly the expected rows, in any order, with a 1e-5 float tolerance."""

    def sort_nulls_first(rows):
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    actual = zip(*(table[name].to_pylist() for name in columns.split()))
    for actual_row, expected_row in zip(
        sort_nulls_first(actual), sort_nulls_first(expected), strict=True
    ):
        approx_row = [
            pytest.approx(value, abs=1e-5) if isinstance(value, float) else value
            for value in actual_row
        ]
        assert approx_row == list(expected_row), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-9)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other
