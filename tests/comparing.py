"""Helpers for comparing Spark results against DuckDB results computed from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from beatledger.schemas import TABLE_SCHEMAS
from beatledger.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each stored table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual_sorted = _normalize_table(actual)
    expected_sorted = _normalize_table(expected)
    assert [(field.name, field.type) for field in actual_sorted.schema] == [
        (field.name, field.type) for field in expected_sorted.schema
    ]
    assert actual_sorted.num_rows == expected_sorted.num_rows
    for name in actual_sorted.column_names:
        if not actual_sorted[name].equals(expected_sorted[name]):
            for index, (left, right) in enumerate(
                zip(actual_sorted[name].to_pylist(), expected_sorted[name].to_pylist())
            ):
                assert _values_match(
                    left, right
                ), f"{actual_sorted.slice(index, 1).to_pylist()} != {expected_sorted.slice(index, 1).to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
