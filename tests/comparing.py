"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rentloom.definitions import build_sql_definition
from rentloom.schemas import INPUT_SCHEMAS


def connect_duckdb(
    data_dir: str, **table_overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each input table in ``data_dir``, applying any overrides."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        if table in table_overrides:
            connection.register(table, table_overrides[table])
        elif os.path.exists(path):
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_reference_query(
    name: str, data_dir: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run the named reference query and return the result as an Arrow table."""
    return (
        connect_duckdb(data_dir, **table_overrides)
        .sql(build_sql_definition(name))
        .to_arrow_table()
    )


def get_reference_rows(name: str, data_dir: str, *columns: str) -> list[tuple]:
    """Return the selected columns of a reference query's result as tuples."""
    return rows_of(run_reference_query(name, data_dir).select(columns))


def get_reference_pdf(name: str, data_dir: str) -> pd.DataFrame:
    """Return a reference query's result as a pandas DataFrame."""
    return run_reference_query(name, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_table = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual_table), rows_of(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = sorted(
        map(tuple, rows_of(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    """Sort by non-numeric columns, then by rounded numbers, so floating-point error cannot reorder rows."""
    non_numeric_keys = [
        (0, "") if isinstance(value, (int, float)) else (1, repr(value))
        for value in row
    ]
    numeric_keys = [
        (float(f"{value:.11g}"), "") for value in row if isinstance(value, (int, float))
    ]
    return non_numeric_keys + numeric_keys
