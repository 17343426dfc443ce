"""Test helpers for building small datasets and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelmart.sources.dataset import SCHEMAS, table_path

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def write_dataset(folder: Path, **tables: list) -> str:
    """Write rows (tuples or dicts) as a Parquet dataset and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = dict(column.replace("`", "").split() for column in ddl.split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so floating-point error cannot change the order."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual: DataFrame | list, expected: list) -> None:
    """Assert that rows match in any order, treating NaNs as equal and comparing floats with a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _extract_schema_and_rows(table: pa.Table) -> tuple[list, list]:
    """Return the schema as (name, type) pairs and the rows, with timestamps cast to microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    schema = [
        (name, str(column.type)) for name, column in zip(table.column_names, columns)
    ]
    return schema, list(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, column types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected_schema, expected_rows = _extract_schema_and_rows(
            pa.table(connection.sql(sql))
        )
    actual_schema, actual_rows = _extract_schema_and_rows(result)
    assert actual_schema == expected_schema
    assert_rows_equal(actual_rows, expected_rows)


def assert_merged_ratings(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that existing rows keep their IDs, new rows get unique higher IDs, and other columns match the query."""
    assert_matches_sql(result.drop_columns("user_movie_id"), sql, data_dir)
    id_pairs = list(
        zip(result["user_movie_id"].to_pylist(), result["stored_id"].to_pylist())
    )
    max_stored_id = max(
        (stored_id for _, stored_id in id_pairs if stored_id is not None), default=0
    )
    assert len({assigned_id for assigned_id, _ in id_pairs}) == len(id_pairs)
    assert all(
        assigned_id > max_stored_id if stored_id is None else assigned_id == stored_id
        for assigned_id, stored_id in id_pairs
    )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
