"""Compare Spark results with reference SQL run by DuckDB over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from docketlake.queries import sql
from docketlake.schemas import INPUT_TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(input_dir: str):
    """Return a DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(input_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement, which may reference the shared relations, and return its rows."""
    return (
        connect_duckdb(input_dir)
        .execute(sql.expand_shared_relations(statement))
        .fetchall()
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to 10 decimals."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(value, 10) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_equals_sql(actual_df: DataFrame, input_dir: str, statement: str) -> None:
    """Assert that ``actual_df`` matches the statement's schema and rows, including duplicate counts."""
    schema_rows = fetch_sql_rows(input_dir, f"DESCRIBE {statement}")
    expected_dtypes = [
        (row[0], _SPARK_TYPES.get(row[1], row[1].lower())) for row in schema_rows
    ]
    assert actual_df.dtypes == expected_dtypes
    actual = to_multiset(actual_df)
    expected = to_multiset(fetch_sql_rows(input_dir, statement))
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
