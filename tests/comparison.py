"""Helpers to build small DataFrames and compare Spark and DuckDB results by schema and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listwright.sources.contact_tables import SCHEMAS, table_path

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "FLOAT": "float",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_df(spark: SparkSession, records, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the contact tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(name)
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_records(df.collect())


def sort_records(records) -> list[tuple]:
    """Sort records as tuples with nulls first, normalizing NaN so that it compares equal to itself."""

    def normalize_nan(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(record):
        return [
            (value is not None, type(value).__name__, 0 if value is None else value)
            for value in record
        ]

    return sorted(
        (tuple(map(normalize_nan, record)) for record in records), key=sort_key
    )


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame matches a DuckDB query's schema and rows, with a small tolerance for floats."""
    expected = connection.sql(sql)
    assert actual_df.dtypes == [
        (name, DUCKDB_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    actual_rows = rows(actual_df)
    expected_rows = sort_records(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
        if both_floats
        else one == other
    )
