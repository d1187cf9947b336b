"""Helpers for comparing results with expected rows and with equivalent DuckDB queries."""

import math
import re

import duckdb
from pyspark.sql import DataFrame

from tallystar.model import SCHEMAS

DUCKDB_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        rows(df, *columns), key=lambda row: [(value is None, value) for value in row]
    )


def connect(folder, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables and the given DataFrames registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    for name, df in results.items():
        connection.register(name, df.toArrow())
    return connection


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result: DataFrame, sql: str, folder) -> None:
    """Assert that column names, types and rows match the query, as well as row order if it has a top-level ORDER BY."""
    relation = connect(folder).sql(sql)
    types = [str(data_type).lower() for data_type in relation.types]
    assert result.dtypes == [
        (name, DUCKDB_TYPE_NAMES.get(t, t)) for name, t in zip(relation.columns, types)
    ]

    actual = rows(result)
    expected = relation.fetchall()
    if not re.search(r"ORDER BY [^()]*\Z", sql):
        sort_indices = [i for i, data_type in enumerate(types) if data_type != "double"]
        for records in (actual, expected):
            records.sort(
                key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
            )
    assert len(actual) == len(expected), f"on {folder}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"on {folder}, {actual_row} should be {expected_row}"
