"""Compare Spark and DuckDB results as multisets of rows with matching column names and types."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mendwatch.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point rounding errors do not affect the order."""
    exact_key = repr([value for value in row if not isinstance(value, float)])
    return exact_key, [
        (position, value)
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {extra[:2]} for {missing[:2]}"
    for left, right in zip(extra, missing):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert df.dtypes == columns, f"found {df.dtypes}, expected {columns}"
        assert_same_rows([tuple(row) for row in df.collect()], expected.fetchall())
