"""Helpers to compare results with DuckDB or expected rows (ignoring order) and to inspect plans and output files."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.made_up import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection.execute(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC regardless of the system time zone."""
    columns = df.toArrow().columns
    naive_columns = [
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in columns
    ]
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(col.to_pylist() for col in naive_columns))
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]
    rounded_floats = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(
    df: DataFrame, expected_rows: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual = Counter(collect_rows(df))
    expected = Counter(tuple(map(_normalize_value, row)) for row in expected_rows)
    # Remove exact matches first; the remaining rows must match pairwise within the tolerance.
    unmatched = [
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    ]
    for left, right in zip(*unmatched):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} is not {right}"
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows instead of {expected.total()}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    columns = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert df.dtypes == columns, f"{df.dtypes} are not {columns}"
    assert_rows_equal(df, expected.fetchall())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return a table's Parquet files. Spark uses new file names on every write, so equal sets mean no rewrite."""
    files = set(Path(table_dir).rglob("*.parquet"))
    assert files, f"no files under {table_dir}"
    return files
