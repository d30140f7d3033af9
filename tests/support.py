"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from __future__ import annotations

import hashlib
import math
import os
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factload.servicedesk.tables import SCHEMAS, get_table_path
from factload.session import MAX_GROUP_ROWS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Forces small inputs through the large-table code paths: shuffle joins and group slicing.
LARGE_SCALE_CONF = {**NO_BROADCAST_CONF, MAX_GROUP_ROWS: "1"}


def make_df(schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return SparkSession.active().createDataFrame(table, spark_schema)


def inject_failure(df: DataFrame, col_name: str, value) -> DataFrame:
    """Return a copy of ``df`` that raises on evaluating a row where ``col_name`` is ``value``."""
    error_expr = when(col(col_name) == value, raise_error(lit("made to fail")))
    return df.repartition(2).withColumn(col_name, error_expr.otherwise(col(col_name)))


def hex_to_base62(hex_digits: str) -> str:
    """Convert a hex string to base 62 using pure Python integer arithmetic."""
    digits = string.digits + string.ascii_letters
    number = int(hex_digits, 16)
    return "".join(
        digits[number // 62**place % 62] for place in range(42, -1, -1)
    ).lstrip("0")


def compute_expected_key(*parts, length: int = 16) -> str:
    """Compute the expected surrogate key for the given key parts."""
    text = "!!@#%*".join(str(part) for part in parts if part is not None)
    return hex_to_base62(hashlib.sha256(text.encode()).hexdigest())[:length]


def data_dir(scale: str) -> str:
    """Return the directory containing the service desk tables for the given scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each service desk table in ``input_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = get_table_path(input_dir, table)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def plain(value):
    """Normalize a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple(plain(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(plain(item) for item in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:5]}, missing {missing[:5]}"


def assert_matches_sql(
    actual: DataFrame, input_dir: str, sql: str, rounded: bool = False
) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB result of ``sql``.

    If ``rounded`` is set, floats are compared with a tolerance.
    """
    with connect_duckdb(input_dir) as connection:
        result = connection.sql(sql)
        expected_columns = result.columns
        expected = result.fetchall()
    assert actual.columns == expected_columns
    if rounded:
        expected_approx = [
            tuple(map(_approx_if_float, row)) for row in sorted(expected)
        ]
        assert sorted(map(tuple, actual.collect())) == expected_approx
    else:
        assert_rows_equal(actual, expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
