"""Tests for SQL sources, query parameters and file source registration."""

import pytest

from factload import CallRefused, SettingsError, attach_table, sql_source
from factload.sources.files import register_parquet_tables, register_source
from factload.sources.sql import parse_params
from tests.support import assert_rows_equal, make_df


def test_json_parameters_are_bound_as_values(spark):
    # The text parameter simulates a SQL injection attempt.
    params = parse_params(
        '{"n": 3, "text": "x\' OR \'1", "ids": [1, 2], "o": {"a": 1}, "idle": 0}'
    )
    df = sql_source(spark, "SELECT :n + 1, :text, array_contains(:ids, 2), :o", params)
    assert_rows_equal(df, [(4, "x' OR '1", True, '{"a": 1}')])


@pytest.mark.parametrize("text", ['{"a": ', "", "[]", "null", None])
def test_parameters_must_be_a_json_object(text):
    with pytest.raises(CallRefused):
        parse_params(text)


@pytest.mark.parametrize("register", [attach_table, register_source])
def test_registration_rejects_missing_path(spark, database, tmp_path, register):
    with pytest.raises(SettingsError, match="no file or folder"):
        register(spark, "landed", str(tmp_path / "absent"), make_df("id int").schema)


def test_register_parquet_tables_adds_only_missing_tables(spark, database, tmp_path):
    df = make_df("id int, desk string", [(1, "a"), (2, "b")])
    df.write.partitionBy("desk").parquet(str(tmp_path / "landed.parquet"))
    df.write.parquet(str(tmp_path / "present.parquet"))
    df.limit(0).write.saveAsTable("present")

    register_parquet_tables(spark, str(tmp_path))
    assert_rows_equal(
        sql_source(spark, "FROM IDENTIFIER(:table) SELECT *", {"table": "landed"}), df
    )
    assert spark.table("present").isEmpty()
