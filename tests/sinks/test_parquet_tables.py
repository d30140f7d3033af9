"""Tests for the guarantees shared by unpartitioned and partitioned Parquet tables."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, input_file_name

from factload import (
    Merge,
    MergeRules,
    Partitioning,
    Period,
    SchemaMismatch,
    TargetChanged,
    open_table,
)
from factload.sinks.table import Written
from tests.support import assert_rows_equal, inject_failure, make_df

SCHEMA = "id int, day date, note string"
FEBRUARY = date(2025, 2, 28)
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
EXISTING_ROWS = [(1, FEBRUARY, "a"), (2, MARCH, "b"), (3, APRIL, "c"), (4, None, "d")]
NEW_ROWS = [(5, MARCH, "e"), (6, APRIL, "f")]
ALL_OF_MARCH = Period("day", MARCH, APRIL)

WRITE_OPERATIONS = {
    "append": lambda table, df: table.append(df),
    "overwrite": lambda table, df: table.overwrite(df.drop("note")),
    "merge": lambda table, df: table.merge(
        Merge.of(table.read(), df, MergeRules("id"))
    ),
    "replace_period": lambda table, df: table.replace_period(df, ALL_OF_MARCH),
}


@pytest.fixture(
    params=[None, Partitioning.by_month("day")], ids=["plain", "partitioned"]
)
def table(request, spark, database):
    open_table(spark, "facts", partitioning=request.param).overwrite(
        make_df(SCHEMA, EXISTING_ROWS)
    )
    return open_table(spark, "facts")


def list_data_files(table):
    return set(
        table.read().select(input_file_name()).distinct().toArrow()[0].to_pylist()
    )


def test_append_adds_files_without_rewriting_existing_ones(table):
    initial_files = list_data_files(table)
    assert table.append(make_df("day date, id smallint", [(MARCH, 5)])) == 1
    assert_rows_equal(table.read(), [*EXISTING_ROWS, (5, MARCH, None)])
    assert initial_files < list_data_files(table)


def test_add_columns_does_not_rewrite_files(table):
    initial_files = list_data_files(table)
    table.add_columns(make_df("ID int, extra int").schema)
    assert_rows_equal(table.read(), [(*row, None) for row in EXISTING_ROWS])
    assert list_data_files(table) == initial_files


def test_append_rejects_extra_columns(table):
    with pytest.raises(SchemaMismatch):
        table.append(make_df("id int, extra int"))


def test_noop_writes_leave_no_new_files(table):
    initial_files = list_data_files(table)
    assert table.append(make_df(SCHEMA)) == 0
    assert WRITE_OPERATIONS["merge"](table, make_df(SCHEMA, EXISTING_ROWS)) == Written(
        unchanged_rows=4
    )
    assert list_data_files(table) == initial_files and table.unused_folders() == []


@pytest.mark.parametrize(
    "batch, written", [(EXISTING_ROWS, 0), (EXISTING_ROWS + NEW_ROWS, 2)]
)
def test_merge_without_updates_writes_only_new_rows(table, monkeypatch, batch, written):
    original_stage, counts = table._stage, []
    monkeypatch.setattr(
        table,
        "_stage",
        lambda *args: counts.append(original_stage(*args)) or counts[-1],
    )
    WRITE_OPERATIONS["merge"](table, make_df(SCHEMA, batch))
    assert sum(counts) == written
    assert_rows_equal(table.read(), batch)


def test_merge_does_not_overwrite_concurrent_append(spark, table, monkeypatch):
    def stage_with_concurrent_append(*args):
        open_table(spark, "facts").append(make_df(SCHEMA, NEW_ROWS))
        return original_stage(*args)

    original_stage = table._stage
    monkeypatch.setattr(table, "_stage", stage_with_concurrent_append)
    with pytest.raises(TargetChanged):
        WRITE_OPERATIONS["merge"](table, make_df(SCHEMA, [(1, FEBRUARY, "changed")]))
    assert_rows_equal(spark.table("facts"), EXISTING_ROWS + NEW_ROWS)


def test_append_is_idempotent_per_load_id(spark, table):
    assert table.rows_of_load("night 1") is None
    assert table.append(make_df(SCHEMA, NEW_ROWS), "night 1") == 2
    assert open_table(spark, "facts").append(make_df(SCHEMA, NEW_ROWS), "night 1") == 2
    assert table.rows_of_load("night/1") is None
    assert_rows_equal(table.read(), EXISTING_ROWS + NEW_ROWS)


def test_overwrite_can_read_from_target_and_change_schema(spark, table):
    initial_files = list_data_files(table)
    assert table.overwrite(table.read().select("day", col("id").cast("string"))) == 4
    assert table.read().dtypes == [("day", "date"), ("id", "string")]
    assert_rows_equal(
        table.read(), [(day, str(row_id)) for row_id, day, _ in EXISTING_ROWS]
    )
    assert [entry.name for entry in spark.catalog.listTables()] == ["facts"]

    unused_dirs = tuple(
        urlparse(directory).path for directory in table.unused_folders()
    )
    for path in (urlparse(file).path for file in initial_files):
        assert Path(path).exists() and path.startswith(unused_dirs)
    assert not any(
        urlparse(file).path.startswith(unused_dirs) for file in list_data_files(table)
    )


def test_overwrite_with_no_rows_leaves_an_empty_table(table):
    assert table.overwrite(make_df(SCHEMA)) == 0
    assert table.read().isEmpty() and table.append(make_df(SCHEMA, NEW_ROWS)) == 2


def test_merge_reports_metrics_and_moves_rows_between_months(table):
    batch = [(1, APRIL, "a"), EXISTING_ROWS[1], *NEW_ROWS]
    metrics = WRITE_OPERATIONS["merge"](table, make_df(SCHEMA, batch))
    assert metrics == Written(inserted_rows=2, updated_rows=1, unchanged_rows=1)
    assert_rows_equal(table.read(), batch + EXISTING_ROWS[2:])


def test_replace_period_preserves_rows_outside_period(table):
    metrics = table.replace_period(
        make_df(SCHEMA, [*NEW_ROWS, NEW_ROWS[0], (7, None, "g")]), ALL_OF_MARCH
    )
    assert metrics == Written(inserted_rows=2, deleted_rows=1)
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], *EXISTING_ROWS[2:], NEW_ROWS[0], NEW_ROWS[0]]
    )


@pytest.mark.parametrize("write", WRITE_OPERATIONS.values(), ids=WRITE_OPERATIONS)
def test_failed_write_leaves_rows_and_schema_unchanged(spark, table, write):
    with pytest.raises(Exception, match="made to fail"):
        write(table, inject_failure(make_df(SCHEMA, NEW_ROWS), "id", 5))
    assert_rows_equal(open_table(spark, "facts").read(), EXISTING_ROWS)


def test_writes_refresh_cached_table(spark, table):
    spark.catalog.cacheTable("facts")
    for operation, rows, expected_count in [
        ("append", NEW_ROWS, 6),
        ("append", NEW_ROWS, 8),
        ("replace_period", [], 5),
    ]:
        WRITE_OPERATIONS[operation](open_table(spark, "facts"), make_df(SCHEMA, rows))
        assert spark.table("facts").count() == expected_count
    spark.catalog.clearCache()


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail once")

    df = make_df(SCHEMA, NEW_ROWS)
    assert table.append(df.mapInArrow(fail_first_attempt, df.schema)) == 2
    assert_rows_equal(table.read(), EXISTING_ROWS + NEW_ROWS)
