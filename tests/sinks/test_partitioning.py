"""Tests for how rows are assigned to partitions and which partitions a load reads or rewrites."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from factload import (
    MergeRules,
    Partitioning,
    Period,
    SettingsError,
    merge_into,
    open_table,
)
from factload.plans.repairs import repoint_rows
from factload.sinks import divided
from tests.support import assert_rows_equal, inject_failure, make_df

pytestmark = pytest.mark.usefixtures("database")

DESKS = [
    "cards",
    "Cards",
    "cards ",
    "",
    None,
    "_null",
    "café",
    "a/b=c%20",
    "007",
    "7",
    "x" * 500,
]
BY_DESK = Partitioning.by_value("desk")
SCHEMA = "desk string, id int, v int"
TWO_DESKS = [("a", 1, 0), ("b", 2, 0)]


def stored(spark, partitioning, schema, rows):
    table = open_table(spark, "facts", partitioning=partitioning)
    table.overwrite(make_df(schema, rows))
    return table


def get_files_by_partition(table):
    paths = [Path(urlparse(file).path) for file in table.read().inputFiles()]
    return {path.parent.name.partition("=")[2]: path for path in paths}


@pytest.fixture
def unreadable():
    """Return a function that corrupts the given partitions so that any load reading them fails.

    It returns a callback that asserts the files still belong to the table and restores them.
    """

    def corrupt_partitions(table, *partitions):
        original_contents = {
            get_files_by_partition(table)[partition]: None for partition in partitions
        }
        for file in original_contents:
            original_contents[file] = file.read_bytes()
            file.write_bytes(b"not a Parquet file".ljust(len(original_contents[file])))

        def restore():
            assert set(original_contents) <= set(get_files_by_partition(table).values())
            for file, content in original_contents.items():
                file.write_bytes(content)

        return restore

    return corrupt_partitions


def test_partitioning_preserves_values_and_columns(spark):
    rows = [(desk,) for desk in DESKS]
    table = stored(spark, BY_DESK, "desk string", rows)
    assert_rows_equal(spark.table("facts"), rows)
    assert len(
        {partition.lower() for partition in get_files_by_partition(table)}
    ) == len(DESKS)


def test_merge_prunes_partitions_by_merge_key(spark, unreadable):
    restore = unreadable(stored(spark, BY_DESK, SCHEMA, TWO_DESKS), "b")
    batch = [("a", 1, 1), ("c", 1, 1)]
    result = merge_into(make_df(SCHEMA, batch), "facts", MergeRules(["desk", "id"]))
    assert (result.updated_rows, result.inserted_rows) == (1, 1)
    restore()
    assert_rows_equal(spark.table("facts"), [*batch, TWO_DESKS[1]])


def test_merge_and_repair_on_non_partition_keys_rewrite_only_changed_partitions(spark):
    table = stored(spark, BY_DESK, SCHEMA, TWO_DESKS)
    unaffected_file = get_files_by_partition(table)["b"]
    merge_into(make_df("id int, v int", [(1, 5), (2, 0)]), "facts", MergeRules("id"))
    assert (
        repoint_rows(
            spark, "facts", "v", make_df("old int, new int", [(5, 6)])
        ).updated_rows
        == 1
    )
    assert get_files_by_partition(table)["b"] == unaffected_file
    assert_rows_equal(spark.table("facts"), [("a", 1, 6), TWO_DESKS[1]])


def test_replace_period_reads_only_overlapping_partitions(spark, unreadable):
    rows = [(datetime(2025, month, day),) for month in (2, 3, 4) for day in (1, 20)]
    table = stored(spark, Partitioning.by_month("at"), "at timestamp_ntz", rows)
    restore = unreadable(table, "2025-02", "2025-04")
    period = Period("at", datetime(2025, 3, 10), datetime(2025, 4, 1))
    assert table.replace_period(make_df("at timestamp_ntz"), period).deleted_rows == 1
    restore()
    assert_rows_equal(spark.table("facts"), rows[:3] + rows[4:])


def test_failed_first_partitioned_write_leaves_table_unpartitioned(spark):
    schema = "id int, at timestamp_ntz"
    march = datetime(2025, 3, 1)
    initial_state = stored(spark, None, schema, [(1, march)]).state()
    table = open_table(spark, "facts", partitioning=Partitioning.by_month("at"))
    period = Period("at", march, datetime(2025, 4, 1))
    with pytest.raises(Exception, match="made to fail"):
        table.replace_period(
            inject_failure(make_df(schema, [(2, march)]), "id", 2), period
        )
    assert table.state() == initial_state and spark.table("facts").columns == [
        "id",
        "at",
    ]


def test_partitions_are_restored_after_interrupted_swap(spark, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError("made to fail")

    table = stored(spark, BY_DESK, SCHEMA, TWO_DESKS)
    monkeypatch.setattr(table, "_move_in", simulate_crash)
    monkeypatch.setattr(table, "settle", simulate_crash)
    with pytest.raises(InterruptedError):
        merge_into(make_df(SCHEMA, [("a", 1, 1)]), table, MergeRules(["desk", "id"]))
    assert_rows_equal(open_table(spark, "facts").read(), TWO_DESKS)


def test_append_to_many_partitions_is_atomic(spark, monkeypatch):
    table = stored(spark, Partitioning.by_value("n"), "n int", [(-1,)])
    rows = [(number,) for number in range(101)]
    with monkeypatch.context() as patch, pytest.raises(
        SettingsError, match="over 50 parts"
    ):
        patch.setattr(divided, "MAX_PARTS", 50)
        table.append(make_df("n int", rows), "tonight")
    assert_rows_equal(table.read(), [(-1,)])
    table.append(make_df("n int", rows), "tonight")
    assert_rows_equal(table.read(), [(-1,), *rows])


def test_merge_includes_rows_inserted_by_sql_outside_partitions(spark):
    table = stored(spark, BY_DESK, SCHEMA, TWO_DESKS)
    spark.sql("INSERT INTO facts VALUES ('a', 3, 0)")
    merge_into(make_df(SCHEMA, [("a", 3, 1)]), "facts", MergeRules(["desk", "id"]))
    assert_rows_equal(spark.table("facts"), [*TWO_DESKS, ("a", 3, 1)])
    assert table.is_divided()


def test_rejects_empty_period():
    with pytest.raises(SettingsError):
        Period("at", datetime(2025, 3, 1), datetime(2025, 3, 1))


def test_append_is_idempotent_when_retry_adds_partitioning(spark):
    df = make_df("desk string", [("a",)])
    open_table(spark, "facts").append(df, "tonight")
    open_table(spark, "facts", partitioning=BY_DESK).append(df, "tonight")
    assert_rows_equal(open_table(spark, "facts").read(), df)
