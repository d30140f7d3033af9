"""Tests for merging into a named table: validation, change logging and rollback."""

import pytest

from factload import (
    AmbiguousMerge,
    LoadError,
    MergeRules,
    SchemaMismatch,
    merge_into,
    open_table,
    undo_merge,
)
from factload.sinks.parquet import ParquetTable
from tests.support import assert_rows_equal, make_df

SCHEMA = "id int, v string"
RULES = MergeRules(["id"])
EXISTING_ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "n")]
BATCH = [(1, "A"), (2, "b"), (3, "c"), (3, "c"), (None, "n")]
MERGED_ROWS = [(1, "A"), *BATCH, (None, "n")]
CHANGE_LOG_ROWS = [("before", 1, "a"), ("after", 1, "A"), ("insert", 3, "c")] * 2 + [
    ("insert", None, "n")
]


@pytest.fixture(autouse=True)
def facts(spark, database):
    table = open_table(spark, "facts")
    table.overwrite(make_df(SCHEMA, EXISTING_ROWS))
    return table


def merge(rows, **options):
    return merge_into(make_df(SCHEMA, rows), "facts", RULES, **options)


def stop(*_):
    raise InterruptedError("made to fail")


@pytest.mark.parametrize("spool", [False, True])
def test_merge_reports_row_counts(facts, spool):
    result = merge(BATCH, spool=spool)
    assert (result.batch_rows, result.inserted_rows) == (5, 3)
    assert (result.updated_rows, result.unchanged_rows) == (2, 1)
    assert_rows_equal(facts.read(), MERGED_ROWS)


def test_empty_batch_skips_write():
    result = merge([])
    assert (result.batch_rows, result.wrote) == (0, False)


def test_ambiguous_keys_abort_merge(facts):
    with pytest.raises(AmbiguousMerge, match="2 ambiguous keys") as exc_info:
        merge(BATCH * 2)
    assert_rows_equal(exc_info.value.keys, [(1, 2, 2), (2, 2, 1)])
    assert_rows_equal(facts.read(), EXISTING_ROWS)


def test_null_keys_are_ambiguous_only_with_null_safe_matching():
    with pytest.raises(AmbiguousMerge):
        merge_into(
            make_df(SCHEMA, [(None, "x")] * 2),
            "facts",
            MergeRules("id", null_safe_keys=True),
        )
    assert merge([(None, "x")] * 2).inserted_rows == 2


def test_schema_mismatch_or_cast_overflow_aborts_merge(facts):
    with pytest.raises(SchemaMismatch):
        merge_into(make_df("id int, extra int", [(1, 1)]), "facts", RULES)
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        merge_into(make_df("id bigint, v string", [(2**40, "x")]), "facts", RULES)
    assert_rows_equal(facts.read(), EXISTING_ROWS)


def test_failed_merge_logs_no_changes(spark, monkeypatch):
    monkeypatch.setattr(ParquetTable, "merge", stop)
    with pytest.raises(InterruptedError):
        merge(BATCH, change_log="changes")
    assert not spark.catalog.tableExists("changes")


def test_retry_completes_change_log_without_merging_again(spark, facts, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "append", stop)
        merge(BATCH, change_log="changes", load_id="tonight")

    for _ in range(2):
        assert not merge(BATCH, change_log="changes", load_id="tonight").wrote
    assert_rows_equal(facts.read(), MERGED_ROWS)
    assert_rows_equal(
        spark.table("changes"), [(*row, "tonight") for row in CHANGE_LOG_ROWS]
    )


def test_undo_merge_requires_reverting_later_conflicting_merges(spark, facts):
    merge(BATCH, change_log="changes", load_id="first")
    merge([(3, "C")], change_log="changes")
    with pytest.raises(LoadError, match="2 logged rows are no longer in facts"):
        undo_merge(spark.table("changes").where("load_id = 'first'"), "facts")

    assert undo_merge(spark.table("changes"), "facts").deleted_rows == 3
    assert_rows_equal(facts.read(), EXISTING_ROWS)
