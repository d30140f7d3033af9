"""Tests for repair and maintenance jobs that rewrite a table in place."""

import pytest

from factload import LoadError, SettingsError, open_table
from factload.plans.repairs import (
    compact_table,
    deduplicate_table,
    fill_missing_lookups,
    rekey_table,
    remove_purged_rows,
    repoint_rows,
)
from tests.support import assert_rows_equal, make_df, compute_expected_key

EXISTING_ROWS = [
    (1, None, 10),
    (1, "", 10),
    (2, None, 20),
    (3, None, None),
    (None, None, 30),
]


@pytest.fixture(autouse=True)
def facts(spark, database):
    table = open_table(spark, "facts")
    table.overwrite(make_df("id int, segment string, account int", EXISTING_ROWS))
    return table


def test_fill_missing_lookups_fills_only_nulls_and_is_idempotent(spark, facts):
    lookup_df = make_df(
        "account int, segment string", [(10, "gold"), (20, None), (None, "odd")]
    )
    results = [
        fill_missing_lookups(spark, "facts", "segment", lookup_df, "account")
        for _ in (1, 2)
    ]
    assert [(result.updated_rows, result.wrote) for result in results] == [
        (1, True),
        (0, False),
    ]
    assert_rows_equal(facts.read(), [(1, "gold", 10), *EXISTING_ROWS[1:]])


def test_repoint_rows_remaps_foreign_keys(spark, facts):
    key_mapping_df = make_df(
        "old bigint, new bigint", [(10, 20), (20, 20), (30, None), (None, 1)]
    )
    results = [
        repoint_rows(spark, "facts", "account", key_mapping_df) for _ in range(2)
    ]
    assert [(result.updated_rows, result.wrote) for result in results] == [
        (2, True),
        (0, False),
    ]
    assert facts.read().dtypes[2] == ("account", "int")
    assert_rows_equal(facts.read(), [(1, None, 20), (1, "", 20), *EXISTING_ROWS[2:]])


def test_purged_rows_are_deleted_unless_max_share_is_exceeded(spark, facts):
    source_df = make_df("id int", [(2,), (2,), (3,), (9,)])
    with pytest.raises(LoadError, match="2 of the 5 rows"):
        remove_purged_rows(spark, "facts", source_df, ["id"], max_share=0.3)
    results = [
        remove_purged_rows(spark, "facts", source_df, ["id"], max_share=0.4)
        for _ in range(2)
    ]
    assert [(result.deleted_rows, result.wrote) for result in results] == [
        (2, True),
        (0, False),
    ]
    assert_rows_equal(facts.read(), EXISTING_ROWS[2:])


def test_deduplicate_table_reports_deleted_row_count(spark, facts):
    results = [
        deduplicate_table(spark, "facts", "id", ["segment"], ["account"])
        for _ in range(2)
    ]
    assert [result.deleted_rows for result in results] == [1, 0]
    assert_rows_equal(facts.read(), EXISTING_ROWS[1:])


def test_rekey_table_preserves_old_keys_and_rejects_invalid_length(spark, facts):
    with pytest.raises(SettingsError):
        rekey_table(spark, "facts", ["account", "id"], "segment", length=0)
    rekey_table(
        spark, "facts", ["account", "id"], "segment", length=20, keep_old_as="old"
    )
    assert facts.read().columns == ["id", "account", "old", "segment"]
    expected = [
        (n, account, old_key, compute_expected_key(account, n, length=20))
        for n, old_key, account in EXISTING_ROWS
    ]
    assert_rows_equal(facts.read(), expected)


def test_second_rekey_does_not_overwrite_preserved_keys(spark, facts):
    def rekey(length):
        return rekey_table(spark, "facts", ["id"], "segment", length, keep_old_as="old")

    assert [rekey(20).wrote, rekey(20).wrote] == [True, False]
    with pytest.raises(LoadError, match="Refused to overwrite"):
        rekey(24)
    assert_rows_equal(facts.read().select("id", "old", "account"), EXISTING_ROWS)


def test_compaction_reduces_file_count_and_preserves_rows(spark, facts):
    facts.append(facts.read())
    compact_table(spark, "facts")
    assert len(facts.read().inputFiles()) == 1
    assert_rows_equal(facts.read(), EXISTING_ROWS * 2)
