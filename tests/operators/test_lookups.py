"""Tests for lookup joins and new record detection."""

import pytest

from factload import lookup, new_records
from factload.operators.key_ranges import KeyRanges
from factload.operators.new_records import repeated_keys
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("spark")

KEY = ["desk", "id"]
BATCH = [
    ("a", 1),
    ("a", 2),
    ("a", 2),
    ("", 1),
    ("A", 1),
    (None, 1),
    (None, 1),
    ("a", None),
]
LOOKUP_ROWS = [("a", 1, "x"), ("a", 1, "y"), ("", 1, "z"), (None, 1, "n")]


def batch():
    return make_df("desk string, id int", BATCH)


def stored():
    return make_df("desk string, id bigint, note string", LOOKUP_ROWS)


def test_lookup_keeps_unmatched_rows_and_returns_one_row_per_match():
    unmatched = [(*row, None) for row in BATCH if row not in [("a", 1), ("", 1)]]
    assert_rows_equal(lookup(batch(), stored(), KEY), LOOKUP_ROWS[:3] + unmatched)


def test_null_safe_lookup_matches_null_keys():
    matched_df = lookup(batch(), stored(), KEY, "inner", null_safe=True)
    assert_rows_equal(matched_df, [*LOOKUP_ROWS, (None, 1, "n")])


def test_new_records_keeps_duplicate_and_null_keys():
    expected = [("a", 2), ("a", 2), ("A", 1), (None, 1), (None, 1), ("a", None)]
    assert_rows_equal(new_records(batch(), stored(), KEY), expected)


def test_null_safe_new_records_excludes_existing_null_keys():
    expected = [("a", 2), ("a", 2), ("A", 1), ("a", None)]
    assert_rows_equal(new_records(batch(), stored(), KEY, null_safe=True), expected)


def test_new_records_returns_all_rows_for_empty_catalog_table(database):
    stored().limit(0).write.saveAsTable("facts")
    assert_rows_equal(
        new_records(batch(), f"spark_catalog.{database}.facts", KEY), BATCH
    )


def test_key_range_keeps_every_row_that_might_match():
    rows = [("a", 0), ("z", 1), ("a", 2), ("a", 3), ("a", None)]
    target_df = make_df("desk string, id bigint", rows)
    assert_rows_equal(
        KeyRanges.of(batch(), KEY).restrict(target_df, null_safe=True),
        [*rows[1:3], rows[4]],
    )
    assert_rows_equal(
        KeyRanges.of(batch().limit(0), KEY).restrict(target_df, null_safe=True), []
    )
    assert_rows_equal(
        KeyRanges.of(make_df("id string", [("02",)]), ["id"]).restrict(target_df), rows
    )


def test_repeated_keys_ignores_null_keys_unless_null_safe():
    assert_rows_equal(repeated_keys(batch(), KEY), [("a", 2, 2)])
    assert_rows_equal(
        repeated_keys(batch(), KEY, null_safe=True), [("a", 2, 2), (None, 1, 2)]
    )
