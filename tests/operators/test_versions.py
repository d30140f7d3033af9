"""Tests for deduplication and latest-record selection by key."""

import pytest

from factload import MergeRules, SchemaMismatch, latest_per_key
from factload.operators.triage import classify_records
from factload.operators.versions import drop_duplicates, drop_superseded
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("spark")

SCHEMA = "value string, k int, at int, tie int"
VERSIONS = [
    ("old", 1, 1, 9),
    (None, 1, 2, 2),
    ("tied", 1, 2, 1),
    ("undated", 2, None, None),
]
NULL_KEY_ROWS = [("p", None, 1, 1), ("q", None, 2, 1), ("q", None, 2, 1)]


def test_latest_per_key_returns_entire_latest_row():
    latest_df = latest_per_key(
        make_df(SCHEMA, VERSIONS + NULL_KEY_ROWS), "k", ["at", "tie"]
    )
    assert_rows_equal(latest_df, [VERSIONS[1], VERSIONS[3], NULL_KEY_ROWS[1]])


def test_drop_superseded_keeps_all_null_key_rows():
    current_df = drop_superseded(
        make_df(SCHEMA, VERSIONS + NULL_KEY_ROWS), "k", ["at", "tie"]
    )
    assert_rows_equal(current_df, [VERSIONS[1], VERSIONS[3], *NULL_KEY_ROWS])


def test_deduplication_supports_key_only_rows_and_unorderable_columns():
    assert_rows_equal(latest_per_key(make_df("k int", [(1,), (1,)]), "k", "k"), [(1,)])
    map_df = make_df(
        "k int, at int, m map<string,int>", [(1, 1, {"a": 1}), (1, 2, {"a": 2})]
    )
    assert_rows_equal(latest_per_key(map_df, "k", "at"), [(1, 2, {"a": 2})])
    assert_rows_equal(drop_duplicates(map_df, "k", ["at"], ["at"]), [(1, 1, {"a": 1})])


def test_drop_duplicates_keeps_first_row_with_nulls_last():
    rows = [*VERSIONS, ("dated", 2, 7, 7), *NULL_KEY_ROWS, ("p", None, 0, None)]
    deduplicated_df = drop_duplicates(
        make_df(SCHEMA, rows), "k", ["at", "tie"], keyless_identity=["value"]
    )
    assert_rows_equal(
        deduplicated_df,
        [VERSIONS[0], ("dated", 2, 7, 7), NULL_KEY_ROWS[1], ("p", None, 0, None)],
    )


def test_classify_records_checks_rejected_then_known_then_superseded():
    rows = [
        (1, 1, 5),
        (1, 2, -1),
        (2, 1, 5),
        (2, 2, 5),
        (2, 3, -1),
        (None, 1, None),
        (None, 2, 0),
    ]
    batch_df = make_df("k int, at int, secs int", rows)
    rejection_rules = {
        "negative": batch_df.secs < 0,
        "not_positive": batch_df.secs <= 0,
    }
    classified_df = classify_records(
        batch_df,
        make_df("k int", [(1,), (1,)]),
        MergeRules("k", latest_by="at"),
        rejection_rules,
    )
    expected_outcomes = [
        (None, "known"),
        ("negative", "rejected"),
        (None, "superseded"),
        (None, "inserted"),
        ("negative", "rejected"),
        (None, "inserted"),
        ("not_positive", "rejected"),
    ]
    assert_rows_equal(
        classified_df, [row + outcome for row, outcome in zip(rows, expected_outcomes)]
    )


def test_classify_records_raises_on_column_name_conflict():
    with pytest.raises(SchemaMismatch):
        classify_records(
            make_df("k int, Reason string"), make_df("k int"), MergeRules("k"), {}
        )
