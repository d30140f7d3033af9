"""Test the DataFrame merge with fixed examples and property-based checks against DuckDB's MERGE."""

from dataclasses import replace
from datetime import datetime

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from factload import Merge, MergeRules, SchemaMismatch, SettingsError, merge_frame
from factload.operators.change_log import Rollback
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("spark")

SCHEMA = "k int, v string, w int, crt string"
RULES = MergeRules(["k"], excluded_columns=["crt"])
TARGET = [
    (1, "a", 10, "c1"),
    (2, None, 20, "c2"),
    (3, "c", 30, "c3"),
    (5, "e", 50, "c5"),
]
BATCH = [(1, "A", 10, "x"), (2, "B", 20, "x"), (3, "c", 30, "x"), (5, None, 51, "x")]
NULL_KEY_ROW = (None, "n", 0, "cn")
NEW_ROWS = [(None, "m", 1, "x"), (4, "d", 40, "x"), (4, "d2", 41, "x")]


def merged(target_rows, batch_rows, rules=RULES, schema=SCHEMA):
    return merge_frame(make_df(schema, target_rows), make_df(schema, batch_rows), rules)


def example():
    return Merge.of(
        make_df(SCHEMA, [*TARGET, NULL_KEY_ROW]),
        make_df(SCHEMA, BATCH + NEW_ROWS),
        RULES,
    )


def test_update_writes_all_values_but_change_detection_ignores_nulls():
    expected = [
        (1, "A", 10, "c1", "updated"),
        (2, None, 20, "c2", "unchanged"),
        (3, "c", 30, "c3", "unchanged"),
        (5, None, 51, "c5", "updated"),
        (*NULL_KEY_ROW, "unmatched"),
    ]
    assert_rows_equal(
        example().all_rows(), expected + [(*row, "inserted") for row in NEW_ROWS]
    )


def test_classified_batch_labels_each_row_with_change_kind():
    classified_df = (
        example()
        .classified_batch()
        .select("k", "matched_rows", "changed_rows", "change_kind")
    )
    matched = [(1, 1, 1, "update"), (2, 1, 0, "unchanged"), (3, 1, 0, "unchanged")]
    assert_rows_equal(
        classified_df,
        [
            *matched,
            (5, 1, 1, "update"),
            *((row[0], 0, 0, "insert") for row in NEW_ROWS),
        ],
    )


def test_change_log_contains_inserts_and_before_and_after_images():
    before = [("before", *TARGET[0]), ("before", *TARGET[3])]
    after = [("after", 1, "A", 10, "c1"), ("after", 5, None, 51, "c5")]
    assert_rows_equal(
        example().change_log(), before + after + [("insert", *row) for row in NEW_ROWS]
    )


def test_ambiguous_keys_are_reported_and_fail_the_merge():
    merge = Merge.of(
        make_df(SCHEMA, TARGET[:1] * 3),
        make_df(SCHEMA, BATCH[:1] * 2 + NEW_ROWS),
        RULES,
    )
    assert_rows_equal(merge.ambiguous_keys(), [(1, 2, 3)])
    with pytest.raises(SparkRuntimeException, match="Several batch rows"):
        merge.all_rows().collect()


def test_merge_without_updatable_columns_only_inserts():
    rules = MergeRules(["k"], excluded_columns=["v", "w", "crt"])
    assert_rows_equal(merged(TARGET, BATCH * 2 + NEW_ROWS, rules), TARGET + NEW_ROWS)


def test_batch_with_column_subset_conforms_to_target_schema():
    target_df = make_df("`the.id` bigint, Value string, kept int", [(1, "old", 7)])
    batch_df = make_df("VALUE int, `THE.ID` int", [(5, 1), (6, 2)])
    result_df = merge_frame(target_df, batch_df, MergeRules("the.id"))
    assert result_df.dtypes == target_df.dtypes
    assert_rows_equal(result_df, [(1, "5", 7), (2, "6", None)])


def test_nested_and_float_columns_compare_by_value():
    schema = "k int, x double, tags array<string>, crt map<string,int>"
    nan = float("nan")
    target_rows = [(1, nan, [None], {}), (2, -0.0, [], {}), (3, 1.0, ["a", "b"], {})]
    batch_rows = [
        (1, nan, [None], {"n": 1}),
        (2, 0.0, [], None),
        (3, 1.0, ["b", "a"], None),
    ]
    merge = Merge.of(make_df(schema, target_rows), make_df(schema, batch_rows), RULES)
    actions_df = merge.all_rows().select("k", "_merge_action")
    assert_rows_equal(actions_df, [(1, "unchanged"), (2, "unchanged"), (3, "updated")])


def test_merges_latest_version_without_ordering_column_in_target():
    versions = [(1, "first", 1), (1, "last", 3), (1, "undated", None)]
    versions += [(None, "p", 1), (None, "q", 2)]
    result_df = merge_frame(
        make_df("k int, v string", [(1, "stored")]),
        make_df("k int, v string, at int", versions),
        MergeRules("k", latest_by="at"),
    )
    assert_rows_equal(result_df, [(1, "last"), (None, "p"), (None, "q")])


def test_only_newer_skips_stale_updates():
    rules = MergeRules("k", latest_by="at", only_newer=True)
    target_rows = [
        (1, "newer", 5),
        (2, "older", 5),
        (3, "undated", None),
        (4, "same", 5),
    ]
    batch_rows = [(1, "late", 4), (2, None, 6), (3, "dated", 0), (4, "again", 5)]
    expected = [target_rows[0], batch_rows[1], batch_rows[2], target_rows[3]]
    assert_rows_equal(
        merged(target_rows, batch_rows, rules, "k int, v string, at int"), expected
    )


def test_audit_timestamps_are_set_only_on_inserted_and_updated_rows():
    earlier = datetime(2025, 1, 1)
    now = datetime(2025, 7, 1, 2)
    result_df = merged(
        [(1, "a", earlier, earlier), (2, "b", earlier, earlier)],
        [(1, "A", None, None), (2, "b", None, None), (3, "c", earlier, earlier)],
        MergeRules("k").stamped(now),
        "k int, v string, tbl_crt_dttm timestamp_ntz, tbl_updt_dttm timestamp_ntz",
    )
    assert_rows_equal(
        result_df,
        [(1, "A", earlier, now), (2, "b", earlier, earlier), (3, "c", now, now)],
    )


def test_rejects_mismatched_columns_and_invalid_rules():
    with pytest.raises(SchemaMismatch, match="target has no column extra"):
        Merge.of(make_df(SCHEMA), make_df("k int, extra int"), RULES)
    with pytest.raises(SchemaMismatch, match="batch has no column k"):
        Merge.of(make_df(SCHEMA), make_df("v string"), RULES)
    with pytest.raises(SettingsError):
        MergeRules([])
    with pytest.raises(SettingsError):
        replace(RULES, only_newer=True)


def duckdb_merge(target_rows, batch_rows, null_safe_keys, null_safe_changes):
    eq_op = "IS NOT DISTINCT FROM" if null_safe_keys else "="
    ne_op = "IS DISTINCT FROM" if null_safe_changes else "<>"
    with duckdb.connect() as connection:
        for name, rows in (("t", target_rows), ("b", batch_rows)):
            connection.execute(
                f"CREATE TABLE {name} (j int, k int, v text, w int, crt text)"
            )
            for row in rows:
                connection.execute(f"INSERT INTO {name} VALUES (?, ?, ?, ?, ?)", row)
        connection.execute(f"""
            MERGE INTO t USING b ON t.j {eq_op} b.j AND t.k {eq_op} b.k
            WHEN MATCHED AND (t.v {ne_op} b.v OR t.w {ne_op} b.w)
                THEN UPDATE SET v = b.v, w = b.w
            WHEN NOT MATCHED THEN INSERT VALUES (b.j, b.k, b.v, b.w, b.crt)
        """)
        return connection.sql("FROM t").fetchall()


NUMBERS = st.sampled_from([None, 0, 1, 2])
TEXTS = st.sampled_from([None, "", "a", "A"])
ROWS = st.tuples(NUMBERS, NUMBERS, TEXTS, NUMBERS, TEXTS)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    target=st.lists(ROWS, min_size=15, max_size=40),
    batch=st.lists(ROWS, min_size=8, unique_by=lambda row: row[:2]),
    null_safe_keys=st.booleans(),
    null_safe_changes=st.booleans(),
)
def test_merge_matches_duckdb(target, batch, null_safe_keys, null_safe_changes):
    rules = MergeRules(["j", "k"], ["crt"], null_safe_keys, null_safe_changes)
    expected = duckdb_merge(target, batch, null_safe_keys, null_safe_changes)
    assert_rows_equal(merged(target, batch, rules, f"j int, {SCHEMA}"), expected)


def test_rollback_restores_duplicate_rows(monkeypatch):
    monkeypatch.setattr("factload.operators.change_log._COPIES_PER_LOT", 2)
    original_rows = [
        *TARGET,
        *TARGET[:1] * 4,
        (1, "A", 10, "c1"),
        NULL_KEY_ROW,
        NULL_KEY_ROW,
    ]
    merge = Merge.of(
        make_df(SCHEMA, original_rows),
        make_df(SCHEMA, [*BATCH, *NEW_ROWS, NULL_KEY_ROW]),
        RULES,
    )
    rollback = Rollback.of(merge.all_rows().drop("_merge_action"), merge.change_log())
    assert rollback.missing_rows() == 0
    assert_rows_equal(rollback.rows(), original_rows)
