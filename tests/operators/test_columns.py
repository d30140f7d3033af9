"""Tests for column transformations and schema validation."""

import pytest
from pyspark.sql.types import StructType

from factload import SchemaMismatch, add_surrogate_key, remove_columns
from factload.operators.columns import (
    cast_to_schema,
    validate_columns,
    conform_to_schema,
    create_empty_df,
)
from tests.support import assert_rows_equal, make_df, compute_expected_key

pytestmark = pytest.mark.usefixtures("spark")


def test_remove_columns_ignores_case_duplicates_and_unknown_names():
    df = make_df("id int, `a.b` int, Note string", [(1, 2, "x"), (1, 2, "y")])
    result_df = remove_columns(df, ["NOTE", "note", "absent"])
    assert result_df.columns == ["id", "a.b"]
    assert_rows_equal(result_df, [(1, 2), (1, 2)])
    assert remove_columns(df, "a.b").columns == ["id", "Note"]


def test_remove_columns_handles_duplicate_names_after_join():
    left_df = make_df("id int, `a.b` int", [(1, 2)])
    right_df = make_df("id int, note string", [(1, "x")])
    joined_df = left_df.join(right_df, left_df.id == right_df.id)
    assert_rows_equal(remove_columns(joined_df, ["note"]), [(1, 2, 1)])
    assert_rows_equal(remove_columns(joined_df, ["ID", "a.b"]), [("x",)])


def test_surrogate_key_replaces_existing_column_and_comes_last():
    df = make_df("SK string, `odd.``name` int, hashed_key string", [("old", 1, "kept")])
    keyed_df = add_surrogate_key(df, ["odd.`name"], "sk", length=8)
    assert keyed_df.columns == ["odd.`name", "hashed_key", "sk"]
    assert_rows_equal(keyed_df, [(1, "kept", compute_expected_key(1, length=8))])


def test_surrogate_key_can_overwrite_its_source_column():
    assert_rows_equal(
        add_surrogate_key(make_df("sk string", [("a",)]), ["sk"], "sk"),
        [(compute_expected_key("a"),)],
    )


def test_conform_to_schema_applies_target_column_order_casing_and_types():
    target_schema = StructType.fromDDL("id bigint, note string, Amount decimal(5,1)")
    conformed_df = conform_to_schema(
        make_df("AMOUNT int, id int", [(2, 1)]), target_schema
    )
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert_rows_equal(conformed_df, [(1, None, 2)])


def test_conform_to_schema_rejects_extra_columns():
    with pytest.raises(SchemaMismatch, match="no column extra"):
        conform_to_schema(make_df("id int, extra int"), StructType.fromDDL("id int"))


def test_conform_to_schema_casts_struct_fields_but_rejects_reordering():
    target_schema = StructType.fromDDL("at array<struct<x:bigint,y:bigint>>")
    df = make_df("at array<struct<X:int,y:int>>", [([{"X": 1, "y": 2}],)])
    assert_rows_equal(conform_to_schema(df, target_schema), [([(1, 2)],)])
    with pytest.raises(SchemaMismatch, match="does not fit"):
        conform_to_schema(make_df("at array<struct<y:int,x:int>>"), target_schema)


def test_cast_to_schema_leaves_extra_columns_unchanged():
    cast_df = cast_to_schema(
        make_df("extra int, ID int"), StructType.fromDDL("id bigint, other string")
    )
    assert cast_df.dtypes == [("extra", "int"), ("id", "bigint")]


def test_validate_columns_reports_all_type_mismatches_and_missing_columns():
    df = make_df("id int, more string")
    assert validate_columns(df, StructType.fromDDL("ID int")) is df
    with pytest.raises(
        SchemaMismatch, match="id should be bigint but is int; day .* missing"
    ):
        validate_columns(df, StructType.fromDDL("id bigint, day date"))


def test_create_empty_df_uses_given_schema(spark):
    empty_df = create_empty_df(spark, "id int, tags array<string>")
    assert (
        empty_df.dtypes == [("id", "int"), ("tags", "array<string>")]
        and empty_df.isEmpty()
    )
