"""Column operations: drop columns, add a surrogate key, and conform to a target schema."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from factload.errors import SchemaMismatch
from factload.functions.keys import DEFAULT_KEY_LENGTH, surrogate_key
from factload.functions.names import (
    as_name_tuple,
    column,
    columns,
    require_columns,
    exclude_names,
)


def remove_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, matching case-insensitively and ignoring unknown names."""
    retained_columns = exclude_names(df.columns, as_name_tuple(names))
    return df.drop(*(name for name in df.columns if name not in retained_columns))


def add_surrogate_key(
    df: DataFrame,
    natural_key: Sequence[str],
    name: str,
    length: int = DEFAULT_KEY_LENGTH,
) -> DataFrame:
    """Append a surrogate key as the last column, replacing any column with the same name."""
    other_columns = columns(exclude_names(df.columns, [name]))
    return df.select(*other_columns, surrogate_key(natural_key, length).alias(name))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the types and name casing of ``schema`` to matching columns; leave others unchanged."""
    target_fields = {field.name.lower(): field for field in schema.toNullable()}
    source_schema = df.schema.toNullable()
    return df.select(
        [
            _conform_column(field, target_fields.get(field.name.lower(), field))
            for field in source_schema
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the target's columns and types, filling missing columns with null.

    A column that is not in the target raises ``SchemaMismatch`` instead of being silently dropped.
    """
    require_columns(df.columns, schema.names, "target")
    source_fields = {field.name.lower(): field for field in df.schema.toNullable()}
    target_schema = schema.toNullable()
    return df.select(
        [
            _conform_column(source_fields.get(field.name.lower()), field)
            for field in target_schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame without the Python workers that an empty list would start."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return conform_to_schema(spark.range(0).drop("id"), schema)


def validate_columns(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Check that ``df`` has every expected column with the expected type, and return it unchanged.

    Raises ``SchemaMismatch`` listing all mismatches. Extra columns are allowed.
    """
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name.lower(), "missing")
        if actual_type != expected_type:
            mismatches.append(
                f"{field.name} should be {expected_type} but is {actual_type}"
            )
    if mismatches:
        raise SchemaMismatch(f"Unexpected source columns: {'; '.join(mismatches)}.")
    return df


def _conform_column(
    source_field: StructField | None, target_field: StructField
) -> Column:
    """Cast and rename the source column to ``target_field``, using null if the source is missing."""
    if source_field == target_field:
        return column(source_field.name)
    if source_field is None:
        return lit(None).cast(target_field.dataType).alias(target_field.name)
    # Spark casts struct fields by position, which could put values in the wrong fields.
    if _get_nested_field_names(source_field) not in (
        [],
        _get_nested_field_names(target_field),
    ):
        raise SchemaMismatch(
            f"{source_field.simpleString()} does not fit {target_field.simpleString()}."
        )
    return (
        column(source_field.name).cast(target_field.dataType).alias(target_field.name)
    )


def _get_nested_field_names(field: StructField) -> list[str]:
    return re.findall(r"([^<>,:]+):", field.dataType.simpleString().lower())
