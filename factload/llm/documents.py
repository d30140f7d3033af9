"""Row keys and column helpers for joining computed results back to their documents."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a join key that works even when IDs are null or shared by different texts."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text`` to avoid column name collisions in downstream operators."""
    return documents.select(row_key().alias("key"), text_or_empty().alias("text"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal from one JSON string instead of one literal per element."""
    return from_json(lit(json.dumps(values)), data_type)
