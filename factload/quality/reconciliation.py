"""Reconciliation of a target table against its source or an incoming batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from factload.functions.comparisons import any_of, differs
from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple, column, columns, exclude_names
from factload.operators.joins import lookup


def reconcile_by_day(
    source_df: DataFrame,
    target_df: DataFrame,
    key_cols: Sequence[str],
    time: str,
    measure: str,
) -> DataFrame:
    """Compare source and target for each ``day`` of ``time``; null dates form their own group.

    Each side reports its row count (``*_rows``), sum of ``measure`` (``*_total``) and count of rows
    with a null in the key (``*_keyless``). ``missing_rows`` counts source rows whose key is not in
    the target on any day, and ``orphan_rows`` the reverse. Both tables are scanned once and
    partially aggregated before the shuffle.
    """
    is_source = col("_from_source")
    value = column(measure)
    complete_key = when(is_complete_key(key_cols), struct(*columns(key_cols)))
    daily_key_totals_df = (
        _union_source_and_target(
            source_df,
            target_df,
            dict.fromkeys([*as_name_tuple(key_cols), time, measure]),
        )
        .groupBy(complete_key.alias("key"), column(time).cast("date").alias("day"))
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(~is_source).alias("target_rows"),
            F.sum(when(is_source, value)).alias("source_total"),
            F.sum(when(~is_source, value)).alias("target_total"),
        )
    )

    # After aggregation each key has at most one row per day, so hot keys do not skew this window.
    key_window = Window.partitionBy("key")
    has_null_key = col("key").isNull()
    flagged_df = daily_key_totals_df.withColumns(
        {
            "missing": ~has_null_key & (F.sum("target_rows").over(key_window) == 0),
            "orphan": ~has_null_key & (F.sum("source_rows").over(key_window) == 0),
        }
    )

    def sum_or_zero(name: str, condition: Column | None = None) -> Column:
        values = col(name) if condition is None else when(condition, col(name))
        return coalesce(F.sum(values), lit(0))

    return flagged_df.groupBy("day").agg(
        sum_or_zero("source_rows").alias("source_rows"),
        sum_or_zero("target_rows").alias("target_rows"),
        sum_or_zero("source_total").alias("source_total"),
        sum_or_zero("target_total").alias("target_total"),
        sum_or_zero("source_rows", col("missing")).alias("missing_rows"),
        sum_or_zero("target_rows", col("orphan")).alias("orphan_rows"),
        sum_or_zero("source_rows", has_null_key).alias("source_keyless"),
        sum_or_zero("target_rows", has_null_key).alias("target_keyless"),
    )


def find_stale_rows(
    target_df: DataFrame,
    current_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the key of each target row that differs from its match in ``current_df``.

    ``current_df`` must have one row per key; its non-compared columns are passed through.
    ``stale_columns`` lists the differing columns. ``merge_would_fix`` is false if every difference
    involves a null, which a default merge does not detect.
    """
    diffs = {
        name: differs(_stored(name), column(name), null_safe=True)
        for name in compare_cols
    }
    return (
        _paired(target_df, current_df, key_cols, compare_cols)
        .where(any_of(diffs.values()))
        .select(
            *columns(key_cols),
            *columns(
                exclude_names(
                    current_df.columns, [*as_name_tuple(key_cols), *compare_cols]
                )
            ),
            concat_ws(",", *[when(diffs[name], name) for name in diffs]).alias(
                "stale_columns"
            ),
            any_of(differs(_stored(name), column(name)) for name in diffs).alias(
                "merge_would_fix"
            ),
        )
    )


def count_changes_by_column(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the changes between matching target and batch rows for each ``column_name``.

    ``batch_df`` must have one row per key. Values are classified as ``same``, ``changed``,
    ``filled`` (null only in the target) or ``cleared`` (null only in the batch).
    """

    def count_changes(name: str) -> Column:
        old, new = _stored(name), column(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(old.eqNullSafe(new)).alias("same_rows"),
            count_if(old != new).alias("changed_rows"),
            count_if(old.isNull() & new.isNotNull()).alias("filled_rows"),
            count_if(old.isNotNull() & new.isNull()).alias("cleared_rows"),
        )

    profile = array([count_changes(name) for name in compare_cols]).alias("profile")
    return (
        _paired(target_df, batch_df, key_cols, compare_cols)
        .agg(profile)
        .select(inline("profile"))
    )


def diff_rows(
    target_df: DataFrame, batch_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the ``compare_cols`` combinations whose ``old_copies`` and ``new_copies`` differ."""
    is_new = col("_from_source")
    return (
        _union_source_and_target(batch_df, target_df, compare_cols)
        .groupBy(columns(compare_cols))
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .where(col("old_copies") != col("new_copies"))
    )


def _union_source_and_target(
    source_df: DataFrame, target_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Union the given columns of both DataFrames, tagging each row with ``_from_source``."""
    tagged_source_df = source_df.select(
        *columns(col_names), lit(True).alias("_from_source")
    )
    return tagged_source_df.union(target_df.select(*columns(col_names), lit(False)))


def _paired(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Inner join target and batch, nesting the target's compared columns in ``_stored``."""
    stored_df = target_df.select(
        *columns(key_cols), struct(*columns(compare_cols)).alias("_stored")
    )
    return lookup(stored_df, batch_df, key_cols, "inner")


def _stored(name: str) -> Column:
    return col("_stored")[name]
