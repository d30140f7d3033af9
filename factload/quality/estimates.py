"""Cheap estimates for sizing loads. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from factload.errors import SettingsError
from factload.functions.keys import is_complete_key
from factload.functions.names import columns

ALL_PERIODS = "all"

# 2 ** 14 retained hashes give a standard error of 0.8%, and exact counts below that many values.
_THETA_LOG_SIZE = 14

# The quantile rank error is at most 1/10,000 of a group's row count.
_QUANTILE_ACCURACY = 10_000

# A scan with a million tasks yields a million sketches per group. Pre-aggregate them into this
# many buckets so that no single task has to merge them all.
_MERGE_BUCKETS = 256


def estimate_distinct_keys_by_period(
    df: DataFrame, period: Column, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``row_count`` and estimated distinct key counts per period and for ``all``.

    ``keys`` maps each output column to the key it counts; keys containing a null are excluded.
    The estimates use theta sketches, which are insensitive to duplicates and input order.
    """

    def build_sketch(key_cols: Sequence[str]) -> Column:
        key_hash = when(is_complete_key(key_cols), xxhash64(*columns(key_cols)))
        return theta_sketch_agg(key_hash, _THETA_LOG_SIZE)

    partial_sketches_df = (
        df.withColumn("_lane", _lane())
        .groupBy(period.alias("period"), "_lane")
        .agg(
            count("*").alias("row_count"),
            *[build_sketch(keys[name]).alias(name) for name in keys],
        )
    )
    default_total_df = df.sparkSession.range(1).select(
        lit(ALL_PERIODS).alias("period"), lit(0).alias("row_count")
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_LOG_SIZE)).alias(name)
        for name in keys
    ]
    return (
        partial_sketches_df.withColumn(
            "period", explode(array("period", lit(ALL_PERIODS)))
        )
        .unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_hot_keys(
    df: DataFrame, col_names: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each ``key_value`` that accounts for a large share of rows in its ``column_name``.

    Values with a frequency of at least ``share`` are always returned; those below half of it never
    are. ``approx_rows`` overestimates by at most ``share / 10`` of the total row count. Null counts
    as a value, and the columns must have a common type.
    """
    if not 0.0001 <= share <= 1:
        raise SettingsError(
            f"The share of a hot key must be from 0.0001 to 1, not {share}."
        )
    max_items_tracked = math.ceil(35 / share)
    top_k = math.ceil(2 / share)

    partial_sketches_df = (
        df.unpivot([], columns(col_names), "column_name", "key_value")
        .withColumn("_lane", _lane())
        .groupBy("column_name", "_lane")
        .agg(
            count("*").alias("all_rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    column_sketches_df = partial_sketches_df.groupBy("column_name").agg(
        F.sum("all_rows").alias("all_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    most_frequent = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        column_sketches_df.select("column_name", "all_rows", most_frequent)
        .where(col("count") >= 0.75 * share * col("all_rows"))
        .drop("all_rows")
        .withColumnsRenamed({"item": "key_value", "count": "approx_rows"})
    )


def estimate_quantiles_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the non-null count, approximate quantiles and maximum of ``value_col`` per group."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return df.groupBy(columns(group_by)).agg(
        count(value_col).alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(value_col).alias("maximum"),
    )


def _lane() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
