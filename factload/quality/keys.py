"""Data quality checks for natural keys, surrogate keys and lookup keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from factload.errors import SettingsError
from factload.functions.keys import (
    DEFAULT_KEY_LENGTH,
    is_complete_key,
    key_text,
    surrogate_key,
)
from factload.functions.names import as_name_tuple, column, columns
from factload.operators.joins import lookup
from factload.scratch import materialize

# Three base-62 digits give over 200,000 evenly distributed buckets, enough for any cluster.
_BUCKET_DIGITS = 3


def profile_keys(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Return one row per ``candidate`` key, marked ``usable`` if it is non-null and unique.

    ``null_rows`` counts rows with a null in the key. ``distinct_keys``, ``repeated_keys`` and
    ``largest_group`` (the most rows for one key) cover the remaining rows. Each candidate reads
    only its own columns.
    """

    def profile_key(key_cols: Sequence[str]) -> DataFrame:
        is_complete = is_complete_key(key_cols)
        group_size = col("_rows")
        key_counts_df = df.groupBy(columns(key_cols)).agg(count("*").alias("_rows"))
        return key_counts_df.agg(
            lit(",".join(as_name_tuple(key_cols))).alias("candidate"),
            F.sum(when(~is_complete, group_size)).alias("null_rows"),
            count_if(is_complete).alias("distinct_keys"),
            count_if(is_complete & (group_size > 1)).alias("repeated_keys"),
            F.max(when(is_complete, group_size)).alias("largest_group"),
        )

    stats_df = reduce(DataFrame.union, map(profile_key, candidates)).fillna(0)
    return stats_df.withColumn(
        "usable", (col("null_rows") == 0) & (col("repeated_keys") == 0)
    )


def count_collisions_by_length(
    df: DataFrame, key_cols: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Count surrogate key collisions among the distinct non-null keys at each ``key_length``.

    ``natural_keys`` and ``surrogate_keys`` are distinct counts. ``colliding_keys`` counts natural
    keys that share a surrogate key, and ``largest_group`` is the most that share a single one.
    The minimum length is 3.

    Keys that collide at any length are adjacent once sorted, so one sort covers all lengths.
    """
    lengths = sorted(set(lengths))
    if not lengths or lengths[0] < _BUCKET_DIGITS:
        raise SettingsError(
            f"Give key lengths of at least {_BUCKET_DIGITS}, not {lengths}."
        )

    keys_df = df.where(is_complete_key(key_cols)).select(columns(key_cols)).distinct()
    bucket_window = Window.partitionBy("bucket").orderBy("longest")
    sorted_df = (
        keys_df.select(surrogate_key(key_cols, lengths[-1]).alias("longest"))
        .withColumn("bucket", substring("longest", 1, _BUCKET_DIGITS))
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("previous", lag("longest", default="").over(bucket_window))
    )

    def rank_within_group(length: int) -> Column:
        starts_group = substring("longest", 1, length) != substring(
            "previous", 1, length
        )
        running_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            col("place")
            - F.max(when(starts_group, col("place"))).over(running_window)
            + 1
        )

    def count_collisions(length: int) -> Column:
        rank = col(f"number_{length}")
        return struct(
            lit(length).alias("key_length"),
            count("*").alias("natural_keys"),
            count_if(rank == 1).alias("surrogate_keys"),
            (count_if(rank > 1) + count_if(rank == 2)).alias("colliding_keys"),
            coalesce(F.max(rank), lit(0)).cast("bigint").alias("largest_group"),
        )

    ranked_df = sorted_df.select(
        [rank_within_group(n).alias(f"number_{n}") for n in lengths]
    )
    report = array([count_collisions(length) for length in lengths]).alias("report")
    return ranked_df.agg(report).select(inline("report"))


def find_ambiguous_key_texts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return distinct keys that share a ``key_text``, and therefore a surrogate key.

    This happens when null key parts are skipped or a value contains the separator.
    ``row_count`` counts the key's rows and ``sharing_keys`` counts the keys with the same text.
    """
    key_counts_df = df.groupBy(columns(key_cols)).agg(count("*").alias("row_count"))
    texts_df = key_counts_df.select(
        *columns(key_cols), key_text(key_cols).alias("key_text"), "row_count"
    )
    # Keys with the same text are different splits of it, so these window partitions stay small.
    key_count = count("*").over(Window.partitionBy("key_text"))
    return texts_df.withColumn("sharing_keys", key_count).where(col("sharing_keys") > 1)


def find_surrogate_key_conflicts(
    df: DataFrame,
    key_cols: Sequence[str],
    surrogate_col: str,
    length: int = DEFAULT_KEY_LENGTH,
) -> DataFrame:
    """Return invalid pairs of non-null natural key and stored surrogate key.

    ``malformed`` flags surrogate keys that are not exactly ``length`` ASCII letters and digits.
    ``is_shared`` flags surrogate keys used by multiple natural keys, and ``is_split`` flags natural
    keys with multiple surrogate keys.
    """
    stored_key = column(surrogate_col)
    pairs_df = materialize(
        df.where(is_complete_key(key_cols))
        .groupBy(*columns(key_cols), stored_key)
        .agg(count("*").alias("row_count"))
    )

    def find_duplicates(col_names: Sequence[str], flag_col: str) -> DataFrame:
        groups_df = pairs_df.groupBy(columns(col_names)).agg(
            (count(stored_key) > 1).alias(flag_col)
        )
        return groups_df.where(flag_col)

    flagged_df = pairs_df.withColumn(
        "malformed", ~stored_key.rlike(rf"\A[0-9a-zA-Z]{{{length}}}\z")
    )
    flagged_df = lookup(
        flagged_df, find_duplicates([surrogate_col], "is_shared"), [surrogate_col]
    )
    flagged_df = lookup(flagged_df, find_duplicates(key_cols, "is_split"), key_cols)
    flagged_df = flagged_df.fillna(
        {"malformed": True, "is_shared": False, "is_split": False}
    )
    return flagged_df.where("malformed OR is_shared OR is_split")


def find_lookup_violations(
    source_df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return the join keys in ``source_df`` that do not match exactly one row in ``lookup_df``.

    ``batch_rows`` is the row count a left join would produce, derived from ``source_rows`` and
    ``lookup_rows`` without running that join. ``problem`` is ``null_key``, ``missing``,
    ``conflicting`` (the attributes have multiple ``distinct_values``) or ``repeated`` (duplicates
    with identical attributes).
    """
    source_counts_df = source_df.groupBy(columns(key_cols)).agg(
        count("*").alias("source_rows")
    )
    lookup_counts_df = lookup_df.groupBy(columns(key_cols)).agg(
        count("*").alias("lookup_rows"),
        count_distinct(struct(*columns(attributes))).alias("distinct_values"),
    )
    violation_type = (
        when(~is_complete_key(key_cols), "null_key")
        .when(col("lookup_rows") == 0, "missing")
        .when(col("distinct_values") > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        source_counts_df.join(lookup_counts_df, list(as_name_tuple(key_cols)), "left")
        .fillna(0, ["lookup_rows", "distinct_values"])
        .where(col("lookup_rows") != 1)
        .withColumn("batch_rows", col("source_rows") * greatest("lookup_rows", lit(1)))
        .withColumn("problem", violation_type)
    )
