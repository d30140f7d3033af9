"""Many-to-one lookup joins that let Spark spread skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from factload.functions.comparisons import all_of
from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple, column, columns, exclude_names
from factload.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, appending the lookup table's non-key columns.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A key containing a null never
    matches unless ``null_safe`` is set. Duplicate keys in ``lookup_df`` cause fan-out, so
    deduplicate a versioned table first, or select one version with an additional ``condition``.

    Spark broadcasts ``lookup_df`` if its estimated size is small enough. Otherwise adaptive query
    execution (AQE) splits skewed partitions, but only if both inputs come directly from a shuffle.
    A table just aggregated by the join key would have its partitioning reused instead. Comparing
    one key column with ``<=>`` changes the hash expressions, forcing that shuffle on both inputs.
    """
    key = as_name_tuple(key)
    aliases = {name: f"_lookup_key_{position}" for position, name in enumerate(key)}
    matchable_df = lookup_df if null_safe else lookup_df.where(is_complete_key(key))
    aliased_df = matchable_df.select(
        *[column(name).alias(alias) for name, alias in aliases.items()],
        *columns(exclude_names(lookup_df.columns, key)),
    )

    def build_key_condition(name: str) -> Column:
        left, right = column(name), column(aliases[name])
        return left.eqNullSafe(right) if null_safe or name == key[-1] else left == right

    join_condition = all_of(map(build_key_condition, key))
    if condition is not None:
        join_condition &= condition
    return df.join(aliased_df, join_condition, how).drop(*aliases.values())


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that ``df`` is not broadcast just because its files are small.

    No hint is needed if the planner's estimate exceeds the broadcast threshold. Spark then uses a
    sort-merge join, which can spill to disk.
    """
    would_broadcast = estimate_size_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    )
    return df.hint("shuffle_hash") if would_broadcast else df


def hint_shuffle_join_if_large(df: DataFrame) -> DataFrame:
    """Prevent ``df`` from being broadcast unless its decoded rows fit the broadcast limit."""
    return df if fits_broadcast(df) else hint_shuffle_join(df)
