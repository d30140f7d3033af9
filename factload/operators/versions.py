"""Deduplicate rows by key.

These operators use aggregations rather than ranking windows. Each task partially aggregates before
the shuffle, so even a key with billions of versions shuffles only one row per task.

Ties are broken by the remaining columns, so reruns select the same row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct, when

from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple, column, columns, exclude_names

# Data types that Spark cannot sort.
_UNORDERABLE_TYPE = re.compile(r"\bmap<|\bvariant\b(?!:)")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Null is treated as a regular key value."""
    key = as_name_tuple(key)
    sort_exprs = {
        name: column(name) for name in exclude_names(as_name_tuple(order_by), key)
    }
    return _get_min_or_max_rows(rows, key, sort_exprs, greatest=True)


def drop_superseded(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per complete key, plus all rows with a null in any key column."""
    has_key = is_complete_key(key)
    return latest_per_key(rows.where(has_key), key, order_by).unionByName(
        rows.where(~has_key)
    )


def drop_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    keep_first_by: Sequence[str],
    keyless_identity: Sequence[str],
) -> DataFrame:
    """Deduplicate, keeping the entire first row ordered by ``keep_first_by``, nulls last.

    Rows with the same complete key are duplicates. A key containing a null does not identify a
    row, so such rows must also match on ``keyless_identity``.
    """
    key, sort_exprs = as_name_tuple(key), {}
    for name in exclude_names(as_name_tuple(keep_first_by), key):
        sort_exprs |= {f"_lacks_{name}": column(name).isNull(), name: column(name)}
    fallback_key = when(~is_complete_key(key), struct(*columns(keyless_identity)))
    keyed_df = rows.withColumn("_identity", fallback_key)
    return _get_min_or_max_rows(
        keyed_df, [*key, "_identity"], sort_exprs, greatest=False
    ).drop("_identity")


def _get_min_or_max_rows(
    rows: DataFrame,
    key: Sequence[str],
    sort_exprs: Mapping[str, Column],
    greatest: bool,
) -> DataFrame:
    """Return the min or max row per key by ``sort_exprs``, shuffling each sort column only once."""
    agg_fn, agg_by_fn = (F.max, max_by) if greatest else (F.min, min_by)
    unorderable_cols = [
        name for name, dtype in rows.dtypes if _UNORDERABLE_TYPE.search(dtype)
    ]
    sort_key = struct(
        *[expr.alias(name) for name, expr in sort_exprs.items()],
        *columns(exclude_names(rows.columns, [*key, *sort_exprs, *unorderable_cols])),
    )
    unorderable_aggs = [
        agg_by_fn(column(name), sort_key).alias(name) for name in unorderable_cols
    ]
    return (
        rows.groupBy(columns(key))
        .agg(agg_fn(sort_key).alias("_chosen"), *unorderable_aggs)
        .select(*columns([*key, *unorderable_cols]), "_chosen.*")
        .select(columns(rows.columns))
    )
