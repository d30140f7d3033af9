"""Periodic snapshots that count the keys in a given state at the end of each day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple, column, columns
from factload.operators.versions import latest_per_key


def count_daily_states(
    changes_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    counted: Column,
    group_by: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the ``count`` of keys whose state satisfies ``counted``, per ``day`` and group.

    A key's state on a day is its latest change as of the end of that day. ``order_by`` is the
    change timestamp followed by tie-breakers. Days on which a group's count is zero are omitted.

    To avoid a cross join of keys and days, each state emits +1 for its group on its start day and
    -1 on its end day. Both windows run after daily aggregations, so each window partition holds at
    most one row per day in the range.
    """
    key = as_name_tuple(key)
    order_by = as_name_tuple(order_by)
    end_exclusive = lit(last_day + timedelta(days=1))

    day = greatest(column(order_by[0]).cast("date"), lit(first_day))
    required_cols = columns(dict.fromkeys([*key, *order_by, *as_name_tuple(group_by)]))
    dated_df = changes_df.where(is_complete_key([*key, order_by[0]])).select(
        *required_cols, day.alias("day"), counted.alias("_counted")
    )
    daily_df = latest_per_key(
        dated_df.where(col("day") < end_exclusive), [*key, "day"], order_by
    )

    key_window = Window.partitionBy(columns(key)).orderBy("day")
    count_deltas = array(
        struct("day", lit(1).alias("change")),
        struct(col("_until").alias("day"), lit(-1).alias("change")),
    )
    net_changes_df = (
        daily_df.withColumn(
            "_until", coalesce(lead("day").over(key_window), end_exclusive)
        )
        .where("_counted")
        .select(*columns(group_by), inline(count_deltas))
        .groupBy(*columns(group_by), "day")
        .agg(F.sum("change").alias("change"))
    )

    group_window = Window.partitionBy(columns(group_by)).orderBy("day")
    running_totals_df = net_changes_df.withColumns(
        {
            "count": F.sum("change").over(group_window),
            "_until": lead("day").over(group_window),
        }
    )
    each_day = explode(sequence("day", date_sub("_until", 1))).alias("day")
    return running_totals_df.where(col("count") > 0).select(
        each_day, *columns(group_by), "count"
    )
