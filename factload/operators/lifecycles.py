"""Lifecycle milestones and durations, derived from changes between open and resolved statuses."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, max_by, struct, when

from factload.functions.names import column, columns
from factload.functions.times import seconds_between
from factload.operators.ordered import OrderedGroups


def summarize_lifecycles(
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    status_column: str,
    open_statuses: Collection[str],
    resolved_statuses: Collection[str],
) -> DataFrame:
    """Deduplicate status changes and aggregate them into one row per ``key``.

    ``order_by`` is the change time followed by tie-breakers. The result has ``first_changed_at``,
    ``first_resolved_at``, ``last_status``, ``open_secs`` (the sum of whole seconds from each open
    status to the next change) and ``reopens`` (the number of direct resolved-to-open transitions).
    """
    change_time = column(order_by[0])
    status = column(status_column)
    previous = col("_previous")
    distinct_changes = changes.select(
        *columns(key), *columns(order_by), status
    ).distinct()
    transitions = OrderedGroups.of(distinct_changes, key, order_by).with_previous(
        "_previous", struct(change_time.alias("time"), status.alias("state"))
    )
    was_open = previous["state"].isin(*open_statuses)
    open_secs = when(
        was_open, floor(seconds_between(previous["time"], change_time))
    ).otherwise(0)
    is_reopened = previous["state"].isin(*resolved_statuses) & status.isin(
        *open_statuses
    )
    return transitions.rows.groupBy(columns(key)).agg(
        F.min(change_time).alias("first_changed_at"),
        F.min(when(status.isin(*resolved_statuses), change_time)).alias(
            "first_resolved_at"
        ),
        max_by(status, struct(*columns(order_by))).alias("last_status"),
        F.sum(open_secs.cast("bigint")).alias("open_secs"),
        count_if(is_reopened).alias("reopens"),
    )
