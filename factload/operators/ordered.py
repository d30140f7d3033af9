"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by group sends each group to a single task, however large it is. If any group
is too large, the rows are first range-partitioned by (group, order) into equal-sized slices, so
that group spans many slices. Windows run per (group, slice) and are combined with a small table of
partial aggregates from the group's earlier slices. The result is exact for any slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from factload.functions.names import as_name_tuple, columns
from factload.operators.joins import lookup
from factload.scratch import materialize
from factload.session import MAX_GROUP_ROWS, get_tuning_setting

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``, which is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value``, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def largest_group(df: DataFrame, key: Sequence[str]) -> int:
    """Return the maximum row count for any ``key``. Only the key columns are read."""
    group_sizes = df.groupBy(columns(key)).agg(count("*").alias("_rows"))
    return group_sizes.agg(F.max("_rows")).first()[0] or 0


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame prepared for running aggregates. Create with ``OrderedGroups.of``."""

    prepared: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Prepare ``df``, slicing it if needed. Ties in ``order_by`` are ordered arbitrarily.

        Spark recomputes range boundaries for every job, so sliced rows are materialized to keep the
        slices stable.
        """
        group_by = as_name_tuple(group_by)
        order_by = as_name_tuple(order_by)
        if largest_group(df, group_by) > get_tuning_setting(
            df.sparkSession, MAX_GROUP_ROWS
        ):
            partitioned_df = df.repartitionByRange(*columns([*group_by, *order_by]))
            df = materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))
        return cls(df, group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal slice column."""
        return self.prepared.drop(_SLICE)

    @property
    def is_sliced(self) -> bool:
        """Whether the rows were range-partitioned because a group was too large for one task."""
        return _SLICE in self.prepared.columns

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``. Sliced rows are materialized because they are read twice."""
        filtered_df = self.prepared.where(condition)
        return replace(
            self, prepared=materialize(filtered_df) if self.is_sliced else filtered_df
        )

    def with_earlier(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the preceding rows in the group."""
        return self._with_running(aggregates, descending=False)

    def with_later(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each aggregate, computed over the following rows in the group."""
        return self._with_running(aggregates, descending=True)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add column ``name`` with the last non-null ``value`` from the group's preceding rows."""
        sortable_value = struct(
            struct(*columns(self.order)).alias("place"), value.alias("value")
        )
        aggregated = self.with_earlier(
            **{name: running_max(when(value.isNotNull(), sortable_value))}
        )
        return replace(
            self, prepared=aggregated.prepared.withColumn(name, F.col(name)["value"])
        )

    def _with_running(
        self, aggregates: dict[str, RunningAggregate], descending: bool
    ) -> OrderedGroups:
        if self.is_sliced:
            partition_by = [*self.group, _SLICE]
            # Safe to broadcast: only one group can cross a boundary, so at most one row per slice.
            carryover_df = broadcast(self._carried(aggregates, descending))
            df = lookup(self.prepared, carryover_df, partition_by, null_safe=True)
            carryover_values = {name: F.col("_carried")[name] for name in aggregates}
        else:
            partition_by, df = self.group, self.prepared
            carryover_values = dict.fromkeys(aggregates, lit(None))

        window = _preceding_rows_window(partition_by, self.order, descending)
        results = {
            name: agg.combine(
                carryover_values[name], agg.aggregate(agg.value).over(window)
            )
            for name, agg in aggregates.items()
        }
        return replace(self, prepared=df.withColumns(results).drop("_carried"))

    def _carried(
        self, aggregates: dict[str, RunningAggregate], descending: bool
    ) -> DataFrame:
        """For each slice that continues a group, aggregate over that group's preceding slices."""
        slice_key = columns([*self.group, _SLICE])
        partials_df = self.prepared.groupBy(slice_key).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        preceding_slices = _preceding_rows_window(self.group, [_SLICE], descending)
        carryover_values = [
            agg.aggregate(F.col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        has_preceding_slice = count("*").over(preceding_slices) > 0
        carryover = when(has_preceding_slice, struct(*carryover_values)).alias(
            "_carried"
        )
        return partials_df.select(*slice_key, carryover).where(
            F.col("_carried").isNotNull()
        )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    sort_columns = [
        col.desc() if descending else col.asc() for col in columns(order_by)
    ]
    window = Window.partitionBy(columns(partition_by)).orderBy(sort_columns)
    return window.rowsBetween(Window.unboundedPreceding, -1)
