"""SCD Type 2 validity periods and point-in-time (as-of) lookups on versioned data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from factload.functions.comparisons import differs, null_as_false
from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple, column, columns
from factload.operators.joins import lookup
from factload.operators.ordered import OrderedGroups, largest_group, running_min
from factload.operators.versions import latest_per_key
from factload.scratch import materialize

# Up to this many versions per key, a range join is cheaper than sorting the facts.
_MAX_RANGE_JOIN_VERSIONS = 64


def build_validity_periods(
    versions: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from the versions that change a key's ``tracked`` columns.

    ``order_by`` is the effective time followed by tie-breakers; only the last version at each
    effective time is used. A transition to or from null counts as a change. Adds ``valid_from``,
    ``valid_to`` (null for a key's last period) and ``is_current``.
    """
    key = as_name_tuple(key)
    order_by = as_name_tuple(order_by)
    time_column = order_by[0]
    state = struct(*columns(tracked))
    periods = (
        OrderedGroups.of(
            latest_per_key(versions, [*key, time_column], order_by), key, [time_column]
        )
        .with_previous("_previous", state)
        .where(differs(col("_previous"), state, null_safe=True))
        .with_later(valid_to=running_min(column(time_column)))
    )
    return periods.rows.select(
        *columns(versions.columns),
        column(time_column).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def build_incremental_periods(
    history: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Build the periods that ``versions`` add to ``history``. See ``build_validity_periods``.

    A version is used only if its effective time is after every stored ``valid_from`` of its key and
    not before any stored ``valid_to``. The first such version starts no new period if the key has
    open periods and they all match its tracked values.
    """
    key = as_name_tuple(key)
    order_by = as_name_tuple(order_by)
    tracked = as_name_tuple(tracked)
    effective_time = column(order_by[0])
    open_state = when(isnull("valid_to"), struct(*columns(tracked)))
    history_summary = history.groupBy(columns(key)).agg(
        F.max("valid_from").alias("_began"),
        F.max("valid_to").alias("_ended"),
        when(F.min(open_state) == F.max(open_state), F.min(open_state)).alias("_state"),
    )
    is_stale = null_as_false(
        (effective_time <= col("_began")) | (effective_time < col("_ended"))
    )
    new_versions = (
        lookup(versions, history_summary, key)
        .where(~is_stale)
        .select(columns(versions.columns))
    )
    # Seed the timeline with the current state for change detection, then filter it out afterwards.
    seed_versions = history_summary.where(col("_state").isNotNull()).select(
        *columns(key),
        col("_began").alias(order_by[0]),
        "_state.*",
        lit(True).alias("_stored"),
    )
    timeline = materialize(
        new_versions.unionByName(seed_versions, allowMissingColumns=True)
    )
    periods = build_validity_periods(timeline, key, order_by, tracked)
    return periods.where(isnull("_stored")).drop("_stored")


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    at: str,
    order_by: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return one row per fact, with the ``attributes`` of the version valid at its time ``at``.

    ``order_by`` is the effective time followed by tie-breakers. The attributes are null if the fact
    has a null key or time, or if no version was effective yet.
    """
    key = as_name_tuple(key)
    order_by = as_name_tuple(order_by)
    effective = (
        versions.where(is_complete_key([*key, order_by[0]]))
        .groupBy(*columns(key), column(order_by[0]).alias("_from"))
        .agg(
            max_by(struct(*columns(attributes)), struct(*columns(order_by))).alias(
                "_state"
            )
        )
    )
    lookup_fn = (
        _lookup_by_range_join
        if largest_group(versions, key) <= _MAX_RANGE_JOIN_VERSIONS
        else _lookup_by_forward_fill
    )
    return lookup_fn(facts, effective, key, at).select(
        *columns(facts.columns), "_state.*"
    )


def _lookup_by_range_join(
    facts: DataFrame, effective: DataFrame, key: Sequence[str], at: str
) -> DataFrame:
    """Join each fact by key to the period containing its time. Only suits few versions per key."""
    valid_to = lead("_from").over(Window.partitionBy(columns(key)).orderBy("_from"))
    fact_time = column(at)
    in_period = (col("_from") <= fact_time) & (
        col("_until").isNull() | (fact_time < col("_until"))
    )
    return lookup(
        facts, effective.withColumn("_until", valid_to), key, condition=in_period
    )


def _lookup_by_forward_fill(
    facts: DataFrame, effective: DataFrame, key: Sequence[str], at: str
) -> DataFrame:
    """Union facts and versions into one sorted timeline per key and forward-fill the versions."""
    # The input partition ID breaks ties between facts with the same key and time, so they can be
    # split across slices. It is null for versions, which therefore sort first.
    tagged_facts = facts.withColumns(
        {"_from": column(at), "_origin": spark_partition_id()}
    )
    timeline = tagged_facts.unionByName(effective, allowMissingColumns=True)
    filled = OrderedGroups.of(timeline, key, ["_from", "_origin"]).with_previous(
        "_in_force", col("_state")
    )
    return filled.rows.where(col("_origin").isNotNull()).withColumn(
        "_state", col("_in_force")
    )
