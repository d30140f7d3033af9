"""Incremental loads for SCD Type 2 dimensions and bridge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from factload.functions.names import columns
from factload.operators.columns import conform_to_schema, remove_columns
from factload.operators.history import build_incremental_periods
from factload.operators.joins import lookup
from factload.operators.revision import Revision
from factload.plans.progress import NOTHING_NEW, WRITE, reach
from factload.plans.result import LoadResult, reported
from factload.plans.spec import LoadSpec
from factload.scratch import spooled
from factload.sinks.opening import loading
from factload.sinks.table import Written


@reported
def history_load(
    spark: SparkSession, spec: LoadSpec, member: Sequence[str], tracked: Sequence[str]
) -> LoadResult:
    """Add newer versions to an SCD Type 2 table and close the open periods they supersede.

    The source holds the versions of each ``member``, ordered by ``spec.latest_by``. The target
    has ``valid_from``, ``valid_to`` and ``is_current``. A period starts when a ``tracked`` column
    changes. ``updated_rows`` counts the closed rows. Nothing is written if no period starts.
    """
    is_open = col("valid_to").isNull()

    def get_superseded_periods(df: DataFrame) -> DataFrame:
        return lookup(df.where(is_open), close_times_df, member, "left_semi")

    def close_periods(df: DataFrame) -> DataFrame:
        is_current = when(isnull("_closes_at"), col("is_current")).otherwise(False)
        updated_df = lookup(df.where(is_open), close_times_df, member).withColumns(
            {"valid_to": col("_closes_at"), "is_current": is_current}
        )
        return df.where(~is_open).unionByName(updated_df.drop("_closes_at"))

    with loading(spark, spec.target) as table:
        target_df = table.read()
        new_df = build_incremental_periods(
            target_df, spec.read_batch(spark), member, spec.latest_by, tracked
        )
        new_df = remove_columns(new_df, set(spec.latest_by) - set(target_df.columns))
        with spooled(conform_to_schema(spec.keyed(new_df), target_df.schema)) as (
            periods_df,
            insert_count,
        ):
            if not insert_count:
                reach(NOTHING_NEW, f"No period starts in {table.name}.")
                return LoadResult(table, batch_rows=0, wrote=False)
            reach(WRITE, f"Adding {insert_count} periods to {table.name}.")
            close_times_df = periods_df.groupBy(columns(member)).agg(
                F.min("valid_from").alias("_closes_at")
            )
            update_count = table.revise(
                Revision(get_superseded_periods, close_periods, added=periods_df)
            )
    return LoadResult.of(table, insert_count, Written(insert_count, update_count))


@reported
def replace_groups(
    spark: SparkSession, spec: LoadSpec, groups: DataFrame
) -> LoadResult:
    """Replace the rows of each group in ``groups`` with its source rows, which may be none.

    A merge never deletes, so it cannot keep a bridge table or a document's line items in sync. The
    columns of ``groups`` form the group key. Only changed groups are replaced, and their rows are
    counted as deleted and inserted. Nothing is written if no group has changed.
    """
    key = groups.columns

    def filter_by_groups(
        df: DataFrame, groups_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return lookup(df, groups_df, key, how)

    with loading(spark, spec.target) as table:
        target_df, groups = table.read(), groups.distinct()
        keyed_df = spec.keyed(
            filter_by_groups(spec.read_batch(spark, like=target_df), groups)
        )
        with spooled(conform_to_schema(keyed_df, target_df.schema)) as (
            batch_df,
            batch_rows,
        ):
            signed_df = batch_df.withColumn("_sign", lit(1)).unionByName(
                filter_by_groups(target_df, groups).withColumn("_sign", lit(-1))
            )
            net_counts_df = signed_df.groupBy(columns(target_df.columns)).agg(
                F.sum("_sign").alias("_sign")
            )
            diff_keys_df = (
                net_counts_df.where(col("_sign") != 0).select(columns(key)).distinct()
            )
            with spooled(diff_keys_df) as (changed_groups_df, count):
                if not count:
                    reach(NOTHING_NEW, f"No group differs in {table.name}.")
                    return LoadResult(table, batch_rows, wrote=False)
                reach(WRITE, f"Replacing {count} groups in {table.name}.")
                inserts_df = filter_by_groups(batch_df, changed_groups_df)
                revision = Revision(
                    affected=lambda df: filter_by_groups(df, changed_groups_df),
                    change=lambda df: filter_by_groups(
                        df, changed_groups_df, "left_anti"
                    ),
                    added=inserts_df,
                )
                metrics = Written(
                    inserted_rows=inserts_df.count(),
                    deleted_rows=table.revise(revision),
                )
    return LoadResult.of(table, batch_rows, metrics)
