"""Maintenance jobs that rewrite an existing table. A failed job leaves the table unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from factload.errors import LoadError
from factload.functions import keys
from factload.functions.keys import DEFAULT_KEY_LENGTH, is_complete_key
from factload.functions.names import column, columns, exclude_names
from factload.operators.columns import add_surrogate_key
from factload.operators.joins import lookup
from factload.operators.new_records import new_records
from factload.operators.revision import Revision
from factload.operators.versions import drop_duplicates
from factload.plans.result import LoadResult, reported
from factload.scratch import spooled
from factload.sinks.opening import loading
from factload.sinks.table import Table, Written


@reported
def fill_missing_lookups(
    spark: SparkSession,
    target: str | Table,
    attribute: str,
    current: DataFrame,
    lookup_key: Sequence[str],
) -> LoadResult:
    """Backfill null ``attribute`` values from ``current``, which must have one row per key.

    This repairs facts with late-arriving lookup rows. Only rows missing the value are joined, and
    the table is rewritten only if any were filled. ``updated_rows`` counts the filled rows.
    """
    value = column(attribute)
    needs_fill = value.isNull() & is_complete_key(lookup_key)

    def get_fillable_rows(df: DataFrame) -> DataFrame:
        return lookup(df.where(needs_fill), lookup_df, lookup_key, "left_semi")

    def fill_nulls(df: DataFrame) -> DataFrame:
        missing_df = df.where(needs_fill).drop(attribute)
        return df.where(~needs_fill).unionByName(
            lookup(missing_df, lookup_df, lookup_key)
        )

    with loading(spark, target) as table:
        cast_value = value.cast(table.read().schema[attribute].dataType).alias(
            attribute
        )
        lookup_df = current.where(value.isNotNull()).select(
            *columns(lookup_key), cast_value
        )
        update_count = table.revise(
            Revision(get_fillable_rows, fill_nulls, decided_by=lookup_df.columns)
        )
    return LoadResult.of(
        table, table.read().count(), Written(updated_rows=update_count)
    )


@reported
def repoint_rows(
    spark: SparkSession, target: str | Table, foreign_key: str, moves: DataFrame
) -> LoadResult:
    """Remap ``foreign_key`` using ``moves``, a two-column mapping from old to new values.

    Each old value must appear at most once. The table is rewritten only if any rows reference an
    old value. ``updated_rows`` counts those rows.
    """
    moves = moves.toDF(foreign_key, "_moved_to").where(
        column(foreign_key) != col("_moved_to")
    )

    def get_referencing_rows(df: DataFrame) -> DataFrame:
        return lookup(df, moves, [foreign_key], "left_semi")

    def remap_keys(df: DataFrame) -> DataFrame:
        new_key = col("_moved_to").cast(df.schema[foreign_key].dataType)
        return (
            lookup(df, moves, [foreign_key])
            .withColumn(foreign_key, coalesce(new_key, column(foreign_key)))
            .drop("_moved_to")
        )

    with loading(spark, target) as table:
        update_count = table.revise(
            Revision(get_referencing_rows, remap_keys, decided_by=[foreign_key])
        )
    return LoadResult.of(
        table, table.read().count(), Written(updated_rows=update_count)
    )


@reported
def remove_purged_rows(
    spark: SparkSession,
    target: str | Table,
    source: DataFrame,
    natural_key: Sequence[str],
    max_share: float,
) -> LoadResult:
    """Delete rows whose key is no longer in ``source``. Rows with a null key column are kept.

    To guard against data loss from an incomplete source, raises ``LoadError`` before writing
    anything if the fraction of rows to delete exceeds ``max_share``.
    """

    def make_purge_filter(how: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: lookup(df, purged_keys_df, natural_key, how)

    with loading(spark, target) as table:
        target_df = table.read()
        keyed_df = target_df.where(is_complete_key(natural_key))
        key_counts_df = keyed_df.groupBy(columns(natural_key)).agg(
            F.count("*").alias("_rows")
        )
        with spooled(new_records(key_counts_df, source, natural_key)) as (
            purged_keys_df,
            _,
        ):
            total_count = target_df.count()
            delete_count = purged_keys_df.agg(F.sum("_rows")).first()[0] or 0
            if delete_count > max_share * total_count:
                raise LoadError(
                    f"Refused to delete {delete_count} of the {total_count} rows of {table.name}."
                )
            if delete_count:
                revision = Revision(
                    make_purge_filter("left_semi"),
                    make_purge_filter("left_anti"),
                    None,
                    natural_key,
                )
                table.revise(revision)
    return LoadResult.of(table, total_count, Written(deleted_rows=delete_count))


@reported
def deduplicate_table(
    spark: SparkSession,
    target: str | Table,
    natural_key: Sequence[str],
    keep_first_by: Sequence[str],
    keyless_identity: Sequence[str],
) -> LoadResult:
    """Deduplicate the table, keeping the rows selected by ``drop_duplicates``.

    ``deleted_rows`` counts the removed duplicates.
    """
    with loading(spark, target) as table:
        target_df = table.read()
        count_before = target_df.count()
        deduplicated_df = drop_duplicates(
            target_df, natural_key, keep_first_by, keyless_identity
        )
        count_after = table.overwrite(deduplicated_df)
    return LoadResult(
        table, count_before, wrote=True, deleted_rows=count_before - count_after
    )


@reported
def rekey_table(
    spark: SparkSession,
    target: str | Table,
    natural_key: Sequence[str],
    surrogate_key: str,
    length: int = DEFAULT_KEY_LENGTH,
    keep_old_as: str | None = None,
) -> LoadResult:
    """Regenerate all surrogate keys, optionally preserving the old ones to remap foreign keys.

    Preserved keys are never overwritten. If the ``keep_old_as`` column already exists, an identical
    rerun is a no-op, and a run that would produce different keys raises ``LoadError``.
    """
    with loading(spark, target) as table:
        target_df = table.read()
        if keep_old_as and not exclude_names([keep_old_as], target_df.columns):
            expected_key = keys.surrogate_key(natural_key, length)
            if not target_df.where(
                ~column(surrogate_key).eqNullSafe(expected_key)
            ).isEmpty():
                raise LoadError(
                    f"Refused to overwrite the keys in {table.name}.{keep_old_as}."
                )
            return LoadResult(table, target_df.count(), wrote=False)
        if keep_old_as:
            target_df = target_df.withColumn(keep_old_as, column(surrogate_key))
        count = table.overwrite(
            add_surrogate_key(target_df, natural_key, surrogate_key, length)
        )
    return LoadResult(table, count, wrote=True, updated_rows=count)


@reported
def compact_table(spark: SparkSession, target: str | Table) -> LoadResult:
    """Compact the small files left by repeated appends without changing the data."""
    with loading(spark, target) as table:
        count = table.overwrite(table.read().hint("rebalance"))
    return LoadResult(table, count, wrote=True, unchanged_rows=count)
