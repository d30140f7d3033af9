"""Identify new batch rows by checking whether their natural key already exists in the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, isnull, lit

from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple, columns
from factload.operators.joins import lookup, hint_shuffle_join
from factload.operators.versions import latest_per_key
from factload.session import fits_broadcast


def get_existing_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return keys of ``target`` rows, including at least all those that also occur in ``batch``.

    Only the key columns are read. An anti-join can only broadcast the target side, which does not
    help with a small batch and a large target. In that case the batch keys are broadcast to filter
    the target during the scan, so the target is never shuffled. If neither side's keys fit the
    broadcast limit, joining with the result shuffles both sides.
    """
    target_keys = target.select(columns(key))
    if fits_broadcast(target_keys):
        return target_keys
    return _prepare_keys_for_join(target_keys, batch, key, null_safe)


def _prepare_keys_for_join(
    target_keys: DataFrame, batch: DataFrame, key: Sequence[str], null_safe: bool
) -> DataFrame:
    """Prefilter target keys too large to broadcast with a semi-join, or else hint a shuffle join."""
    batch_keys = batch.select(columns(key)).distinct()
    if fits_broadcast(batch_keys):
        return lookup(target_keys, broadcast(batch_keys), key, "left_semi", null_safe)
    return hint_shuffle_join(target_keys)


def new_records(
    batch: DataFrame,
    target: DataFrame | str,
    key: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the batch rows whose key is not in ``target`` (a DataFrame or table name).

    New rows are not deduplicated. A key containing a null is always new unless ``null_safe`` is set.
    """
    if isinstance(target, str):
        target = batch.sparkSession.table(target)
    existing_keys = target.select(columns(key))
    if not fits_broadcast(existing_keys):
        # AQE can only split skew on the batch side of an anti-join, so deduplicate the target keys.
        existing_keys = _prepare_keys_for_join(
            existing_keys, batch, key, null_safe
        ).distinct()
    return lookup(batch, existing_keys, key, "left_anti", null_safe)


def observe_new_records(
    batch: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    null_safe: bool,
    observation: Observation,
) -> DataFrame:
    """Like ``new_records``, but writing the result reports the batch row count to ``observation``.

    The ``rows`` metric is collected in the write stage, after the last shuffle, because Spark would
    double-count rows in an earlier stage if that stage were retried.
    """
    existing_keys = (
        get_existing_keys(target, batch, key, null_safe)
        .distinct()
        .withColumn("_known", lit(True))
    )
    flagged_df = lookup(batch, existing_keys, key, null_safe=null_safe)
    return (
        flagged_df.observe(observation, count("*").alias("rows"))
        .where(isnull("_known"))
        .drop("_known")
    )


def get_latest_new_records(
    batch: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest batch row for each fully non-null key that is not in ``target``."""
    latest_df = latest_per_key(batch.where(is_complete_key(key)), key, latest_by)
    existing_keys = get_existing_keys(target, batch, key).distinct()
    # One row per key on both sides means no skew, so use a plain join to reuse their partitioning.
    return latest_df.join(existing_keys, list(as_name_tuple(key)), "left_anti").select(
        columns(batch.columns)
    )


def repeated_keys(
    batch: DataFrame, key: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the duplicate keys in ``batch``, with their row counts as ``batch_rows``."""
    matchable_df = batch if null_safe else batch.where(is_complete_key(key))
    key_counts = matchable_df.groupBy(columns(key)).agg(count("*").alias("batch_rows"))
    return key_counts.where(col("batch_rows") > 1)
