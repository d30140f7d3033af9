"""Classify each batch row as rejected, known, superseded or inserted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from factload.errors import SchemaMismatch
from factload.functions.names import columns, exclude_names
from factload.operators.joins import lookup, hint_shuffle_join_if_large
from factload.operators.merge import MergeRules
from factload.operators.new_records import get_existing_keys

# The columns added by classification, followed by the outcomes in evaluation order.
REASON = "reason"
OUTCOME = "outcome"
REJECTED = "rejected"
KNOWN = "known"
SUPERSEDED = "superseded"
INSERTED = "inserted"


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if none is."""
    failure_reasons = [when(condition, name) for name, condition in checks.items()]
    return coalesce(*failure_reasons, lit(None).cast("string"))


def classify_records(
    batch_df: DataFrame,
    target_df: DataFrame,
    rules: MergeRules,
    checks: Mapping[str, Column],
) -> DataFrame:
    """Return every batch row with its ``outcome`` and, if rejected, a ``reason``.

    The first matching outcome applies: ``rejected`` if a failure condition in ``checks`` is true,
    ``known`` if the key exists in the target, ``superseded`` if a valid row with the same key is
    later by ``latest_by``, otherwise ``inserted``. ``rules`` defines the key, the ordering and
    whether key matching is null-safe.
    """
    if exclude_names(batch_df.columns, [REASON, OUTCOME]) != batch_df.columns:
        raise SchemaMismatch(
            f"Triage adds the columns {REASON} and {OUTCOME}; rename the batch's."
        )
    key = rules.natural_key
    latest_by = rules.latest_by
    null_safe = rules.null_safe_keys
    checked_df = batch_df.withColumn(REASON, first_failed_check(checks))
    existing_keys_df = get_existing_keys(
        target_df, batch_df, key, null_safe
    ).withColumn("_known", lit(True))
    outcome = when(col(REASON).isNotNull(), REJECTED).when(col("_known"), KNOWN)

    if latest_by:
        version = struct(*columns(latest_by))
        valid_df = checked_df.where(col(REASON).isNull())
        key_status_df = hint_shuffle_join_if_large(
            valid_df.select(*columns(key), version.alias("_latest"))
            .unionByName(existing_keys_df, allowMissingColumns=True)
            .groupBy(columns(key))
            .agg(F.max("_known").alias("_known"), F.max("_latest").alias("_latest"))
        )
        outcome = outcome.when(version < col("_latest"), SUPERSEDED)
    else:
        key_status_df = existing_keys_df.distinct()

    joined_df = lookup(checked_df, key_status_df, key, null_safe=null_safe)
    return joined_df.select(
        *columns(checked_df.columns), outcome.otherwise(INSERTED).alias(OUTCOME)
    )
