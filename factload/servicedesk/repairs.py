"""Repair and maintenance jobs for previously loaded interaction facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factload.operators.merge import CREATED_AT, UPDATED_AT
from factload.plans.repairs import (
    compact_table,
    deduplicate_table,
    fill_missing_lookups,
    rekey_table,
    remove_purged_rows,
    repoint_rows,
)
from factload.plans.result import LoadResult
from factload.scratch import spooled
from factload.servicedesk.dimensions import resolve_surviving_accounts
from factload.servicedesk.tables import STEP_KEY, STEP_VALUES, current_accounts
from factload.servicedesk.warehouse import Warehouse


def fill_missing_segments(warehouse: Warehouse) -> LoadResult:
    """Fill null segments in the fact table with the account's current segment."""
    fact_table = warehouse.target("fact_interactions")
    accounts_df = current_accounts(warehouse.read("accounts"), "segment")
    return fill_missing_lookups(
        warehouse.spark, fact_table, "segment", accounts_df, ["account_id"]
    )


def repoint_merged_accounts(warehouse: Warehouse) -> LoadResult:
    """Remap facts from merged accounts to the surviving accounts, skipping merge cycles."""
    fact_table = warehouse.target("fact_interactions")
    merged_accounts_df = resolve_surviving_accounts(warehouse.read("accounts")).where(
        "hops > 0"
    )
    with spooled(merged_accounts_df.select("account_id", "survivor_id")) as (
        mapping_df,
        _,
    ):
        return repoint_rows(warehouse.spark, fact_table, "account_id", mapping_df)


def remove_purged_steps(warehouse: Warehouse, max_share: float = 0.1) -> LoadResult:
    """Delete facts for steps purged from the source, unless they exceed ``max_share``."""
    fact_table = warehouse.target("fact_interactions")
    source_df = warehouse.read("interactions")
    return remove_purged_rows(
        warehouse.spark, fact_table, source_df, STEP_KEY, max_share
    )


def deduplicate_interactions(warehouse: Warehouse) -> LoadResult:
    """Deduplicate the interaction facts, keeping the earliest created row in each group."""
    return deduplicate_table(
        warehouse.spark,
        warehouse.target("fact_interactions"),
        natural_key=STEP_KEY,
        keep_first_by=[
            CREATED_AT,
            "interaction_sk",
            UPDATED_AT,
            *STEP_VALUES,
            "segment",
        ],
        keyless_identity=STEP_VALUES,
    )


def rekey_interactions(
    warehouse: Warehouse, natural_key: Sequence[str], length: int
) -> LoadResult:
    """Regenerate surrogate keys from ``natural_key``, keeping the previous keys in ``old_sk``."""
    fact_table = warehouse.target("fact_interactions")
    return rekey_table(
        warehouse.spark, fact_table, natural_key, "interaction_sk", length, "old_sk"
    )


def compact(warehouse: Warehouse, table: str = "fact_interactions") -> LoadResult:
    """Compact the small files created by repeated appends to a table."""
    return compact_table(warehouse.spark, warehouse.target(table))


def facts_with_filled_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after filling in segments that were missing at load time."""
    return fill_missing_segments(Warehouse.trial(spark, data_dir)).target.read()


def facts_of_surviving_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after remapping merged accounts to the surviving accounts."""
    return repoint_merged_accounts(Warehouse.trial(spark, data_dir)).target.read()


def facts_without_purged_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after deleting steps no longer in the source, with no deletion limit."""
    return remove_purged_steps(
        Warehouse.trial(spark, data_dir), max_share=1
    ).target.read()


def deduplicated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after deduplication."""
    return deduplicate_interactions(Warehouse.trial(spark, data_dir)).target.read()


def rekeyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with their old surrogate keys and longer ones that include the account."""
    warehouse = Warehouse.trial(spark, data_dir)
    return rekey_interactions(
        warehouse, ["account_id", *STEP_KEY], length=20
    ).target.read()
