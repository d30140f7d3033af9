"""Loads for the account and queue dimensions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode, lit

from factload.operators.chains import ParentChains
from factload.operators.history import build_validity_periods
from factload.operators.joins import lookup
from factload.operators.merge import AUDIT_COLUMNS, CREATED_AT
from factload.plans.dimensions import history_load, replace_groups
from factload.plans.loads import full_load, upsert_load
from factload.plans.result import LoadResult
from factload.plans.spec import LoadSpec
from factload.scratch import materialize, spooled
from factload.servicedesk.tables import VERSION_ORDER, current_accounts
from factload.servicedesk.warehouse import Warehouse

ACCOUNT_ATTRIBUTES = ("account_name", "segment", "health", "tags", "address")


def add_placeholder_accounts(warehouse: Warehouse) -> LoadResult:
    """Insert placeholder rows for accounts found in interactions but missing from the dimension."""
    referenced_accounts = (
        warehouse.read("interactions")
        .where(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.min("ingested_at").alias(CREATED_AT))
    )
    return upsert_load(
        warehouse.spark, _build_account_spec(warehouse, referenced_accounts)
    )


def refresh_accounts(
    warehouse: Warehouse, null_safe_changes: bool = False
) -> LoadResult:
    """Upsert each account's latest version into the account dimension.

    Placeholder attributes are all null, so ``null_safe_changes`` is required to populate them.
    """
    versions = warehouse.read("accounts").select(
        "account_id", *ACCOUNT_ATTRIBUTES, *VERSION_ORDER
    )
    batch = versions.withColumns(dict.fromkeys(AUDIT_COLUMNS, col("updated_at")))
    spec = _build_account_spec(warehouse, batch)
    spec = replace(spec, latest_by=VERSION_ORDER, null_safe_changes=null_safe_changes)
    return upsert_load(warehouse.spark, spec)


def load_segment_history(warehouse: Warehouse) -> LoadResult:
    """Load an SCD Type 2 dimension with one row per account and segment validity period."""
    accounts = warehouse.read("accounts")
    versions = accounts.select("account_id", "version_id", "segment", "updated_at")
    periods = build_validity_periods(
        versions, "account_id", VERSION_ORDER, tracked=["segment"]
    )
    spec = LoadSpec(
        source=periods.drop("updated_at"),
        target=warehouse.name("dim_account_segments"),
        natural_key=["account_id", "version_id"],
        surrogate_key="period_sk",
    )
    return full_load(warehouse.spark, spec)


def extend_segment_history(warehouse: Warehouse) -> LoadResult:
    """Insert SCD Type 2 periods that began since the last load and close those they supersede."""
    spec = LoadSpec(
        source=warehouse.read("accounts").select(
            "account_id", "segment", *VERSION_ORDER
        ),
        target=warehouse.target("dim_account_history"),
        natural_key=["account_id", "version_id"],
        surrogate_key="period_sk",
        latest_by=VERSION_ORDER,
    )
    return history_load(
        warehouse.spark, spec, member=["account_id"], tracked=["segment"]
    )


def refresh_tag_bridge(warehouse: Warehouse) -> LoadResult:
    """Replace each account's tags in the bridge table with those of its latest version.

    Weights sum to 1 per account, so facts can be aggregated by tag without double counting.
    If the bridge table does not exist, it is seeded from the account dimension.
    """
    spark = warehouse.spark
    initial_tags = _build_weighted_tags(warehouse.read("dim_accounts"))
    bridge_table = warehouse.name("bridge_account_tags")
    spec = LoadSpec(
        initial_tags, bridge_table, ["account_id", "tag"], surrogate_key="bridge_sk"
    )
    if not spark.catalog.tableExists(bridge_table):
        full_load(spark, spec)
    with spooled(current_accounts(warehouse.read("accounts"), "tags")) as (accounts, _):
        refresh_spec = replace(spec, source=_build_weighted_tags(accounts))
        return replace_groups(spark, refresh_spec, groups=accounts.select("account_id"))


def load_queue_hierarchy(warehouse: Warehouse) -> LoadResult:
    """Load each queue with its root, depth, own record count and subtree record count."""
    record_counts = materialize(
        warehouse.read("interactions")
        .groupBy("queue_id")
        .agg(count_distinct("record_id").alias("own_records"))
    )
    hierarchy = ParentChains.follow(warehouse.read("queues"), "queue_id", "parent_id")
    flattened = (
        hierarchy.roots()
        .join(hierarchy.roll_up(record_counts, "own_records"), "queue_id")
        .join(record_counts, "queue_id", "left")
        .select(
            "queue_id",
            col("root").alias("root_id"),
            col("hops").cast("int").alias("depth"),
            coalesce("own_records", lit(0)).alias("own_records"),
            col("total").alias("subtree_records"),
        )
    )
    return full_load(
        warehouse.spark, LoadSpec(flattened, warehouse.name("dim_queues"), "queue_id")
    )


def load_account_survivors(warehouse: Warehouse) -> LoadResult:
    """Load each account with its surviving account after merges and its fact row count."""
    facts = warehouse.read("fact_interactions")
    counts = facts.groupBy("account_id").agg(count("*").alias("fact_rows"))
    mapping = resolve_surviving_accounts(warehouse.read("accounts")).join(
        counts, "account_id", "left"
    )
    spec = LoadSpec(
        source=mapping.fillna(0, "fact_rows"),
        target=warehouse.name("account_survivors"),
        natural_key=["account_id"],
    )
    return full_load(warehouse.spark, spec)


def resolve_surviving_accounts(accounts: DataFrame) -> DataFrame:
    """Return each account's ``survivor_id`` and ``hops`` to it; null for a cyclic merge chain."""
    merge_edges = materialize(current_accounts(accounts, "merged_into"))
    roots = ParentChains.follow(merge_edges, "account_id", "merged_into").roots()
    return roots.select(
        "account_id", col("root").alias("survivor_id"), col("hops").cast("int")
    )


def accounts_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder accounts and return the dimension's key, name, segment and audit columns."""
    dimension = add_placeholder_accounts(Warehouse.trial(spark, data_dir)).target.read()
    return dimension.select(
        "account_id", "account_name", "segment", *AUDIT_COLUMNS, "account_sk"
    )


def refreshed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after upserting each account's latest version."""
    return refresh_accounts(Warehouse.trial(spark, data_dir)).target.read()


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the SCD Type 2 dimension of account segments and their validity periods."""
    return load_segment_history(Warehouse.trial(spark, data_dir)).target.read()


def extended_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing SCD Type 2 dimension after incrementally loading new versions."""
    return extend_segment_history(Warehouse.trial(spark, data_dir)).target.read()


def refreshed_tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-tag bridge table after its first refresh."""
    return refresh_tag_bridge(Warehouse.trial(spark, data_dir)).target.read()


def queue_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the queue dimension as a flattened hierarchy with rolled-up record counts."""
    return load_queue_hierarchy(Warehouse.trial(spark, data_dir)).target.read()


def account_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the mapping from each account to its surviving account."""
    return load_account_survivors(Warehouse.trial(spark, data_dir)).target.read()


def _build_weighted_tags(accounts: DataFrame) -> DataFrame:
    tags = (
        accounts.select("account_id", explode("tags").alias("tag")).dropna().distinct()
    )
    weights = tags.groupBy("account_id").agg((1 / count("*")).alias("weight"))
    return lookup(tags, weights, "account_id")


def _build_account_spec(warehouse: Warehouse, batch: DataFrame) -> LoadSpec:
    """Build the load spec for the account dimension.

    Facts reference the existing surrogate keys, so a merge must never overwrite them.
    """
    return LoadSpec(
        source=batch,
        target=warehouse.target("dim_accounts"),
        natural_key=["account_id"],
        surrogate_key="account_sk",
        excluded_columns=[*AUDIT_COLUMNS, "account_sk"],
    )
