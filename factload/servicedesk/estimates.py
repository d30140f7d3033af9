"""Approximate statistics for sizing and tuning the interaction loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from factload.functions.times import month_label, seconds_between
from factload.operators.key_summary import probe_bloom_filter, build_bloom_filter
from factload.quality.estimates import (
    estimate_distinct_keys_by_period,
    find_hot_keys,
    estimate_quantiles_by_group,
)
from factload.servicedesk.tables import STEP_KEY, deduplicate_records, read_table
from factload.servicedesk.warehouse import Warehouse
from factload.sinks.opening import open_table

COUNTED_KEYS = {
    "approx_keys": STEP_KEY,
    "approx_tickets": ["ticket_id"],
    "approx_accounts": ["account_id"],
}
DELAY_QUANTILES = {"p50_secs": 0.5, "p95_secs": 0.95, "p99_secs": 0.99}


def estimate_monthly_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct step, ticket and account counts per ingestion month and overall."""
    interactions = read_table(spark, data_dir, "interactions")
    counts = estimate_distinct_keys_by_period(
        interactions, month_label(col("ingested_at")), COUNTED_KEYS
    )
    return counts.withColumnRenamed("period", "load_period")


def classify_records_by_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the fact keys and label each record ``new`` or ``maybe_known``."""
    warehouse = Warehouse.trial(spark, data_dir)
    bloom_table = open_table(spark, warehouse.name("fact_interactions_keys"))
    existing_keys = warehouse.read("fact_interactions").select(*STEP_KEY)
    bloom_table.overwrite(build_bloom_filter(existing_keys, existing_keys.schema))
    records = deduplicate_records(warehouse.read("interactions"), *STEP_KEY)
    key_status = when(col("maybe_known"), "maybe_known").otherwise("new")
    probe_results = probe_bloom_filter(
        records, bloom_table.read(), existing_keys.schema
    )
    return probe_results.select(*records.columns, key_status.alias("verdict"))


def estimate_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel quantiles of the delay from start to ingestion, in whole seconds."""
    interactions = read_table(spark, data_dir, "interactions")
    delay = floor(seconds_between(col("started_at"), col("ingested_at"))).cast("bigint")
    with_delay = interactions.where(col("started_at").isNotNull()).withColumn(
        "delay", delay
    )
    records = deduplicate_records(with_delay, "channel", "delay")
    return estimate_quantiles_by_group(
        records, ["channel"], "delay", DELAY_QUANTILES
    ).withColumnsRenamed({"row_count": "record_count", "maximum": "max_secs"})


def find_hot_interaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot ticket, account and queue keys with roughly 1% or more of all interactions."""
    interactions = read_table(spark, data_dir, "interactions")
    return find_hot_keys(
        interactions, ["ticket_id", "account_id", "queue_id"], share=0.01
    )
