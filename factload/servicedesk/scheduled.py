"""Resumable load pipelines that checkpoint each step in the run log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factload.functions.keys import is_complete_key
from factload.plans.loads import full_load, incremental_load
from factload.plans.merges import merge_into
from factload.plans.result import LoadResult
from factload.plans.runs import RunRecord, run_param
from factload.plans.spec import LoadSpec
from factload.plans.steps import Step, run_by_month, run_steps
from factload.servicedesk.interaction_loads import (
    LANDED_INTERACTIONS,
    build_interaction_spec,
)
from factload.servicedesk.tables import (
    CHANGE_ORDER,
    TICKET_KEY,
    VERSION_ORDER,
    get_table_schema,
)
from factload.servicedesk.ticket_merges import TICKET_RULES
from factload.servicedesk.warehouse import Warehouse

MONTHLY_SUMMARY = """
    SELECT trunc(CAST(started_at AS DATE), 'month') AS fact_month,
           segment,
           count(*) AS row_count,
           count(DISTINCT account_id) AS account_count,
           sum(greatest(handle_secs, 0)) AS total_secs
    FROM IDENTIFIER(:facts)
    GROUP BY ALL
"""


def refresh_warehouse(
    warehouse: Warehouse, night: str, stop_after: str | None = None
) -> list[RunRecord]:
    """Load the account dimension, interaction facts and monthly summary in dependency order.

    Loads already recorded as completed for the run date ``night`` are skipped.
    """
    spark = warehouse.spark
    params = {"night": date.fromisoformat(night)}
    dimension_spec = LoadSpec(
        source="SELECT * FROM IDENTIFIER(:source)",
        target=warehouse.name("dim_current_accounts"),
        natural_key=["account_id"],
        surrogate_key="account_sk",
        params={"source": warehouse.source("accounts")},
        latest_by=VERSION_ORDER,
    )
    fact_spec = build_interaction_spec(warehouse).with_params(
        {"accounts": dimension_spec.target}
    )
    summary_spec = LoadSpec(
        source=MONTHLY_SUMMARY,
        target=warehouse.name("monthly_summary"),
        natural_key=["fact_month", "segment"],
        surrogate_key="summary_sk",
        params={"facts": fact_spec.target},
    )
    steps = [
        Step("account_dimension", partial(full_load, spark, dimension_spec), params),
        Step("interaction_facts", partial(incremental_load, spark, fact_spec), params),
        Step("monthly_summary", partial(full_load, spark, summary_spec), params),
    ]
    return run_steps(warehouse.run_log(), steps, stop_after)


def replay_ticket_changes(warehouse: Warehouse) -> list[RunRecord]:
    """Merge the change feed into the ticket facts month by month, in ingestion order."""
    fact_table = warehouse.target("fact_tickets")
    rules = replace(TICKET_RULES, latest_by=CHANGE_ORDER)

    def merge_month(changes_df: DataFrame, load_id: str) -> LoadResult:
        return merge_into(
            changes_df.drop("ingested_at"), fact_table, rules, load_id=load_id
        )

    backlog_df = warehouse.read("ticket_changes").where(is_complete_key(TICKET_KEY))
    return run_by_month(
        warehouse.run_log(), "ticket_month", backlog_df, "ingested_at", merge_month
    )


def catch_up_interactions(warehouse: Warehouse) -> list[RunRecord]:
    """Build the interaction facts from scratch, with one incremental load per ingestion month."""
    fact_table = warehouse.ensure(
        "fact_interactions", get_table_schema("fact_interactions")
    )
    spec = build_interaction_spec(warehouse, LANDED_INTERACTIONS)

    def load_month(batch_df: DataFrame, load_id: str) -> LoadResult:
        month_spec = replace(
            spec, source=batch_df.drop("ingested_at"), target=fact_table
        )
        return incremental_load(warehouse.spark, month_spec, load_id)

    backlog_df = spec.read_batch(warehouse.spark)
    run_log = warehouse.run_log()
    return run_by_month(
        run_log, "interaction_month", backlog_df, "ingested_at", load_month
    )


def summary_after_resumed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a nightly run after the fact load, resume it, and return the monthly summary."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_date = date.today().isoformat()
    refresh_warehouse(warehouse, run_date, stop_after="interaction_facts")
    refresh_warehouse(warehouse, run_date)
    return spark.table(warehouse.name("monthly_summary")).drop("summary_sk")


def tickets_after_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket facts after replaying the change feed month by month."""
    warehouse = Warehouse.trial(spark, data_dir)
    replay_ticket_changes(warehouse)
    return warehouse.read("fact_tickets")


def catch_up_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction facts month by month, and return each load's logged row counts."""
    warehouse = Warehouse.trial(spark, data_dir)
    catch_up_interactions(warehouse)
    runs_df = warehouse.run_log().ended_runs()
    return runs_df.select(
        run_param("month").cast("date").alias("load_month"),
        "batch_rows",
        "inserted_rows",
        (col("batch_rows") - col("inserted_rows")).alias("skipped_rows"),
        "target_rows",
    )
