"""Jobs that merge the ticket system's extract or change feed into the ticket fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factload.errors import AmbiguousMerge
from factload.operators.columns import create_empty_df
from factload.operators.merge import AUDIT_COLUMNS, UPDATED_AT, Merge, MergeRules
from factload.plans.merges import merge_into, undo_merge
from factload.plans.result import LoadResult
from factload.plans.runs import run_param
from factload.servicedesk.tables import (
    CHANGE_ORDER,
    TICKET_KEY,
    TICKET_STATE,
    read_table,
)
from factload.servicedesk.warehouse import Warehouse
from factload.sinks.partitioning import Partitioning
from factload.sources.sql import parse_params

TICKET_RULES = MergeRules(natural_key=TICKET_KEY, excluded_columns=AUDIT_COLUMNS)
CHANGE_LOG = "fact_tickets_changes"


def merge_tickets(
    warehouse: Warehouse,
    null_safe_keys: bool = False,
    null_safe_changes: bool = False,
    load_time: str | None = None,
    log_as: str | None = None,
) -> LoadResult:
    """Upsert new and changed tickets from the extract.

    Args:
        null_safe_keys: See ``MergeRules``.
        null_safe_changes: See ``MergeRules``.
        load_time: Audit timestamp to set on inserted and updated rows.
        log_as: Load ID under which to write the change log, so the merge can be rolled back.
    """
    rules = MergeRules(TICKET_KEY, AUDIT_COLUMNS, null_safe_keys, null_safe_changes)
    return merge_into(
        warehouse.read("tickets"),
        warehouse.target("fact_tickets"),
        rules.stamped(datetime.fromisoformat(load_time)) if load_time else rules,
        change_log=warehouse.name(CHANGE_LOG) if log_as else None,
        load_id=log_as,
    )


def undo_ticket_merge(warehouse: Warehouse, logged_as: str) -> LoadResult:
    """Roll back the merge recorded in the change log under the load ID ``logged_as``."""
    log_df = warehouse.spark.table(warehouse.name(CHANGE_LOG))
    return undo_merge(
        log_df.where(col("load_id") == logged_as), warehouse.target("fact_tickets")
    )


def merge_status_and_refund(warehouse: Warehouse) -> LoadResult:
    """Merge a subset of the extract's columns, setting priority only on insert."""
    columns = [*TICKET_KEY, "status", "priority", "refund", UPDATED_AT]
    batch_df = warehouse.read("tickets").select(columns)
    rules = MergeRules(TICKET_KEY, excluded_columns=["priority", *AUDIT_COLUMNS])
    return merge_into(batch_df, warehouse.target("fact_tickets"), rules)


def merge_one_desk(warehouse: Warehouse, desk: str) -> LoadResult:
    """Merge one desk's tickets. The target is partitioned by desk, so other partitions are pruned."""
    fact_table = warehouse.divided("fact_tickets", Partitioning.by_value("desk_code"))
    fact_table.arrange()
    batch_df = warehouse.read("tickets").where(col("desk_code") == desk)
    return merge_into(batch_df, fact_table, TICKET_RULES)


def merge_changes(
    warehouse: Warehouse, latest_by: Sequence[str] = CHANGE_ORDER
) -> LoadResult:
    """Merge each ticket's latest change. Without ``latest_by``, duplicate keys are ambiguous."""
    rules = replace(TICKET_RULES, latest_by=latest_by)
    changes_df = warehouse.read("ticket_changes").select(
        *TICKET_KEY, *TICKET_STATE, *rules.latest_by
    )
    return merge_into(changes_df, warehouse.target("fact_tickets"), rules)


def tickets_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket facts after upserting the extract."""
    return merge_tickets(Warehouse.trial(spark, data_dir)).target.read()


def tickets_after_null_safe_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket facts after a merge made idempotent by null-safe comparisons."""
    warehouse = Warehouse.trial(spark, data_dir)
    return merge_tickets(
        warehouse, null_safe_keys=True, null_safe_changes=True
    ).target.read()


def tickets_after_stamped_merge(
    spark: SparkSession,
    data_dir: str,
    params_json: str = '{"load_time": "2025-07-01 02:00:00"}',
) -> DataFrame:
    """Return the ticket facts after a merge that sets the load time on inserted and updated rows."""
    warehouse = Warehouse.trial(spark, data_dir)
    return merge_tickets(warehouse, **parse_params(params_json)).target.read()


def tickets_after_narrow_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket facts after a merge that updates only status and refund."""
    return merge_status_and_refund(Warehouse.trial(spark, data_dir)).target.read()


def tickets_after_desk_merge(
    spark: SparkSession, data_dir: str, params_json: str = '{"desk": "retail"}'
) -> DataFrame:
    """Return the ticket facts, partitioned by desk, after merging the desk in ``params_json``."""
    warehouse = Warehouse.trial(spark, data_dir)
    return merge_one_desk(warehouse, **parse_params(params_json)).target.read()


def tickets_after_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket facts after merging only the latest change for each ticket."""
    return merge_changes(Warehouse.trial(spark, data_dir)).target.read()


def tickets_after_undone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract, roll the merge back and return the fully restored ticket facts."""
    warehouse = Warehouse.trial(spark, data_dir)
    merge_tickets(warehouse, log_as="extract")
    return undo_ticket_merge(warehouse, logged_as="extract").target.read()


def ambiguously_changed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the raw change feed and return existing tickets that match multiple changes.

    If there are any, the merge is rejected and the fact table is left unchanged.
    """
    try:
        merge_changes(Warehouse.trial(spark, data_dir), latest_by=())
    except AmbiguousMerge as exc:
        return exc.keys
    return create_empty_df(
        spark,
        "desk_code string, ticket_id bigint, batch_rows bigint, target_rows bigint",
    )


def ticket_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each ticket in the extract as insert, update or unchanged."""
    facts_df, tickets_df = (
        read_table(spark, data_dir, table) for table in ("fact_tickets", "tickets")
    )
    # Ticket keys are unique in the extract.
    preview_df = replace(
        Merge.of(facts_df, tickets_df, TICKET_RULES), unique_keys=True
    ).classified_batch()
    return preview_df.select(
        "ticket_id", "desk_code", "matched_rows", "changed_rows", "change_kind"
    )


def ticket_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract and return the change log: inserts and before/after images of updates."""
    warehouse = Warehouse.trial(spark, data_dir)
    merge_tickets(warehouse, log_as="extract")
    log_df = spark.table(warehouse.name(CHANGE_LOG))
    return log_df.select("change_kind", *TICKET_KEY, *TICKET_STATE, "opened_on")


def ticket_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract twice and return the audit records for both runs."""
    warehouse = Warehouse.trial(spark, data_dir)
    run_log = warehouse.run_log()
    for run_no in (1, 2):
        run_log.run(
            "ticket_merge", lambda: merge_tickets(warehouse), {"run_no": run_no}
        )
    return run_log.ended_runs().select(
        run_param("run_no").cast("int").alias("run_no"),
        *["job_name", "status", "start_time", "end_time", "message"],
        *[
            "batch_rows",
            "inserted_rows",
            "updated_rows",
            "unchanged_rows",
            "target_rows",
        ],
    )
