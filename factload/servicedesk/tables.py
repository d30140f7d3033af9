"""Schemas, keys and shared deduplication logic for the service desk tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from factload.functions.keys import is_complete_key
from factload.operators.versions import latest_per_key

_AUDIT_DDL = "tbl_crt_dttm timestamp_ntz, tbl_updt_dttm timestamp_ntz"
_TICKET_STATE_DDL = "status string, priority int, queue_id bigint, refund decimal(12,2)"
_STEP_DDL = (
    "ticket_id bigint, step_no bigint, account_id bigint, channel string, "
    "started_at timestamp_ntz, handle_secs int"
)
_ACCOUNT_DDL = (
    "account_id bigint, account_name string, segment string, health double, tags array<string>, "
    "address struct<city:string,postcode:string>"
)

SCHEMAS = {
    "interactions": (
        f"record_id bigint, {_STEP_DDL}, queue_id bigint, note string, ingested_at timestamp_ntz"
    ),
    "tickets": f"ticket_id bigint, desk_code string, {_TICKET_STATE_DDL}, opened_on date, {_AUDIT_DDL}",
    "ticket_changes": (
        f"change_id bigint, desk_code string, ticket_id bigint, {_TICKET_STATE_DDL}, "
        "changed_at timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "ticket_imports": (
        "line_id bigint, desk_code string, ticket_ref string, status string, priority string, "
        "refund string, opened_on string"
    ),
    "accounts": f"version_id bigint, {_ACCOUNT_DDL}, merged_into bigint, updated_at timestamp_ntz",
    "queues": "queue_id bigint, queue_name string, parent_id bigint, limit_secs int",
    "fact_interactions": f"{_STEP_DDL}, segment string, {_AUDIT_DDL}, interaction_sk string",
    "fact_tickets": (
        f"desk_code string, ticket_id bigint, {_TICKET_STATE_DDL}, opened_on date, "
        f"review_note string, {_AUDIT_DDL}"
    ),
    "dim_accounts": f"{_ACCOUNT_DDL}, {_AUDIT_DDL}, account_sk string",
    "dim_account_history": (
        "account_id bigint, version_id bigint, segment string, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, is_current boolean, period_sk string"
    ),
    "job_runs": (
        "run_id bigint, job_name string, params_json string, status string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, message string, batch_rows bigint, "
        "merged_rows bigint"
    ),
}

# Natural keys of an interaction step and of a ticket.
STEP_KEY = ("ticket_id", "step_no")
TICKET_KEY = ("desk_code", "ticket_id")

# Value columns of a step's fact row, and the ticket columns that a change can update.
STEP_VALUES = ("account_id", "channel", "started_at", "handle_secs")
TICKET_STATE = ("status", "priority", "queue_id", "refund")

# Ordering columns for interaction records, ticket changes and account versions.
RECORD_ORDER = ("ingested_at", "record_id")
CHANGE_ORDER = ("changed_at", "change_id")
VERSION_ORDER = ("updated_at", "version_id")


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of a service desk table."""
    return StructType.fromDDL(SCHEMAS[table])


def get_table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a service desk table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a service desk table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def get_latest_steps(interactions: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the latest record for each complete step key."""
    required_columns = dict.fromkeys([*STEP_KEY, *columns, *RECORD_ORDER])
    records_df = interactions.where(is_complete_key(STEP_KEY)).select(*required_columns)
    return latest_per_key(records_df, STEP_KEY, RECORD_ORDER).select(
        *STEP_KEY, *columns
    )


def current_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return ``account_id`` and ``columns`` from the latest version of each account."""
    versions_df = accounts.select(
        *dict.fromkeys(["account_id", *columns, *VERSION_ORDER])
    )
    return latest_per_key(versions_df, "account_id", VERSION_ORDER).select(
        "account_id", *columns
    )


def deduplicate_records(interactions: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and ``columns``, dropping duplicates caused by redelivery."""
    return interactions.select("record_id", *columns).distinct()


def handling_secs() -> Column:
    """Return ``handle_secs`` if positive, else 0, as the source uses -1 for an unknown duration."""
    return greatest("handle_secs", lit(0))
