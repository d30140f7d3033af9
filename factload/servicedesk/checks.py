"""Read-only data quality checks for the service desk source and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factload.operators.joins import lookup
from factload.operators.merge import AUDIT_COLUMNS
from factload.quality.keys import (
    find_ambiguous_key_texts,
    count_collisions_by_length,
    find_lookup_violations,
    profile_keys,
    find_surrogate_key_conflicts,
)
from factload.quality.reconciliation import (
    count_changes_by_column,
    reconcile_by_day,
    diff_rows,
    find_stale_rows,
)
from factload.servicedesk.tables import (
    STEP_KEY,
    STEP_VALUES,
    TICKET_KEY,
    TICKET_STATE,
    get_latest_steps,
    read_table,
)

CANDIDATE_KEYS = (
    ("record_id",),
    ("ticket_id",),
    ("ticket_id", "step_no"),
    ("ticket_id", "started_at"),
    ("ticket_id", "step_no", "ingested_at"),
)
CANDIDATE_LENGTHS = (3, 4, 5, 6, 8, 12, 16)


def reconcile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile interactions with facts by day: row counts, handling time and unmatched keys."""
    source = read_table(spark, data_dir, "interactions")
    facts = read_table(spark, data_dir, "fact_interactions")
    report = reconcile_by_day(
        source, facts, STEP_KEY, time="started_at", measure="handle_secs"
    )
    return report.withColumnsRenamed(
        {
            "day": "fact_day",
            "source_total": "source_secs",
            "target_total": "target_secs",
        }
    )


def stale_interaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that differ from their step's latest record, which insert-only loads miss."""
    latest = get_latest_steps(
        read_table(spark, data_dir, "interactions"), "record_id", *STEP_VALUES
    )
    facts = read_table(spark, data_dir, "fact_interactions")
    return find_stale_rows(facts, latest, STEP_KEY, STEP_VALUES)


def preview_interaction_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence count in the fact table would change after a full load."""
    segments = read_table(spark, data_dir, "accounts").select("account_id", "segment")
    batch = lookup(read_table(spark, data_dir, "interactions"), segments, "account_id")
    facts = read_table(spark, data_dir, "fact_interactions")
    return diff_rows(facts, batch, [*STEP_KEY, *STEP_VALUES, "segment"])


def account_lookup_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose lookup would fan out interactions or leave them without a segment."""
    interactions = read_table(spark, data_dir, "interactions")
    accounts = read_table(spark, data_dir, "accounts")
    violations = find_lookup_violations(
        interactions, accounts, ["account_id"], attributes=["segment"]
    )
    return violations.withColumnRenamed("distinct_values", "segment_values")


def profile_interaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates for each candidate natural key."""
    return profile_keys(read_table(spark, data_dir, "interactions"), CANDIDATE_KEYS)


def step_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count steps with colliding surrogate keys at each candidate key length."""
    interactions = read_table(spark, data_dir, "interactions")
    return count_collisions_by_length(interactions, STEP_KEY, CANDIDATE_LENGTHS)


def ambiguous_import_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct imported keys whose surrogate keys would collide at any key length."""
    ticket_imports = read_table(spark, data_dir, "ticket_imports")
    ambiguous = find_ambiguous_key_texts(ticket_imports, ["desk_code", "ticket_ref"])
    return ambiguous.withColumnRenamed("row_count", "line_count")


def interaction_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing surrogate keys that are malformed or do not map one-to-one to steps."""
    facts = read_table(spark, data_dir, "fact_interactions")
    return find_surrogate_key_conflicts(facts, STEP_KEY, "interaction_sk")


def profile_ticket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value and null differences per column between the ticket facts and the extract."""
    facts, tickets = (
        read_table(spark, data_dir, name) for name in ("fact_tickets", "tickets")
    )
    compare_columns = [*TICKET_STATE, "opened_on", *AUDIT_COLUMNS]
    return count_changes_by_column(facts, tickets, TICKET_KEY, compare_columns)
