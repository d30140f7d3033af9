"""Expected results of the scheduled jobs, in DuckDB SQL."""

from factload.servicedesk.tables_sql import (
    HAS_STEP_KEY,
    HAS_TICKET_KEY,
    LANDED_BATCH,
    LATEST_ACCOUNTS,
    TOTAL_SECS,
    latest_sql,
)

MONTHLY_SUMMARY = f"""
    WITH facts AS (
        SELECT account_id, started_at, handle_secs, segment FROM fact_interactions
        UNION ALL
        SELECT account_id, started_at, handle_secs, segment
        FROM (SELECT * FROM interactions ANTI JOIN fact_interactions USING (ticket_id, step_no))
        LEFT JOIN {LATEST_ACCOUNTS} USING (account_id)
    )
    SELECT date_trunc('month', started_at)::DATE AS fact_month, segment, count(*) AS row_count,
           count(DISTINCT account_id) AS account_count, {TOTAL_SECS} AS total_secs
    FROM facts GROUP BY ALL
"""

_STATE_COLUMNS = ["status", "priority", "queue_id", "refund"]
_UPSERT_CONDITION = "t.is_new OR " + " OR ".join(
    f"t.{name} <> b.{name}" for name in _STATE_COLUMNS
)
_MERGED_STATE = ", ".join(
    f"CASE WHEN {_UPSERT_CONDITION} THEN b.{name} ELSE t.{name} END AS {name}"
    for name in _STATE_COLUMNS
)
_MONTHLY_CHANGES = latest_sql(
    f"ticket_changes WHERE {HAS_TICKET_KEY}",
    "desk_code, ticket_id, date_trunc('month', ingested_at)",
    "changed_at",
    "change_id",
)

# Recursively apply each ticket's monthly changes, in order, to both existing and new rows.
REPLAYED_TICKETS = f"""
    WITH RECURSIVE batches AS (
        SELECT *, row_number() OVER (PARTITION BY desk_code, ticket_id ORDER BY ingested_at) AS turn
        FROM {_MONTHLY_CHANGES}
    ), starting AS (
        SELECT *, false AS is_new FROM fact_tickets
        UNION ALL BY NAME
        SELECT DISTINCT desk_code, ticket_id, true AS is_new
        FROM batches ANTI JOIN fact_tickets USING (desk_code, ticket_id)
    ), states AS (
        SELECT *, 0::BIGINT AS turn FROM starting
        UNION ALL
        SELECT t.* REPLACE ({_MERGED_STATE}, false AS is_new, b.turn AS turn)
        FROM states AS t JOIN batches AS b
            ON b.desk_code = t.desk_code AND b.ticket_id = t.ticket_id AND b.turn = t.turn + 1
    )
    SELECT t.* EXCLUDE (is_new, turn)
    FROM states AS t ANTI JOIN batches AS b
        ON b.desk_code = t.desk_code AND b.ticket_id = t.ticket_id AND b.turn = t.turn + 1
"""

CATCH_UP_COUNTS = f"""
    WITH arrivals AS (
        SELECT date_trunc('month', ingested_at)::DATE AS load_month,
               NOT {HAS_STEP_KEY}
                   OR load_month = min(load_month) OVER (PARTITION BY ticket_id, step_no) AS is_new
        FROM {LANDED_BATCH}
    ), loads AS (
        SELECT load_month, count(*) AS batch_rows, count(*) FILTER (is_new) AS inserted_rows,
               count(*) FILTER (NOT is_new) AS skipped_rows
        FROM arrivals GROUP BY load_month
    )
    SELECT *, sum(inserted_rows) OVER (ORDER BY load_month)::BIGINT AS target_rows FROM loads
"""
