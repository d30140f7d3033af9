"""Expected results of the streaming loads, in DuckDB SQL."""

from factload.servicedesk.tables_sql import (
    HAS_STEP_KEY,
    LATEST_ACCOUNTS,
    LATEST_CHANGES,
    STEP_SK,
    merged_sql,
)

# Any of a new step's records may be inserted as its fact row, depending on arrival order.
POSSIBLE_NEW_STEPS = f"""
    SELECT DISTINCT ticket_id, step_no, account_id, channel, started_at, handle_secs, segment,
           {STEP_SK} AS interaction_sk
    FROM (SELECT * FROM interactions ANTI JOIN fact_interactions USING (ticket_id, step_no))
    LEFT JOIN {LATEST_ACCOUNTS} USING (account_id)
    WHERE {HAS_STEP_KEY}
"""

RECORD_FACTS = f"""
    SELECT DISTINCT record_id, ticket_id, step_no, started_at, handle_secs, queue_name,
           {STEP_SK} AS interaction_sk
    FROM interactions LEFT JOIN queues USING (queue_id)
"""

TICKETS_AT_LATEST_CHANGE = merged_sql(
    """(
        SELECT desk_code, ticket_id, status, priority, queue_id, refund, review_note,
               NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at
        FROM fact_tickets
    )""",
    f"(SELECT * EXCLUDE (ingested_at) FROM {LATEST_CHANGES})",
    key=["desk_code", "ticket_id"],
    compared=["change_id"],
    also_updated=["status", "priority", "queue_id", "refund", "changed_at"],
    null_safe=True,
)

HOURLY_ARRIVALS = f"""
    SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS row_count,
           count(*) FILTER (NOT {HAS_STEP_KEY}) AS keyless_rows,
           count(*) FILTER (ingested_at > started_at + INTERVAL 24 HOUR) AS late_rows,
           min(started_at) AS oldest_started_at
    FROM interactions GROUP BY ALL
"""
