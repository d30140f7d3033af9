"""Expected results of the ticket merges, in DuckDB SQL."""

from factload.servicedesk.tables_sql import HAS_TICKET_KEY, LATEST_CHANGES, merged_sql

_KEY = ["desk_code", "ticket_id"]
_STATE_COLUMNS = ["status", "priority", "queue_id", "refund"]
_COMPARED_COLUMNS = [*_STATE_COLUMNS, "opened_on"]
_CHANGE_CONDITION = f"coalesce({' OR '.join(f't.{name} <> b.{name}' for name in _COMPARED_COLUMNS)}, false)"

MERGED_TICKETS = merged_sql("fact_tickets", "tickets", _KEY, _COMPARED_COLUMNS)

UNCHANGED_TICKETS = "SELECT * FROM fact_tickets"

TICKETS_AFTER_NULL_SAFE_MERGE = merged_sql(
    "fact_tickets", "tickets", _KEY, _COMPARED_COLUMNS, null_safe=True
)

_TIMESTAMPED_BATCH = """(
    SELECT * REPLACE (
        TIMESTAMP '2025-07-01 02:00:00' AS tbl_crt_dttm,
        TIMESTAMP '2025-07-01 02:00:00' AS tbl_updt_dttm
    )
    FROM tickets
)"""

TIMESTAMPED_TICKETS = merged_sql(
    "fact_tickets",
    _TIMESTAMPED_BATCH,
    _KEY,
    _COMPARED_COLUMNS,
    also_updated=["tbl_updt_dttm"],
)

TICKETS_AFTER_NARROW_MERGE = merged_sql(
    "fact_tickets",
    "(SELECT desk_code, ticket_id, status, priority, refund, tbl_updt_dttm FROM tickets)",
    _KEY,
    ["status", "refund"],
)

TICKETS_WITH_RETAIL_MERGED = merged_sql(
    "fact_tickets",
    "(SELECT * FROM tickets WHERE desk_code = 'retail')",
    _KEY,
    _COMPARED_COLUMNS,
)

_LATEST_CHANGE_BATCH = f"""(
    SELECT {", ".join(_KEY + _STATE_COLUMNS)}
    FROM (FROM {LATEST_CHANGES} UNION ALL FROM ticket_changes WHERE NOT {HAS_TICKET_KEY})
)"""

TICKETS_WITH_LATEST_CHANGES = merged_sql(
    "fact_tickets", _LATEST_CHANGE_BATCH, _KEY, _STATE_COLUMNS
)

AMBIGUOUS_CHANGE_KEYS = """
    SELECT *
    FROM (SELECT desk_code, ticket_id, count(*) AS batch_rows FROM ticket_changes GROUP BY ALL)
    JOIN (SELECT desk_code, ticket_id, count(*) AS target_rows FROM fact_tickets GROUP BY ALL)
        USING (desk_code, ticket_id)
    WHERE batch_rows > 1
"""

TICKET_MERGE_PREVIEW = f"""
    SELECT b.ticket_id, b.desk_code, count(t.ticket_id) AS matched_rows,
           count(*) FILTER ({_CHANGE_CONDITION}) AS changed_rows,
           CASE WHEN matched_rows = 0 THEN 'insert' WHEN changed_rows > 0 THEN 'update'
                ELSE 'unchanged' END AS change_kind
    FROM tickets AS b LEFT JOIN fact_tickets AS t USING (desk_code, ticket_id)
    GROUP BY b.ticket_id, b.desk_code
"""

TICKET_CHANGE_LOG = f"""
    SELECT change_kind, {", ".join(_KEY + _COMPARED_COLUMNS)}
    FROM (
        SELECT 'insert' AS change_kind, * FROM tickets ANTI JOIN fact_tickets
            USING (desk_code, ticket_id)
        UNION ALL BY NAME
        SELECT 'before' AS change_kind, t.* FROM fact_tickets AS t JOIN tickets AS b
            USING (desk_code, ticket_id) WHERE {_CHANGE_CONDITION}
        UNION ALL BY NAME
        SELECT 'after' AS change_kind, b.* FROM fact_tickets AS t JOIN tickets AS b
            USING (desk_code, ticket_id) WHERE {_CHANGE_CONDITION}
    )
"""


def _audit_row_sql(run_no: int, target: str) -> str:
    return f"""
        SELECT {run_no} AS run_no, 'ticket_merge' AS job_name, 'SUCCESS' AS status,
               'Pipeline executed successfully.' AS message,
               count(DISTINCT b.ticket_id) AS batch_rows,
               count(*) FILTER (t.ticket_id IS NULL) AS inserted_rows,
               count(*) FILTER ({_CHANGE_CONDITION}) AS updated_rows,
               count(t.ticket_id) - updated_rows AS unchanged_rows,
               (SELECT count(*) FROM {target}) + inserted_rows AS target_rows
        FROM tickets AS b LEFT JOIN {target} AS t USING (desk_code, ticket_id)
    """


# Expected audit records, excluding the wall-clock columns start_time and end_time.
AUDITED_MERGE_COUNTS = f"""
    WITH merged AS ({MERGED_TICKETS})
    {_audit_row_sql(1, "fact_tickets")} UNION ALL {_audit_row_sql(2, "merged")}
"""
