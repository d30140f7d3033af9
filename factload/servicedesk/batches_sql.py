"""Expected results of the batch preparation steps, in DuckDB SQL."""

from factload.servicedesk.tables_sql import base62_sql

INTERACTIONS_WITH_QUEUES = """
    SELECT record_id, ticket_id, step_no, queue_id, queue_name,
           coalesce(limit_secs, 300) AS limit_secs
    FROM interactions LEFT JOIN queues USING (queue_id)
"""

STRIPPED_INTERACTIONS = "SELECT * EXCLUDE (note, account_id) FROM interactions"

TICKET_KEY_DERIVATION = f"""
    WITH texts AS (
        SELECT ticket_id,
               concat_ws('!!@#%*', desk_code, ticket_id, opened_on, refund, tbl_crt_dttm)
                   AS key_text
        FROM tickets
    ), hashes AS (
        SELECT *, sha256(key_text) AS key_hash FROM texts
    ), encoded AS (
        SELECT *, {base62_sql("key_hash", 43)} AS sk_full FROM hashes
    )
    SELECT *, left(sk_full, 8) AS sk_short, left(sk_full, 16) AS ticket_sk FROM encoded
"""

CHANGES_TO_UNKNOWN_TICKETS = """
    SELECT * FROM ticket_changes ANTI JOIN fact_tickets USING (desk_code, ticket_id)
"""
