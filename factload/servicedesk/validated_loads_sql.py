"""Expected results of the validated loads, in DuckDB SQL."""

from factload.servicedesk.tables_sql import HAS_STEP_KEY, STEP_SK

IMPORT_OUTCOMES = r"""
    WITH trimmed AS (
        SELECT line_id, desk_code, status,
               nullif(trim(ticket_ref, ' '), '') AS ref_text,
               nullif(trim(priority, ' '), '') AS priority_text,
               nullif(trim(refund, ' '), '') AS refund_text,
               nullif(trim(opened_on, ' '), '') AS date_text
        FROM ticket_imports
    ), typed AS (
        SELECT line_id, desk_code,
               CASE WHEN regexp_full_match(ref_text, '[0-9]{1,18}')
                    THEN ref_text::BIGINT END AS ticket_id,
               status,
               CASE WHEN regexp_full_match(priority_text, '-?[0-9]{1,9}')
                    THEN priority_text::INT END AS priority,
               CASE WHEN regexp_full_match(refund_text, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                    THEN refund_text::DECIMAL(12, 2) END AS refund,
               CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND date_text >= '1900' THEN try_cast(date_text AS DATE) END AS opened_on,
               CASE WHEN ref_text IS NOT NULL AND ticket_id IS NULL THEN 'ticket_ref'
                    WHEN priority_text IS NOT NULL AND priority IS NULL THEN 'priority'
                    WHEN refund_text IS NOT NULL AND refund IS NULL THEN 'refund'
                    WHEN date_text IS NOT NULL AND opened_on IS NULL THEN 'opened_on'
               END AS bad_field
        FROM trimmed
    )
    SELECT typed.*, CASE WHEN bad_field IS NOT NULL THEN 'rejected' WHEN is_stored THEN 'known'
                         ELSE 'inserted' END AS outcome
    FROM typed
    LEFT JOIN (SELECT DISTINCT desk_code, ticket_id, true AS is_stored FROM fact_tickets)
        USING (desk_code, ticket_id)
"""

RECORD_OUTCOMES = f"""
    WITH checked AS (
        SELECT DISTINCT record_id, ticket_id, step_no, ingested_at,
               CASE WHEN NOT {HAS_STEP_KEY} THEN 'null_key'
                    WHEN started_at IS NULL OR started_at > ingested_at THEN 'bad_time'
                    WHEN handle_secs < 0 THEN 'bad_duration'
                    WHEN account_id IS NOT NULL
                         AND account_id NOT IN (SELECT account_id FROM accounts)
                         THEN 'unknown_account'
               END AS fault
        FROM interactions
    ), judged AS (
        SELECT record_id, ticket_id, step_no,
               CASE WHEN fault IS NOT NULL THEN fault
                    WHEN is_stored THEN 'known'
                    WHEN row_number() OVER latest_first > 1 THEN 'superseded'
                    ELSE 'loaded' END AS outcome
        FROM checked
        LEFT JOIN (SELECT DISTINCT ticket_id, step_no, true AS is_stored FROM fact_interactions)
            USING (ticket_id, step_no)
        WINDOW latest_first AS (
            PARTITION BY ticket_id, step_no, fault ORDER BY ingested_at DESC, record_id DESC
        )
    )
    SELECT *, CASE WHEN outcome = 'loaded' THEN {STEP_SK} END AS interaction_sk FROM judged
"""
