"""Expected results of the sample job calls, in DuckDB SQL."""

from factload.servicedesk.tables_sql import BATCH

# Expected report for SAMPLE_CALLS, excluding timestamps and messages.
CALL_OUTCOMES = f"""
    WITH sizes AS (
        SELECT (SELECT count(*) FROM fact_interactions) + count(*) AS topped_up,
               (SELECT count(*) FROM {BATCH}) AS reloaded
        FROM {BATCH} ANTI JOIN fact_interactions USING (ticket_id, step_no)
    )
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS call_no,
           unnest(['incremental', 'unknown', '', 'full', 'full', 'full']) AS job_name,
           unnest(['SUCCESS', 'FATAL_ERROR', NULL, 'FATAL_ERROR', NULL, 'SUCCESS']) AS status,
           unnest([topped_up, topped_up, topped_up, topped_up, topped_up, reloaded]) AS target_rows
    FROM sizes
"""
