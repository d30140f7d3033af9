"""Expected results of the interaction loads, in DuckDB SQL."""

from factload.servicedesk.tables_sql import (
    BATCH,
    HAS_STEP_KEY,
    LANDED_BATCH,
    LATEST_ACCOUNTS,
    LATEST_STEPS,
    STEP_SK,
    merged_sql,
)

RELOADED_FACTS = f"SELECT *, {STEP_SK} AS interaction_sk FROM {BATCH}"

NEW_FACTS = f"{RELOADED_FACTS} ANTI JOIN fact_interactions USING (ticket_id, step_no)"

FACTS_WITH_NEW_STEPS = f"SELECT * FROM fact_interactions UNION ALL BY NAME {NEW_FACTS}"

FACTS_AFTER_TWO_LOADS = f"""
    {FACTS_WITH_NEW_STEPS} UNION ALL BY NAME {RELOADED_FACTS} WHERE NOT {HAS_STEP_KEY}
"""

FACTS_AFTER_NULL_SAFE_LOAD = f"""
    SELECT * FROM fact_interactions
    UNION ALL BY NAME
    {RELOADED_FACTS} AS b ANTI JOIN fact_interactions AS t
        ON t.ticket_id IS NOT DISTINCT FROM b.ticket_id AND t.step_no IS NOT DISTINCT FROM b.step_no
"""

FIRST_TWO_RUNS = f"""
    WITH batch AS (SELECT count(*) AS size FROM {BATCH} WHERE {HAS_STEP_KEY})
    SELECT 1 AS run_no, 'full' AS load_mode, 'SUCCESS' AS status, size AS batch_rows,
           size AS written_rows, true AS wrote, size AS target_rows
    FROM batch
    UNION ALL
    SELECT 2, 'incremental', 'SUCCESS', size, 0, false, size FROM batch
"""

_CORRECTED_COLUMNS = [
    "account_id",
    "channel",
    "started_at",
    "handle_secs",
    "segment",
    "interaction_sk",
]

CORRECTED_FACTS = f"""
    WITH records AS (
        SELECT * FROM {LATEST_STEPS} UNION ALL SELECT * FROM interactions WHERE NOT {HAS_STEP_KEY}
    ), batch AS (
        SELECT ticket_id, step_no, account_id, channel, started_at, handle_secs, segment,
               {STEP_SK} AS interaction_sk
        FROM records LEFT JOIN {LATEST_ACCOUNTS} USING (account_id)
    )
    {merged_sql("fact_interactions", "batch", ["ticket_id", "step_no"], _CORRECTED_COLUMNS)}
"""

FACTS_WITH_RECENT_STEPS = f"""
    SELECT * FROM fact_interactions
    UNION ALL BY NAME
    SELECT * EXCLUDE (ingested_at), ingested_at AS tbl_crt_dttm, ingested_at AS tbl_updt_dttm,
           {STEP_SK} AS interaction_sk
    FROM {LANDED_BATCH} ANTI JOIN fact_interactions USING (ticket_id, step_no)
    WHERE coalesce(ingested_at > (SELECT max(t.tbl_crt_dttm) FROM fact_interactions AS t), true)
"""

_IN_MARCH = "coalesce(started_at >= '2025-03-01' AND started_at < '2025-04-01', false)"

FACTS_WITH_MARCH_RELOADED = f"""
    SELECT * FROM fact_interactions WHERE NOT {_IN_MARCH}
    UNION ALL BY NAME
    {RELOADED_FACTS} WHERE {_IN_MARCH}
"""

DUPLICATE_NEW_KEYS = f"""
    WITH repeated AS (
        SELECT ticket_id, step_no, count(*) AS batch_rows
        FROM {BATCH} ANTI JOIN fact_interactions USING (ticket_id, step_no)
        GROUP BY ALL HAVING count(*) > 1
    )
    SELECT ticket_id, step_no, batch_rows, count(*) AS source_rows,
           count(DISTINCT record_id) AS source_records
    FROM repeated JOIN interactions USING (ticket_id, step_no)
    GROUP BY ALL
"""
