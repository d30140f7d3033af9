"""Expected results of the failure recovery scenarios, in DuckDB SQL."""

from factload.servicedesk.interaction_loads_sql import (
    FACTS_WITH_NEW_STEPS,
    RELOADED_FACTS,
)
from factload.servicedesk.tables_sql import BATCH, HAS_STEP_KEY

FACTS_AFTER_RESTART = FACTS_WITH_NEW_STEPS

FACTS_AROUND_RESTART = f"""
    SELECT 'after_failure' AS stage, ticket_id, step_no, segment, interaction_sk
    FROM fact_interactions
    UNION ALL
    SELECT 'after_restart', ticket_id, step_no, segment, interaction_sk FROM ({RELOADED_FACTS})
"""

LOGGED_STAGES = f"""
    WITH batch AS (SELECT * FROM {BATCH} WHERE {HAS_STEP_KEY}), sizes AS (
        SELECT (SELECT count(*) FROM batch) AS size, count(*) AS fresh
        FROM batch ANTI JOIN fact_interactions USING (ticket_id, step_no)
    ), runs (run_no, stages, status, batch_rows, merged_rows) AS (
        SELECT 1, ['filter', if(fresh > 0, 'write', 'nothing_new')], 'SUCCESS', size, fresh
        FROM sizes
        UNION ALL SELECT 2, ['filter', 'nothing_new'], 'SUCCESS', size, 0 FROM sizes
        UNION ALL SELECT 3, ['write', 'failed'], 'FATAL_ERROR', NULL, NULL
        UNION ALL SELECT 4, ['write'], 'IN_PROGRESS', NULL, NULL
    )
    SELECT run_no, 'finished' AS stage, 'INFO' AS level, status, batch_rows, merged_rows FROM runs
    UNION ALL BY NAME
    SELECT *, if(stage = 'failed', 'ERROR', 'INFO') AS level
    FROM (SELECT run_no, unnest(['query', 'keys'] || stages) AS stage FROM runs)
"""
