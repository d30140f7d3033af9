"""Expected results of the repairs, in DuckDB SQL."""

from factload.servicedesk.dimensions_sql import ACCOUNT_SURVIVORS
from factload.servicedesk.tables_sql import HAS_STEP_KEY, LATEST_ACCOUNTS, key_sql

FACTS_WITH_FILLED_SEGMENTS = f"""
    SELECT f.* REPLACE (coalesce(f.segment, a.segment) AS segment)
    FROM fact_interactions AS f LEFT JOIN {LATEST_ACCOUNTS} AS a USING (account_id)
"""

FACTS_OF_SURVIVING_ACCOUNTS = f"""
    SELECT f.* REPLACE (coalesce(s.survivor_id, f.account_id) AS account_id)
    FROM fact_interactions AS f LEFT JOIN ({ACCOUNT_SURVIVORS}) AS s ON s.account_id = f.account_id
"""

FACTS_WITHOUT_PURGED_STEPS = f"""
    SELECT * FROM fact_interactions SEMI JOIN interactions USING (ticket_id, step_no)
    UNION ALL
    SELECT * FROM fact_interactions WHERE NOT {HAS_STEP_KEY}
"""

_VALUES = "account_id, channel, started_at, handle_secs"
_EARLIEST_FIRST = (
    f"ORDER BY tbl_crt_dttm, interaction_sk, tbl_updt_dttm, {_VALUES}, segment"
)

DEDUPLICATED_FACTS = f"""
    SELECT * FROM fact_interactions WHERE {HAS_STEP_KEY}
    QUALIFY row_number() OVER (PARTITION BY ticket_id, step_no {_EARLIEST_FIRST}) = 1
    UNION ALL
    SELECT * FROM fact_interactions WHERE NOT {HAS_STEP_KEY}
    QUALIFY row_number() OVER (PARTITION BY ticket_id, step_no, {_VALUES} {_EARLIEST_FIRST}) = 1
"""

REKEYED_FACTS = f"""
    SELECT * RENAME (interaction_sk AS old_sk),
           {key_sql("account_id, ticket_id, step_no", 20)} AS interaction_sk
    FROM fact_interactions
"""
