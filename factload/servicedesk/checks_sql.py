"""Expected results of the data quality checks, in DuckDB SQL."""

from factload.servicedesk.tables_sql import BATCH, HAS_STEP_KEY, LATEST_STEPS, STEP_SK

_STEP_VALUES = ["account_id", "channel", "started_at", "handle_secs"]
_TICKET_VALUES = (
    "status priority queue_id refund opened_on tbl_crt_dttm tbl_updt_dttm".split()
)
_CANDIDATES = [
    "record_id",
    "ticket_id",
    "ticket_id,step_no",
    "ticket_id,started_at",
    "ticket_id,step_no,ingested_at",
]


def _daily_aggregates_sql(table: str, other_table: str) -> str:
    return f"""(
        SELECT started_at::DATE AS fact_day, count(*) AS size, sum(handle_secs)::BIGINT AS secs,
               count(*) FILTER ({HAS_STEP_KEY} AND is_matched IS NULL) AS unmatched,
               count(*) FILTER (NOT {HAS_STEP_KEY}) AS keyless
        FROM {table}
        LEFT JOIN (SELECT DISTINCT ticket_id, step_no, true AS is_matched FROM {other_table})
            USING (ticket_id, step_no)
        GROUP BY ALL
    )"""


DAILY_RECONCILIATION = f"""
    SELECT coalesce(s.fact_day, t.fact_day) AS fact_day,
           coalesce(s.size, 0) AS source_rows, coalesce(t.size, 0) AS target_rows,
           coalesce(s.secs, 0) AS source_secs, coalesce(t.secs, 0) AS target_secs,
           coalesce(s.unmatched, 0) AS missing_rows, coalesce(t.unmatched, 0) AS orphan_rows,
           coalesce(s.keyless, 0) AS source_keyless, coalesce(t.keyless, 0) AS target_keyless
    FROM {_daily_aggregates_sql("interactions", "fact_interactions")} AS s
    FULL JOIN {_daily_aggregates_sql("fact_interactions", "interactions")} AS t
        ON s.fact_day IS NOT DISTINCT FROM t.fact_day
"""

_STALE_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN t.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in _STEP_VALUES
)
_NON_NULL_MISMATCH = " OR ".join(f"t.{name} <> s.{name}" for name in _STEP_VALUES)

STALE_FACTS = f"""
    SELECT ticket_id, step_no, record_id, concat_ws(',', {_STALE_COLUMN_EXPRS}) AS stale_columns,
           coalesce({_NON_NULL_MISMATCH}, false) AS merge_would_fix
    FROM fact_interactions AS t JOIN {LATEST_STEPS} AS s USING (ticket_id, step_no)
    WHERE stale_columns <> ''
"""

RELOAD_DIFFERENCES = f"""
    SELECT ticket_id, step_no, {", ".join(_STEP_VALUES)}, segment,
           count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
    FROM (
        SELECT *, true AS is_old FROM fact_interactions
        UNION ALL BY NAME
        SELECT *, false AS is_old FROM {BATCH}
    )
    GROUP BY ALL HAVING old_copies <> new_copies
"""

ACCOUNT_LOOKUP_VIOLATIONS = """
    WITH counted AS (
        SELECT account_id, source_rows, count(version_id) AS lookup_rows,
               count(DISTINCT [segment]) FILTER (version_id IS NOT NULL) AS segment_values
        FROM (SELECT account_id, count(*) AS source_rows FROM interactions GROUP BY account_id)
        LEFT JOIN accounts USING (account_id)
        GROUP BY ALL
    )
    SELECT *, source_rows * greatest(lookup_rows, 1) AS batch_rows,
           CASE WHEN account_id IS NULL THEN 'null_key' WHEN lookup_rows = 0 THEN 'missing'
                WHEN segment_values > 1 THEN 'conflicting' ELSE 'repeated' END AS problem
    FROM counted WHERE lookup_rows <> 1
"""


def _key_profile_sql(candidate: str) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in candidate.split(","))
    return f"""
        SELECT '{candidate}' AS candidate,
               coalesce(sum(size) FILTER (NOT complete), 0)::BIGINT AS null_rows,
               count(*) FILTER (complete) AS distinct_keys,
               count(*) FILTER (complete AND size > 1) AS repeated_keys,
               coalesce(max(size) FILTER (complete), 0) AS largest_group,
               null_rows = 0 AND repeated_keys = 0 AS usable
        FROM (
            SELECT {key_not_null} AS complete, count(*) AS size FROM interactions GROUP BY {candidate}
        )
    """


KEY_PROFILES = " UNION ALL ".join(map(_key_profile_sql, _CANDIDATES))

STEP_KEY_COLLISIONS = f"""
    WITH lengths AS (
        SELECT unnest([3, 4, 5, 6, 8, 12, 16]) AS key_length
    ), keys AS (
        SELECT {STEP_SK} AS longest
        FROM (SELECT DISTINCT ticket_id, step_no FROM interactions WHERE {HAS_STEP_KEY})
    ), sizes AS (
        SELECT key_length, count(*) AS size
        FROM (SELECT longest, unnest([3, 4, 5, 6, 8, 12, 16]) AS key_length FROM keys)
        GROUP BY key_length, left(longest, key_length)
    )
    SELECT key_length, coalesce(sum(size), 0)::BIGINT AS natural_keys,
           count(size) AS surrogate_keys,
           coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS colliding_keys,
           coalesce(max(size), 0) AS largest_group
    FROM lengths LEFT JOIN sizes USING (key_length) GROUP BY key_length
"""

AMBIGUOUS_IMPORT_KEYS = """
    SELECT *, count(*) OVER (PARTITION BY key_text) AS sharing_keys
    FROM (
        SELECT desk_code, ticket_ref, concat_ws('!!@#%*', desk_code, ticket_ref) AS key_text,
               count(*) AS line_count
        FROM ticket_imports GROUP BY desk_code, ticket_ref
    )
    QUALIFY sharing_keys > 1
"""

SURROGATE_KEY_CONFLICTS = f"""
    SELECT *,
           NOT coalesce(regexp_full_match(interaction_sk, '[0-9a-zA-Z]{{16}}'), false) AS malformed,
           count(interaction_sk) OVER (PARTITION BY interaction_sk) > 1 AS is_shared,
           count(interaction_sk) OVER (PARTITION BY ticket_id, step_no) > 1 AS is_split
    FROM (
        SELECT ticket_id, step_no, interaction_sk, count(*) AS row_count
        FROM fact_interactions WHERE {HAS_STEP_KEY} GROUP BY ALL
    )
    QUALIFY malformed OR is_shared OR is_split
"""

TICKET_CHANGE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (t.{name} IS NOT DISTINCT FROM b.{name}) AS same_rows,
           count(*) FILTER (t.{name} <> b.{name}) AS changed_rows,
           count(b.{name}) FILTER (t.{name} IS NULL) AS filled_rows,
           count(t.{name}) FILTER (b.{name} IS NULL) AS cleared_rows
    FROM fact_tickets AS t JOIN tickets AS b USING (desk_code, ticket_id)
    """ for name in _TICKET_VALUES)
