"""Expected results of the fact models, in DuckDB SQL."""

from factload.servicedesk.tables_sql import (
    HAS_TICKET_KEY,
    LATEST_STEPS,
    STEP_SK,
    TOTAL_SECS,
    key_sql,
    latest_sql,
)

STAR_FACTS = f"""
    SELECT ticket_id, step_no, coalesce(account_sk, 'unknown') AS account_sk, queue_name,
           strftime(started_at, '%Y%m%d')::INT AS date_key, handle_secs, {STEP_SK} AS interaction_sk
    FROM {LATEST_STEPS}
    LEFT JOIN (SELECT account_id, min(account_sk) AS account_sk FROM dim_accounts GROUP BY ALL)
        USING (account_id)
    LEFT JOIN queues USING (queue_id)
"""

POINT_IN_TIME_FACTS = f"""
    SELECT i.*, a.version_id, a.segment, {STEP_SK} AS interaction_sk
    FROM (SELECT DISTINCT record_id, ticket_id, step_no, account_id, started_at FROM interactions) i
    ASOF LEFT JOIN {latest_sql("accounts", "account_id, updated_at", "updated_at", "version_id")} a
        ON i.account_id = a.account_id AND i.started_at >= a.updated_at
"""

TICKET_SUMMARIES = f"""
    WITH steps AS (
        SELECT *, lag(queue_id IGNORE NULLS) OVER in_order AS previous_queue_id,
               first_value(channel) OVER in_order AS first_channel
        FROM {LATEST_STEPS}
        WINDOW in_order AS (PARTITION BY ticket_id ORDER BY step_no)
    ), summaries AS (
        SELECT ticket_id, count(*) AS step_count, min(started_at) AS first_at,
               max(started_at) AS last_at, {TOTAL_SECS} AS total_secs, first_channel,
               count(*) FILTER (queue_id <> previous_queue_id) AS transfers
        FROM steps GROUP BY ticket_id, first_channel
    )
    SELECT *, {key_sql("ticket_id")} AS ticket_sk FROM summaries
"""


def _daily_totals_sql(relation: str) -> str:
    return f"""(
        SELECT started_at::DATE AS fact_day, channel, count(*) AS row_count,
               {TOTAL_SECS} AS total_secs
        FROM {relation} WHERE started_at IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
    )"""


REFRESHED_DAILY_TOTALS = f"""
    SELECT fact_day, channel, coalesce(b.row_count, t.row_count) AS row_count,
           coalesce(b.total_secs, t.total_secs) AS total_secs,
           CASE WHEN t.row_count IS NULL THEN 'inserted'
                WHEN t.row_count <> b.row_count OR t.total_secs <> b.total_secs THEN 'updated'
                ELSE 'kept' END AS last_action
    FROM {_daily_totals_sql("fact_interactions")} AS t
    FULL JOIN {_daily_totals_sql(LATEST_STEPS)} AS b USING (fact_day, channel)
"""

BACKLOG_SNAPSHOTS = f"""
    WITH states AS (
        SELECT queue_id, status, changed_at::DATE AS from_day,
               lead(changed_at::DATE, 1, DATE '9999-12-31') OVER (
                   PARTITION BY desk_code, ticket_id ORDER BY changed_at, change_id
               ) AS until_day
        FROM ticket_changes WHERE {HAS_TICKET_KEY}
    ), days AS (
        SELECT range::DATE AS snapshot_day
        FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY)
    ), backlog AS (
        SELECT snapshot_day, queue_id, count(*) AS open_tickets
        FROM days JOIN states ON from_day <= snapshot_day AND snapshot_day < until_day
        WHERE status IN ('new', 'open', 'pending') GROUP BY ALL
    )
    SELECT *, {key_sql("snapshot_day, queue_id")} AS snapshot_sk FROM backlog
"""

TICKET_LIFECYCLES = f"""
    WITH changes AS (
        SELECT *, status IN ('new', 'open', 'pending') AS is_open,
               status IN ('solved', 'closed') AS is_resolved
        FROM (SELECT DISTINCT * FROM ticket_changes WHERE {HAS_TICKET_KEY})
    ), paired AS (
        SELECT *, lead(changed_at) OVER in_order AS next_at,
               lag(is_resolved) OVER in_order AS was_resolved
        FROM changes
        WINDOW in_order AS (PARTITION BY desk_code, ticket_id ORDER BY changed_at, change_id)
    )
    SELECT desk_code, ticket_id, min(changed_at) AS first_changed_at,
           min(changed_at) FILTER (is_resolved) AS first_resolved_at,
           max(status) FILTER (next_at IS NULL) AS last_status,
           coalesce(
               sum((epoch_us(next_at) - epoch_us(changed_at)) // 1000000) FILTER (is_open), 0
           )::BIGINT AS open_secs,
           count(*) FILTER (is_open AND was_resolved) AS reopens,
           {key_sql("desk_code, ticket_id")} AS ticket_sk
    FROM paired GROUP BY desk_code, ticket_id
"""
