"""Expected results of the dimension loads, in DuckDB SQL."""

from factload.servicedesk.tables_sql import (
    LATEST_ACCOUNTS,
    key_sql,
    latest_sql,
    merged_sql,
)

_ATTRIBUTES = ["account_name", "segment", "health", "tags", "address"]

ACCOUNTS_WITH_PLACEHOLDERS = f"""
    SELECT account_id, account_name, segment, tbl_crt_dttm, tbl_updt_dttm, account_sk
    FROM dim_accounts
    UNION ALL BY NAME
    SELECT *, {key_sql("account_id")} AS account_sk
    FROM (
        SELECT account_id, min(ingested_at) AS tbl_crt_dttm
        FROM interactions WHERE account_id IS NOT NULL GROUP BY account_id
    ) ANTI JOIN dim_accounts USING (account_id)
"""

REFRESHED_ACCOUNTS = f"""
    WITH batch AS (
        SELECT account_id, {", ".join(_ATTRIBUTES)}, updated_at AS tbl_crt_dttm,
               updated_at AS tbl_updt_dttm, {key_sql("account_id")} AS account_sk
        FROM {LATEST_ACCOUNTS}
    )
    {merged_sql("dim_accounts", "batch", ["account_id"], _ATTRIBUTES)}
"""

SEGMENT_HISTORY = f"""
    WITH starts AS (
        SELECT account_id, version_id, segment, updated_at AS valid_from
        FROM {latest_sql("accounts", "account_id, updated_at", "updated_at", "version_id")}
        WINDOW versions AS (PARTITION BY account_id ORDER BY updated_at)
        QUALIFY row_number() OVER versions = 1
            OR segment IS DISTINCT FROM lag(segment) OVER versions
    ), periods AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
        FROM starts
    )
    SELECT *, valid_to IS NULL AS is_current, {key_sql("account_id, version_id")} AS period_sk
    FROM periods
"""

EXTENDED_SEGMENT_HISTORY = f"""
    WITH later AS (
        SELECT *
        FROM {latest_sql("accounts", "account_id, updated_at", "updated_at", "version_id")} AS v
        ANTI JOIN dim_account_history AS h ON h.account_id = v.account_id
            AND (v.updated_at <= h.valid_from OR v.updated_at < h.valid_to)
    ), open_rows AS (
        SELECT * FROM dim_account_history WHERE valid_to IS NULL
    ), starts AS (
        SELECT account_id, version_id, segment, updated_at AS valid_from
        FROM (
            SELECT *, row_number() OVER versions AS place, lag(segment) OVER versions AS earlier
            FROM later WINDOW versions AS (PARTITION BY account_id ORDER BY updated_at)
        ) AS v
        WHERE CASE WHEN place > 1 THEN segment IS DISTINCT FROM earlier ELSE coalesce((
            SELECT bool_or(o.segment IS DISTINCT FROM v.segment)
            FROM open_rows AS o WHERE o.account_id = v.account_id
        ), true) END
    ), periods AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
        FROM starts
    ), firsts AS (
        SELECT account_id, min(valid_from) AS closes_at FROM starts GROUP BY account_id
    )
    SELECT h.* REPLACE (
        coalesce(closes_at, valid_to) AS valid_to,
        CASE WHEN closes_at IS NULL THEN is_current ELSE false END AS is_current
    )
    FROM dim_account_history AS h
    LEFT JOIN firsts AS f ON f.account_id = h.account_id AND h.valid_to IS NULL
    UNION ALL
    SELECT *, valid_to IS NULL, {key_sql("account_id, version_id")} FROM periods
"""

TAG_BRIDGE = f"""
    WITH lists AS (
        SELECT account_id, tags FROM {LATEST_ACCOUNTS}
        UNION ALL
        SELECT account_id, tags FROM dim_accounts ANTI JOIN accounts USING (account_id)
    ), pairs AS (
        SELECT DISTINCT * FROM (SELECT account_id, unnest(tags) AS tag FROM lists)
        WHERE account_id IS NOT NULL AND tag IS NOT NULL
    )
    SELECT *, 1 / count(*) OVER (PARTITION BY account_id) AS weight,
           {key_sql("account_id, tag")} AS bridge_sk
    FROM pairs
"""

QUEUE_HIERARCHY = """
    WITH RECURSIVE rooted AS (
        SELECT queue_id, queue_id AS root_id, 0 AS depth
        FROM queues WHERE parent_id IS NULL OR parent_id NOT IN (SELECT queue_id FROM queues)
        UNION ALL
        SELECT q.queue_id, r.root_id, r.depth + 1
        FROM queues AS q JOIN rooted AS r ON q.parent_id = r.queue_id
    ), passes AS (
        SELECT queue_id AS walker, queue_id FROM queues
        UNION
        SELECT walker, parent_id FROM passes JOIN queues USING (queue_id)
    ), own AS (
        SELECT queue_id, count(DISTINCT record_id) AS own_records
        FROM queues LEFT JOIN interactions USING (queue_id) GROUP BY queue_id
    ), below AS (
        SELECT p.queue_id, sum(own_records)::BIGINT AS subtree_records
        FROM passes AS p JOIN own ON own.queue_id = p.walker GROUP BY p.queue_id
    )
    SELECT queue_id, root_id, depth, own_records, subtree_records
    FROM own JOIN below USING (queue_id) LEFT JOIN rooted USING (queue_id)
"""

ACCOUNT_SURVIVORS = f"""
    WITH RECURSIVE links AS {LATEST_ACCOUNTS}, resolved AS (
        SELECT account_id, account_id AS survivor_id, 0 AS hops
        FROM links WHERE merged_into IS NULL OR merged_into NOT IN (SELECT account_id FROM links)
        UNION ALL
        SELECT l.account_id, r.survivor_id, r.hops + 1
        FROM links AS l JOIN resolved AS r ON l.merged_into = r.account_id
    ), facts AS (
        SELECT account_id, count(*) AS fact_rows FROM fact_interactions GROUP BY account_id
    )
    SELECT account_id, survivor_id, hops, coalesce(fact_rows, 0) AS fact_rows
    FROM links LEFT JOIN resolved USING (account_id) LEFT JOIN facts USING (account_id)
"""
