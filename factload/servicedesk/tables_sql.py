"""Shared DuckDB SQL fragments for building the jobs' expected results."""

from __future__ import annotations

import string
from collections.abc import Sequence

_BASE62_DIGITS = string.digits + string.ascii_lowercase + string.ascii_uppercase
_BASE62_POWERS = [62**exponent for exponent in range(15)]


def base62_sql(hex_hash: str, length: int) -> str:
    """Build SQL that base62-encodes a hash, reading 32 bits at a time into three 15-digit groups."""
    base, shift = 62**15, 2**32
    low = f"(n[1] * {shift} + word[1])"
    middle = f"(n[2] * {shift} + {low} // {base})"
    high = f"(n[3] * {shift} + {middle} // {base})"
    return f"""list_transform([{hex_hash}], lambda hashed: list_transform(
        [list_reduce(
            list_transform(
                range(8), lambda i: [('0x' || substr(hashed, i * 8 + 1, 8))::BIGINT::HUGEINT, 0, 0]
            ),
            lambda n, word: [{low} % {base}, {middle} % {base}, {high}]
        )],
        lambda n: left(ltrim(array_to_string(list_transform(range(44, -1, -1), lambda place: substr(
            '{_BASE62_DIGITS}', (n[place // 15 + 1] // {_BASE62_POWERS}[place % 15 + 1] % 62)::INT + 1, 1
        )), ''), '0'), {length})
    )[1])[1]"""


def key_sql(key_columns: str, length: int = 16) -> str:
    """Build the surrogate key expression for the comma-separated ``key_columns``."""
    return base62_sql(f"sha256(concat_ws('!!@#%*', {key_columns}))", length)


def latest_sql(source: str, key: str, time_column: str, tie_breaker: str) -> str:
    """Build a subquery that selects the latest row per key from ``source``."""
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {time_column} DESC, {tie_breaker} DESC) = 1
    )"""


def merged_sql(
    target: str,
    batch: str,
    key: Sequence[str],
    compared: Sequence[str],
    also_updated: Sequence[str] = (),
    null_safe: bool = False,
) -> str:
    """Build a query that returns the result of upserting ``batch`` into ``target``."""
    eq_op, ne_op = (
        ("IS NOT DISTINCT FROM", "IS DISTINCT FROM") if null_safe else ("=", "<>")
    )
    join_condition = " AND ".join(f"t.{column} {eq_op} b.{column}" for column in key)
    change_condition = " OR ".join(
        f"t.{column} {ne_op} b.{column}" for column in compared
    )
    update_exprs = ", ".join(
        f"CASE WHEN b.matched AND ({change_condition}) THEN b.{column} ELSE t.{column} END AS {column}"
        for column in [*compared, *also_updated]
    )
    return f"""
        SELECT t.* REPLACE ({update_exprs})
        FROM {target} AS t LEFT JOIN (SELECT *, true AS matched FROM {batch}) AS b ON {join_condition}
        UNION ALL BY NAME
        SELECT b.* FROM {batch} AS b ANTI JOIN {target} AS t ON {join_condition}
    """


STEP_SK = key_sql("ticket_id, step_no")
HAS_STEP_KEY = "(ticket_id IS NOT NULL AND step_no IS NOT NULL)"
HAS_TICKET_KEY = "(desk_code IS NOT NULL AND ticket_id IS NOT NULL)"
TOTAL_SECS = "coalesce(sum(handle_secs) FILTER (handle_secs > 0), 0)::BIGINT"

LATEST_ACCOUNTS = latest_sql("accounts", "account_id", "updated_at", "version_id")
LATEST_STEPS = latest_sql(
    f"interactions WHERE {HAS_STEP_KEY}",
    "ticket_id, step_no",
    "ingested_at",
    "record_id",
)
LATEST_CHANGES = latest_sql(
    f"ticket_changes WHERE {HAS_TICKET_KEY}",
    "desk_code, ticket_id",
    "changed_at",
    "change_id",
)

LANDED_BATCH = """(
    SELECT ticket_id, step_no, account_id, channel, started_at, handle_secs, segment, ingested_at
    FROM interactions LEFT JOIN accounts USING (account_id)
)"""
BATCH = f"(SELECT * EXCLUDE (ingested_at) FROM {LANDED_BATCH})"
