"""Standalone batch preparation steps for previewing a load before it writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from factload.functions.base62 import FULL_LENGTH
from factload.functions.keys import (
    DEFAULT_KEY_LENGTH,
    key_hash,
    key_text,
    surrogate_key,
)
from factload.operators.columns import add_surrogate_key, remove_columns
from factload.operators.new_records import new_records
from factload.servicedesk.tables import TICKET_KEY, read_table
from factload.servicedesk.warehouse import Warehouse
from factload.sources.sql import parse_params, sql_source

INTERACTIONS_WITH_QUEUES = """
    SELECT i.record_id, i.ticket_id, i.step_no, i.queue_id, q.queue_name,
           coalesce(q.limit_secs, CAST(:default_limit_secs AS INT)) AS limit_secs
    FROM IDENTIFIER(:source) AS i
    LEFT JOIN IDENTIFIER(:queues) AS q ON i.queue_id = q.queue_id
"""

# Drop lists are shared across sources, so mixed case, duplicates and unknown names must be tolerated.
COLUMNS_TO_DROP = ("NOTE", "account_id", "account_id", "no_such_column")

TYPED_TICKET_KEY = ("desk_code", "ticket_id", "opened_on", "refund", "tbl_crt_dttm")
SHORT_KEY_LENGTH = 8


def interactions_with_queues(
    spark: SparkSession, data_dir: str, params_json: str = '{"default_limit_secs": 300}'
) -> DataFrame:
    """Enrich interactions with the queue name and time limit (default ``default_limit_secs``)."""
    warehouse = Warehouse.trial(spark, data_dir)
    tables = {
        "source": warehouse.source("interactions"),
        "queues": warehouse.source("queues"),
    }
    return sql_source(
        spark, INTERACTIONS_WITH_QUEUES, {**tables, **parse_params(params_json)}
    )


def stripped_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions without the free-text and customer id columns."""
    return remove_columns(read_table(spark, data_dir, "interactions"), COLUMNS_TO_DROP)


def ticket_key_derivation(
    spark: SparkSession,
    data_dir: str,
    natural_key: Sequence[str] = TYPED_TICKET_KEY,
    length: int = DEFAULT_KEY_LENGTH,
) -> DataFrame:
    """Derive each ticket's key text, hash and three surrogate key lengths from a mixed-type key."""
    derived_cols = {
        "key_text": key_text(natural_key),
        "key_hash": key_hash(natural_key),
        "sk_full": surrogate_key(natural_key, FULL_LENGTH),
    }
    tickets_df = read_table(spark, data_dir, "tickets").withColumns(derived_cols)
    short_key = substring("sk_full", 1, SHORT_KEY_LENGTH).alias("sk_short")
    keyed_df = add_surrogate_key(tickets_df, natural_key, "ticket_sk", length)
    return keyed_df.select("ticket_id", *derived_cols, short_key, "ticket_sk")


def changes_to_unknown_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records for tickets that are not yet in the ticket fact table."""
    warehouse = Warehouse.trial(spark, data_dir)
    changes_df = warehouse.read("ticket_changes")
    return new_records(changes_df, warehouse.source("fact_tickets"), TICKET_KEY)
