"""Streaming loads for the service desk.

Each writer accepts any streaming DataFrame of its source's rows, whether from files or a message
queue. Jobs read the stream from a landing directory. Trial runs replay the stored source through
the writer, stopping and restarting the query after each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from factload.functions.keys import is_complete_key
from factload.functions.times import hour_start, seconds_between
from factload.operators.columns import add_surrogate_key
from factload.operators.joins import lookup
from factload.operators.merge import AUDIT_COLUMNS, CREATED_AT, MergeRules
from factload.operators.new_records import new_records
from factload.scratch import materialize
from factload.servicedesk.tables import (
    CHANGE_ORDER,
    RECORD_ORDER,
    SCHEMAS,
    STEP_KEY,
    STEP_VALUES,
    TICKET_KEY,
    TICKET_STATE,
    current_accounts,
    read_table,
)
from factload.servicedesk.warehouse import Warehouse
from factload.session import configured
from factload.sinks.opening import open_table
from factload.streaming.loads import insert_new_keys, merge_batches
from factload.streaming.replay import read_parquet_stream, replay, run_available_now

LATE_AFTER_SECS = 24 * 60 * 60

# Each shuffle partition writes a state file per micro-batch, and one row per hour needs few partitions.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_RECORD_FACT_COLUMNS = ("record_id", *STEP_KEY, "started_at", "handle_secs")
_STEP_RECORD_COLUMNS = (*STEP_KEY, *STEP_VALUES, *RECORD_ORDER)

WriterFactory = Callable[[Warehouse, DataFrame], DataStreamWriter]


def new_steps_writer(warehouse: Warehouse, interactions: DataFrame) -> DataStreamWriter:
    """Insert each new step once and quarantine records with incomplete keys.

    Account segments come from a snapshot taken each time the stream starts.
    """
    segments_df = materialize(current_accounts(warehouse.read("accounts"), "segment"))

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        facts_df = lookup(
            batch_df.select(*STEP_KEY, *STEP_VALUES), segments_df, "account_id"
        )
        return add_surrogate_key(facts_df, STEP_KEY, "interaction_sk")

    return insert_new_keys(
        interactions.select(*_STEP_RECORD_COLUMNS),
        warehouse.target("fact_interactions"),
        STEP_KEY,
        latest_by=RECORD_ORDER,
        enrich=enrich_batch,
        quarantine=warehouse.name("keyless_records"),
    )


def new_records_writer(
    warehouse: Warehouse, interactions: DataFrame
) -> DataStreamWriter:
    """Append each record once. Corrections are new records that share their step's surrogate key."""
    queues_df = warehouse.read("queues")

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        facts_df = lookup(batch_df, queues_df, "queue_id").select(
            *_RECORD_FACT_COLUMNS, "queue_name"
        )
        return add_surrogate_key(facts_df, STEP_KEY, "interaction_sk")

    records_df = interactions.select(*_RECORD_FACT_COLUMNS, "queue_id")
    return insert_new_keys(
        records_df, warehouse.name("fact_records"), ["record_id"], enrich=enrich_batch
    )


def ticket_state_writer(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Upsert each ticket's latest change, adding ``change_id`` and ``changed_at`` to the fact table."""
    fact_table = open_table(warehouse.spark, warehouse.target("fact_tickets"))
    fact_table.add_columns(changes.select("change_id", "changed_at").schema)
    valid_df = changes.where(is_complete_key(TICKET_KEY)).select(
        *TICKET_KEY, *TICKET_STATE, *CHANGE_ORDER
    )
    rules = MergeRules(TICKET_KEY, latest_by=CHANGE_ORDER, only_newer=True)
    return merge_batches(valid_df, fact_table, rules)


def arrival_counts_writer(
    warehouse: Warehouse, interactions: DataFrame
) -> DataStreamWriter:
    """Count total rows, rows with incomplete keys and rows over a day late per ingestion hour.

    State holds only one row per hour, so no watermark is needed and late data is never dropped.
    """
    delay_secs = seconds_between(col("started_at"), col("ingested_at"))
    counts_df = interactions.groupBy(
        hour_start(col("ingested_at")).alias("hour_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(~is_complete_key(STEP_KEY)).alias("keyless_rows"),
        count_if(delay_secs > LATE_AFTER_SECS).alias("late_rows"),
        F.min("started_at").alias("oldest_started_at"),
    )
    table = warehouse.ensure("hourly_arrivals", counts_df.schema)
    return merge_batches(counts_df, table, MergeRules(["hour_start"])).outputMode(
        "update"
    )


def build_file_stream_load(
    writer_factory: WriterFactory,
    source_table: str,
    settings: Mapping[str, str] | None = None,
) -> Callable[[Warehouse, str, str], None]:
    """Build a load that streams new ``source_table`` files from a landing directory to a writer."""

    def load(warehouse: Warehouse, landing: str, checkpoint: str) -> None:
        stream_df = read_parquet_stream(warehouse.spark, landing, SCHEMAS[source_table])
        with configured(warehouse.spark, settings or {}):
            run_available_now(writer_factory(warehouse, stream_df), checkpoint)

    load.__doc__ = writer_factory.__doc__
    return load


def stream_and_get_new_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream interactions into the fact table and return the newly inserted rows."""
    warehouse = Warehouse.trial(spark, data_dir)
    history_df = warehouse.read("interactions").select(*_STEP_RECORD_COLUMNS)
    replay(history_df, "ingested_at", partial(new_steps_writer, warehouse))

    facts_df = warehouse.read("fact_interactions")
    candidates_df = facts_df.where(is_complete_key(STEP_KEY) & isnull(CREATED_AT)).drop(
        *AUDIT_COLUMNS
    )
    return new_records(
        candidates_df, read_table(spark, data_dir, "fact_interactions"), STEP_KEY
    )


def streamed_record_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream interactions into a new append-only fact table and return its rows."""
    warehouse = Warehouse.trial(spark, data_dir)
    history_df = warehouse.read("interactions").select(
        *_RECORD_FACT_COLUMNS, "queue_id", "ingested_at"
    )
    replay(history_df, "ingested_at", partial(new_records_writer, warehouse))
    return spark.table(warehouse.name("fact_records"))


def streamed_ticket_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the ticket fact table and return each ticket's state."""
    warehouse = Warehouse.trial(spark, data_dir)
    replay(
        warehouse.read("ticket_changes"),
        "ingested_at",
        partial(ticket_state_writer, warehouse),
    )
    facts_df = warehouse.read("fact_tickets")
    return facts_df.select(
        *TICKET_KEY, *TICKET_STATE, "review_note", "change_id", "changed_at"
    )


def streamed_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream interactions through the hourly aggregation and return the resulting counts."""
    warehouse = Warehouse.trial(spark, data_dir)
    history_df = warehouse.read("interactions").select(
        *STEP_KEY, "started_at", "ingested_at"
    )
    with configured(spark, SMALL_STATE_CONF):
        replay(history_df, "ingested_at", partial(arrival_counts_writer, warehouse))
    return spark.table(warehouse.name("hourly_arrivals"))
