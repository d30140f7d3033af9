"""Fact tables at step, record, ticket and daily grain, rather than raw interaction grain."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from factload.functions.keys import is_complete_key
from factload.functions.literals import to_literal
from factload.functions.times import date_key
from factload.operators.history import lookup_as_of
from factload.operators.joins import lookup
from factload.operators.lifecycles import summarize_lifecycles
from factload.operators.merge import MergeRules
from factload.operators.sequences import summarize_sequences
from factload.operators.snapshots import count_daily_states
from factload.plans.loads import full_load, upsert_load
from factload.plans.merges import merge_into
from factload.plans.result import LoadResult
from factload.plans.spec import LoadSpec
from factload.servicedesk.tables import (
    CHANGE_ORDER,
    STEP_KEY,
    TICKET_KEY,
    VERSION_ORDER,
    get_latest_steps,
    deduplicate_records,
    handling_secs,
)
from factload.servicedesk.warehouse import Warehouse
from factload.sinks.opening import open_table
from factload.sources.sql import parse_params

UNKNOWN_ACCOUNT_SK = "unknown"
OPEN_STATUSES = ("new", "open", "pending")
RESOLVED_STATUSES = ("solved", "closed")


def load_star_facts(warehouse: Warehouse) -> LoadResult:
    """Load one fact per step, with its account surrogate key, queue name and date key."""
    interactions = warehouse.read("interactions")
    steps = get_latest_steps(
        interactions, "account_id", "queue_id", "started_at", "handle_secs"
    )
    account_keys = (
        warehouse.read("dim_accounts")
        .groupBy("account_id")
        .agg(F.min("account_sk").alias("account_sk"))
    )
    with_queues = lookup(steps, warehouse.read("queues"), "queue_id")
    facts = lookup(with_queues, account_keys, "account_id").select(
        *STEP_KEY,
        coalesce("account_sk", lit(UNKNOWN_ACCOUNT_SK)).alias("account_sk"),
        "queue_name",
        date_key(col("started_at")).alias("date_key"),
        "handle_secs",
    )
    spec = LoadSpec(facts, warehouse.name("fact_steps"), STEP_KEY, "interaction_sk")
    return full_load(warehouse.spark, spec)


def load_point_in_time_facts(warehouse: Warehouse) -> LoadResult:
    """Load one fact per record, joined to the account version as of its start time."""
    facts = lookup_as_of(
        deduplicate_records(
            warehouse.read("interactions"), *STEP_KEY, "account_id", "started_at"
        ),
        warehouse.read("accounts"),
        key=["account_id"],
        at="started_at",
        order_by=VERSION_ORDER,
        attributes=["version_id", "segment"],
    )
    spec = LoadSpec(
        facts, warehouse.name("fact_dated_records"), STEP_KEY, "interaction_sk"
    )
    return full_load(warehouse.spark, spec)


def load_ticket_summaries(warehouse: Warehouse) -> LoadResult:
    """Load one fact per ticket, aggregating its steps and counting its queue transfers.

    Transfers depend on step order, and the alert ticket is a hot key with too many steps to
    sort in a single task, so tickets are aggregated in chunks of consecutive steps.
    """
    interactions = warehouse.read("interactions")
    steps = get_latest_steps(
        interactions, "channel", "queue_id", "started_at", "handle_secs"
    )
    summaries = summarize_sequences(
        steps,
        key=["ticket_id"],
        number="step_no",
        state="queue_id",
        measures={
            "step_count": (F.sum, lit(1)),
            "first_at": (F.min, col("started_at")),
            "last_at": (F.max, col("started_at")),
            "total_secs": (F.sum, handling_secs()),
            "first_channel": (
                lambda channel: min_by(channel, "step_no"),
                col("channel"),
            ),
        },
    ).withColumnRenamed("changes", "transfers")
    spec = LoadSpec(
        summaries, warehouse.name("fact_ticket_summaries"), ["ticket_id"], "ticket_sk"
    )
    return full_load(warehouse.spark, spec)


def refresh_daily_totals(warehouse: Warehouse) -> LoadResult:
    """Merge source totals per day and channel into the daily totals table.

    If the table does not exist, it is seeded from the interaction facts. ``last_action`` records
    whether a refresh has since ``inserted`` or ``updated`` a row, or ``kept`` it unchanged.
    """
    target = open_table(warehouse.spark, warehouse.name("fact_daily_totals"))
    if not target.exists():
        initial_totals = _aggregate_daily_totals(warehouse.read("fact_interactions"))
        target.overwrite(initial_totals.withColumn("last_action", lit("kept")))
    steps = get_latest_steps(
        warehouse.read("interactions"), "channel", "started_at", "handle_secs"
    )
    rules = MergeRules(
        natural_key=["fact_day", "channel"],
        on_insert={"last_action": "inserted"},
        on_update={"last_action": "updated"},
    )
    return merge_into(_aggregate_daily_totals(steps), target, rules, spool=True)


def load_backlog_snapshots(
    warehouse: Warehouse, first_day: str, last_day: str
) -> LoadResult:
    """Load one fact per day and queue, with the end-of-day open ticket count."""
    backlog = count_daily_states(
        warehouse.read("ticket_changes").select(
            *TICKET_KEY, "status", "queue_id", *CHANGE_ORDER
        ),
        key=TICKET_KEY,
        order_by=CHANGE_ORDER,
        counted=col("status").isin(*OPEN_STATUSES),
        group_by=["queue_id"],
        first_day=date.fromisoformat(first_day),
        last_day=date.fromisoformat(last_day),
    )
    spec = LoadSpec(
        source=backlog.withColumnsRenamed(
            {"day": "snapshot_day", "count": "open_tickets"}
        ),
        target=warehouse.name("fact_backlog"),
        natural_key=["snapshot_day", "queue_id"],
        surrogate_key="snapshot_sk",
    )
    return full_load(warehouse.spark, spec)


def load_ticket_lifecycles(warehouse: Warehouse, since: str) -> LoadResult:
    """Upsert lifecycle milestones for tickets with changes ingested at or after ``since``.

    A late-arriving change can fall anywhere in a ticket's history, so affected tickets are
    recomputed in full. A missing table is first seeded from changes ingested before ``since``.
    """

    def build_spec(changes: DataFrame) -> LoadSpec:
        lifecycles = summarize_lifecycles(
            changes,
            TICKET_KEY,
            CHANGE_ORDER,
            "status",
            OPEN_STATUSES,
            RESOLVED_STATUSES,
        )
        return LoadSpec(
            lifecycles, target, TICKET_KEY, "ticket_sk", null_safe_changes=True
        )

    spark = warehouse.spark
    target = warehouse.name("fact_ticket_lifecycles")
    feed = warehouse.read("ticket_changes").where(is_complete_key(TICKET_KEY))
    is_recent = col("ingested_at") >= to_literal(datetime.fromisoformat(since))
    if not spark.catalog.tableExists(target):
        full_load(spark, build_spec(feed.where(~is_recent)))
    changed_keys = feed.where(is_recent).select(*TICKET_KEY).distinct()
    return upsert_load(
        spark, build_spec(lookup(feed, changed_keys, TICKET_KEY, "left_semi"))
    )


def star_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return one star-schema fact per step, even with duplicate or missing dimension rows."""
    return load_star_facts(Warehouse.trial(spark, data_dir)).target.read()


def point_in_time_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return one fact per record, with its point-in-time account version."""
    return load_point_in_time_facts(Warehouse.trial(spark, data_dir)).target.read()


def ticket_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the facts at ticket grain."""
    return load_ticket_summaries(Warehouse.trial(spark, data_dir)).target.read()


def refreshed_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per day and channel after their first refresh."""
    return refresh_daily_totals(Warehouse.trial(spark, data_dir)).target.read()


def backlog_snapshots(
    spark: SparkSession,
    data_dir: str,
    params_json: str = '{"first_day": "2025-01-01", "last_day": "2025-06-30"}',
) -> DataFrame:
    """Load and return the daily backlog per queue for the date range in ``params_json``."""
    warehouse = Warehouse.trial(spark, data_dir)
    return load_backlog_snapshots(warehouse, **parse_params(params_json)).target.read()


def ticket_lifecycles(
    spark: SparkSession, data_dir: str, params_json: str = '{"since": "2025-06-01"}'
) -> DataFrame:
    """Return ticket milestones after an initial load up to ``since`` and an incremental upsert."""
    warehouse = Warehouse.trial(spark, data_dir)
    return load_ticket_lifecycles(warehouse, **parse_params(params_json)).target.read()


def _aggregate_daily_totals(steps: DataFrame) -> DataFrame:
    return (
        steps.where(col("started_at").isNotNull() & col("channel").isNotNull())
        .groupBy(col("started_at").cast("date").alias("fact_day"), "channel")
        .agg(count("*").alias("row_count"), F.sum(handling_secs()).alias("total_secs"))
    )
