"""Load strategies for the interaction facts: ticket steps enriched with the account segment."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from factload.errors import RepeatedNewKeys
from factload.operators.columns import create_empty_df
from factload.operators.joins import lookup
from factload.operators.new_records import new_records
from factload.plans.loads import (
    backfill_load,
    full_load,
    high_water_mark_load,
    incremental_load,
    screened_load,
    upsert_load,
)
from factload.plans.result import LoadResult
from factload.plans.runs import run_param
from factload.plans.spec import LoadSpec
from factload.servicedesk.tables import RECORD_ORDER, STEP_KEY
from factload.servicedesk.warehouse import Warehouse
from factload.sinks.partitioning import Partitioning
from factload.sinks.table import Period, Table
from factload.sources.sql import parse_params

# The join fans out: each interaction appears once per version of its account.
LANDED_INTERACTIONS = """
    SELECT i.ticket_id, i.step_no, i.account_id, i.channel, i.started_at, i.handle_secs,
           a.segment, i.ingested_at
    FROM IDENTIFIER(:source) AS i
    LEFT JOIN IDENTIFIER(:accounts) AS a ON i.account_id = a.account_id
"""

INTERACTIONS = f"SELECT * EXCEPT (ingested_at) FROM ({LANDED_INTERACTIONS})"

KEYED_INTERACTIONS = (
    f"{INTERACTIONS} WHERE ticket_id IS NOT NULL AND step_no IS NOT NULL"
)

# Join with <=>, as in lookup(), so that a skewed account's partition can be split.
INTERACTIONS_WITH_CURRENT_SEGMENT = """
    WITH current_accounts AS (
        SELECT account_id, max_by(segment, struct(updated_at, version_id)) AS segment
        FROM IDENTIFIER(:accounts)
        WHERE account_id IS NOT NULL
        GROUP BY account_id
    )
    SELECT i.ticket_id, i.step_no, i.account_id, i.channel, i.started_at, i.handle_secs,
           a.segment, i.ingested_at, i.record_id
    FROM IDENTIFIER(:source) AS i
    LEFT JOIN current_accounts AS a ON i.account_id <=> a.account_id
"""


def build_interaction_spec(
    warehouse: Warehouse,
    sql: str = INTERACTIONS,
    source: str | None = None,
    target: str | Table | None = None,
) -> LoadSpec:
    """Build the ``LoadSpec`` shared by all interaction fact loads.

    ``source`` and ``target`` override the default tables.
    """
    return LoadSpec(
        source=sql,
        target=target or warehouse.target("fact_interactions"),
        natural_key=STEP_KEY,
        surrogate_key="interaction_sk",
        params={
            "source": warehouse.resolve(source or "interactions"),
            "accounts": warehouse.source("accounts"),
        },
    )


def load_new_interactions(
    warehouse: Warehouse,
    source: str | None = None,
    null_safe_keys: bool = False,
    refuse_repeated_keys: bool = False,
) -> LoadResult:
    """Insert steps that are not yet in the fact table. See ``LoadSpec`` for the two flags."""
    spec = replace(
        build_interaction_spec(warehouse, source=source),
        null_safe_keys=null_safe_keys,
        refuse_repeated_keys=refuse_repeated_keys,
    )
    return incremental_load(warehouse.spark, spec)


def reload_interactions(
    warehouse: Warehouse, source: str | None = None, min_share: float = 0
) -> LoadResult:
    """Overwrite the fact table's rows and schema from the source, which has no audit columns.

    The load is rejected if the new row count would be below ``min_share`` of the current count.
    """
    spec = build_interaction_spec(warehouse, source=source)
    return full_load(warehouse.spark, replace(spec, min_share=min_share))


def load_corrected_interactions(warehouse: Warehouse) -> LoadResult:
    """Upsert each step's latest record, with its account's current segment."""
    spec = build_interaction_spec(warehouse, INTERACTIONS_WITH_CURRENT_SEGMENT)
    return upsert_load(warehouse.spark, replace(spec, latest_by=RECORD_ORDER))


def load_recent_interactions(warehouse: Warehouse) -> LoadResult:
    """Insert new steps, considering only records ingested after the high-water mark."""
    spec = build_interaction_spec(warehouse, LANDED_INTERACTIONS)
    return high_water_mark_load(warehouse.spark, spec, landed_at="ingested_at")


def load_screened_interactions(
    warehouse: Warehouse, source: str | None = None
) -> LoadResult:
    """Insert new steps, using a key summary to look up only keys that may already exist."""
    spec = build_interaction_spec(warehouse, source=source)
    return screened_load(
        warehouse.spark, spec, warehouse.name("fact_interactions_keys")
    )


def backfill_interactions(warehouse: Warehouse, start: str, end: str) -> LoadResult:
    """Reload the steps that started between ``start`` (inclusive) and ``end`` (exclusive).

    The table is partitioned by month, so months outside the period are neither read nor written.
    """
    period = Period(
        "started_at", datetime.fromisoformat(start), datetime.fromisoformat(end)
    )
    fact_table = warehouse.divided(
        "fact_interactions", Partitioning.by_month(period.column)
    )
    return backfill_load(
        warehouse.spark, build_interaction_spec(warehouse, target=fact_table), period
    )


def facts_after_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction facts after inserting new steps."""
    return load_new_interactions(Warehouse.trial(spark, data_dir)).target.read()


def facts_after_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction facts after overwriting their rows and schema from the source."""
    return reload_interactions(Warehouse.trial(spark, data_dir)).target.read()


def facts_after_two_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after two incremental loads. The second reinserts rows with null keys."""
    warehouse = Warehouse.trial(spark, data_dir)
    load_new_interactions(warehouse)
    return load_new_interactions(warehouse).target.read()


def facts_after_null_safe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after an incremental load made idempotent by null-safe key matching."""
    warehouse = Warehouse.trial(spark, data_dir)
    return load_new_interactions(warehouse, null_safe_keys=True).target.read()


def facts_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after upserting corrected and new steps."""
    return load_corrected_interactions(Warehouse.trial(spark, data_dir)).target.read()


def facts_after_recent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after loading records newer than the high-water mark."""
    return load_recent_interactions(Warehouse.trial(spark, data_dir)).target.read()


def facts_after_screened_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after a load prefiltered by a key summary, which yields the same rows."""
    return load_screened_interactions(Warehouse.trial(spark, data_dir)).target.read()


def facts_after_backfill(
    spark: SparkSession,
    data_dir: str,
    params_json: str = '{"start": "2025-03-01 00:00:00", "end": "2025-04-01 00:00:00"}',
) -> DataFrame:
    """Return the facts after backfilling the period given in ``params_json``."""
    warehouse = Warehouse.trial(spark, data_dir)
    return backfill_interactions(warehouse, **parse_params(params_json)).target.read()


def facts_to_be_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental load and return the rows it would insert, with surrogate keys."""
    spec = build_interaction_spec(Warehouse.trial(spark, data_dir))
    return spec.keyed(
        new_records(spec.read_batch(spark), spec.target, spec.natural_key)
    )


def first_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for a new table's initial full load and a no-op incremental load."""
    warehouse = Warehouse.trial(spark, data_dir)
    target = warehouse.name("fact_keyed_interactions")
    spec = build_interaction_spec(warehouse, KEYED_INTERACTIONS, target=target)
    run_log = warehouse.run_log()
    run_log.run("full", lambda: full_load(spark, spec), {"run_no": 1})
    run_log.run("incremental", lambda: incremental_load(spark, spec), {"run_no": 2})
    return run_log.ended_runs().select(
        run_param("run_no").cast("int").alias("run_no"),
        col("job_name").alias("load_mode"),
        "status",
        "batch_rows",
        col("merged_rows").alias("written_rows"),
        "wrote",
        "target_rows",
    )


def repeated_new_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load that rejects duplicate new keys, and return any such keys.

    ``source_records > 1`` indicates a correction, ``source_rows > source_records`` a redelivery,
    and ``batch_rows > source_rows`` join fan-out from an account with multiple versions.
    """
    warehouse = Warehouse.trial(spark, data_dir)
    try:
        load_new_interactions(warehouse, refuse_repeated_keys=True)
    except RepeatedNewKeys as exc:
        duplicate_keys_df = exc.keys
    else:
        duplicate_keys_df = create_empty_df(
            spark, "ticket_id bigint, step_no bigint, batch_rows bigint"
        )

    records_df = lookup(
        warehouse.read("interactions"), duplicate_keys_df, STEP_KEY, "inner"
    )
    return records_df.groupBy(*STEP_KEY, "batch_rows").agg(
        count("*").alias("source_rows"),
        count_distinct("record_id").alias("source_records"),
    )
