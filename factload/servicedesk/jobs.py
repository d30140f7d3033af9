"""Registry of service desk loads by scheduler job name. JSON parameters become arguments."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from factload.errors import CallRefused
from factload.plans.jobs import Job, run_job
from factload.plans.runs import RunFailed
from factload.servicedesk import (
    dimensions,
    fact_models,
    interaction_loads,
    repairs,
    scheduled,
    streams,
    ticket_merges,
    validated_loads,
)
from factload.servicedesk.warehouse import Warehouse

LOADS = {
    "incremental": interaction_loads.load_new_interactions,
    "full": interaction_loads.reload_interactions,
    "upsert": interaction_loads.load_corrected_interactions,
    "recent": interaction_loads.load_recent_interactions,
    "screened": interaction_loads.load_screened_interactions,
    "backfill": interaction_loads.backfill_interactions,
    "validated": validated_loads.load_valid_interactions,
    "ticket_import": validated_loads.import_ticket_lists,
    "ticket_merge": ticket_merges.merge_tickets,
    "ticket_merge_undo": ticket_merges.undo_ticket_merge,
    "ticket_status_merge": ticket_merges.merge_status_and_refund,
    "ticket_desk_merge": ticket_merges.merge_one_desk,
    "ticket_change_merge": ticket_merges.merge_changes,
    "account_placeholders": dimensions.add_placeholder_accounts,
    "account_refresh": dimensions.refresh_accounts,
    "account_history": dimensions.load_segment_history,
    "account_history_update": dimensions.extend_segment_history,
    "account_tags": dimensions.refresh_tag_bridge,
    "account_survivors": dimensions.load_account_survivors,
    "queue_hierarchy": dimensions.load_queue_hierarchy,
    "star_facts": fact_models.load_star_facts,
    "point_in_time_facts": fact_models.load_point_in_time_facts,
    "ticket_summaries": fact_models.load_ticket_summaries,
    "ticket_lifecycles": fact_models.load_ticket_lifecycles,
    "daily_totals": fact_models.refresh_daily_totals,
    "backlog_snapshots": fact_models.load_backlog_snapshots,
    "fill_segments": repairs.fill_missing_segments,
    "repoint_accounts": repairs.repoint_merged_accounts,
    "remove_purged": repairs.remove_purged_steps,
    "deduplicate": repairs.deduplicate_interactions,
    "rekey": repairs.rekey_interactions,
    "compact": repairs.compact,
    "nightly": scheduled.refresh_warehouse,
    "ticket_replay": scheduled.replay_ticket_changes,
    "catch_up": scheduled.catch_up_interactions,
    "stream_steps": streams.build_file_stream_load(
        streams.new_steps_writer, "interactions"
    ),
    "stream_records": streams.build_file_stream_load(
        streams.new_records_writer, "interactions"
    ),
    "stream_arrivals": streams.build_file_stream_load(
        streams.arrival_counts_writer, "interactions", streams.SMALL_STATE_CONF
    ),
    "stream_tickets": streams.build_file_stream_load(
        streams.ticket_state_writer, "ticket_changes"
    ),
}

# The first and last calls are valid; the others cover each failure mode.
SAMPLE_CALLS = (
    ("incremental", "{}"),
    ("unknown", "{}"),
    ("", "{}"),
    ("full", '{"source": "absent"}'),
    ("full", '{"source": '),
    ("full", "{}"),
)

_CALL_REPORT_SCHEMA = pa.schema(
    {
        "call_no": pa.int32(),
        "job_name": pa.string(),
        "status": pa.string(),
        "start_time": pa.timestamp("us", "UTC"),
        "end_time": pa.timestamp("us", "UTC"),
        "message": pa.string(),
        "target_rows": pa.int64(),
    }
)


def build_job_registry(warehouse: Warehouse | None = None) -> dict[str, Job]:
    """Wrap each load as a job for ``run_job``. ``warehouse`` defaults to the current database."""

    def build_job(load: Callable[..., Any]) -> Job:
        def job(spark: SparkSession, params: Mapping[str, Any]) -> Any:
            return load(warehouse or Warehouse.current(spark), **params)

        _, *param_names = inspect.signature(load).parameters
        job.__doc__ = (
            f"{inspect.getdoc(load)}\nParameters: {', '.join(param_names) or 'none'}"
        )
        return job

    return {name: build_job(load) for name, load in LOADS.items()}


JOBS = build_job_registry()


def run_job_calls(
    spark: SparkSession, data_dir: str, calls: Sequence[tuple[str, str]] = SAMPLE_CALLS
) -> DataFrame:
    """Run each (job name, JSON parameters) pair in ``calls`` and report its outcome.

    A rejected call has a null status. ``target_rows`` counts the interaction facts after the call.
    """
    warehouse = Warehouse.trial(spark, data_dir)
    jobs = build_job_registry(warehouse)
    run_log = warehouse.run_log()
    fact_table = warehouse.target("fact_interactions")

    reports = []
    for call_no, (job_name, params_json) in enumerate(calls, start=1):
        try:
            outcome = vars(run_job(jobs, run_log, job_name, params_json))
        except RunFailed as exc:
            outcome = vars(exc.record)
        except CallRefused as exc:
            outcome = {"job_name": job_name, "message": str(exc)}
        reports.append(
            {
                **outcome,
                "call_no": call_no,
                "target_rows": spark.table(fact_table).count(),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(reports, _CALL_REPORT_SCHEMA))
