"""Tests for service desk jobs run as a scheduler would: by name, repeatedly, on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from factload import open_table, run_job
from factload.__main__ import main
from factload.servicedesk import interaction_loads_sql, restart_drills, streams_sql
from factload.servicedesk.jobs import LOADS, build_job_registry
from factload.servicedesk.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal, data_dir

REQUIRED_PARAMS = {
    "backfill": {"start": "2025-02-10", "end": "2025-04-01"},
    "backlog_snapshots": {"first_day": "2025-01-01", "last_day": "2025-01-31"},
    "nightly": {"night": "2025-07-01"},
    "rekey": {"natural_key": ["account_id", "ticket_id", "step_no"], "length": 20},
    "remove_purged": {"max_share": 1},
    "ticket_desk_merge": {"desk": "retail"},
    "ticket_lifecycles": {"since": "2025-05-01"},
}
IDEMPOTENT_JOBS = [
    *[
        "account_history_update",
        "account_placeholders",
        "account_refresh",
        "account_tags",
    ],
    *[
        "catch_up",
        "daily_totals",
        "fill_segments",
        "nightly",
        "recent",
        "rekey",
        "remove_purged",
    ],
    *[
        "repoint_accounts",
        "ticket_desk_merge",
        "ticket_lifecycles",
        "ticket_replay",
        "validated",
    ],
]


@pytest.fixture
def warehouse(spark):
    return Warehouse.trial(spark, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "job, params, table",
    [
        ("incremental", {"null_safe_keys": True}, "fact_interactions"),
        ("recent", {}, "fact_interactions"),
        ("backfill", {"start": "2025-02-10", "end": "2025-04-01"}, "fact_interactions"),
        ("fill_segments", {}, "fact_interactions"),
        ("deduplicate", {}, "fact_interactions"),
        ("compact", {}, "fact_interactions"),
        ("nightly", {"night": "2025-07-01"}, "fact_interactions"),
        (
            "ticket_merge",
            {"null_safe_keys": True, "null_safe_changes": True},
            "fact_tickets",
        ),
        ("ticket_desk_merge", {"desk": ""}, "fact_tickets"),
        ("account_placeholders", {}, "dim_accounts"),
        ("daily_totals", {}, "fact_daily_totals"),
    ],
)
def test_rerun_leaves_rows_unchanged(spark, warehouse, job, params, table):
    def run_and_collect():
        build_job_registry(warehouse)[job](spark, params)
        return warehouse.read(table).collect()

    assert_rows_equal(run_and_collect(), run_and_collect())


@pytest.mark.parametrize(
    "job, table, ledger, quarantine",
    [
        (
            "validated",
            "fact_interactions",
            "interaction_ledger",
            "rejected_interactions",
        ),
        (
            "ticket_import",
            "fact_tickets",
            "ticket_import_ledger",
            "rejected_ticket_imports",
        ),
    ],
)
def test_target_and_quarantine_counts_match_ledger(
    warehouse, job, table, ledger, quarantine
):
    initial_dtypes = warehouse.read(table).dtypes
    initial_count = warehouse.read(table).count()
    run_record = run_job(build_job_registry(warehouse), warehouse.run_log(), job)
    outcome_counts = dict(warehouse.read(ledger).groupBy("outcome").count().collect())
    assert (
        run_record.inserted_rows
        == run_record.target_rows - initial_count
        == outcome_counts["inserted"]
    )
    assert warehouse.read(quarantine).count() == outcome_counts["rejected"]
    assert warehouse.read(table).dtypes == initial_dtypes

    run_job(build_job_registry(warehouse), warehouse.run_log(), job)
    assert warehouse.read(quarantine).count() == outcome_counts["rejected"]


def test_every_job_can_run_twice_on_same_warehouse(spark, tmp_path):
    def run_twice(job):
        warehouse = Warehouse.trial(spark, data_dir("sf0.001"))
        params = REQUIRED_PARAMS.get(job, {})
        jobs = build_job_registry(warehouse)
        if job.startswith("stream_"):
            params = {
                name: str(tmp_path / job / name) for name in ("landing", "checkpoint")
            }
            source = "ticket_changes" if job == "stream_tickets" else "interactions"
            warehouse.read(source).write.parquet(params["landing"])
        for run_label in ("first", "second"):
            if job == "ticket_merge_undo":
                jobs["ticket_merge"](spark, {"log_as": run_label})
                params = {"logged_as": run_label}
            result = jobs[job](spark, params)
        return getattr(result, "wrote", bool(result))

    with ThreadPoolExecutor(6) as pool:
        wrote_on_rerun = dict(zip(LOADS, pool.map(run_twice, LOADS)))
    assert not [job for job in IDEMPOTENT_JOBS if wrote_on_rerun[job]]


def test_backfill_and_full_load_add_no_extra_fact_columns(spark, warehouse):
    jobs = build_job_registry(warehouse)
    fact_table = warehouse.target("fact_interactions")
    initial_columns = spark.table(fact_table).columns
    jobs["backfill"](spark, REQUIRED_PARAMS["backfill"])
    assert spark.table(fact_table).columns == initial_columns
    jobs["full"](spark, {"source": "interactions"})
    assert_matches_sql(
        spark.table(fact_table),
        warehouse.data_dir,
        interaction_loads_sql.RELOADED_FACTS,
    )


@pytest.mark.parametrize(
    "drill",
    [
        restart_drills.facts_after_restarted_load,
        restart_drills.facts_around_restarted_reload,
    ],
)
def test_restart_drill_fails_mid_write_then_recovers(
    spark, warehouse, monkeypatch, drill
):
    def attempt_and_verify(*args):
        original_attempt(*args)
        (orphaned_dir,) = fact_table.unused_folders()
        assert (
            spark.read.parquet(f"{orphaned_dir}/*").count() > 0
            and fact_table.state() == initial_state
        )

    fact_table = open_table(spark, warehouse.target("fact_interactions"))
    original_attempt = restart_drills.attempt_and_stop
    initial_state = fact_table.state()
    monkeypatch.setattr(restart_drills, "attempt_and_stop", attempt_and_verify)
    monkeypatch.setattr(Warehouse, "trial", lambda *_: warehouse)
    drill(spark, warehouse.data_dir)
    failed_run, restarted_run = (
        warehouse.run_log().history().orderBy("start_time").collect()
    )
    assert (failed_run.status, restarted_run.status) == ("FATAL_ERROR", "SUCCESS")
    assert "stopped halfway" in failed_run.message


def test_refresh_populates_placeholders_and_preserves_surrogate_keys(spark, warehouse):
    jobs = build_job_registry(warehouse)
    jobs["account_placeholders"](spark, {})
    placeholders = (
        warehouse.read("dim_accounts").where("tbl_updt_dttm IS NULL").collect()
    )
    jobs["account_refresh"](spark, {"null_safe_changes": True})
    refreshed_df = warehouse.read("dim_accounts").where("tbl_updt_dttm IS NULL")

    assigned_keys = [(row.account_id, row.account_sk) for row in placeholders]
    assert_rows_equal(refreshed_df.select("account_id", "account_sk"), assigned_keys)
    null_name_count = sum(row.account_name is None for row in placeholders)
    assert refreshed_df.where("account_name IS NULL").count() < null_name_count


def test_streaming_job_processes_each_file_once(spark, warehouse, tmp_path):
    params = {
        "landing": str(tmp_path / "landing"),
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    interactions_df = warehouse.read("interactions")
    for predicate in ("ingested_at >= '2025-04-01'", "ingested_at < '2025-04-01'"):
        interactions_df.where(predicate).write.mode("append").parquet(params["landing"])
        build_job_registry(warehouse)["stream_arrivals"](spark, params)
    counts_df = warehouse.read("hourly_arrivals")
    assert_matches_sql(counts_df, warehouse.data_dir, streams_sql.HOURLY_ARRIVALS)


def test_cli_runs_job_and_returns_exit_code(spark, database):
    input_dir = data_dir("sf0.001")
    options = [
        "--jobs",
        "factload.servicedesk.jobs",
        "--database",
        database,
        "--tables",
        input_dir,
    ]
    assert main(["incremental", *options]) == 0
    assert main(["full", *options, "--params", '{"source": "absent"}']) == 1
    assert main(["full", *options, "--params", '{"misspelt": 1}']) == 1
    assert main(["full", *options, "--params", "{"]) == main(options) == 2

    facts_df = spark.table("fact_interactions")
    assert_matches_sql(facts_df, input_dir, interaction_loads_sql.FACTS_WITH_NEW_STEPS)
    status_counts_df = spark.table("run_log").groupBy("status").count()
    assert_rows_equal(status_counts_df, [("SUCCESS", 1), ("FATAL_ERROR", 2)])


def test_cli_lists_job_descriptions_and_parameters(capsys):
    assert main(["--list", "--jobs", "factload.servicedesk.jobs"]) == 0
    listing = capsys.readouterr().out
    assert (
        "backfill\n    Reload the steps" in listing
        and "Parameters: start, end" in listing
    )
