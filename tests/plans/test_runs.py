"""Tests for the run log, job dispatch by name, and resumable multi-step runs."""

from datetime import date
from functools import partial

import pytest

from factload import (
    CallRefused,
    LoadError,
    LoadResult,
    LoadSpec,
    RunFailed,
    RunLog,
    Step,
    UnknownJob,
    full_load,
    incremental_load,
    load_job,
    open_table,
    run_by_month,
    run_job,
    run_steps,
)
from factload.monitoring.history import summarize_jobs, find_unfinished_jobs
from factload.scratch import materialize
from tests.support import assert_rows_equal, inject_failure, make_df


@pytest.fixture
def log(spark, database):
    return RunLog(spark, "runs")


def stop(*_):
    raise ValueError("made to fail\nwith a second line")


def test_run_status_changes_from_in_progress_to_success(log):
    active_runs = []
    record = log.run(
        "job",
        lambda: active_runs.extend(log.history().collect()),
        {"day": date(2025, 1, 1)},
    )
    assert [(run.status, run.end_time) for run in active_runs] == [
        ("IN_PROGRESS", None)
    ]

    (run,) = log.history().collect()
    assert (run.run_id, run.status) == (record.run_id, "SUCCESS")
    assert run.message == "Pipeline executed successfully."
    assert run.params_json == '{"day": "2025-01-01"}' and run.start_time <= run.end_time


@pytest.mark.parametrize(
    "work, cause",
    [
        (stop, "made to fail"),
        (lambda: False, "reported a failure"),
        (
            lambda: inject_failure(make_df("id int", [(1,)]), "id", 1).collect(),
            "made to fail",
        ),
    ],
)
def test_failure_is_logged_as_single_line_and_raised(log, work, cause):
    with pytest.raises(RunFailed) as exc_info:
        log.run("job", work)
    (run,) = log.history().collect()
    assert run.status == "FATAL_ERROR" and run.end_time is not None
    assert run.message.startswith("Pipeline failed: ") and run.message == str(
        exc_info.value
    )
    assert cause in run.message and "\n" not in run.message


def test_killed_run_is_reported_as_unfinished(log):
    def simulate_kill():
        raise SystemExit

    log.run("job", lambda: None)
    with pytest.raises(SystemExit):
        log.run("job", simulate_kill, {"day": 2})
    unfinished_df = find_unfinished_jobs(log.history()).select(
        "status", "params_json", "runs_since_success"
    )
    assert_rows_equal(unfinished_df, [("IN_PROGRESS", '{"day": 2}', 1)])
    assert_rows_equal(
        summarize_jobs(log.history()).select("succeeded", "unfinished"), [(1, 1)]
    )
    assert log.history().where("end_time IS NULL").isEmpty()


def test_end_time_is_recorded_when_target_count_fails(spark, log):
    with pytest.raises(RunFailed):
        log.run("job", lambda: LoadResult(open_table(spark, "absent"), 0, wrote=False))
    assert_rows_equal(
        log.history().selectExpr("status", "end_time IS NULL"), [("FATAL_ERROR", False)]
    )


def test_stage_entries_are_readable_during_run(spark, database):
    def load_and_check_stages():
        full_load(spark, LoadSpec(spark.range(3), "facts", ["id"], "sk"))
        assert_rows_equal(
            log.stage_entries().select("stage"), [("query",), ("keys",), ("write",)]
        )

    log = RunLog(spark, "runs", stages=True)
    log.run("job", load_and_check_stages)


def test_run_job_passes_parameters_and_records_row_counts(spark, log):
    spec = LoadSpec(
        "SELECT id FROM range(9) WHERE id < :n", "facts", ["id"], params={"n": 1}
    )
    jobs = {"reload": load_job(full_load, spec)}
    assert run_job(jobs, log, "reload").target_rows == 1
    run_job(jobs, log, "reload", '{"n": 3}')
    counts_df = log.ended_runs().select(
        "batch_rows", "merged_rows", "target_rows", "wrote"
    )
    assert_rows_equal(counts_df, [(1, 1, 1, True), (3, 3, 3, True)])


def test_run_is_logged_for_unknown_jobs_but_not_malformed_calls(log):
    for name, params in [(None, "{}"), ("", "{}"), ("job", "{")]:
        with pytest.raises(CallRefused):
            run_job({"job": stop}, log, name, params)
    assert log.history().isEmpty()

    with pytest.raises(RunFailed) as exc_info:
        run_job({"job": stop}, log, "retired")
    assert (
        isinstance(exc_info.value.__cause__, UnknownJob) and log.history().count() == 1
    )


def test_run_steps_stops_on_failure_and_resumes_from_failed_step(spark, log):
    completed_load_ids = []
    first, second, third = (
        Step(name, completed_load_ids.append, {"night": 1}) for name in "abc"
    )
    with pytest.raises(RunFailed):
        run_steps(log, [first, Step("b", stop, {"night": 1}), third])
    assert completed_load_ids == [first.load_id]

    next_night_step = Step("a", completed_load_ids.append, {"night": 2})
    run_steps(RunLog(spark, "runs"), [first, second, third, next_night_step])
    assert completed_load_ids == [
        step.load_id for step in (first, second, third, next_night_step)
    ]


def test_step_retry_does_not_repeat_committed_write(spark, log):
    open_table(spark, "facts").overwrite(make_df("id int"))
    load = partial(
        incremental_load, spark, LoadSpec(make_df("id int", [(None,)]), "facts", ["id"])
    )
    with pytest.raises(RunFailed):
        run_steps(log, [Step("facts", lambda load_id: stop(load(load_id)))])
    (record,) = run_steps(log, [Step("facts", load)])
    assert record.inserted_rows == record.target_rows == 1


def test_run_by_month_loads_oldest_first_and_resumes_after_failure(log):
    days = [date(2025, 3, 31), date(2024, 12, 1), date(2025, 1, 5), date(2025, 1, 6)]
    backlog_df = make_df("day date", [(day,) for day in days])
    loaded_batches = []

    def load(df, _, fail_at=None):
        if len(loaded_batches) == fail_at:
            stop()
        loaded_batches.append(sorted(row.day for row in df.collect()))

    with pytest.raises(RunFailed):
        run_by_month(log, "catch_up", backlog_df, "day", partial(load, fail_at=1))
    assert len(run_by_month(log, "catch_up", backlog_df, "day", load)) == 2
    assert loaded_batches == [days[1:2], days[2:], days[:1]]


def make_june_df(*days):
    return make_df("day date", [(date(2025, 6, day),) for day in days])


def test_run_by_month_continues_partial_month_but_rejects_late_arriving_rows(log):
    def catch_up(backlog_df):
        run_by_month(
            log,
            "catch_up",
            backlog_df,
            "day",
            lambda df, _: batch_sizes.append(df.count()),
        )

    batch_sizes = []
    for backlog_df in (
        make_june_df(1, 14),
        make_june_df(1, 14),
        make_june_df(1, 14, 15, 16, 30),
    ):
        catch_up(backlog_df)
    assert batch_sizes == [2, 3]
    with pytest.raises(LoadError, match="at or before 2025-06-30"):
        catch_up(make_june_df(1, 14, 15, 16, 30, 30))


def test_restart_does_not_recompute_completed_months(spark, log):
    backlog_df = materialize(
        make_df("day date, n int", [(date(2025, n, 1), n) for n in (4, 5, 6)])
    )
    run_by_month(log, "catch_up", backlog_df.where("n < 6"), "day", lambda *_: None)
    (record,) = run_by_month(
        log, "catch_up", inject_failure(backlog_df, "n", 4), "day", lambda *_: None
    )
    assert "2025-06-01" in record.params_json


def test_retry_after_committed_write_appends_only_new_rows(spark, log):
    facts = open_table(spark, "facts")
    with pytest.raises(RunFailed):
        run_by_month(
            log,
            "catch_up",
            make_june_df(1, 2),
            "day",
            lambda *args: stop(facts.append(*args)),
        )
    run_by_month(log, "catch_up", make_june_df(1, 2, 3), "day", facts.append)
    assert_rows_equal(facts.read(), make_june_df(1, 2, 3))


def test_run_by_month_raises_on_null_dates(log):
    with pytest.raises(LoadError, match="no month"):
        run_by_month(log, "catch_up", make_df("day date", [(None,)]), "day", stop)
