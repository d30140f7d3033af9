"""Compare the output of each deterministic job with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from os.path import abspath
from urllib.parse import unquote, urlparse

import pytest

from factload.servicedesk import (
    batches,
    batches_sql,
    checks,
    checks_sql,
    dimensions,
    dimensions_sql,
    fact_models,
    fact_models_sql,
    interaction_loads,
    interaction_loads_sql,
    jobs,
    jobs_sql,
    repairs,
    repairs_sql,
    restart_drills,
    restart_drills_sql,
    run_reports,
    run_reports_sql,
    scheduled,
    scheduled_sql,
    streams,
    streams_sql,
    ticket_merges,
    ticket_merges_sql,
    validated_loads,
    validated_loads_sql,
)
from tests.support import assert_matches_sql, to_multiset, connect_duckdb

EXACT_CASES = {
    interaction_loads.facts_after_incremental_load: interaction_loads_sql.FACTS_WITH_NEW_STEPS,
    interaction_loads.facts_after_full_load: interaction_loads_sql.RELOADED_FACTS,
    interaction_loads.first_two_runs: interaction_loads_sql.FIRST_TWO_RUNS,
    interaction_loads.facts_after_two_loads: interaction_loads_sql.FACTS_AFTER_TWO_LOADS,
    interaction_loads.facts_after_null_safe_load: interaction_loads_sql.FACTS_AFTER_NULL_SAFE_LOAD,
    interaction_loads.facts_after_corrections: interaction_loads_sql.CORRECTED_FACTS,
    interaction_loads.facts_after_recent_load: interaction_loads_sql.FACTS_WITH_RECENT_STEPS,
    interaction_loads.facts_after_backfill: interaction_loads_sql.FACTS_WITH_MARCH_RELOADED,
    interaction_loads.repeated_new_steps: interaction_loads_sql.DUPLICATE_NEW_KEYS,
    restart_drills.facts_after_restarted_load: restart_drills_sql.FACTS_AFTER_RESTART,
    restart_drills.facts_around_restarted_reload: restart_drills_sql.FACTS_AROUND_RESTART,
    batches.interactions_with_queues: batches_sql.INTERACTIONS_WITH_QUEUES,
    batches.stripped_interactions: batches_sql.STRIPPED_INTERACTIONS,
    batches.ticket_key_derivation: batches_sql.TICKET_KEY_DERIVATION,
    batches.changes_to_unknown_tickets: batches_sql.CHANGES_TO_UNKNOWN_TICKETS,
    ticket_merges.tickets_after_merge: ticket_merges_sql.MERGED_TICKETS,
    ticket_merges.tickets_after_null_safe_merge: ticket_merges_sql.TICKETS_AFTER_NULL_SAFE_MERGE,
    ticket_merges.tickets_after_stamped_merge: ticket_merges_sql.TIMESTAMPED_TICKETS,
    ticket_merges.tickets_after_narrow_merge: ticket_merges_sql.TICKETS_AFTER_NARROW_MERGE,
    ticket_merges.tickets_after_desk_merge: ticket_merges_sql.TICKETS_WITH_RETAIL_MERGED,
    ticket_merges.tickets_after_latest_changes: ticket_merges_sql.TICKETS_WITH_LATEST_CHANGES,
    ticket_merges.ambiguously_changed_tickets: ticket_merges_sql.AMBIGUOUS_CHANGE_KEYS,
    ticket_merges.ticket_merge_preview: ticket_merges_sql.TICKET_MERGE_PREVIEW,
    ticket_merges.ticket_change_log: ticket_merges_sql.TICKET_CHANGE_LOG,
    dimensions.accounts_with_placeholders: dimensions_sql.ACCOUNTS_WITH_PLACEHOLDERS,
    dimensions.refreshed_accounts: dimensions_sql.REFRESHED_ACCOUNTS,
    dimensions.segment_history: dimensions_sql.SEGMENT_HISTORY,
    dimensions.extended_segment_history: dimensions_sql.EXTENDED_SEGMENT_HISTORY,
    dimensions.refreshed_tag_bridge: dimensions_sql.TAG_BRIDGE,
    fact_models.ticket_lifecycles: fact_models_sql.TICKET_LIFECYCLES,
    dimensions.queue_hierarchy: dimensions_sql.QUEUE_HIERARCHY,
    dimensions.account_survivors: dimensions_sql.ACCOUNT_SURVIVORS,
    fact_models.star_facts: fact_models_sql.STAR_FACTS,
    fact_models.point_in_time_facts: fact_models_sql.POINT_IN_TIME_FACTS,
    fact_models.ticket_summaries: fact_models_sql.TICKET_SUMMARIES,
    fact_models.refreshed_daily_totals: fact_models_sql.REFRESHED_DAILY_TOTALS,
    fact_models.backlog_snapshots: fact_models_sql.BACKLOG_SNAPSHOTS,
    validated_loads.import_outcomes: validated_loads_sql.IMPORT_OUTCOMES,
    validated_loads.record_outcomes: validated_loads_sql.RECORD_OUTCOMES,
    repairs.facts_with_filled_segments: repairs_sql.FACTS_WITH_FILLED_SEGMENTS,
    repairs.deduplicated_facts: repairs_sql.DEDUPLICATED_FACTS,
    repairs.rekeyed_facts: repairs_sql.REKEYED_FACTS,
    scheduled.summary_after_resumed_refresh: scheduled_sql.MONTHLY_SUMMARY,
    scheduled.tickets_after_replay: scheduled_sql.REPLAYED_TICKETS,
    scheduled.catch_up_counts: scheduled_sql.CATCH_UP_COUNTS,
    streams.streamed_record_facts: streams_sql.RECORD_FACTS,
    streams.streamed_ticket_states: streams_sql.TICKETS_AT_LATEST_CHANGE,
    streams.streamed_hourly_arrivals: streams_sql.HOURLY_ARRIVALS,
    checks.reconcile_interactions: checks_sql.DAILY_RECONCILIATION,
    checks.stale_interaction_facts: checks_sql.STALE_FACTS,
    checks.preview_interaction_reload: checks_sql.RELOAD_DIFFERENCES,
    checks.account_lookup_problems: checks_sql.ACCOUNT_LOOKUP_VIOLATIONS,
    checks.profile_interaction_keys: checks_sql.KEY_PROFILES,
    checks.step_key_collisions: checks_sql.STEP_KEY_COLLISIONS,
    checks.ambiguous_import_keys: checks_sql.AMBIGUOUS_IMPORT_KEYS,
    checks.interaction_key_conflicts: checks_sql.SURROGATE_KEY_CONFLICTS,
    checks.profile_ticket_changes: checks_sql.TICKET_CHANGE_PROFILE,
    run_reports.jobs_to_restart: run_reports_sql.JOBS_TO_RESTART,
    run_reports.overlapping_runs: run_reports_sql.OVERLAPPING_RUNS,
    interaction_loads.facts_to_be_inserted: interaction_loads_sql.NEW_FACTS,
    interaction_loads.facts_after_screened_load: interaction_loads_sql.FACTS_WITH_NEW_STEPS,
    ticket_merges.tickets_after_undone_merge: ticket_merges_sql.UNCHANGED_TICKETS,
    repairs.facts_of_surviving_accounts: repairs_sql.FACTS_OF_SURVIVING_ACCOUNTS,
    repairs.facts_without_purged_steps: repairs_sql.FACTS_WITHOUT_PURGED_STEPS,
}
FLOATING_POINT_CASES = {
    run_reports.job_summaries: run_reports_sql.JOB_SUMMARIES,
    run_reports.job_durations: run_reports_sql.JOB_DURATIONS,
}


@pytest.fixture(scope="module")
def started(request, spark, tables):
    """Yield a future per selected job. Jobs run concurrently, as each mostly waits on small tables."""
    callspecs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    selected_jobs = [
        callspec.params["trial"] for callspec in callspecs if "trial" in callspec.params
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(job, spark, tables) for job in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("trial", EXACT_CASES)
def test_job_output_matches_reference_sql(started, tables, trial):
    assert_matches_sql(started[trial].result(), tables, EXACT_CASES[trial])


@pytest.mark.parametrize("trial", FLOATING_POINT_CASES)
def test_report_matches_reference_sql_after_rounding(started, tables, trial):
    assert_matches_sql(
        started[trial].result(), tables, FLOATING_POINT_CASES[trial], rounded=True
    )


def test_job_results_read_only_from_data_and_checkpoint_dirs(spark, started, tables):
    allowed_dirs = (abspath(tables), spark.conf.get("spark.checkpoint.dir"))
    files = [
        file for future in started.values() for file in future.result().inputFiles()
    ]
    assert [
        file
        for file in files
        if not unquote(urlparse(file).path).startswith(allowed_dirs)
    ] == []


def test_audit_table_records_row_counts_per_merge(spark, tables):
    audit_df = ticket_merges.ticket_merge_audit(spark, tables)
    counts_df = audit_df.drop("start_time", "end_time")
    assert_matches_sql(counts_df, tables, ticket_merges_sql.AUDITED_MERGE_COUNTS)
    assert all(run.start_time <= run.end_time for run in audit_df.collect())


def test_job_calls_report_success_failure_or_rejection(spark, tables):
    report_df = jobs.run_job_calls(spark, tables)
    outcomes_df = report_df.drop("start_time", "end_time", "message")
    assert_matches_sql(outcomes_df, tables, jobs_sql.CALL_OUTCOMES)

    first, unknown_job, unnamed_job, missing_source, malformed, last = (
        report_df.orderBy("call_no").collect()
    )
    assert first.message == last.message == "Pipeline executed successfully."
    assert unknown_job.message.startswith("Pipeline failed: There is no job 'unknown'")
    assert (
        missing_source.message.startswith("Pipeline failed: ")
        and "absent" in missing_source.message
    )
    assert all(
        call.start_time <= call.end_time
        for call in (first, unknown_job, missing_source, last)
    )
    assert all(
        call.start_time is call.end_time is None for call in (unnamed_job, malformed)
    )


def test_loads_log_stages_for_every_outcome(spark, tables):
    log_df = restart_drills.collect_sample_run_stages(spark, tables)
    assert_matches_sql(
        log_df.drop("message", "logged_at"), tables, restart_drills_sql.LOGGED_STAGES
    )
    entries = log_df.orderBy("logged_at").collect()
    for run_no in range(1, 5):
        stages = [entry.stage for entry in entries if entry.run_no == run_no]
        assert (stages[0], stages[-1]) == ("query", "finished")
    (failure_message,) = (entry.message for entry in entries if entry.stage == "failed")
    assert "stage write" in failure_message and "stopped halfway" in failure_message


def test_stream_inserts_one_record_per_new_step(spark, tables):
    inserted_rows = to_multiset(streams.stream_and_get_new_steps(spark, tables))
    with connect_duckdb(tables) as connection:
        candidate_rows = to_multiset(
            connection.sql(streams_sql.POSSIBLE_NEW_STEPS).fetchall()
        )
    assert inserted_rows <= candidate_rows
    assert sorted(row[:2] for row in inserted_rows.elements()) == sorted(
        {row[:2] for row in candidate_rows}
    )
