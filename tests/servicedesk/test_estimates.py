"""Tests comparing service desk estimates with exact results and held-out runs."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import col, month, when

from factload.servicedesk import estimates, run_reports
from factload.servicedesk.tables import get_table_path, read_table
from tests.support import assert_rows_equal, data_dir, connect_duckdb

JUNE = datetime(2025, 6, 1)


def query_duckdb(dataset_dir, sql):
    with connect_duckdb(dataset_dir) as connection:
        return connection.sql(sql).fetchall()


def test_key_counts_are_within_five_percent(spark, tables):
    counts_sql = """
        count(*), count(DISTINCT (ticket_id, step_no)) FILTER (ticket_id + step_no IS NOT NULL),
        count(DISTINCT ticket_id), count(DISTINCT account_id) FROM interactions
    """
    sql = f"SELECT strftime(ingested_at, '%Y-%m'), {counts_sql} GROUP BY 1 UNION SELECT 'all', {counts_sql}"
    expected = [
        (
            period,
            row_count,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        )
        for period, row_count, *distinct_counts in sorted(query_duckdb(tables, sql))
    ]
    assert (
        sorted(
            map(tuple, estimates.estimate_monthly_key_counts(spark, tables).collect())
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    existing_keys = set(
        query_duckdb(tables, "SELECT ticket_id, step_no FROM fact_interactions")
    )
    records = query_duckdb(
        tables, "SELECT DISTINCT record_id, ticket_id, step_no FROM interactions"
    )
    classified_rows = estimates.classify_records_by_key_summary(spark, tables).collect()
    assert_rows_equal([row[:3] for row in classified_rows], records)

    maybe_known_keys = {
        row[1:3] for row in classified_rows if row.verdict == "maybe_known"
    }
    new_keys = {row[1:3] for row in classified_rows if row.verdict == "new"}
    assert not maybe_known_keys & new_keys and all(
        None not in key for key in maybe_known_keys
    )
    assert all(None in key for key in new_keys & existing_keys)
    assert len(maybe_known_keys - existing_keys) <= max(10, 0.02 * len(new_keys))


def test_arrival_delay_quantiles_are_within_rank_tolerance(spark, tables):
    delays_by_channel = defaultdict(list)
    sql = (
        "SELECT DISTINCT record_id, channel, started_at, ingested_at FROM interactions"
    )
    for _, channel, started_at, ingested_at in query_duckdb(tables, sql):
        if started_at is not None:
            delays_by_channel[channel].append(
                math.floor((ingested_at - started_at).total_seconds())
            )

    delay_estimates = estimates.estimate_arrival_delays(spark, tables).collect()
    assert Counter(row.channel for row in delay_estimates) == Counter(
        delays_by_channel.keys()
    )
    for row in delay_estimates:
        sorted_delays, count = sorted(delays_by_channel[row.channel]), len(
            delays_by_channel[row.channel]
        )
        assert (row.record_count, row.max_secs) == (count, sorted_delays[-1])
        assert row.p50_secs <= row.p95_secs <= row.p99_secs
        for column, quantile in estimates.DELAY_QUANTILES.items():
            ranks = [
                rank
                for rank, delay in enumerate(sorted_delays, start=1)
                if delay == row[column]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_all_hot_keys_are_found_and_infrequent_keys_are_excluded(spark, tables):
    key_columns = ("ticket_id", "account_id", "queue_id")
    rows = query_duckdb(tables, f"SELECT {', '.join(key_columns)} FROM interactions")
    exact_counts = Counter(pair for row in rows for pair in zip(key_columns, row))

    estimated_counts = {
        row[:2]: row[2]
        for row in estimates.find_hot_interaction_keys(spark, tables).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.005 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(rows) + 1


def get_training_sizes_and_later_runs(dataset_dir):
    """Return the training batch sizes per job and the held-out runs for those jobs."""
    sql = """
        SELECT run_id, job_name, batch_rows, start_time FROM job_runs
        WHERE status = 'SUCCESS' AND batch_rows IS NOT NULL
    """
    runs = query_duckdb(dataset_dir, sql)
    training_sizes = defaultdict(list)
    for _, job_name, batch_size, start_time in runs:
        if start_time < JUNE and batch_size > 0:
            training_sizes[job_name].append(batch_size)
    return training_sizes, [
        run[:3] for run in runs if run[3] >= JUNE and run[1] in training_sizes
    ]


def test_every_held_out_run_of_a_known_job_is_scored(spark, tables):
    scored_runs = run_reports.detect_batch_size_anomalies(spark, tables).collect()
    assert_rows_equal(
        [run[:3] for run in scored_runs], get_training_sizes_and_later_runs(tables)[1]
    )
    for run in scored_runs:
        assert 0 < run.expected_rows < math.inf
        assert run.unusual != (
            run.expected_rows / 3 <= run.batch_rows <= run.expected_rows * 3
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_per_job_median_on_held_out_runs(spark, scale):
    training_sizes, _ = get_training_sizes_and_later_runs(data_dir(scale))
    runs = (
        run_reports.detect_batch_size_anomalies(spark, data_dir(scale))
        .where("batch_rows > 0")
        .collect()
    )

    def mean_absolute_log_error(predict):
        return statistics.mean(
            abs(math.log(predict(run) / run.batch_rows)) for run in runs
        )

    baseline_error = mean_absolute_log_error(
        lambda run: statistics.median(training_sizes[run.job_name])
    )
    assert mean_absolute_log_error(lambda run: run.expected_rows) < 0.9 * baseline_error


def test_held_out_runs_do_not_leak_into_forecast(spark, tmp_path):
    runs_df = read_table(spark, data_dir("sf0.001"), "job_runs")
    inflated_batch_size = when(month("start_time") >= 6, 10**9).otherwise(
        col("batch_rows")
    )
    inflated_df = runs_df.where("batch_rows IS NOT NULL").withColumn(
        "batch_rows", inflated_batch_size
    )
    inflated_df.write.parquet(get_table_path(str(tmp_path), "job_runs"))

    def get_forecast(dataset_dir):
        return run_reports.detect_batch_size_anomalies(spark, dataset_dir).select(
            "run_id", "expected_rows"
        )

    assert_rows_equal(get_forecast(str(tmp_path)), get_forecast(data_dir("sf0.001")))
