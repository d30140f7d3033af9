"""Reports on the run history of the service desk load jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factload.functions.literals import to_literal
from factload.monitoring.history import (
    find_overlapping_runs,
    summarize_jobs,
    find_unfinished_jobs,
)
from factload.monitoring.models import fit_durations, fit_volumes, flag_unusual_volumes
from factload.servicedesk.tables import read_table


def job_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's outcomes, row counts, durations and most frequent failure."""
    return summarize_jobs(read_table(spark, data_dir, "job_runs"))


def jobs_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose latest run failed or never finished, with their restart parameters."""
    return find_unfinished_jobs(read_table(spark, data_dir, "job_runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that started during another run of the same job, risking duplicate keys."""
    return find_overlapping_runs(read_table(spark, data_dir, "job_runs"))


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's fixed overhead and runtime per million rows."""
    return fit_durations(read_table(spark, data_dir, "job_runs"))


def detect_batch_size_anomalies(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Flag anomalous batch sizes from ``since`` onward, using a model fitted on earlier runs."""
    runs_df = read_table(spark, data_dir, "job_runs")
    is_training = col("start_time") < to_literal(since)
    scored_df = flag_unusual_volumes(
        runs_df.where(~is_training), fit_volumes(runs_df.where(is_training))
    )
    return scored_df.select(
        "run_id", "job_name", "batch_rows", "expected_rows", "unusual"
    )
