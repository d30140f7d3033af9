"""Per-job reports from run status records. Runs may be arbitrarily skewed towards one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from factload.functions.times import seconds_between
from factload.operators.joins import lookup
from factload.operators.ordered import OrderedGroups, running_max, running_sum
from factload.plans.runs import ERROR, FATAL_ERROR, SUCCESS


def succeeded() -> Column:
    """Return a predicate that matches successful runs."""
    return col("status") == SUCCESS


def duration_secs() -> Column:
    """Return a run's exact duration, or null if it has not ended or its end precedes its start."""
    start = col("start_time")
    end = col("end_time")
    return when(end >= start, seconds_between(start, end))


def summarize_jobs(runs: DataFrame) -> DataFrame:
    """Summarize each job's runs by outcome, volume and duration of successes, and top failure.

    The top failure is the most frequent message, with ties going to the one that sorts first.
    """
    is_failed = col("status").isin(ERROR, FATAL_ERROR)
    success_secs = when(succeeded(), duration_secs())
    by_failure = runs.groupBy(
        "job_name", when(is_failed, col("message")).alias("failure")
    ).agg(
        count("*").alias("run_count"),
        count_if(succeeded()).alias("succeeded"),
        count_if(is_failed).alias("failed"),
        count_if(succeeded() & (col("merged_rows") == 0)).alias("empty_runs"),
        F.sum(when(succeeded(), col("merged_rows"))).alias("total_merged"),
        count(success_secs).alias("timed_runs"),
        F.sum(success_secs).alias("total_secs"),
        F.max(success_secs).alias("max_secs"),
    )
    most_frequent_first = struct(-col("failed"), "failure")
    return by_failure.groupBy("job_name").agg(
        F.sum("run_count").alias("run_count"),
        F.sum("succeeded").alias("succeeded"),
        F.sum("failed").alias("failed"),
        F.sum(col("run_count") - col("succeeded") - col("failed")).alias("unfinished"),
        F.sum("empty_runs").alias("empty_runs"),
        coalesce(F.sum("total_merged"), lit(0)).alias("total_merged"),
        try_divide(F.sum("total_secs").cast("double"), F.sum("timed_runs")).alias(
            "mean_secs"
        ),
        F.max("max_secs").cast("double").alias("max_secs"),
        min_by("failure", most_frequent_first).alias("top_failure"),
    )


def find_unfinished_jobs(runs: DataFrame) -> DataFrame:
    """Return jobs whose latest run did not succeed, with that run's id, status and parameters.

    ``last_success_at`` is the start time of the latest successful run, and ``runs_since_success``
    counts the runs after it.
    """
    sort_key = struct("start_time", "run_id")
    last_success = (
        runs.where(succeeded())
        .groupBy("job_name")
        .agg(F.max(sort_key).alias("success"))
    )
    since_success = lookup(runs.where(~succeeded()), last_success, "job_name").where(
        col("success").isNull() | (sort_key > col("success"))
    )
    params = coalesce("params_json", lit("{}")).alias("params_json")
    by_job = since_success.groupBy("job_name").agg(
        max_by(struct("run_id", "status", params), sort_key).alias("last"),
        F.max("success.start_time").alias("last_success_at"),
        count("*").alias("runs_since_success"),
    )
    return by_job.select("job_name", "last.*", "last_success_at", "runs_since_success")


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that started while earlier runs of the same job were still in progress.

    ``running_before`` counts those earlier runs, and ``busy_until`` is their latest end time.
    Earlier runs that never ended are not counted. A sweep line avoids pairwise comparison: each
    job's start and end events are processed in time order, with ends before starts on ties.
    """
    has_duration = col("end_time") > col("start_time")
    start = struct(
        col("start_time").alias("time"),
        lit(True).alias("is_start"),
        when(has_duration, 1).otherwise(0).alias("change"),
    )
    end = struct(
        col("end_time").alias("time"),
        lit(False).alias("is_start"),
        lit(-1).alias("change"),
    )
    event_array = when(has_duration, array(start, end)).otherwise(array(start))
    events = runs.select("job_name", "run_id", "end_time", inline(event_array))

    cumulative = OrderedGroups.of(
        events, "job_name", ["time", "is_start", "run_id"]
    ).with_earlier(
        running_before=running_sum(col("change")),
        busy_until=running_max(col("end_time")),
    )
    return cumulative.rows.where(col("is_start") & (col("running_before") > 0)).select(
        "run_id",
        "job_name",
        col("time").alias("start_time"),
        "running_before",
        "busy_until",
    )
