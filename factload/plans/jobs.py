"""Entry point for running a job by name with JSON parameters."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from factload.errors import CallRefused, UnknownJob
from factload.plans.result import LoadResult
from factload.plans.runs import RunLog, RunRecord
from factload.plans.spec import LoadSpec
from factload.sources.sql import parse_params

Job = Callable[[SparkSession, Mapping[str, Any]], Any]


def load_job(
    load_fn: Callable[[SparkSession, LoadSpec], LoadResult], spec: LoadSpec
) -> Job:
    """Create a job that runs ``load_fn`` and passes the run parameters to its source SQL."""
    return lambda spark, params: load_fn(spark, spec.with_params(params))


def run_job(
    jobs: Mapping[str, Job],
    run_log: RunLog,
    job_name: str | None,
    params_json: str = "{}",
) -> RunRecord:
    """Run the job named ``job_name`` and record it in ``run_log``.

    A missing name or malformed parameters raise ``CallRefused`` before a run starts. An unknown
    name is recorded as a failed run, so scheduler calls to a retired job show up in the log.
    """
    if not job_name:
        raise CallRefused("A job name is required.")
    params = parse_params(params_json)

    def execute_job() -> Any:
        if job_name not in jobs:
            available_jobs = ", ".join(sorted(jobs))
            raise UnknownJob(
                f"There is no job {job_name!r}; known jobs: {available_jobs}."
            )
        return jobs[job_name](run_log.spark, params)

    return run_log.run(job_name, execute_job, params)
