"""CLI entry point: ``python -m factload JOB --jobs MODULE [--params JSON]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
import textwrap
from collections.abc import Sequence

from factload.errors import CallRefused
from factload.plans.jobs import Job, run_job
from factload.plans.runs import RunLog
from factload.session import build_session
from factload.sources.files import register_parquet_tables

logger = logging.getLogger("factload")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 for success, 1 for failure, 2 for an invalid call."""
    parser = argparse.ArgumentParser(
        prog="factload", description="Run a load job by name."
    )
    parser.add_argument("job", nargs="?", help="the name of the job")
    parser.add_argument(
        "--list", action="store_true", help="say what each job does, and run none"
    )
    parser.add_argument(
        "--jobs", required=True, help="module whose JOBS maps names to jobs"
    )
    parser.add_argument(
        "--params", default="{}", help="the job's parameters as a JSON object"
    )
    parser.add_argument(
        "--database", help="the database in which table names are looked up"
    )
    parser.add_argument(
        "--tables", help="folder of NAME.parquet files that stand in for tables"
    )
    parser.add_argument(
        "--run-log", default="run_log", help="table in which the run is recorded"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.WARNING if args.quiet else logging.INFO)

    jobs = importlib.import_module(args.jobs).JOBS
    if args.list:
        sys.stdout.write(
            "\n".join(_format_job_help(name, job) for name, job in jobs.items())
        )
        return 0

    spark = build_session(f"factload {args.job}")
    try:
        if args.database:
            spark.catalog.setCurrentDatabase(args.database)
        if args.tables:
            register_parquet_tables(spark, args.tables)
        run_job(jobs, RunLog(spark, args.run_log, stages=True), args.job, args.params)
    except CallRefused as error:
        logger.error("%s", error)
        return 2
    except Exception:
        logger.exception("The job %s failed.", args.job)
        return 1
    return 0


def _format_job_help(name: str, job: Job) -> str:
    return f"{name}\n{textwrap.indent(inspect.getdoc(job) or '', '    ')}\n"


if __name__ == "__main__":
    sys.exit(main())
