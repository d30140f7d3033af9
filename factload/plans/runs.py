"""Run log: an audit table with the status, timestamps and row counts of every run."""

from __future__ import annotations

import json
import logging
import secrets
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, get_json_object

from factload import catalog
from factload.errors import LoadError, summarize_error
from factload.plans.progress import Progress
from factload.plans.result import LoadResult
from factload.sinks.opening import open_table
from factload.sinks.table import Table

logger = logging.getLogger("factload.runs")

# Run statuses and their messages. ERROR appears in logs written by other tools.
IN_PROGRESS = "IN_PROGRESS"
SUCCESS = "SUCCESS"
ERROR = "ERROR"
FATAL_ERROR = "FATAL_ERROR"
SUCCESS_MESSAGE = "Pipeline executed successfully."
FAILURE_PREFIX = "Pipeline failed: "
STOP_MESSAGE = "The run was asked to stop."

_COUNT_COLUMNS = (
    "batch_rows",
    "merged_rows",
    "inserted_rows",
    "updated_rows",
    "unchanged_rows",
    "deleted_rows",
)
_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "job_name": pa.string(),
        "params_json": pa.string(),
        "status": pa.string(),
        "start_time": pa.timestamp("us", "UTC"),
        "end_time": pa.timestamp("us", "UTC"),
        "message": pa.string(),
        **dict.fromkeys([*_COUNT_COLUMNS, "target_rows"], pa.int64()),
        "wrote": pa.bool_(),
    }
)
_STAGE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        **dict.fromkeys(
            ["job_name", "params_json", "stage", "level", "message"], pa.string()
        ),
        "status": pa.string(),
        "batch_rows": pa.int64(),
        "merged_rows": pa.int64(),
        "logged_at": pa.timestamp("us", "UTC"),
    }
)


@dataclass(frozen=True)
class RunRecord:
    """One row of the run log. Row counts come from the run's ``LoadResult``, if it returned one."""

    run_id: int
    job_name: str
    params_json: str
    status: str
    start_time: datetime
    end_time: datetime | None = None
    message: str = ""
    batch_rows: int | None = None
    merged_rows: int | None = None
    inserted_rows: int | None = None
    updated_rows: int | None = None
    unchanged_rows: int | None = None
    deleted_rows: int | None = None
    target_rows: int | None = None
    wrote: bool | None = None


class RunFailed(LoadError):
    """Raised when a run fails. ``record`` is its log row and ``__cause__`` the original error."""

    def __init__(self, record: RunRecord):
        super().__init__(record.message)
        self.record = record


def run_param(name: str) -> Column:
    """Extract a run parameter from ``params_json`` as a string column."""
    return get_json_object("params_json", f"$['{name}']")


def serialize_params(params: Mapping[str, Any] | None) -> str:
    """Serialize parameters to deterministic JSON for the run log."""
    return json.dumps(dict(params or {}), sort_keys=True, default=str)


class RunLog:
    """Records runs in the table ``name``, one row for each run that has ended.

    Run starts are logged to ``<name>_started``. If ``stages`` is set, each stage is logged to
    ``<name>_stages`` as soon as it is reached. All three tables are append-only, so once they
    exist, multiple jobs can share them. A run whose process was killed stays in progress.
    """

    def __init__(self, spark: SparkSession, name: str, stages: bool = False):
        self.spark = spark
        self._ended = open_table(spark, name)
        self._started = open_table(spark, catalog.add_table_suffix(name, "_started"))
        self._stages = (
            open_table(spark, catalog.add_table_suffix(name, "_stages"))
            if stages
            else None
        )

    def run(
        self,
        job_name: str,
        job_fn: Callable[[], Any],
        params: Mapping[str, Any] | None = None,
    ) -> RunRecord:
        """Execute ``job_fn`` as a logged run and return its record.

        If ``job_fn`` raises or returns ``False``, the failure and its cause are logged and
        ``RunFailed`` is raised. Exit requests such as ``SystemExit`` propagate unchanged; the run
        gets an end time but stays in progress, since it neither failed nor completed.
        """
        start_monotonic = time.monotonic()
        record = RunRecord(
            secrets.randbits(63),
            job_name,
            serialize_params(params),
            IN_PROGRESS,
            datetime.now(UTC),
        )
        self._append(self._started, record)

        def now() -> datetime:
            return record.start_time + timedelta(
                seconds=time.monotonic() - start_monotonic
            )

        def log_stage(
            stage: str, message: str, level: str = "INFO", **extra: Any
        ) -> None:
            if self._stages:
                run = {
                    key: getattr(record, key)
                    for key in ("run_id", "job_name", "params_json")
                }
                entry = {
                    "stage": stage,
                    "level": level,
                    "message": message,
                    "logged_at": now(),
                }
                self._stages.append(self._frame([extra | run | entry], _STAGE_SCHEMA))

        progress, failure = Progress(log_stage), None
        try:
            with progress.following():
                result = job_fn()
            if result is False:
                raise LoadError(f"The job {job_name} reported a failure.")
            record = replace(
                record,
                status=SUCCESS,
                message=SUCCESS_MESSAGE,
                **_extract_counts(result),
            )
        except Exception as error:
            failure, cause = error, summarize_error(error)
            record = replace(record, status=FATAL_ERROR, message=FAILURE_PREFIX + cause)
            log_stage("failed", f"Failed in stage {progress.stage}: {cause}", "ERROR")
        finally:
            record = replace(
                record, end_time=now(), message=record.message or STOP_MESSAGE
            )
            self._append(self._ended, record)
            log_stage("finished", **asdict(record))
        if failure is not None:
            raise RunFailed(record) from failure
        return record

    def stage_entries(self) -> DataFrame:
        """Return the stage log, including a ``finished`` entry with each run's outcome."""
        return self._read(self._stages, _STAGE_SCHEMA)

    def ended_runs(self) -> DataFrame:
        """Return the audit table of all runs that have ended."""
        return self._read(self._ended)

    def history(self) -> DataFrame:
        """Return all runs, including in-progress runs with no end time."""
        ended_df = self.ended_runs()
        return ended_df.unionByName(
            self._read(self._started).join(ended_df, "run_id", "left_anti")
        )

    def succeeded(self, run_keys: Iterable[tuple[str, str]]) -> set[tuple[str, str]]:
        """Return the given ``(job_name, params_json)`` pairs that have a successful run."""
        run_keys = set(run_keys)
        if not run_keys or not self._ended.exists():
            return set()
        job_names, params = zip(*run_keys)
        succeeded_df = (
            self.ended_runs()
            .where(col("status") == SUCCESS)
            .where(col("job_name").isin(*job_names) & col("params_json").isin(*params))
            .select("job_name", "params_json")
            .distinct()
        )
        return run_keys.intersection(tuple(row) for row in succeeded_df.collect())

    def attempts(self, job_name: str) -> list[tuple[dict[str, Any], bool]]:
        """Return each parameter set the job was started with, and whether it ever succeeded."""
        if not self._started.exists():
            return []
        runs_by_params = (
            self.history().where(col("job_name") == job_name).groupBy("params_json")
        )
        outcomes = runs_by_params.agg(bool_or(col("status") == SUCCESS)).collect()
        return [(json.loads(params), succeeded) for params, succeeded in outcomes]

    def _read(self, table: Table | None, schema: pa.Schema = _SCHEMA) -> DataFrame:
        if table is None or not table.exists():
            return self._frame([], schema)
        self.spark.catalog.refreshTable(table.name)
        return table.read()

    def _append(self, table: Table, record: RunRecord) -> None:
        table.append(self._frame([asdict(record)], _SCHEMA))
        logger.info(
            "%s %s: %s %s",
            record.job_name,
            record.run_id,
            record.status,
            record.message,
        )

    def _frame(self, rows: list[dict], schema: pa.Schema) -> DataFrame:
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _extract_counts(result: Any) -> dict[str, int]:
    if not isinstance(result, LoadResult):
        return {}
    counts = {name: getattr(result, name) for name in _COUNT_COLUMNS}
    return {
        **counts,
        "target_rows": result.target.read().count(),
        "wrote": result.wrote,
    }
