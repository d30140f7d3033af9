"""Resumable sequences of loads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from factload.errors import LoadError
from factload.functions.names import column
from factload.functions.times import month_start
from factload.plans.runs import RunLog, RunRecord, serialize_params
from factload.scratch import spooled_apart

logger = logging.getLogger("factload.runs")

_MONTH = "backlog_month"


@dataclass(frozen=True)
class Step:
    """One load in a sequence.

    Attributes:
        job_name: The name recorded in the run log.
        work: Runs the load. It receives ``load_id`` to pass on to the write.
        params: Parameters that distinguish this step from other runs of the job, such as the date.
    """

    job_name: str
    work: Callable[[str], Any]
    params: Mapping[str, Any] = field(default_factory=dict)

    @property
    def call(self) -> tuple[str, str]:
        """The job name and serialized parameters, as stored in the run log."""
        return self.job_name, serialize_params(self.params)

    @property
    def load_id(self) -> str:
        """An idempotency key that is stable across retries of this step."""
        return " ".join(self.call)


def run_steps(
    run_log: RunLog, steps: Sequence[Step], stop_after: str | None = None
) -> list[RunRecord]:
    """Run the steps in order, skipping those already logged as successful.

    Execution stops at the first failure, which is raised, or after the job named ``stop_after``.
    A step that crashed between writing its data and logging its status is rerun, but its load id
    makes the write idempotent.
    """
    completed = run_log.succeeded(step.call for step in steps)
    records = []
    for step in steps:
        if step.call in completed:
            logger.info("%s is already finished", step.load_id)
        else:
            job_fn = partial(step.work, step.load_id)
            records.append(run_log.run(step.job_name, job_fn, step.params))
        if step.job_name == stop_after:
            break
    return records


def run_by_month(
    run_log: RunLog,
    job_name: str,
    df: DataFrame,
    time_column: str,
    load_fn: Callable[[DataFrame, str], Any],
) -> list[RunRecord]:
    """Backfill ``df`` with one step per calendar month of ``time_column``, oldest first.

    ``load_fn`` receives a month's rows and a load id. Each step logs its ``month``, its high
    watermark (``through``) and the month's row count up to that watermark (``rows``). The next run
    resumes after the watermark, so a partial month gets an additional step. Raises ``LoadError`` if
    that month has late-arriving rows at or before the watermark, as they would never be loaded.

    Earlier months are not reread. The remaining rows are materialized once, partitioned by month.
    """
    attempts = run_log.attempts(job_name)
    completed = [params for params, succeeded in attempts if succeeded]
    latest = max(completed, key=itemgetter("through"), default={"through": ""})
    ts = column(time_column)
    observation = Observation()

    def cast_time(value: str) -> Column:
        return lit(value).cast(df.select(ts).schema[0].dataType)

    def is_after(watermark: str) -> Column:
        return ts.isNull() | (ts > cast_time(watermark)) if watermark else lit(True)

    recent_df = (
        df.where(ts.isNull() | (ts >= cast_time(latest["month"]))) if completed else df
    )
    pending_df = (
        recent_df.withColumn(_MONTH, month_start(ts).cast("string"))
        .hint("rebalance", _MONTH)
        .observe(observation, count_if(~is_after(latest["through"])).alias("loaded"))
        .where(is_after(latest["through"]))
    )
    with spooled_apart(pending_df, _MONTH) as read_month:
        if observation.get["loaded"] > latest.get("rows", 0):
            raise LoadError(
                f"Rows have landed at or before {latest['through']}, which is loaded."
            )
        # An attempt may have crashed right after writing. Reuse its watermark to keep its load id.
        retries = [
            params for params, _ in attempts if params["through"] > latest["through"]
        ]
        bounds = {
            params["through"]: params
            for params in _get_month_ends(read_month("*"), ts) + retries
        }
        steps = []
        for start, end in pairwise([latest["through"], *sorted(bounds)]):
            batch_df = read_month(bounds[end]["month"]).where(
                is_after(start) & ~is_after(end)
            )
            steps.append(Step(job_name, partial(load_fn, batch_df), bounds[end]))
        return run_steps(run_log, steps)


def _get_month_ends(df: DataFrame, ts: Column) -> list[dict[str, Any]]:
    by_month = df.groupBy(month_start(ts).cast("string").alias("month"))
    bounds_df = by_month.agg(
        F.max(ts).cast("string").alias("through"), count("*").alias("rows")
    )
    bounds = [row.asDict() for row in bounds_df.collect()]
    if any(bound["month"] is None for bound in bounds):
        raise LoadError("Some backlog rows have no time, and so belong to no month.")
    return bounds
