"""Fault injection: interrupt a load mid-write and restart it to verify recovery on real storage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from factload.errors import LoadError
from factload.folders import OwnedDirectory
from factload.plans.loads import full_load, incremental_load
from factload.plans.result import LoadResult
from factload.plans.runs import RunFailed, run_param
from factload.plans.spec import LoadSpec
from factload.scratch import materialize
from factload.servicedesk.interaction_loads import (
    KEYED_INTERACTIONS,
    build_interaction_spec,
    load_new_interactions,
    reload_interactions,
)
from factload.servicedesk.tables import STEP_KEY
from factload.servicedesk.warehouse import Warehouse
from factload.sinks.opening import open_table
from factload.sinks.parquet import ParquetTable


class FailingWriteTable(ParquetTable):
    """A table that simulates a killed job: writes fail about halfway and leave partial files."""

    def __init__(self, table: ParquetTable, stop: type[BaseException]):
        super().__init__(table.spark, table.name, table.home)
        self.stop = stop(f"The write to {self.name} was stopped halfway, as a drill.")

    def _write(
        self, df: DataFrame, staging_dir: OwnedDirectory, label: str, *partition_by: str
    ) -> None:
        super()._write(df.where(xxhash64("*") > 0), staging_dir, label, *partition_by)
        raise self.stop


def attempt_and_stop(
    warehouse: Warehouse,
    job_name: str,
    load: Callable[[SparkSession, LoadSpec], LoadResult],
    spec: LoadSpec | None = None,
    stop: type[BaseException] = InterruptedError,
    params: Mapping[str, Any] | None = None,
) -> None:
    """Run ``load``, inject a ``stop`` exception mid-write, and record the run in the run log.

    Only a load with nothing to write may succeed. A successful write raises ``LoadError``.
    """
    spark = warehouse.spark
    spec = spec or build_interaction_spec(warehouse)
    table = FailingWriteTable(open_table(spark, spec.target), stop)
    failing_spec = replace(spec, target=table)
    run_log = warehouse.run_log(stages=True)
    try:
        record = run_log.run(job_name, lambda: load(spark, failing_spec), params)
    except (RunFailed, stop) as exc:
        if table.stop not in (exc, exc.__cause__):
            raise
    else:
        if record.wrote:
            raise LoadError(f"The drill did not stop the write to {table.name}.")


def facts_after_restarted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction facts after interrupting and restarting an incremental load."""
    warehouse = Warehouse.trial(spark, data_dir)
    attempt_and_stop(warehouse, "incremental", incremental_load)
    warehouse.run_log().run("incremental", lambda: load_new_interactions(warehouse))
    return warehouse.read("fact_interactions")


def facts_around_restarted_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts visible to readers after a failed full load and after its restart."""
    warehouse = Warehouse.trial(spark, data_dir)

    def read_facts(stage: str) -> DataFrame:
        facts_df = warehouse.read("fact_interactions")
        return facts_df.select(
            lit(stage).alias("stage"), *STEP_KEY, "segment", "interaction_sk"
        )

    attempt_and_stop(warehouse, "full", full_load)
    after_failure_df = materialize(read_facts("after_failure"))
    warehouse.run_log().run("full", lambda: reload_interactions(warehouse))
    return after_failure_df.unionByName(read_facts("after_restart"))


def collect_sample_run_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages logged by four sample runs: an insert, a no-op, a failure and an exit."""
    warehouse = Warehouse.trial(spark, data_dir)
    spec = build_interaction_spec(warehouse, KEYED_INTERACTIONS)
    run_log = warehouse.run_log(stages=True)
    for run_no in (1, 2):
        run_log.run(
            "incremental", lambda: incremental_load(spark, spec), {"run_no": run_no}
        )
    for run_no, exc_type in ((3, InterruptedError), (4, SystemExit)):
        attempt_and_stop(
            warehouse, "full", full_load, spec, exc_type, {"run_no": run_no}
        )
    return run_log.stage_entries().select(
        run_param("run_no").cast("int").alias("run_no"),
        *[
            "stage",
            "level",
            "message",
            "status",
            "batch_rows",
            "merged_rows",
            "logged_at",
        ],
    )
