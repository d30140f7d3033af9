"""Load fact and dimension tables with Spark: surrogate keys, merges, and restartable jobs."""

from factload.errors import (
    AmbiguousMerge,
    CallRefused,
    LoadError,
    RepeatedNewKeys,
    SchemaMismatch,
    SettingsError,
    TargetChanged,
    UnknownJob,
)
from factload.operators.columns import add_surrogate_key, remove_columns
from factload.operators.joins import lookup
from factload.operators.merge import Merge, MergeRules, merge_frame
from factload.operators.new_records import new_records
from factload.operators.versions import latest_per_key
from factload.plans.dimensions import history_load, replace_groups
from factload.plans.jobs import load_job, run_job
from factload.plans.loads import (
    backfill_load,
    full_load,
    high_water_mark_load,
    incremental_load,
    screened_load,
    upsert_load,
)
from factload.plans.merges import merge_into, undo_merge
from factload.plans.result import LoadResult
from factload.plans.runs import RunFailed, RunLog
from factload.plans.spec import LoadSpec
from factload.plans.steps import Step, run_by_month, run_steps
from factload.plans.validated import Validation, validated_load
from factload.session import build_session
from factload.sinks.opening import adopt_table, attach_table, open_table
from factload.sinks.partitioning import Partitioning
from factload.sinks.table import Period, Table
from factload.sources.sql import sql_source

__all__ = [
    "AmbiguousMerge",
    "CallRefused",
    "LoadError",
    "LoadResult",
    "LoadSpec",
    "Merge",
    "MergeRules",
    "Partitioning",
    "Period",
    "RepeatedNewKeys",
    "RunFailed",
    "RunLog",
    "SchemaMismatch",
    "SettingsError",
    "Step",
    "Table",
    "TargetChanged",
    "UnknownJob",
    "Validation",
    "add_surrogate_key",
    "adopt_table",
    "attach_table",
    "backfill_load",
    "build_session",
    "full_load",
    "high_water_mark_load",
    "history_load",
    "incremental_load",
    "latest_per_key",
    "load_job",
    "lookup",
    "merge_frame",
    "merge_into",
    "new_records",
    "open_table",
    "remove_columns",
    "replace_groups",
    "run_by_month",
    "run_job",
    "run_steps",
    "screened_load",
    "sql_source",
    "undo_merge",
    "upsert_load",
    "validated_load",
]
