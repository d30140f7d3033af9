"""Merge a batch into a named table, or roll back a merge."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from factload import catalog
from factload.errors import AmbiguousMerge, LoadError
from factload.operators.change_log import BEFORE, CHANGE_KIND, INSERT, Rollback
from factload.operators.merge import Merge, MergeRules
from factload.operators.revision import Revision
from factload.plans.progress import WRITE, reach
from factload.plans.result import LoadResult, reported
from factload.scratch import materialize_and_count, spooled
from factload.sinks.opening import loading, open_table
from factload.sinks.table import Table, Written


@reported
def merge_into(
    batch: DataFrame,
    target: str | Table,
    rules: MergeRules,
    *,
    spool: bool = False,
    change_log: str | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Upsert ``batch`` into ``target``, updating changed rows and inserting new ones.

    The target schema is preserved and no rows are deleted. Before writing anything, raises
    ``SchemaMismatch`` if a batch column is missing from the target, or ``AmbiguousMerge`` if
    multiple batch rows could update the same target row.

    Args:
        spool: Materialize the batch once in the shared directory. The batch is read several times,
            so enable this unless it is a plain scan. The planner then also knows its actual size
            and broadcasts a small batch instead of shuffling the target. Implied by ``latest_by``.
        change_log: Table to which the before and after images of changed rows are appended.
        load_id: Identifies this merge, including in the change log. The merge is skipped if it has
            already been applied to the target.
    """
    with loading(batch.sparkSession, target) as table:
        merge = Merge.of(table.read(), batch, rules)
        if change_log is None:
            return apply_merge(merge, table, spool, load_id)
        # Stage the changes in a separate table until the merge commits. This keeps failed merges
        # out of the log and lets a restart complete the log if a run crashed after its write.
        staging_table = open_table(
            table.spark, catalog.add_table_suffix(change_log, "_pending")
        )
        result = apply_merge(merge, table, spool, load_id, changes=staging_table)
    changes = staging_table.read().where(col("load_id").eqNullSafe(load_id))
    open_table(table.spark, change_log).append(changes, load_id)
    return result


@reported
def undo_merge(changes: DataFrame, target: str | Table) -> LoadResult:
    """Roll back the merges recorded by the change log rows in ``changes``.

    Raises ``LoadError`` before writing anything if a row written by those merges has since changed.
    """
    change_kind = col(CHANGE_KIND)
    counts_df = changes.agg(
        F.count("*"), count_if(change_kind == BEFORE), count_if(change_kind == INSERT)
    )
    log_count, restore_count, delete_count = counts_df.first()
    with loading(changes.sparkSession, target) as table:
        rollback = Rollback.of(table.read(), changes)
        if missing_count := rollback.missing_rows():
            raise LoadError(
                f"Refused to undo: {missing_count} logged rows are no longer in {table.name}."
            )
        table.revise(
            Revision(rollback.touched, rollback.untouched, rollback.restored_rows())
        )
    return LoadResult.of(
        table, log_count, Written(updated_rows=restore_count, deleted_rows=delete_count)
    )


def apply_merge(
    merge: Merge,
    table: Table,
    spool: bool,
    load_id: str | None,
    changes: Table | None = None,
) -> LoadResult:
    """Validate and write a merge unless it has already been committed.

    If ``changes`` is given, the change log is written to it first.
    """
    if table.rows_of_load(load_id) is not None:
        return LoadResult(table, batch_rows=0, wrote=False)

    with ExitStack() as stack:
        if spool or merge.unique_keys:
            batch, batch_rows = stack.enter_context(spooled(merge.batch))
            merge = replace(merge, batch=batch)
        if not merge.unique_keys:
            batch_rows, duplicate_keys = merge.batch_summary().first()
            if duplicate_keys and merge.compared_columns:
                _raise_if_ambiguous(merge, table)
            merge = replace(merge, unique_keys=not duplicate_keys)

        reach(WRITE, f"Merging {batch_rows} batch rows into {table.name}.")
        if changes:
            load_id_col = lit(load_id).cast("string")
            changes.overwrite(merge.change_log().withColumn("load_id", load_id_col))
        if batch_rows and merge.compared_columns:
            metrics = table.merge(merge, load_id)
        else:
            metrics = Written(
                inserted_rows=table.append(merge.inserted_rows(), load_id)
            )
    return LoadResult.of(table, batch_rows, metrics)


def _raise_if_ambiguous(merge: Merge, table: Table) -> None:
    ambiguous_keys_df, count = materialize_and_count(merge.ambiguous_keys())
    if count:
        message = (
            f"Refused to merge into {table.name}: {count} ambiguous keys in the batch."
        )
        raise AmbiguousMerge(message, ambiguous_keys_df, count)
