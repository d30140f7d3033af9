"""Writers that load a stream into a catalog table.

Each function returns a ``DataStreamWriter``; set a checkpoint location and a trigger, then start
it. Incoming rows are checked against the target table itself, so there is no watermark to drop late
data and no state store that grows with the number of keys.

Spark replays a micro-batch if the query stopped before committing it to the checkpoint. Writes are
idempotent: each uses the query and batch ids as its load id, so a replay is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from factload.errors import LoadError
from factload.functions.keys import is_complete_key
from factload.functions.names import as_name_tuple
from factload.operators.columns import create_empty_df
from factload.operators.key_ranges import KeyRanges
from factload.operators.merge import MergeRules
from factload.operators.new_records import get_latest_new_records
from factload.plans.merges import merge_into
from factload.scratch import cached
from factload.sinks.opening import open_table
from factload.sinks.table import Table


def insert_new_keys(
    stream_df: DataFrame,
    target: str | Table,
    key_columns: Sequence[str],
    *,
    latest_by: Sequence[str] = (),
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    quarantine: str | Table | None = None,
) -> DataStreamWriter:
    """Append one row per key not yet in the target, regardless of late or duplicate arrivals.

    Args:
        target: Table to append to. Created if it does not exist.
        latest_by: Ordering columns that select the latest row per key within a micro-batch. Omit
            if rows with the same key are exact duplicates.
        enrich: Transforms new rows to the target schema, e.g. with lookups and surrogate keys.
            Receives only the new rows, as a batch DataFrame.
        quarantine: Table for rows with a null key column. If omitted, such rows fail the query.
    """
    spark, key_columns = stream_df.sparkSession, as_name_tuple(key_columns)
    table = open_table(spark, target)
    quarantine_table = open_table(spark, quarantine) if quarantine else None
    has_complete_key = is_complete_key(key_columns)
    if not table.exists():
        table.overwrite(enrich(create_empty_df(spark, stream_df.schema)))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df), table.undisturbed():
            key_ranges = KeyRanges.of(batch_df, key_columns)
            null_key_count = key_ranges.keyless_rows
            if null_key_count and not quarantine_table:
                raise LoadError(
                    f"{null_key_count} keyless rows for {table.name} have no quarantine."
                )
            if null_key_count or (quarantine_table and not quarantine_table.exists()):
                quarantine_table.append(batch_df.where(~has_complete_key), load_id)
            target_df = key_ranges.restrict(table.read())
            table.append(
                enrich(
                    get_latest_new_records(batch_df, target_df, key_columns, latest_by)
                ),
                load_id,
            )

    return _foreach_batch(stream_df, write_batch)


def merge_batches(
    stream_df: DataFrame, target: str | Table, rules: MergeRules
) -> DataStreamWriter:
    """Merge each micro-batch into the target.

    For a change feed, use rules with ``latest_by`` and ``only_newer`` so that arrival order does
    not matter. For a streaming aggregation, set the writer's output mode to ``update``.
    """
    table = open_table(stream_df.sparkSession, target)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.rows_of_load(load_id) is None:
            merge_into(batch_df, table, rules, spool=True, load_id=load_id)
        else:
            # Stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()

    return _foreach_batch(stream_df, write_batch)


def _foreach_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint. With a new checkpoint, batch ids restart from 0
        # and must not be mistaken for batches that were already loaded.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"batch {batch_id} of {query_id}")

    return stream_df.writeStream.foreachBatch(process_batch)
