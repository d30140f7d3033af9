"""Standard fact table loads: query the source, add surrogate keys and write.

Each load takes a session and a ``LoadSpec`` and returns a ``LoadResult``. A failed load raises
its error and leaves the target unchanged.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from factload.errors import LoadError, RepeatedNewKeys, SettingsError
from factload.functions.names import column, columns, require_columns, exclude_names
from factload.operators.columns import cast_to_schema, remove_columns
from factload.operators.key_ranges import KeyRanges
from factload.operators.key_summary import (
    get_bloom_filter_capacity,
    extend_bloom_filter,
    probe_bloom_filter,
    build_bloom_filter,
)
from factload.operators.merge import (
    AUDIT_COLUMNS,
    CREATED_AT,
    Merge,
    get_latest_versions,
)
from factload.operators.new_records import (
    observe_new_records,
    new_records,
    repeated_keys,
)
from factload.plans.merges import apply_merge
from factload.plans.progress import FILTER, NOTHING_NEW, WRITE, reach
from factload.plans.result import LoadResult, reported
from factload.plans.spec import LoadSpec
from factload.scratch import materialize_and_count, spooled, spooled_apart
from factload.session import estimate_input_bytes
from factload.sinks.opening import loading, open_table
from factload.sinks.table import Period, Table, Written

# A batch is considered small if the target is over this many times the size of its source tables.
_SMALL_BATCH_RATIO = 4


@reported
def full_load(
    spark: SparkSession, spec: LoadSpec, load_id: str | None = None
) -> LoadResult:
    """Create the target or overwrite its data and schema with the batch, in a single pass."""
    with loading(spark, spec.target) as table:
        batch_df = get_latest_versions(spec.read_batch(spark), spec.merge_rules)
        if spec.min_share and table.exists():
            _check_min_row_ratio(batch_df.count(), table, spec.min_share)
        keyed_df = spec.keyed(batch_df)
        reach(WRITE, f"Replacing the rows of {table.name}.")
        count = table.overwrite(keyed_df, load_id)
    return LoadResult(table, batch_rows=count, wrote=True, inserted_rows=count)


@reported
def incremental_load(
    spark: SparkSession, spec: LoadSpec, load_id: str | None = None
) -> LoadResult:
    """Insert batch rows whose natural key is not in the target. Existing rows are never updated.

    The source is evaluated once, only the target's key columns are read, and only new rows get a
    surrogate key. If there are no new rows, the load succeeds and leaves the target unchanged.
    """
    with loading(spark, spec.target) as table:
        target_df = table.read()
        batch_df = spec.read_batch(spark, like=target_df)
        small = estimate_input_bytes(
            batch_df
        ) * _SMALL_BATCH_RATIO < estimate_input_bytes(target_df)
        return _insert_new(batch_df, table, spec, load_id, small)


@reported
def upsert_load(
    spark: SparkSession, spec: LoadSpec, load_id: str | None = None
) -> LoadResult:
    """Upsert the entire batch so that corrections are applied to previously loaded rows."""
    with loading(spark, spec.target) as table, ExitStack() as stack:
        target_df, batch_df = table.read(), spec.read_batch(spark)
        if spec.latest_by and not spec.null_safe_keys:
            # Rows with null keys bypass deduplication. Spool to avoid evaluating the source twice.
            batch_df, _ = stack.enter_context(spooled(batch_df))
        merge = Merge.of(target_df, batch_df, spec.merge_rules)
        keyed_df = spec.keyed(merge.batch)
        require_columns(keyed_df.columns, target_df.columns, "target")
        merge = replace(merge, batch=cast_to_schema(keyed_df, target_df.schema))
        return apply_merge(merge, table, spool=True, load_id=load_id)


@reported
def backfill_load(spark: SparkSession, spec: LoadSpec, period: Period) -> LoadResult:
    """Overwrite the target rows in ``period`` from the batch, leaving all other rows unchanged."""
    with loading(spark, spec.target) as table:
        batch_df = _drop_superseded_versions(
            spec.read_batch(spark, like=table.read()), table, spec
        )
        keyed_df = spec.keyed(batch_df.where(period.contains()))
        reach(WRITE, f"Replacing {period.start} to {period.end} in {table.name}.")
        metrics = table.replace_period(keyed_df, period)
    return LoadResult.of(table, metrics.inserted_rows, metrics)


@reported
def high_water_mark_load(
    spark: SparkSession, spec: LoadSpec, landed_at: str, load_id: str | None = None
) -> LoadResult:
    """Incrementally load only the source rows that landed after the high-water mark.

    Both audit timestamps of an inserted row are set to its ``landed_at`` value. The high-water mark
    is therefore the target's latest creation time and always stays in sync with the data.
    """
    with loading(spark, spec.target) as table:
        target_df = table.read()
        batch_df = spec.read_batch(spark, like=target_df)

        # Collect the watermark first so that it can be pushed down to the source as a literal.
        watermark = target_df.agg(F.max(CREATED_AT).cast("string")).first()[0]
        if watermark is not None:
            watermark_type = target_df.schema[CREATED_AT].dataType
            batch_df = batch_df.where(
                column(landed_at) > lit(watermark).cast(watermark_type)
            )

        batch_df = batch_df.withColumns(
            {name: column(landed_at) for name in AUDIT_COLUMNS}
        )
        batch_df = remove_columns(
            batch_df, exclude_names([landed_at], [*target_df.columns, *spec.latest_by])
        )
        return _insert_new(batch_df, table, spec, load_id, small=watermark is not None)


@reported
def screened_load(
    spark: SparkSession, spec: LoadSpec, key_summary: str, load_id: str | None = None
) -> LoadResult:
    """Incrementally load a large batch of mostly new rows using a Bloom filter.

    The filter in the ``key_summary`` table identifies most rows as definitely new. Only the rest
    are looked up in the target, which is not shuffled if they are few. The filter records the
    target state it covers. It is rebuilt with capacity for twice the row count if another writer
    has modified the target or the target exceeds its capacity.
    """
    if spec.null_safe_keys:
        raise SettingsError(
            "A key summary knows only complete keys, so null parts cannot match."
        )
    bloom_table = open_table(spark, key_summary)
    with loading(spark, spec.target) as table:
        target_df = table.read()
        observation = Observation()
        batch_df = spec.read_batch(spark, like=target_df)
        key_schema = target_df.select(columns(spec.natural_key)).schema
        reach(FILTER, f"Screening the batch with {bloom_table.name}.")
        if bloom_table.rows_of_load(table.state()) is None:
            _update_key_summary(table, bloom_table, key_schema)

        probed_df = probe_bloom_filter(
            batch_df, bloom_table.read(), key_schema
        ).observe(observation, F.count("*").alias("rows"))
        with spooled_apart(probed_df, "maybe_known") as read_partition:
            definitely_new_df = read_partition("false")
            new_df = definitely_new_df.unionByName(
                new_records(read_partition("true"), target_df, spec.natural_key)
            )
            insert_count = _append(new_df, table, spec, load_id)
            if insert_count:
                _update_key_summary(
                    table, bloom_table, key_schema, added=definitely_new_df
                )
    return LoadResult.of(
        table, observation.get["rows"], Written(inserted_rows=insert_count)
    )


def _check_min_row_ratio(batch_rows: int, table: Table, min_ratio: float) -> None:
    target_rows = table.read().count()
    if batch_rows < min_ratio * target_rows:
        raise LoadError(
            f"Refused to replace the {target_rows} rows of {table.name} with {batch_rows}."
        )


def _update_key_summary(
    table: Table,
    bloom_table: Table,
    key_schema: StructType,
    added: DataFrame | None = None,
) -> None:
    """Extend the Bloom filter with the ``added`` rows if it has capacity, otherwise rebuild it."""
    target_df = table.read()
    count = target_df.count()
    if added is not None and count <= get_bloom_filter_capacity(bloom_table.read()):
        bloom_table.overwrite(
            extend_bloom_filter(bloom_table.read(), added, key_schema), table.state()
        )
    else:
        bloom_table.overwrite(
            build_bloom_filter(target_df, key_schema, capacity=2 * count), table.state()
        )


def _drop_superseded_versions(
    batch_df: DataFrame, table: Table, spec: LoadSpec
) -> DataFrame:
    """Drop superseded versions from the batch, along with columns used only to order them."""
    if not spec.latest_by:
        return batch_df
    transient_cols = exclude_names(spec.latest_by, table.read().columns)
    return remove_columns(
        get_latest_versions(batch_df, spec.merge_rules), transient_cols
    )


def _insert_new(
    batch_df: DataFrame, table: Table, spec: LoadSpec, load_id: str | None, small: bool
) -> LoadResult:
    target_df = table.read()
    observation = Observation()
    key = spec.natural_key
    null_safe = spec.null_safe_keys
    with ExitStack() as stack:
        if small:
            # The planner greatly overestimates join output size. Spooling exposes the actual size,
            # so the target is filtered by the batch keys instead of being shuffled.
            batch_df, _ = stack.enter_context(spooled(batch_df))
            target_df = KeyRanges.of(batch_df, key).restrict(target_df, null_safe)
        reach(FILTER, f"Dropping the rows whose key is in {table.name}.")
        new_df = observe_new_records(batch_df, target_df, key, null_safe, observation)
        new_df, new_count = stack.enter_context(spooled(new_df))
        insert_count = _append(new_df, table, spec, load_id, known_empty=not new_count)
    return LoadResult.of(
        table, observation.get["rows"], Written(inserted_rows=insert_count)
    )


def _append(
    new_df: DataFrame,
    table: Table,
    spec: LoadSpec,
    load_id: str | None,
    known_empty: bool = False,
) -> int:
    """Add surrogate keys to the new rows, append them to the table and return the row count."""
    new_df = _drop_superseded_versions(new_df, table, spec)
    if spec.refuse_repeated_keys:
        duplicate_keys_df, count = materialize_and_count(
            repeated_keys(new_df, spec.natural_key, spec.null_safe_keys)
        )
        if count:
            message = f"Refused to load {table.name}: {count} repeated keys among the new rows."
            raise RepeatedNewKeys(message, duplicate_keys_df, count)
    keyed_df = spec.keyed(new_df)
    if known_empty:
        require_columns(keyed_df.columns, table.read().columns, "target")
        reach(NOTHING_NEW, f"No new records for {table.name}.")
        return table.rows_of_load(load_id) or 0
    reach(WRITE, f"Appending the new rows to {table.name}.")
    return table.append(keyed_df, load_id)
