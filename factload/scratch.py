"""Materialization and caching of reused intermediate results. All tolerate executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from factload.folders import OwnedDirectory, glob_paths
from factload.session import get_shared_dir

# Cleanup callbacks for the intermediate results of the innermost ``materialize_result`` call.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_dir(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """Create a scratch directory under the cluster's shared directory."""
    return OwnedDirectory(spark, get_shared_dir(spark), f"factload-{purpose}-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, isolates the data from later changes to its source tables, and
    gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows, _create_materialization_dir(rows.sparkSession))


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count all rows or those matching ``condition``."""
    return _write_and_count(
        rows, _create_materialization_dir(rows.sparkSession), condition
    )


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete its materialized intermediate results.

    Cleanup also runs on failure. Calls may be nested: an inner result is treated as an
    intermediate result of the enclosing call.
    """
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            rows = compute()
        finally:
            _cleanup_stack.reset(token)
        return materialize(rows)


@contextmanager
def spooled(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Materialize ``rows`` for the duration of the block, yielding the DataFrame and row count."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "spool")
    try:
        yield _write_and_count(rows, scratch_dir)
    finally:
        scratch_dir.discard()


@contextmanager
def spooled_apart(rows: DataFrame, name: str) -> Iterator[Callable[[str], DataFrame]]:
    """Materialize ``rows`` partitioned by the column ``name`` for the duration of the block.

    Yields a function that reads one partition by its string value, or all partitions for ``*``.
    The result omits the partition column and has accurate size statistics for the planner.
    """
    spark = rows.sparkSession
    schema = rows.drop(name).schema
    scratch_dir = create_scratch_dir(spark, "spool")

    def read_partition(value: str) -> DataFrame:
        paths = glob_paths(spark, f"{scratch_dir.path}/{name}={value}")
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    try:
        rows.write.partitionBy(name).parquet(scratch_dir.path)
        yield read_partition
    finally:
        scratch_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. An existing cache is left untouched."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_materialization_dir(spark: SparkSession) -> OwnedDirectory:
    scratch_dir = create_scratch_dir(spark, "rows")
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(scratch_dir.discard)
    return scratch_dir


def _write_and_read_back(rows: DataFrame, scratch_dir: OwnedDirectory) -> DataFrame:
    rows.write.parquet(scratch_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


def _write_and_count(
    rows: DataFrame, scratch_dir: OwnedDirectory, condition: Column | None = None
) -> tuple[DataFrame, int]:
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    return (
        _write_and_read_back(
            rows.observe(observation, count.alias("rows")), scratch_dir
        ),
        observation.get["rows"],
    )
