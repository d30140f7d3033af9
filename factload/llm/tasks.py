"""Run this package's Python code in Spark tasks, and checkpoint intermediate operator results."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factload.scratch import materialize_and_count, materialize_result
from factload.session import configured

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterable[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and reduce the Arrow batch size.

    Every running task holds several off-heap copies of a batch, which is 64 MB by default.
    A batch size already configured on the session is not overridden.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 << 20))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields lists of ``schema``'s columns."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that executor loss cannot change its rows."""
    return checkpoint_and_count(df)[0]


def checkpoint_and_count(df: DataFrame, condition=None) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows, or only those matching ``condition`` if given.

    Shuffle cleanup is enabled because the upstream shuffle files are no longer needed.
    """
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_count(df, condition)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(compute)


@cache
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    # Spark serves the archive to the executors and removes its directory when the session ends.
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-sources.zip"
    )
    archive.parent.mkdir(exist_ok=True)
    if package_dir.is_dir() and not archive.exists():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.write(source, source.relative_to(package_dir.parent))
        context.addPyFile(str(archive))
