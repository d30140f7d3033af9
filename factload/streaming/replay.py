"""Feed a streaming load from files as they land, or backfill a new one from historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from factload import folders
from factload.functions.comparisons import null_as_false
from factload.functions.names import column
from factload.scratch import create_scratch_dir

_DELIVERY_COLUMN = "replay_delivery"

# A file backlog larger than this is split into multiple micro-batches.
_BATCH_BYTES = 256 << 30


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream existing and new Parquet files from ``source_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", _BATCH_BYTES)
    return reader.parquet(source_dir, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    history_df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Stream all of ``history_df``, unmodified, through the writer returned by ``build_writer``.

    The data is split by ``arrival_col`` into ``num_batches`` batches of about equal size, which are
    moved to a landing directory one at a time. For each batch, the query resumes from its
    checkpoint and stops once it has caught up.
    """
    spark = history_df.sparkSession
    scratch_dir = create_scratch_dir(spark, "replay")
    landing_dir = f"{scratch_dir.path}/landing"
    try:
        df = history_df.withColumn(
            _DELIVERY_COLUMN,
            _assign_delivery_number(history_df, arrival_col, num_batches),
        )
        df.write.partitionBy(_DELIVERY_COLUMN).parquet(f"{scratch_dir.path}/waiting")
        # Ensure the first batch exists, so the load starts even if the history is empty.
        history_df.limit(0).write.mode("ignore").parquet(
            f"{scratch_dir.path}/waiting/{_DELIVERY_COLUMN}=0"
        )
        for batch_index in range(num_batches):
            pending_path = f"waiting/{_DELIVERY_COLUMN}={batch_index}"
            if folders.exists(spark, f"{scratch_dir.path}/{pending_path}"):
                scratch_dir.move_out(pending_path, f"{landing_dir}/{batch_index}")
                stream_df = read_parquet_stream(spark, landing_dir, history_df.schema)
                run_available_now(
                    build_writer(stream_df), f"{scratch_dir.path}/checkpoint"
                )
    finally:
        scratch_dir.discard()


def _assign_delivery_number(
    history_df: DataFrame, arrival_col: str, num_batches: int
) -> Column:
    """Return each row's batch index by arrival time quantile. Null times go in the first batch."""
    arrival_seconds = unix_seconds(column(arrival_col).cast("timestamp"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        history_df.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
        or []
    )
    return sum(
        (
            null_as_false(arrival_seconds > bound).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )
