"""Helpers for Spark session setup, cluster configuration and DataFrame size estimation."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from factload.errors import SettingsError

# Loads depend on these settings: adaptive query execution handles skewed join keys, and
# timezone-aware timestamps in keys are formatted in the session time zone.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Library-specific setting: the maximum rows per group that a single task may sort. It affects
# only the query plan, not the results.
MAX_GROUP_ROWS = "spark.factload.maxGroupRows"
_TUNING_DEFAULTS = {MAX_GROUP_ROWS: 20_000}

# Skip the count job if the files could expand by this factor and still be broadcast.
_BROADCAST_SAFETY_FACTOR = 100
_ROW_HEADER_BYTES = 8


def get_tuning_setting(spark: SparkSession, name: str) -> int:
    """Return a factload tuning setting from the session config, or its default if unset."""
    return int(spark.conf.get(name, str(_TUNING_DEFAULTS[name])))


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for loads. Master, memory and catalog are left to ``spark-submit``."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="factload-"))
    return sc.getCheckpointDir()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for files and caches, otherwise conservative."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input tables of ``df``. Joins do not inflate this estimate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is within the session's broadcast threshold.

    The optimizer uses on-disk size, where millions of keys can compress to a few megabytes. If its
    estimate fits but lacks a safety margin, the size is recomputed from the row count and schema.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    estimated_bytes = estimate_size_bytes(df)
    if estimated_bytes > threshold:
        return False
    if estimated_bytes * _BROADCAST_SAFETY_FACTOR <= threshold:
        return True
    return (
        df.count() * (_ROW_HEADER_BYTES + df._jdf.schema().defaultSize()) <= threshold
    )
