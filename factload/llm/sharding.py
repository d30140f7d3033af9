"""Partition documents into size-limited shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents whose hash starts with its ``prefix`` of ``depth`` bits. All documents
start in one bucket at depth 0, and a bucket is split on its next bit only if it exceeds the byte
limit. As the corpus grows, documents in shards that are not split keep their assignment.

Each aggregation computes bucket sizes for eight more bits, resolving eight successive splits at
once. The directory has one level per step, indexed by the first 8, 16, ... bits of the hash. A flat
directory would double in size with every bit that its deepest shard needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from factload.errors import SettingsError
from factload.llm.documents import make_unique_column_name, text_or_empty
from factload.llm.tasks import checkpoint, checkpoint_and_count

SHARD_BYTES = 8 << 20
_HASH_BITS = 64
_LEVEL_BITS = 8
_SHARD_COLUMNS = ("shard_id", "depth", "prefix", "shard_bytes", "oversized")


class ShardDirectory:
    """A mapping from hash prefixes to shards, checkpointed to the cluster's shared storage."""

    def __init__(self, levels: list[DataFrame]):
        self._levels = levels

    def shards(self) -> DataFrame:
        """Return one row per non-empty shard."""
        entries = reduce(DataFrame.union, self._levels)
        return entries.where(col("shard").isNotNull()).select("shard.*").distinct()

    def assign(
        self, documents: DataFrame, columns: Sequence[str] = _SHARD_COLUMNS
    ) -> DataFrame:
        """Assign shards to the documents this directory was built from.

        Adds ``shard_id``, ``depth``, ``prefix``, ``shard_bytes`` and ``oversized``, or the subset
        listed in ``columns``, replacing existing columns with those names. Spark broadcasts a
        level only if its stored size is small enough.
        """
        slot_col, match_col, shard_col = (
            make_unique_column_name(documents, name)
            for name in ("slot", "found", "shard")
        )
        df = documents.withColumn(shard_col, lit(None))
        for level_number, level in enumerate(self._levels, start=1):
            prefix = _hash_prefix(_hash_document(), lit(level_number * _LEVEL_BITS))
            df = df.join(
                level.toDF(slot_col, match_col), col(slot_col) == prefix, "left"
            )
            df = df.withColumn(shard_col, coalesce(shard_col, match_col)).drop(
                slot_col, match_col
            )
        return df.withColumns({name: col(shard_col)[name] for name in columns}).drop(
            shard_col
        )


def build_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Build a shard directory by splitting buckets until none exceeds ``max_bytes`` of UTF-8 text.

    The hash covers both ID and text, so duplicate texts and null IDs do not cause skew. Rows that
    match on both cannot be split: if they, or a single long text, exceed the limit, they get their
    own shard, marked ``oversized``. A null text counts as zero bytes. Other columns are ignored,
    and empty input produces no shards.
    """
    if max_bytes < 1:
        raise SettingsError("A shard must be allowed at least one byte.")
    pending = checkpoint(
        documents.select(
            _hash_document().alias("hash"), octet_length(text_or_empty()).alias("size")
        )
    )
    levels = []
    for bits in range(_LEVEL_BITS, _HASH_BITS + 1, _LEVEL_BITS):
        pending = pending.withColumn("slot", _hash_prefix(col("hash"), lit(bits)))
        level, n_unassigned = checkpoint_and_count(
            _compute_level_buckets(pending, bits, max_bytes), col("shard").isNull()
        )
        levels.append(level)
        if not n_unassigned:
            break
        pending = checkpoint(
            pending.join(level.where(col("shard").isNull()), "slot", "left_semi")
        )
    return ShardDirectory(levels)


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each document to a shard. See ``build_directory`` and ``ShardDirectory.assign``."""
    return build_directory(documents, max_bytes).assign(documents)


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write documents as Parquet partitioned by ``shard_id`` and return the shard metadata.

    ``path`` must not already exist. All input columns are written, except that an existing
    ``shard_id`` is replaced by the partition column.
    """
    directory = build_directory(documents, max_bytes)
    assigned = directory.assign(documents, ["shard_id"])
    assigned.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(path)
    return directory.shards()


def _compute_level_buckets(df: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Map each prefix of ``bits`` bits to the shallowest enclosing bucket that needs no split."""
    slots = df.groupBy("slot").agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    depth = col("depth")
    ancestors = slots.withColumn(
        "depth", explode(sequence(lit(bits - _LEVEL_BITS), lit(bits)))
    ).withColumn(
        "prefix", call_function("shiftrightunsigned", col("slot"), bits - depth)
    )
    # Each window partition contains at most 256 slots.
    bucket_window = Window.partitionBy("depth", "prefix")
    bucket_stats = ancestors.withColumns(
        {
            "shard_bytes": F.sum("size").over(bucket_window),
            "indivisible": F.min("least").over(bucket_window)
            == F.max("greatest").over(bucket_window),
            "shard_id": format_string("d%02d-%x", depth, "prefix"),
        }
    ).withColumn("oversized", col("shard_bytes") > max_bytes)
    eligible_depth = when(~col("oversized") | col("indivisible"), depth)
    return bucket_stats.groupBy("slot").agg(
        min_by(struct(*_SHARD_COLUMNS), eligible_depth).alias("shard")
    )


def _hash_document() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _hash_prefix(hash_value: Column, bits: Column) -> Column:
    return call_function("shiftrightunsigned", hash_value, _HASH_BITS - bits)
