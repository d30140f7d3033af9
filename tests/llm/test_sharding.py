"""Tests for sharding with extendible hashing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, octet_length, xxhash64

from factload.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import NO_BROADCAST_CONF, assert_rows_equal

ROWS = [
    (doc_id, generate_text(doc_id % 900, 12)) for doc_id in range(1500)
] + EDGE_CASE_ROWS


def split(rows, max_bytes, depth=0):
    """Return the expected shard assignment for each (hash bits, doc ID, size) row.

    Recursively split on the next hash bit until a bucket fits or all its rows share one hash.
    """
    total = sum(size for _, _, size in rows)
    if total <= max_bytes or len({bits for bits, _, _ in rows}) == 1:
        return [
            (doc_id, depth, int("0" + bits[:depth], 2), total, total > max_bytes)
            for bits, doc_id, _ in rows
        ]
    child_buckets = ([row for row in rows if row[0][depth] == bit] for bit in "01")
    return [
        row for bucket in child_buckets for row in split(bucket, max_bytes, depth + 1)
    ]


@pytest.mark.parametrize("limit", [100, 5000, 10**9])
def test_only_buckets_over_the_limit_are_split(spark, configure, limit):
    configure(NO_BROADCAST_CONF)
    text_col = coalesce("text", lit(""))
    hash_bits = lpad(F.bin(xxhash64("doc_id", text_col)), 64, "0")
    expected = split(
        documents(ROWS).select(hash_bits, "doc_id", octet_length(text_col)).collect(),
        limit,
    )
    assigned_df = assign_shards(documents(ROWS), limit)
    assert_rows_equal(
        assigned_df.select("doc_id", "depth", "prefix", "shard_bytes", "oversized"),
        expected,
    )


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    shards_df = write_shards(documents(ROWS), str(tmp_path / "shards"), 40_000)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.drop("shard_id"), documents(ROWS))
    sizes_df = written_df.groupBy("shard_id").agg(
        coalesce(F.sum(octet_length("text")), lit(0))
    )
    assert_rows_equal(sizes_df, shards_df.select("shard_id", "shard_bytes"))


def test_empty_input_produces_no_shards(spark):
    directory = build_directory(documents())
    assert directory.shards().isEmpty() and directory.assign(documents()).isEmpty()
