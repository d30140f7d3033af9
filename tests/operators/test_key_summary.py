"""Tests for the Bloom filter used to identify keys that are definitely new."""

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from factload.operators.key_summary import (
    extend_bloom_filter,
    probe_bloom_filter,
    build_bloom_filter,
)
from factload.scratch import materialize
from tests.support import assert_rows_equal, make_df

KEY = StructType().add("id", "long")


def maybe_known(batch_df, bloom_filter):
    return probe_bloom_filter(batch_df, bloom_filter, KEY).where("maybe_known").count()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = materialize(build_bloom_filter(spark.range(20_000), KEY))
    assert bloom_filter.count() <= 20_000 / 32
    assert (
        maybe_known(spark.range(20_000).select(col("id").cast("int")), bloom_filter)
        == 20_000
    )
    assert maybe_known(spark.range(20_000, 40_000), bloom_filter) < 100


def test_extended_bloom_filter_contains_existing_and_added_keys(spark):
    bloom_filter = build_bloom_filter(spark.range(1000), KEY, capacity=2000)
    extended_filter = materialize(
        extend_bloom_filter(bloom_filter, spark.range(1000, 2000), KEY)
    )
    assert 2000 <= maybe_known(spark.range(4000), extended_filter) < 2020
    assert maybe_known(spark.range(2000), extended_filter) == 2000


def test_composite_keys_containing_nulls_are_always_new(spark):
    df = make_df("block int, word_0 string", [(1, ""), (1, None), (None, "")])
    probed_df = probe_bloom_filter(df, build_bloom_filter(df, df.schema), df.schema)
    assert_rows_equal(probed_df, [(1, "", True), (1, None, False), (None, "", False)])


def test_empty_bloom_filter_matches_nothing_but_can_be_extended(spark):
    empty_filter = build_bloom_filter(spark.range(0), KEY)
    assert maybe_known(spark.range(5), empty_filter) == 0
    assert (
        maybe_known(
            spark.range(5), extend_bloom_filter(empty_filter, spark.range(5), KEY)
        )
        == 5
    )
