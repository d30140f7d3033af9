"""Tests for the physical plan properties that large loads depend on."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation
from pyspark.sql.functions import col, sha2, when

from factload import (
    MergeRules,
    add_surrogate_key,
    latest_per_key,
    lookup,
    merge_frame,
    new_records,
)
from factload.operators.key_ranges import KeyRanges
from factload.operators.new_records import observe_new_records
from factload.operators.triage import classify_records
from factload.scratch import materialize
from factload.session import estimate_size_bytes
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, get_executed_plan

# Lower Spark's skew thresholds from hundreds of megabytes to suit the small test tables.
EAGER_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("k")
    payload = sha2(col("id").cast("string"), 256).alias("payload")
    return materialize(
        spark.range(0, 20_000, numPartitions=8).select(key, "id", payload)
    )


@pytest.fixture(scope="module")
def small_batch(spark):
    return materialize(
        spark.range(0, 10, numPartitions=1).select(col("id").alias("k"), "id")
    )


@pytest.fixture
def compressed(spark, configure):
    """Return a DataFrame under the broadcast threshold on disk, whose uncompressed keys exceed it."""
    df = materialize(
        spark.range(0, 20_000, numPartitions=1).selectExpr("id AS k", "0L AS id")
    )
    assert estimate_size_bytes(df) < 150_000 < 20_000 * 8
    configure({"spark.sql.autoBroadcastJoinThreshold": "150000"})
    return df


def test_lookup_uses_skew_join_even_after_aggregation(skewed, configure):
    configure(EAGER_SKEW_JOIN_CONF)
    assert "skew=true" in get_executed_plan(
        lookup(skewed, skewed.groupBy("k").count(), "k")
    )


def test_new_records_uses_skew_join_and_deduplicates_target_keys(skewed, configure):
    configure(EAGER_SKEW_JOIN_CONF)
    plan = get_executed_plan(new_records(skewed, skewed, "k"))
    assert "skew=true" in plan and "HashAggregate" in plan


@pytest.mark.parametrize("partitions", ["24", "64"])
def test_observed_batch_uses_skew_join_on_lookup_key(skewed, configure, partitions):
    configure({**EAGER_SKEW_JOIN_CONF, "spark.sql.shuffle.partitions": partitions})
    batch_df = skewed.join(skewed.selectExpr("id AS k", "id AS looked_up"), "k", "left")
    observation = Observation()
    plan = get_executed_plan(
        observe_new_records(
            batch_df, skewed.where("id > 9"), ["id"], False, observation
        )
    )
    assert re.search(r"skew=true\) \[k#", plan) and observation.get["rows"] == 20_000


def test_task_retries_do_not_double_count_batch_rows(skewed, configure):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail once")

    configure(NO_BROADCAST_CONF)
    batch_df = skewed.mapInArrow(fail_first_attempt, skewed.schema)
    observation = Observation()
    new_df = observe_new_records(
        batch_df, skewed.where("id > 9"), ["id"], False, observation
    )
    plan = get_executed_plan(new_df.mapInArrow(fail_first_attempt, new_df.schema))
    assert observation.get["rows"] == 20_000 and plan.index(
        "CollectMetrics"
    ) < plan.index("Exchange")


def test_merge_uses_skew_join_for_skewed_target(skewed, small_batch, configure):
    configure(EAGER_SKEW_JOIN_CONF)
    assert "skew=true" in get_executed_plan(
        merge_frame(skewed, small_batch, MergeRules("k"))
    )


def test_small_batch_filters_large_target_with_broadcast_semi_join(
    skewed, small_batch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    plan = get_executed_plan(new_records(small_batch, skewed, "k"))
    assert re.search(r"BroadcastHashJoin.*LeftSemi", plan)
    assert "ReadSchema: struct<k:bigint>" in plan and "payload" not in plan


def test_batch_key_range_is_pushed_down_to_target_scan(skewed, small_batch):
    plan = get_executed_plan(KeyRanges.of(small_batch, ["k"]).restrict(skewed))
    assert "GreaterThanOrEqual(k,0), LessThanOrEqual(k,9)" in plan


def test_small_batch_is_merged_without_shuffling_target(skewed, small_batch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert "SortMergeJoin" not in get_executed_plan(
        merge_frame(skewed, small_batch, MergeRules("k"))
    )


def test_merge_respects_session_broadcast_threshold(skewed, small_batch, configure):
    configure(NO_BROADCAST_CONF)
    assert "Broadcast" not in get_executed_plan(
        merge_frame(skewed, small_batch, MergeRules("k"))
    )


@pytest.mark.parametrize("latest_by", [(), "id"])
def test_merge_does_not_broadcast_highly_compressed_inputs(compressed, latest_by):
    batch_df = compressed.selectExpr("k + 5 AS k", "1L AS id")
    rules = MergeRules("k", null_safe_keys=True, latest_by=latest_by)
    merged_df = merge_frame(compressed, batch_df, rules)
    assert "Broadcast" not in get_executed_plan(merged_df)
    assert_rows_equal(merged_df, [(k, int(k >= 5)) for k in range(20_005)])


def test_new_records_does_not_broadcast_highly_compressed_target_keys(compressed):
    batch_df = compressed.selectExpr("k + 5 AS k")
    observed_df = observe_new_records(batch_df, compressed, ["k"], False, Observation())
    for new_df in (new_records(batch_df, compressed, "k"), observed_df):
        assert "Broadcast" not in get_executed_plan(new_df)
        assert_rows_equal(new_df, [(k,) for k in range(20_000, 20_005)])


@pytest.mark.parametrize("latest_by", [(), "id"])
def test_classify_records_does_not_broadcast_highly_compressed_keys(
    compressed, configure, latest_by
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "300000"})
    classified_df = classify_records(
        compressed, compressed, MergeRules("k", latest_by=latest_by), {}
    )
    assert "Broadcast" not in get_executed_plan(classified_df)
    assert_rows_equal(classified_df.groupBy("outcome").count(), [("known", 20_000)])


def test_small_batch_filters_highly_compressed_target_with_broadcast_semi_join(
    compressed, small_batch
):
    plan = get_executed_plan(new_records(small_batch, compressed, "k"))
    assert re.search(r"BroadcastHashJoin.*LeftSemi", plan)


def test_merge_uses_skew_join_with_highly_compressed_batch(
    skewed, compressed, configure
):
    configure(
        {
            name: value
            for name, value in EAGER_SKEW_JOIN_CONF.items()
            if name not in NO_BROADCAST_CONF
        }
    )
    assert "skew=true" in get_executed_plan(
        merge_frame(skewed, compressed, MergeRules("k"))
    )


def test_surrogate_key_udf_runs_only_on_new_rows(skewed, small_batch):
    plan = get_executed_plan(
        add_surrogate_key(new_records(small_batch, skewed, "k"), ["k"], "sk")
    )
    assert plan.index("ArrowEvalPython") < plan.index("LeftAnti")


def test_latest_per_key_partially_aggregates_before_shuffle(skewed):
    plan = get_executed_plan(latest_per_key(skewed, "k", "id"))
    assert plan.index("Exchange") < plan.index("partial_max") and "Window" not in plan
