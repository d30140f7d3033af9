"""Tests for key quality checks in cases the service desk tables are too small to exercise."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, pmod, when

from factload import SettingsError
from factload.quality.estimates import (
    estimate_distinct_keys_by_period,
    find_hot_keys,
    estimate_quantiles_by_group,
)
from factload.quality.keys import (
    count_collisions_by_length,
    find_surrogate_key_conflicts,
)
from tests.support import assert_rows_equal, make_df, compute_expected_key


def test_collision_counts_match_actual_surrogate_keys(spark):
    keys = [compute_expected_key(number) for number in range(30_000)]
    expected = []
    for length in (3, 4, 16):
        bucket_sizes = Counter(key[:length] for key in keys).values()
        colliding_key_count = sum(size for size in bucket_sizes if size > 1)
        expected.append(
            (
                length,
                len(keys),
                len(bucket_sizes),
                colliding_key_count,
                max(bucket_sizes),
            )
        )
    assert expected[0][-1] > 2 and expected[1][-1] > 1

    df = (
        spark.range(30_000)
        .union(spark.range(100))
        .union(make_df("id bigint", [(None,)]))
    )
    assert_rows_equal(count_collisions_by_length(df, ["id"], [16, 3, 4]), expected)
    with pytest.raises(SettingsError):
        count_collisions_by_length(df, ["id"], [2])


def test_only_invalid_surrogate_keys_are_reported(spark):
    valid_rows = [(1, "aA0"), (1, "aA0"), (2, "aa0"), (None, "aa0")]
    invalid_rows = [
        (3, "one"),
        (3, "two"),
        (4, "two"),
        (5, None),
        (6, None),
        (7, "ab\n"),
        (8, "abc\n"),
    ]
    conflicts_df = find_surrogate_key_conflicts(
        make_df("id int, sk string", valid_rows + invalid_rows), ["id"], "sk", 3
    )
    expected_flags = [(False, False, True), (False, True, True), (False, True, False)]
    expected_flags += [(True, False, False)] * 4
    assert_rows_equal(
        conflicts_df,
        [(*row, 1, *flags) for row, flags in zip(invalid_rows, expected_flags)],
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(300_000).withColumns({"few": col("id") % 7, "none": lit(None)})

    def collect_estimates(source_df):
        period = when(col("id") < 100_000, "first").otherwise("second")
        keys = {"ids": ["id", "few"], "fews": ["few"], "nones": ["id", "none"]}
        return sorted(
            estimate_distinct_keys_by_period(source_df, period, keys).collect()
        )

    baseline = collect_estimates(df)
    assert [row[:2] for row in baseline] == [
        ("all", 300_000),
        ("first", 100_000),
        ("second", 200_000),
    ]
    for row in baseline:
        assert (row.ids, row.fews, row.nones) == (
            pytest.approx(row.row_count, rel=0.03),
            7,
            0,
        )
    with_duplicates = collect_estimates(
        df.union(df).union(df.where("few = 1")).repartition(3)
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]


def test_hot_keys_are_found_when_cardinality_exceeds_tracking_capacity(spark):
    bucket = pmod(col("id") * 7919, lit(1000))
    skewed_key = when(bucket < 330, -1).when(bucket < 340, -2).when(bucket < 344, -3)
    df = spark.range(200_000).withColumn("k", skewed_key.when(bucket >= 360, col("id")))
    actual = {
        row[:2]: row.approx_rows
        for row in find_hot_keys(df, ["k", "id"], share=0.01).collect()
    }
    expected = {("k", -1): 66_000, ("k", -2): 2000, ("k", None): 3200}
    assert actual == pytest.approx(expected, abs=200)
    with pytest.raises(SettingsError):
        find_hot_keys(df, ["k"], share=0)


def test_quantile_estimates_are_within_rank_tolerance(spark):
    df = spark.range(200_000).select(lit(None).cast("string").alias("g"), "id")
    (actual,) = estimate_quantiles_by_group(
        df, ["g"], "id", {"p50": 0.5, "p99": 0.99}
    ).collect()
    assert (actual.g, actual.row_count, actual.maximum) == (None, 200_000, 199_999)
    assert (actual.p50, actual.p99) == pytest.approx((100_000, 198_000), abs=50)
