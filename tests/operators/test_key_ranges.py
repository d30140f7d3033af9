"""Tests for pruning a target table using a small batch's key ranges."""

import random

import pytest

from factload import lookup
from factload.operators.key_ranges import KeyRanges
from factload.servicedesk.tables import STEP_KEY, read_table
from tests.support import assert_rows_equal, data_dir, make_df


def test_daily_batch_prunes_most_fact_rows_despite_alert_ticket(spark):
    interactions_df = read_table(spark, data_dir("sf0.1"), "interactions")
    facts_df = read_table(spark, data_dir("sf0.1"), "fact_interactions")
    batch_df = interactions_df.where("CAST(ingested_at AS DATE) = '2025-05-20'")
    ranges = KeyRanges.of(batch_df, STEP_KEY)
    assert (
        ranges.keyless_rows
        == batch_df.where("ticket_id IS NULL OR step_no IS NULL").count()
    )
    pruned_df = ranges.restrict(facts_df)
    assert pruned_df.count() < 0.1 * facts_df.count()
    assert_rows_equal(
        *(lookup(df, batch_df, STEP_KEY, "left_semi") for df in (pruned_df, facts_df))
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("key", [["desk", "id", "step"], ["step"], ["desk"]])
def test_pruning_preserves_all_matching_rows(spark, key, null_safe):
    rng = random.Random(1)
    ids = [None, -(2**63), 2**63 - 1, 2**53 + 1, -1, 0]
    ids += [rng.getrandbits(40) for _ in range(200)]
    rows = [
        (desk, id_, step)
        for desk in ("a", None)
        for id_ in ids
        for step in (None, -3, 0, 90)
    ]
    schema = "desk string, id bigint, step tinyint"
    target_df = make_df(schema, rows)
    batch_df = make_df(schema, rng.sample(rows, 400))
    pruned_df = KeyRanges.of(batch_df, key).restrict(target_df, null_safe)
    assert_rows_equal(
        *(
            lookup(df, batch_df, key, "left_semi", null_safe)
            for df in (pruned_df, target_df)
        )
    )


def test_empty_batch_prunes_all_rows_and_string_keys_skip_pruning(spark):
    assert KeyRanges.of(spark.range(0), ["id"]).restrict(spark.range(9)).isEmpty()
    string_keys_df = make_df("id string", [("007",)])
    assert (
        KeyRanges.of(spark.range(1), ["id"]).restrict(string_keys_df) is string_keys_df
    )
