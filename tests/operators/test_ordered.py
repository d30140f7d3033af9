"""Test operators that depend on row order within a group against brute-force Python results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from factload.operators.history import lookup_as_of, build_validity_periods
from factload.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from factload.operators.sequences import summarize_sequences
from factload.operators.snapshots import count_daily_states
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, make_df

GROUPS = ["hot"] * 5 + ["a", "b", "", None]


@pytest.fixture(params=["small", "huge"])
def any_size(request, configure):
    """Run a test once with unsliced groups and once with groups split into many slices."""
    if request.param == "huge":
        configure(
            {
                **LARGE_SCALE_CONF,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
    return request.param


def test_running_aggregates_span_entire_group(any_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(GROUPS),
            position,
            rng.randrange(-9, 9) if position % 100 < 30 else None,
        )
        for position in range(300)
    ]
    value_col = col("value")
    groups = OrderedGroups.of(
        make_df("g string, place int, value int", rows), "g", "place"
    )
    assert groups.is_sliced == (any_size == "huge")

    preceding, following = {}, {}
    for row in rows:
        non_null_rows = [
            other for other in rows if other[0] == row[0] and other[2] is not None
        ]
        preceding[row] = [other[2] for other in non_null_rows if other[1] < row[1]]
        following[row] = [other[2] for other in non_null_rows if other[1] > row[1]]
    assert_rows_equal(
        groups.with_earlier(
            total=running_sum(value_col), peak=running_max(value_col)
        ).rows,
        [
            (*row, sum(preceding[row]), max(preceding[row], default=None))
            for row in rows
        ],
    )
    assert_rows_equal(
        groups.with_later(low=running_min(value_col))
        .with_previous("last", value_col)
        .rows,
        [
            (*row, min(following[row], default=None), ([None] + preceding[row])[-1])
            for row in rows
        ],
    )


def test_skewed_group_is_distributed_across_slices(spark, configure):
    configure(
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    groups = OrderedGroups.of(spark.range(8000).withColumn("g", lit("hot")), "g", "id")
    slice_sizes = [
        row["count"] for row in groups.prepared.groupBy("_slice").count().collect()
    ]
    assert len(slice_sizes) == 8 and max(slice_sizes) < 2000


def random_versions(count, seed):
    rng = random.Random(seed)
    states = [None, "x", "y"]
    return [
        (rng.choice(GROUPS), rng.randrange(count // 2), seq_num, rng.choice(states))
        for seq_num in range(count)
    ]


VERSION_SCHEMA = "g string, since int, number int, state string"


def test_validity_periods_start_at_state_changes(any_size):
    versions = random_versions(200, seed=2)
    expected = []
    for group in set(GROUPS):
        group_versions = sorted(
            (row for row in versions if row[0] == group), key=lambda row: row[1:3]
        )
        effective_versions = {row[1]: row for row in group_versions}.values()
        start_rows = [
            next(run) for _, run in groupby(effective_versions, key=lambda row: row[3])
        ]
        end_times = [row[1] for row in start_rows[1:]] + [None]
        expected += [
            (*row, row[1], end, end is None) for row, end in zip(start_rows, end_times)
        ]
    periods_df = build_validity_periods(
        make_df(VERSION_SCHEMA, versions), "g", ["since", "number"], "state"
    )
    assert_rows_equal(periods_df, expected)


@pytest.mark.parametrize("version_count", [20, 300])
def test_as_of_lookup_returns_version_effective_at_event_time(any_size, version_count):
    rng = random.Random(3)
    versions = random_versions(version_count, seed=4)
    event_times = [None, -1, *range(version_count // 2 + 2)]
    facts = [
        (rng.choice([*GROUPS, "unknown"]), rng.choice(event_times)) for _ in range(200)
    ]
    facts += [("hot", 5)] * 100

    def get_version_as_of(group, event_time):
        can_match = group is not None and event_time is not None
        candidates = [
            row[1:]
            for row in versions
            if can_match and row[0] == group and row[1] <= event_time
        ]
        return max(candidates)[1:] if candidates else (None, None)

    result_df = lookup_as_of(
        make_df("g string, at int", facts),
        make_df(VERSION_SCHEMA, versions),
        key="g",
        at="at",
        order_by=["since", "number"],
        attributes=["number", "state"],
    )
    assert_rows_equal(result_df, [(*fact, *get_version_as_of(*fact)) for fact in facts])


def test_summarizes_sequences_across_bucket_boundaries(spark):
    rng = random.Random(5)
    boundaries = [
        -(2**63) + 2,
        -(2**39),
        0,
        2**14,
        2**15,
        3 * 2**14,
        2**39,
        2**40,
        2**63 - 3,
    ]
    seq_nums = [boundary + offset for boundary in boundaries for offset in range(-2, 3)]
    rows = [
        (
            group,
            seq_num,
            rng.choice([None, None, None, 1, 2]),
            rng.choice([None, "p", "q"]),
        )
        for group in [None, *range(40)]
        for seq_num in sorted(rng.sample(seq_nums, rng.randint(1, len(seq_nums))))
    ]
    expected = []
    for group, group_rows in groupby(rows, key=lambda row: row[0]):
        steps = list(group_rows)
        states = [step[2] for step in steps if step[2] is not None]
        expected.append(
            (group, len(steps), steps[0][3], sum(a != b for a, b in pairwise(states)))
        )

    rng.shuffle(rows)
    measures = {
        "steps": (F.sum, lit(1)),
        "first_label": (lambda label: min_by(label, "n"), col("label")),
    }
    steps = make_df("g int, n bigint, state int, label string", rows)
    assert_rows_equal(
        summarize_sequences(steps, ["g"], "n", "state", measures), expected
    )


def test_daily_snapshots_count_keys_by_end_of_day_state(spark):
    rng = random.Random(6)
    days = [date(2025, 3, 5) + timedelta(days=offset) for offset in range(10)]
    changes = [
        (
            rng.choice([None, *range(25)]),
            datetime(2025, 3, 1) + timedelta(hours=12 * rng.randrange(36)),
            seq_num,
            rng.choice([None, False, True, True]),
            rng.choice([None, "q1", "q2"]),
        )
        for seq_num in range(150)
    ]
    expected = Counter()
    for day in days:
        changes_to_date = sorted(
            (row for row in changes if row[1].date() <= day), key=lambda row: row[1:3]
        )
        latest_by_key = {row[0]: row for row in changes_to_date if row[0] is not None}
        expected.update((day, row[4]) for row in latest_by_key.values() if row[3])

    changes_df = make_df(
        "k int, at timestamp_ntz, n int, open boolean, queue string", changes * 2
    )
    counts_df = count_daily_states(
        changes_df, "k", ["at", "n"], changes_df.open, ["queue"], days[0], days[-1]
    )
    assert_rows_equal(counts_df, [(*group, count) for group, count in expected.items()])
