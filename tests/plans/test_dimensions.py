"""Tests for SCD Type 2 dimension and bridge table loads."""

import pytest

from factload import LoadSpec, Partitioning, history_load, open_table, replace_groups
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("database")


def test_history_load_continues_from_open_periods(spark):
    existing_rows = [
        (1, "a", 0, None, True),
        (2, "a", 0, None, None),
        (2, None, 1, None, True),
        (3, "a", 0, 5, False),
        (4, "a", 5, None, True),
    ]
    schema = "id int, tier string, valid_from int, valid_to int, is_current boolean"
    open_table(spark, "history").overwrite(make_df(schema, existing_rows))
    versions = [
        (1, "a", 1),
        (1, "b", 2),
        (2, "a", 3),
        (3, "x", 4),
        (3, "a", 5),
        (4, "b", 5),
    ]
    source_df = make_df("id int, tier string, at int", [*versions, (5, None, 0)])
    spec = LoadSpec(source_df, "history", ["id"], latest_by=["at"])

    first, second = (history_load(spark, spec, ["id"], ["tier"]) for _ in range(2))
    assert (first.inserted_rows, first.updated_rows, second.wrote) == (4, 3, False)
    closed_rows = [(1, "a", 0, 2, False), (2, "a", 0, 3, False), (2, None, 1, 3, False)]
    period_starts = [(1, "b", 2), (2, "a", 3), (3, "a", 5), (5, None, 0)]
    opened_rows = [(*start, None, True) for start in period_starts]
    assert_rows_equal(
        spark.table("history"), closed_rows + existing_rows[3:] + opened_rows
    )


@pytest.mark.parametrize("partitioning", [None, Partitioning.by_value("tag")])
def test_replace_groups_replaces_only_specified_groups(spark, partitioning):
    existing_rows = [(1, "a"), (1, "b"), (2, "a"), (3, "c"), (4, "d")]
    table = open_table(spark, "tags", partitioning=partitioning)
    table.overwrite(make_df("id int, tag string", existing_rows))
    source_rows = [(1, "b"), (1, "c"), (3, "c"), (5, "e")]
    spec = LoadSpec(make_df("id int, tag string", source_rows), "tags", ["id", "tag"])
    groups_df = make_df("id int", [(1,), (2,), (3,), (5,), (5,)])

    first, second = (replace_groups(spark, spec, groups_df) for _ in range(2))
    assert (first.deleted_rows, first.inserted_rows, second.wrote) == (3, 3, False)
    assert_rows_equal(spark.table("tags"), [*source_rows, (4, "d")])
