"""Tests for streaming load restarts, including a failure between a micro-batch write and commit."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from factload import MergeRules, Partitioning, open_table
from factload.streaming.loads import insert_new_keys, merge_batches
from factload.streaming.replay import replay, run_available_now
from tests.support import assert_rows_equal, make_df

SCHEMA = "id int, at int, v string"


@pytest.fixture
def deliver(spark, database, tmp_path):
    """Return a function that writes input rows and runs a load from its checkpoint to completion."""

    def land_and_load(rows, build_writer, checkpoint="checkpoint"):
        if rows:
            make_df(SCHEMA, rows).write.mode("append").parquet(
                str(tmp_path / "landing")
            )
        stream_df = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "landing"))
        run_available_now(build_writer(stream_df), str(tmp_path / checkpoint))

    return land_and_load


def fail_after_write(monkeypatch, table, method_name):
    """Patch a write method of ``table`` so its next call completes and then fails the query."""
    original_write = getattr(table, method_name)

    def write_then_fail(*args):
        original_write(*args)
        monkeypatch.undo()
        raise InterruptedError("made to fail")

    monkeypatch.setattr(table, method_name, write_then_fail)


def test_inserts_new_keys_and_quarantines_null_keys_exactly_once(
    spark, deliver, monkeypatch
):
    fact_table = open_table(spark, "facts")

    def build_writer(stream_df):
        return insert_new_keys(
            stream_df, fact_table, "id", latest_by="at", quarantine="keyless"
        )

    deliver([(5, 1, "early"), (5, 2, "late")], build_writer)
    fail_after_write(monkeypatch, fact_table, "append")
    with pytest.raises(StreamingQueryException, match="made to fail"):
        deliver([(5, 3, "later"), (1, 1, "a"), (None, 1, "n")], build_writer)
    deliver([], build_writer)
    deliver([(1, 1, "a"), (9, 1, "b")], build_writer)

    assert_rows_equal(fact_table.read(), [(5, 2, "late"), (1, 1, "a"), (9, 1, "b")])
    assert_rows_equal(spark.table("keyless"), [(None, 1, "n")])


def test_batches_from_new_checkpoint_are_not_skipped(spark, deliver):
    def build_writer(stream_df):
        return insert_new_keys(
            stream_df, "facts", "id", enrich=lambda df: df.select("id")
        )

    deliver([(1, 1, "a")], build_writer)
    deliver([(2, 1, "b")], build_writer, checkpoint="started afresh")
    assert_rows_equal(spark.table("facts"), [(1,), (2,)])


def test_null_keys_fail_query_without_quarantine(deliver):
    with pytest.raises(StreamingQueryException, match="no quarantine"):
        deliver(
            [(None, 1, "n")],
            lambda stream_df: insert_new_keys(stream_df, "facts", "id"),
        )


def test_merge_ignores_stale_and_replayed_changes(spark, deliver, monkeypatch):
    fact_table = open_table(spark, "facts", partitioning=Partitioning.by_value("id"))
    fact_table.overwrite(
        make_df(SCHEMA, [(1, None, "stored"), (1, None, "copy"), (3, None, "kept")])
    )

    def build_writer(stream_df):
        return merge_batches(
            stream_df, fact_table, MergeRules("id", latest_by="at", only_newer=True)
        )

    fail_after_write(monkeypatch, fact_table, "merge")
    with pytest.raises(StreamingQueryException, match="made to fail"):
        deliver(
            [(1, 5, None), (2, 5, "new"), (2, 4, "older"), (None, 1, "n")], build_writer
        )
    deliver([(1, 4, "late"), (2, 6, "newer")], build_writer)
    expected = [
        (1, 5, None),
        (1, 5, None),
        (2, 6, "newer"),
        (3, None, "kept"),
        (None, 1, "n"),
    ]
    assert_rows_equal(fact_table.read(), expected)


def test_streaming_aggregation_does_not_double_count_after_restart(
    spark, deliver, monkeypatch
):
    counts_table = open_table(spark, "counts")
    counts_table.overwrite(make_df("id int, count bigint"))

    def build_writer(stream_df):
        writer = merge_batches(
            stream_df.groupBy("id").count(), counts_table, MergeRules("id")
        )
        return writer.outputMode("update")

    fail_after_write(monkeypatch, counts_table, "merge")
    with pytest.raises(StreamingQueryException, match="made to fail"):
        deliver([(1, 1, "a"), (1, 1, "a"), (2, 1, "b")], build_writer)
    deliver([(1, 0, "late")], build_writer)
    assert_rows_equal(counts_table.read(), [(1, 3), (2, 1)])


def test_replay_emits_all_rows_in_arrival_order(spark):
    arrival_times = [
        datetime(1970, 1, 1),
        *(datetime(2025, 1, day) for day in [*range(1, 29), 28]),
    ]
    batches = []

    def collect_batch(batch_df, _):
        batches.append([row.at for row in batch_df.orderBy("at").collect()])

    history_df = make_df(
        "at timestamp_ntz", [(ts,) for ts in [*reversed(arrival_times), None]]
    )
    replay(
        history_df,
        "at",
        lambda stream_df: stream_df.writeStream.foreachBatch(collect_batch),
    )
    assert [ts for batch in batches for ts in batch] == [None, *arrival_times]
    assert [len(batch) for batch in batches] == [11, 10, 10]
