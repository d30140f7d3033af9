"""Tests for materializing intermediate results in the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from factload import SettingsError
from factload.scratch import (
    cached,
    materialize,
    materialize_and_count,
    materialize_result,
    spooled,
)
from factload.session import get_shared_dir


def get_input_paths(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_cluster_checkpoint_dir(spark):
    df, count = materialize_and_count(spark.range(10), col("id") > 6)
    assert (df.count(), count) == (10, 3)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in get_input_paths(df)
    )


def test_spooled_removes_files_on_failure(spark):
    with pytest.raises(InterruptedError), spooled(spark.range(10)) as (df, count):
        files = get_input_paths(df)
        assert count == 10 and all(path.exists() for path in files)
        raise InterruptedError
    assert files and not any(path.exists() for path in files)


def test_materialize_result_removes_intermediates_and_preserves_input_and_output(spark):
    input_df = materialize(spark.range(10))
    intermediate_paths = []

    def record_paths(df):
        intermediate_paths.extend(get_input_paths(df))
        return df

    def halve_even_ids():
        even_df = materialize_result(
            lambda: record_paths(materialize(input_df)).where("id % 2 = 0")
        )
        assert not any(path.exists() for path in intermediate_paths)
        return record_paths(even_df).selectExpr("id div 2 AS half")

    assert sorted(row.half for row in materialize_result(halve_even_ids).collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)
    assert input_df.count() == 10


def test_materialize_result_removes_intermediates_on_failure(spark):
    intermediate_paths = []

    def materialize_then_fail():
        intermediate_paths.extend(get_input_paths(materialize(spark.range(10))))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        materialize_result(materialize_then_fail)
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def test_nested_cached_unpersists_only_on_outer_exit(spark):
    df = spark.range(11)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
