"""Fixtures for a shared Spark session and an empty database for each test that writes tables."""

from __future__ import annotations

import uuid
from contextlib import ExitStack

import pytest

from factload import build_session
from factload.functions.literals import quote_sql_string
from factload.session import configured

pytest.register_assert_rewrite("tests.support")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "factload tests",
        {
            # Allow two attempts per task, so failures are retried as on a cluster.
            "spark.master": "local[*, 2]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def database(spark, tmp_path):
    """Create a database and make it the current one for the duration of the test."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_sql_string(str(tmp_path / name))}"
    )
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))
