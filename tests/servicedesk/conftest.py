"""Dataset fixtures for the service desk job tests."""

from __future__ import annotations

import pytest

from factload.servicedesk.tables import SCHEMAS
from factload.session import configured
from tests.servicedesk.odd_tables import generate_edge_case_rows, write_tables
from tests.support import LARGE_SCALE_CONF, data_dir


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    rows_by_table = {table: generate_edge_case_rows(table, seed=1) for table in SCHEMAS}
    return write_tables(str(tmp_path_factory.mktemp("odd")), rows_by_table)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request, spark):
    """Yield a dataset directory. Edge-case data uses the large-scale config and a different time zone."""
    if request.param == "sample":
        yield data_dir("sf0.001")
    elif request.param == "empty":
        yield request.getfixturevalue("empty_tables")
    else:
        with configured(
            spark,
            {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/New_York"},
        ):
            yield request.getfixturevalue("odd_tables")
