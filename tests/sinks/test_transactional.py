"""Tests for loads into a transactional format. Spark ships with none, so they use a test double."""

import zipfile
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from factload import (
    AmbiguousMerge,
    LoadSpec,
    MergeRules,
    Partitioning,
    Period,
    SettingsError,
    backfill_load,
    full_load,
    incremental_load,
    merge_frame,
    merge_into,
    open_table,
)
from factload.servicedesk.interaction_loads import backfill_interactions
from factload.servicedesk.interaction_loads_sql import FACTS_WITH_MARCH_RELOADED
from factload.servicedesk.scheduled import refresh_warehouse
from factload.servicedesk.scheduled_sql import MONTHLY_SUMMARY
from factload.servicedesk.tables import read_table
from factload.servicedesk.ticket_merges import merge_one_desk
from factload.servicedesk.ticket_merges_sql import TICKETS_WITH_RETAIL_MERGED
from factload.servicedesk.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, make_df

FACT_TABLE = "lake.desk.facts"
SCHEMA = "id int, `the.day` date, v string, tbl_crt_dttm timestamp_ntz, tbl_updt_dttm timestamp_ntz"
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
THEN = datetime(2025, 1, 1)
EXISTING_ROWS = [
    (*row, THEN, THEN)
    for row in [(1, MARCH, "a"), (1, APRIL, "A"), (2, APRIL, None), (None, None, "n")]
]
BATCH = [
    (*row, None, THEN)
    for row in [(1, APRIL, "A"), (2, APRIL, "b"), (3, MARCH, "c"), (None, MARCH, "m")]
]
RULES = MergeRules("id")


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Compile the test double and register it as the ``lake`` catalog."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(Path(__file__).with_name("MemoryCatalog.java").read_text())
    jar = tmp_path_factory.mktemp("lake") / "catalog.jar"
    with zipfile.ZipFile(jar, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name}.class", bytecode)
    spark.sql(f"ADD JAR {jar}")
    spark.conf.set("spark.sql.catalog.lake", "MemoryCatalog")


@pytest.fixture(autouse=True)
def facts(spark, lake):
    table = open_table(spark, FACT_TABLE, table_format="MemoryCatalog")
    table.overwrite(make_df(SCHEMA, EXISTING_ROWS))
    return table


@pytest.mark.parametrize(
    "rules",
    [
        RULES,
        replace(RULES, null_safe_keys=True, null_safe_changes=True),
        replace(RULES, latest_by="the.day", only_newer=True),
        RULES.stamped(datetime(2025, 7, 1)),
    ],
)
def test_native_merge_matches_join_based_merge(facts, rules):
    batch_df = make_df(SCHEMA, BATCH)
    result = merge_into(batch_df, FACT_TABLE, rules, load_id="tonight")
    assert not merge_into(batch_df, FACT_TABLE, rules, load_id="tonight").wrote
    assert_rows_equal(
        facts.read(), merge_frame(make_df(SCHEMA, EXISTING_ROWS), batch_df, rules)
    )
    assert result.inserted_rows == facts.read().count() - len(EXISTING_ROWS)


def test_merge_accepts_column_subset_and_rejects_ambiguous_batch(facts):
    with pytest.raises(AmbiguousMerge):
        merge_into(make_df(SCHEMA, BATCH * 2), FACT_TABLE, RULES)
    merge_into(make_df("v string, id bigint", [("c", 3)]), FACT_TABLE, RULES)
    assert_rows_equal(facts.read(), [*EXISTING_ROWS, (3, None, "c", None, None)])


def test_incremental_load_is_idempotent_per_load_id(spark, facts):
    spec = LoadSpec(make_df(SCHEMA, BATCH), FACT_TABLE, "id")
    assert [
        incremental_load(spark, spec, "tonight").inserted_rows for _ in range(2)
    ] == [2, 2]
    assert_rows_equal(facts.read(), EXISTING_ROWS + BATCH[2:])


def test_backfill_replaces_only_its_period(spark, facts):
    spec = LoadSpec(make_df(SCHEMA, BATCH), FACT_TABLE, "id")
    result = backfill_load(spark, spec, Period("the.day", MARCH, APRIL))
    assert (result.deleted_rows, result.inserted_rows) == (1, 2)
    assert_rows_equal(facts.read(), EXISTING_ROWS[1:] + BATCH[2:])


def test_full_load_replaces_schema_and_preserves_format(spark, facts):
    assert (
        full_load(
            spark, LoadSpec("SELECT 'a' AS id", FACT_TABLE, "id", "sk")
        ).inserted_rows
        == 1
    )
    assert_rows_equal(facts.read(), [("a", "M2wFVNEmDX1opXFX")])
    assert open_table(spark, FACT_TABLE).table_format == "MemoryCatalog"


def test_warehouse_refresh_supports_transactional_tables(spark, configure):
    configure({"spark.sql.sources.default": "MemoryCatalog"})
    input_dir = data_dir("sf0.001")
    warehouse = Warehouse(spark, "lake.desk")
    for table in ("accounts", "interactions", "fact_interactions"):
        read_table(spark, input_dir, table).write.saveAsTable(warehouse.name(table))

    assert (
        len(refresh_warehouse(warehouse, "2025-07-01", stop_after="interaction_facts"))
        == 2
    )
    assert len(refresh_warehouse(warehouse, "2025-07-01")) == 1
    summary_df = warehouse.read("monthly_summary").drop("summary_sk")
    assert_matches_sql(summary_df, input_dir, MONTHLY_SUMMARY)


def test_jobs_skip_partitioning_for_transactional_tables(spark, configure):
    configure({"spark.sql.sources.default": "MemoryCatalog"})
    input_dir = data_dir("sf0.001")
    warehouse = Warehouse(spark, "lake.divided")
    for table in (
        "accounts",
        "interactions",
        "fact_interactions",
        "tickets",
        "fact_tickets",
    ):
        read_table(spark, input_dir, table).write.saveAsTable(warehouse.name(table))

    facts_df = backfill_interactions(
        warehouse, "2025-03-01", "2025-04-01"
    ).target.read()
    assert_matches_sql(facts_df, input_dir, FACTS_WITH_MARCH_RELOADED)
    tickets_df = merge_one_desk(warehouse, "retail").target.read()
    assert_matches_sql(tickets_df, input_dir, TICKETS_WITH_RETAIL_MERGED)


def test_transactional_table_rejects_explicit_partitioning(spark):
    with pytest.raises(SettingsError):
        open_table(spark, FACT_TABLE, partitioning=Partitioning.by_value("id"))
