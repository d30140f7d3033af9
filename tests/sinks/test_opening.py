"""Tests for opening externally created tables and recovering from an interrupted table swap."""

import pytest

from factload import Partitioning, SettingsError, catalog
from factload.sinks.opening import adopt_table, attach_table, open_table
from factload.sources.files import register_source
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("database")


def ids(*values):
    return make_df("id int", [(value,) for value in values])


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.mark.parametrize("register", [attach_table, register_source])
def test_writes_do_not_modify_registered_source_files(spark, tmp_path, register):
    source_dir = tmp_path / "delivered 100%"
    ids(1).write.parquet(str(source_dir))
    initial_contents = read_file_contents(source_dir)
    register(spark, "facts", str(source_dir), ids().schema)

    table = open_table(spark, "facts")
    table.append(ids(2))
    assert_rows_equal(spark.table("facts"), ids(1, 2))
    table.overwrite(ids(3))
    assert read_file_contents(source_dir) == initial_contents


def test_adopted_table_appends_in_place(spark):
    spark.sql("CREATE TABLE facts USING parquet AS SELECT 1 AS id")
    initial_files = set(spark.table("facts").inputFiles())
    adopt_table(spark, "facts")
    open_table(spark, "facts").append(ids(2))
    assert_rows_equal(spark.table("facts"), ids(1, 2))
    assert initial_files < set(spark.table("facts").inputFiles())


def test_table_location_supports_special_characters(spark, tmp_path):
    table = open_table(spark, "facts", home=str(tmp_path / "it's café 100%"))
    table.append(ids(1))
    table.append(ids(2), "load")
    table.append(ids(2), "load")
    assert_rows_equal(table.read(), ids(1, 2))
    assert table.unused_folders() == []


@pytest.mark.parametrize("partitioning", [None, Partitioning.by_value("url")])
def test_table_supports_names_that_trigger_spark_redaction(
    spark, tmp_path, partitioning
):
    df = make_df("url string", [("a",)])
    open_table(spark, "hourly_tokens", partitioning=partitioning).overwrite(df)
    table = open_table(spark, "hourly_tokens")
    table.append(df)
    assert table.home.startswith(f"file:{tmp_path}/")
    assert_rows_equal(table.read(), [("a",), ("a",)])


def test_redacted_property_is_logged_and_not_copied(spark, caplog):
    open_table(spark, "facts").overwrite(ids(1))
    spark.sql("ALTER TABLE facts SET TBLPROPERTIES ('refresh' = 'hourly')")
    open_table(spark, "facts").overwrite(make_df("other int"))
    assert "refresh" not in catalog.describe_table(spark, "facts").properties
    assert "property refresh is masked" in caplog.text


def test_replaced_managed_table_is_renamed_instead_of_dropped(spark):
    spark.sql("CREATE TABLE facts USING parquet COMMENT 'kept' AS SELECT 1 AS id")
    spark.sql("ALTER TABLE facts SET TBLPROPERTIES ('team' = 'data')")
    open_table(spark, "facts").append(ids(2))

    metadata = catalog.describe_table(spark, "facts")
    assert (metadata.comment, metadata.properties["team"]) == ("kept", "data")
    assert_rows_equal(spark.table("facts"), ids(1, 2))
    (retired_table,) = spark.catalog.listTables(pattern="facts__retired_*")
    assert_rows_equal(spark.table(retired_table.name), ids(1))


def test_open_table_recovers_from_interrupted_swap(spark):
    open_table(spark, "facts").overwrite(ids(1))
    spark.sql("ALTER TABLE facts RENAME TO facts__outgoing")
    assert_rows_equal(open_table(spark, "facts").read(), ids(1))


def test_externally_partitioned_table_requires_explicit_partitioning(spark):
    make_df("id int, desk string", [(1, "a")]).write.partitionBy("desk").saveAsTable(
        "facts"
    )
    with pytest.raises(SettingsError, match="is partitioned"):
        open_table(spark, "facts")
    open_table(spark, "facts", partitioning=Partitioning.by_value("desk")).append(
        ids(2)
    )
    assert_rows_equal(open_table(spark, "facts").read(), [(1, "a"), (2, None)])


def test_rejects_views_unsupported_formats_and_malformed_names(spark):
    spark.sql("CREATE VIEW a_view AS SELECT 1 AS id")
    ids(1).write.format("orc").saveAsTable("an_orc_table")
    for name in ("a_view", "an_orc_table", "facts; DROP TABLE facts", ""):
        with pytest.raises(SettingsError):
            open_table(spark, name)


def test_supports_qualified_and_quoted_table_names():
    assert catalog.split_table_name("main.`my.db`.`a``b`") == ("main.`my.db`", "a`b")
    assert catalog.add_table_suffix("main.db.facts", "_log") == "main.db.`facts_log`"
