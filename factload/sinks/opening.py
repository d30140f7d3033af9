"""Resolve table names to ``Table`` implementations using catalog metadata."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from factload import catalog, folders
from factload.errors import SettingsError
from factload.sinks.divided import PARTITIONING_PROPERTY, PartitionedParquetTable
from factload.sinks.parquet import ADOPTED_PROPERTY, HOME_PROPERTY, ParquetTable
from factload.sinks.partitioning import Partitioning
from factload.sinks.table import Table
from factload.sinks.transactional import TransactionalTable

# Non-transactional formats, where a failed overwrite would lose the table's data.
_PLAIN_FORMATS = {"avro", "csv", "hive", "json", "orc", "text", "xml"}


def open_table(
    spark: SparkSession,
    name: str | Table,
    *,
    partitioning: Partitioning | None = None,
    home: str | None = None,
    table_format: str | None = None,
) -> Table:
    """Open the table ``name``, which need not exist yet. A ``Table`` is returned unchanged.

    Args:
        partitioning: Partitioning scheme for a Parquet table. It is saved as a table property, so
            later loads need only the name. A table with another layout is converted on next write.
        home: Base directory for a new Parquet table. Defaults to one under the database location.
        table_format: Format for a new table. Defaults to ``spark.sql.sources.default`` if that is
            transactional, otherwise Parquet. An existing table keeps its format.
    """
    if isinstance(name, Table):
        return name
    catalog.settle(spark, name)
    existing_format = catalog.table_format(spark, name)
    table_format = existing_format or table_format or _get_default_format(spark)
    if table_format.lower() in _PLAIN_FORMATS:
        raise SettingsError(
            f"{name} cannot be loaded safely as {table_format}; use Parquet."
        )
    if table_format.lower() != "parquet":
        if partitioning or home:
            raise SettingsError(
                f"{name} is not a Parquet table, so its format lays it out."
            )
        return TransactionalTable(spark, name, table_format)

    properties = {}
    if existing_format:
        spark.catalog.refreshTable(name)
        details = catalog.describe_table(spark, name)
        properties = details.properties
        if partitioning is None and PARTITIONING_PROPERTY in properties:
            partitioning = Partitioning.from_json(properties[PARTITIONING_PROPERTY])
        if partitioning is None and details.partitioned:
            raise SettingsError(
                f"{name} is partitioned; say with which partitioning to load it."
            )

    home = properties.get(HOME_PROPERTY) or home or _get_default_location(spark, name)
    if partitioning is None:
        return ParquetTable(spark, name, home)
    table = PartitionedParquetTable(spark, name, home, partitioning)
    table.settle()
    return table


def attach_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> Table:
    """Create a table initially backed by the Parquet files at ``path``, never modifying them."""
    table = ParquetTable(spark, name, _get_default_location(spark, name))
    location = folders.require_existing_path(spark, path)
    properties = {HOME_PROPERTY: table.home}
    catalog.register_parquet(spark, name, location, schema, properties=properties)
    return table


def adopt_table(spark: SparkSession, name: str) -> Table:
    """Allow loads to append in place to an externally created Parquet table.

    Otherwise, the first append copies the table and leaves its directory untouched. Appends are
    written as subdirectories, so recursive file lookup is enabled for Spark. Other engines may
    need an equivalent setting.
    """
    table = open_table(spark, name)
    if not isinstance(table, ParquetTable) or not table.exists():
        raise SettingsError(f"{name} is not an existing Parquet table.")
    location = folders.qualify_path(spark, catalog.describe_table(spark, name).location)
    catalog.enable_recursive_lookup(
        spark, name, {HOME_PROPERTY: table.home, ADOPTED_PROPERTY: location}
    )
    return open_table(spark, name)


@contextmanager
def loading(spark: SparkSession, name: str | Table) -> Iterator[Table]:
    """Open a table for a load that fails if a concurrent write is detected."""
    table = open_table(spark, name)
    with table.undisturbed():
        yield table


def _get_default_format(spark: SparkSession) -> str:
    default_format = spark.conf.get("spark.sql.sources.default")
    return "parquet" if default_format.lower() in _PLAIN_FORMATS else default_format


def _get_default_location(spark: SparkSession, name: str) -> str:
    _, table_name = catalog.split_table_name(name)
    return f"{catalog.get_namespace_location(spark, name)}/{table_name.lower()}.loads"
