"""The database that holds the source and target tables for the service desk loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factload.catalog import split_table_name
from factload.functions.literals import quote_sql_string
from factload.operators.columns import create_empty_df
from factload.plans.runs import RunLog
from factload.scratch import create_scratch_dir
from factload.servicedesk.tables import SCHEMAS, get_table_path, get_table_schema
from factload.sinks.opening import attach_table, open_table
from factload.sinks.parquet import ParquetTable
from factload.sinks.partitioning import Partitioning
from factload.sinks.table import Table
from factload.sources.files import register_source


@dataclass(frozen=True)
class Warehouse:
    """A database containing the service desk tables.

    Attributes:
        spark: The session whose catalog contains the database.
        database: The database name.
        data_dir: A directory with one ``<table>.parquet`` per table. Missing source and target
            tables are initialized from these files, which are never modified.
    """

    spark: SparkSession
    database: str
    data_dir: str | None = None

    @classmethod
    def current(cls, spark: SparkSession) -> Warehouse:
        """Return a warehouse for the session's current database."""
        return cls(spark, spark.catalog.currentDatabase())

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a scratch database in the cluster's shared directory for trial runs on ``data_dir``."""
        scratch_dir = create_scratch_dir(spark, "servicedesk")
        database = scratch_dir.name.replace("-", "_")
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {quote_sql_string(scratch_dir.path)}"
        )
        return cls(spark, database, data_dir)

    def name(self, table: str) -> str:
        """Return the qualified name of a table in this database. The table need not exist."""
        return f"{self.database}.{table}"

    def source(self, table: str) -> str:
        """Return a source table's qualified name, registering it from ``data_dir`` if needed."""
        name = self.name(table)
        if self._starts_as_files(name):
            register_source(
                self.spark,
                name,
                get_table_path(self.data_dir, table),
                get_table_schema(table),
            )
        return name

    def target(self, table: str) -> str:
        """Return a target table's qualified name, initializing it from ``data_dir`` if needed."""
        name = self.name(table)
        if self._starts_as_files(name):
            attach_table(
                self.spark,
                name,
                get_table_path(self.data_dir, table),
                get_table_schema(table),
            )
        return name

    def resolve(self, name: str) -> str:
        """Resolve a table name from a job parameter. Unqualified names refer to this database."""
        namespace, table = split_table_name(name)
        if namespace:
            return name
        return self.source(table) if table in SCHEMAS else self.name(name)

    def read(self, table: str) -> DataFrame:
        """Read a service desk table."""
        return self.spark.table(self.source(table))

    def divided(self, table: str, partitioning: Partitioning) -> Table:
        """Open a target table, applying ``partitioning`` from its next write onward.

        Tables in a transactional format are opened as is, since the format manages their layout.
        """
        target_table = open_table(self.spark, self.target(table))
        if not isinstance(target_table, ParquetTable):
            return target_table
        return open_table(self.spark, target_table.name, partitioning=partitioning)

    def ensure(self, table: str, schema: StructType) -> Table:
        """Open a table, creating an empty one with ``schema`` if it does not exist."""
        target_table = open_table(self.spark, self.name(table))
        if not target_table.exists():
            target_table.overwrite(create_empty_df(self.spark, schema))
        return target_table

    def run_log(self, stages: bool = False) -> RunLog:
        """Return this database's run log. If ``stages`` is set, it also records each run's progress."""
        return RunLog(self.spark, self.name("run_log"), stages)

    def _starts_as_files(self, name: str) -> bool:
        return self.data_dir is not None and not self.spark.catalog.tableExists(name)
