"""Register Parquet files as source tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from factload import folders
from factload.functions.names import quote_identifier


def register_source(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> None:
    """Register a Parquet file or directory as the table ``name`` for use in source SQL.

    No data is copied. Passing ``schema`` avoids a schema inference job.
    """
    location = folders.require_existing_path(spark, path)
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    if folders.glob_paths(spark, f"{location}/*=*"):
        spark.catalog.recoverPartitions(name)


def register_parquet_tables(spark: SparkSession, source_dir: str) -> None:
    """Register each ``<name>.parquet`` in ``source_dir`` not already in the current database."""
    for path in folders.glob_paths(
        spark, f"{folders.require_existing_path(spark, source_dir)}/*.parquet"
    ):
        name = quote_identifier(path.rpartition("/")[2].removesuffix(".parquet"))
        if not spark.catalog.tableExists(name):
            register_source(spark, name, path)
