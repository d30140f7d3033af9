"""Catalog helpers for registering, describing and swapping tables."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from factload.errors import SettingsError
from factload.functions.literals import quote_sql_string
from factload.functions.names import quote_identifier

logger = logging.getLogger(__name__)

_PART = r"(?:\w+|`(?:[^`]|``)+`)"
_TABLE_NAME = re.compile(
    rf"(?:(?P<namespace>{_PART}(?:\.{_PART})*)\.)?(?P<table>{_PART})"
)

# Suffix for the old table's temporary name during a swap.
_BACKUP_SUFFIX = "__outgoing"

# Spark redacts any property that contains a substring such as "token" or "url", which even
# matches a directory named "hourly". The library hex-encodes its own properties to avoid this.
_REDACTED_VALUE = "*********(redacted)"
_PROPERTY_PREFIX = "factload."

_RECURSIVE_LOOKUP_OPTION = "'recursiveFileLookup' = 'true'"


@dataclass(frozen=True)
class TableDetails:
    """Catalog metadata for a table."""

    location: str | None
    managed: bool
    partitioned: bool
    comment: str | None
    properties: Mapping[str, str]


def split_table_name(name: str) -> tuple[str | None, str]:
    """Split ``name`` into its namespace (as written, or ``None``) and unquoted table name."""
    parts = _TABLE_NAME.fullmatch(name)
    if not parts:
        raise SettingsError(f"{name!r} is not a table name.")
    table = parts["table"]
    return parts["namespace"], (
        table[1:-1].replace("``", "`") if table[0] == "`" else table
    )


def add_table_suffix(name: str, suffix: str) -> str:
    """Append ``suffix`` to a table name, preserving its namespace."""
    namespace, table = split_table_name(name)
    return ".".join(filter(None, [namespace, quote_identifier(table + suffix)]))


def get_namespace_location(spark: SparkSession, name: str) -> str:
    """Return the location of the table's database. The table does not need to exist."""
    namespace, _ = split_table_name(name)
    return spark.catalog.getDatabase(
        namespace or spark.catalog.currentDatabase()
    ).locationUri


def table_format(spark: SparkSession, name: str) -> str | None:
    """Return the format of a table in any catalog, or ``None`` if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    formats = [row.data_type for row in rows if row.col_name == "Provider"]
    if not formats:
        raise SettingsError(f"{name} is not a table that can be written to.")
    return formats[-1]


def describe_table(spark: SparkSession, name: str) -> TableDetails | None:
    """Return a Parquet table's metadata, or ``None`` if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    return TableDetails(
        location=details.get("location"),
        managed=details.get("type") == "MANAGED",
        partitioned=bool(details.get("partition_columns")),
        comment=details.get("comment"),
        properties={
            key: (
                bytes.fromhex(value).decode()
                if key.startswith(_PROPERTY_PREFIX)
                else value
            )
            for key, value in details.get("table_properties", {}).items()
        },
    )


def register_parquet(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    properties: Mapping[str, str] | None = None,
    comment: str | None = None,
) -> None:
    """Create an external table over the Parquet files in ``location`` and its subdirectories.

    This is a metadata-only operation, and the table does not own the files.
    """
    clauses = [
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet",
        f"OPTIONS ({_RECURSIVE_LOOKUP_OPTION}) LOCATION {quote_sql_string(location)}",
    ]
    if comment:
        clauses.append(f"COMMENT {quote_sql_string(comment)}")
    if properties_sql := _format_properties(properties or {}):
        clauses.append(f"TBLPROPERTIES ({properties_sql})")
    spark.sql(" ".join(clauses))


def enable_recursive_lookup(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    """Enable recursive file lookup on a Parquet table and set the given table properties."""
    spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ({_RECURSIVE_LOOKUP_OPTION})")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_properties(properties)})"
    )


def swap_table(spark: SparkSession, name: str, staging_name: str) -> None:
    """Replace the table ``name`` with the fully written table ``staging_name``.

    Readers never see partial data, but the table briefly does not exist between the two renames.
    ``settle`` recovers from a crash in that window.
    """
    if spark.catalog.tableExists(name):
        _rename_table(spark, name, add_table_suffix(name, _BACKUP_SUFFIX))
    try:
        _rename_table(spark, staging_name, name)
    finally:
        settle(spark, name)


def settle(spark: SparkSession, name: str) -> None:
    """Finalize a swap: restore the backup if ``name`` is missing, otherwise drop or archive it."""
    backup_name = add_table_suffix(name, _BACKUP_SUFFIX)
    details = describe_table(spark, backup_name)
    if details is None:
        return
    if not spark.catalog.tableExists(name):
        _rename_table(spark, backup_name, name)
    elif details.managed:
        # Dropping a managed table deletes its files, so leave that decision to its owner.
        archive_name = add_table_suffix(name, f"__retired_{uuid.uuid4().hex[:8]}")
        _rename_table(spark, backup_name, archive_name)
        logger.warning(
            "%s was a managed table; its old rows are kept as %s", name, archive_name
        )
    else:
        spark.sql(f"DROP TABLE {backup_name}")


def _format_properties(properties: Mapping[str, str]) -> str:
    pairs = []
    for key, value in properties.items():
        if value == _REDACTED_VALUE:
            logger.warning(
                "The table property %s is masked, and has to be set again.", key
            )
        else:
            stored_value = (
                value.encode().hex() if key.startswith(_PROPERTY_PREFIX) else value
            )
            pairs.append(f"{quote_sql_string(key)} = {quote_sql_string(stored_value)}")
    return ", ".join(pairs)


def _rename_table(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {name} RENAME TO {quote_identifier(split_table_name(new_name)[1])}"
    )
