"""Partitioning schemes that let a load rewrite only the partitions it changes.

A row's partition label is derived from one of its columns and used as the directory name. The
source column stays in the data files, because a directory name cannot distinguish null from an
empty string and may not preserve case. The label is not part of the table schema.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, when

from factload.functions.names import column
from factload.functions.times import month_label

# Capped because each partition is a directory in every load, and a load collects the labels of the
# partitions it affects.
MAX_PARTS = 5000
_NULL_LABEL = "_null"


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme. Create one with ``by_value`` or ``by_month``."""

    kind: str
    column: str

    @classmethod
    def by_value(cls, column_name: str) -> Partitioning:
        """Partition by a column with at most ``MAX_PARTS`` distinct values."""
        return cls("value", column_name)

    @classmethod
    def by_month(cls, column_name: str) -> Partitioning:
        """Partition by the calendar month of a date or timestamp column."""
        return cls("month", column_name)

    @classmethod
    def from_json(cls, json_str: str) -> Partitioning:
        """Deserialize a partitioning scheme produced by ``to_json``."""
        return cls(**json.loads(json_str))

    def to_json(self) -> str:
        """Serialize to JSON for storage in a table property."""
        return json.dumps(asdict(self))

    def label(self) -> Column:
        """Return an expression for a row's partition label. Never evaluates to null."""
        value = column(self.column)
        if self.kind == "month":
            label = month_label(value)
        else:
            value_str = value.cast("string")
            is_path_safe = value_str.rlike(r"\A[a-z0-9-]{1,64}\z")
            label = when(is_path_safe, value_str).otherwise(
                concat(lit("_"), md5(value_str))
            )
        return when(value.isNull(), _NULL_LABEL).otherwise(label)
