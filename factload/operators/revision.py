"""Updates and deletes that can be applied to just the affected parts of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from factload.functions.names import columns


@dataclass(frozen=True)
class Revision:
    """A row-level change that can be applied independently to any subset of a table.

    Attributes:
        affected: Filters existing rows to those that the change updates or deletes.
        change: Transforms existing rows into their replacements.
        added: Additional rows to insert.
        decided_by: The only columns that ``affected`` reads, if there are few. Rows are
            pre-aggregated by these columns so that a hot key is evaluated only once.
    """

    affected: Callable[[DataFrame], DataFrame]
    change: Callable[[DataFrame], DataFrame]
    added: DataFrame | None = None
    decided_by: Sequence[str] = ()

    def count_affected(self, existing_df: DataFrame, *group_by: str) -> DataFrame:
        """Count the affected rows in ``existing_df`` per group, omitting groups with none."""
        if self.decided_by:
            grouped = existing_df.groupBy(*columns(self.decided_by), *group_by)
            weighted_df = grouped.agg(count("*").alias("_alike"))
        else:
            weighted_df = existing_df.withColumn("_alike", lit(1))
        return self.affected(weighted_df).groupBy(*group_by).agg(F.sum("_alike"))

    def applied_to(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows that replace ``existing_df``, which must contain all affected rows."""
        revised_df = self.change(existing_df)
        return revised_df if self.added is None else revised_df.unionByName(self.added)
