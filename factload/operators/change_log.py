"""Merge change logs, and rollback of a target to its previous state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, when

from factload.functions.names import columns, require_columns
from factload.operators.joins import lookup
from factload.scratch import materialize

# The change type column and its values: an insert, or the before or after image of an update.
CHANGE_KIND = "change_kind"
INSERT = "insert"
BEFORE = "before"
AFTER = "after"

# Duplicates of a row are generated in chunks of this size, which are distributed across tasks.
_COPIES_PER_LOT = 1_000_000


@dataclass(frozen=True)
class Rollback:
    """A rollback of logged changes. Build it with ``Rollback.of``.

    Target keys may be duplicated or null, so rows are matched on all columns and counted.
    This also makes the result independent of the order of the merges.

    Attributes:
        target: The target's current rows.
        ledger: Each distinct row the changes added or removed, with its prior count in ``_copies``.
    """

    target: DataFrame
    ledger: DataFrame

    @classmethod
    def of(cls, target: DataFrame, changes: DataFrame) -> Rollback:
        """Build a rollback by reconciling a change log with ``target``."""
        cols = target.columns
        require_columns([CHANGE_KIND, *cols], changes.columns, "change log")
        undo_delta = when(col(CHANGE_KIND) == BEFORE, 1).otherwise(-1)
        net_deltas = changes.groupBy(columns(cols)).agg(
            F.sum(undo_delta).alias("_copies")
        )
        matched = lookup(target, net_deltas, cols, "left_semi", null_safe=True)
        combined = net_deltas.unionByName(matched.withColumn("_copies", lit(1)))
        prior_counts = combined.groupBy(columns(cols)).agg(
            F.sum("_copies").alias("_copies")
        )
        return cls(target, materialize(prior_counts))

    def missing_rows(self) -> int:
        """Count the rows written by the changes that are no longer in the target."""
        missing_count = greatest(-col("_copies"), lit(0))
        return self.ledger.agg(F.sum(missing_count)).first()[0] or 0

    def rows(self) -> DataFrame:
        """Return the target's rows as they were before the changes."""
        return self.untouched(self.target).unionByName(self.restored_rows())

    def touched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a row added or removed by the changes."""
        return lookup(df, self.ledger, self.target.columns, "left_semi", null_safe=True)

    def untouched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match no row added or removed by the changes."""
        return lookup(df, self.ledger, self.target.columns, "left_anti", null_safe=True)

    def restored_rows(self) -> DataFrame:
        """Return the pre-change rows that replace the touched rows."""
        cols = self.target.columns
        copies = col("_copies")
        chunk_start = explode(sequence(lit(1), copies, lit(_COPIES_PER_LOT)))
        chunks = self.ledger.where(copies > 0).withColumn("_first", chunk_start)
        chunk_end = least(col("_first") + (_COPIES_PER_LOT - 1), copies)
        return (
            chunks.repartition(*columns(cols), "_first")
            .withColumn("_copy", explode(sequence("_first", chunk_end)))
            .select(columns(cols))
        )
