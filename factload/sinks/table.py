"""Format-independent interface for a load's target table."""

from __future__ import annotations

import hashlib
import re
import uuid
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, input_file_name, xxhash64
from pyspark.sql.types import StructType

from factload.errors import SettingsError
from factload.functions.literals import to_literal
from factload.functions.names import column, exclude_names
from factload.operators.merge import ACTION, Merge
from factload.operators.revision import Revision


@dataclass(frozen=True)
class Period:
    """A time range on ``column``, from ``start`` (inclusive) to ``end`` (exclusive)."""

    column: str
    start: date | datetime
    end: date | datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise SettingsError(f"The period from {self.start} to {self.end} is empty.")

    @property
    def first_and_last(self) -> tuple[date | datetime, date | datetime]:
        """The inclusive lower and upper bounds of the period."""
        return self.start, self.end - self.end.resolution

    def contains(self) -> Column:
        """Return a predicate for rows in the period. A null time yields false, never null."""
        time_col = column(self.column)
        return (
            time_col.isNotNull()
            & (time_col >= to_literal(self.start))
            & (time_col < to_literal(self.end))
        )


@dataclass(frozen=True)
class Written:
    """Counts of rows that a write inserted, updated, matched but left unchanged, and deleted."""

    inserted_rows: int = 0
    updated_rows: int = 0
    unchanged_rows: int = 0
    deleted_rows: int = 0

    @property
    def changed_anything(self) -> bool:
        """Whether any rows were inserted, updated or deleted."""
        return bool(self.inserted_rows or self.updated_rows or self.deleted_rows)


class Table(ABC):
    """A catalog table that supports one writer at a time.

    A write may include a ``load_id``, which is stored with the data as an idempotency key. A job
    that crashes after writing but before recording its progress can use it on restart to avoid a
    duplicate write.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.name)

    def add_columns(self, schema: StructType) -> None:
        """Add missing columns from ``schema`` as nullable columns, without rewriting any files."""
        missing_fields = [
            schema[name] for name in exclude_names(schema.names, self.read().columns)
        ]
        if missing_fields:
            columns_ddl = StructType(missing_fields).toNullable().toDDL()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def state(self) -> str:
        """Return a fingerprint that changes with every write, without reading any data columns."""
        file_counts_df = (
            self.read().select(input_file_name().alias("file")).groupBy("file").count()
        )
        return str(file_counts_df.agg(bit_xor(xxhash64("file", "count"))).first()[0])

    def undisturbed(self) -> AbstractContextManager[None]:
        """Guard a single read-modify-write with an optimistic concurrency check.

        Just before the commit, a Parquet table is compared with its state on entry, and
        ``TargetChanged`` is raised if another writer modified it. This is not a lock: the commit
        itself is unprotected. Transactional formats do their own conflict detection.
        """
        return nullcontext()

    def arrange(self) -> None:
        """Convert the table to the storage layout it was opened with, if any."""

    def merge(self, merge: Merge, load_id: str | None = None) -> Written:
        """Apply ``merge``, which must target this table and have an unambiguous batch.

        Key and comparison columns are read first. Data is rewritten only if a target row changes.
        """
        with self.undisturbed():
            target_count, updated_count, unchanged_count = merge.outcomes().first()
            if updated_count:
                inserted_count = self._write_merged(merge, load_id) - target_count
            else:
                inserted_count = self.append(merge.inserted_rows(), load_id)
        return Written(inserted_count, updated_count, unchanged_count)

    def revise(self, revision: Revision) -> int:
        """Apply ``revision`` and return the affected row count. If zero, nothing is rewritten."""
        with self.undisturbed():
            target_df = self.read()
            affected_count = revision.count_affected(target_df).first()[0] or 0
            if affected_count:
                self.overwrite(revision.applied_to(target_df))
            elif revision.added is not None:
                self.append(revision.added)
        return affected_count

    def _write_merged(self, merge: Merge, load_id: str | None) -> int:
        """Write the result of a merge that updates rows, and return the new row count."""
        return self.overwrite(merge.all_rows().drop(ACTION), load_id)

    @abstractmethod
    def rows_of_load(self, load_id: str | None) -> int | None:
        """Return the number of rows written by ``load_id``, or ``None`` if it is not committed.

        A load is tracked at least until the next write to the table.
        """

    @abstractmethod
    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` and return its row count, creating the table if it does not exist.

        The table is unchanged if ``df`` is empty or ``load_id`` is already committed.
        """

    @abstractmethod
    def overwrite(self, df: DataFrame, load_id: str | None = None) -> int:
        """Replace the data and schema, and return the new row count. ``df`` may read this table."""

    @abstractmethod
    def replace_period(self, df: DataFrame, period: Period) -> Written:
        """Delete the existing rows in ``period`` and insert the rows of ``df`` that fall in it."""


def make_load_label(load_id: str | None) -> str:
    """Build a short load label that is safe in paths and DDL. Random if ``load_id`` is ``None``."""
    if load_id is None:
        return f"load-{uuid.uuid4().hex[:16]}"
    slug = re.sub(r"[^a-z0-9]+", "_", load_id.lower()).strip("_")[:48]
    return f"load-{slug}-{hashlib.sha256(load_id.encode()).hexdigest()[:16]}"
