"""Partitioned Parquet tables, where a load rewrites only the partitions it changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count_if, substring_index

from factload import folders
from factload.errors import SettingsError
from factload.folders import OwnedDirectory
from factload.functions.names import exclude_names
from factload.operators.columns import conform_to_schema
from factload.operators.merge import ACTION, Merge
from factload.operators.revision import Revision
from factload.sinks.parquet import ParquetTable
from factload.sinks.partitioning import MAX_PARTS, Partitioning
from factload.sinks.table import Period, Written, make_load_label

# Table property that stores the partitioning scheme.
PARTITIONING_PROPERTY = "factload.partitioning"

_PARTITION_COLUMN = "tbl_part"
# Readers ignore directories whose names start with an underscore.
_OUTGOING_PREFIX = "_outgoing-"


class PartitionedParquetTable(ParquetTable):
    """A Parquet table in which each load has one subdirectory per partition.

    The catalog sees an ordinary table with no extra partition column. As in Spark's partition
    overwrite, directories are renamed once all rows are written, but the old partitions are
    retained. Readers briefly miss the affected partitions during the swap, and ``settle`` restores
    them if the process crashes midway. An unpartitioned table is converted in a single step by the
    next write.
    """

    def __init__(
        self, spark: SparkSession, name: str, home: str, partitioning: Partitioning
    ):
        super().__init__(spark, name, home)
        self.partitioning = partitioning

    def is_divided(self) -> bool:
        """Return whether all existing rows are stored with the configured partitioning."""
        if not self._takes_loads(self._describe()):
            return False
        entries = folders.list_directory(self.spark, self._location())
        return all(name.startswith(("load-", "_", ".")) for name in entries)

    def arrange(self) -> None:
        with self.undisturbed():
            if not self.is_divided():
                self.overwrite(self.read())

    def merge(self, merge: Merge, load_id: str | None = None) -> Written:
        with self.undisturbed():
            if not self.is_divided():
                return super().merge(merge, load_id)
            candidate_df = self._rows_in(self._may_match(merge))
            pruned_merge = replace(merge, target=self._with_part(candidate_df))
            metrics = pruned_merge.outcomes(_PARTITION_COLUMN).collect()
            rewrite_counts = {
                row[_PARTITION_COLUMN]: row.stored_rows
                for row in metrics
                if row.updated_rows
            }
            output_df = replace(merge, target=candidate_df).inserted_rows()
            if rewrite_counts:
                updated_df = replace(
                    merge, target=self._rows_in(rewrite_counts.__contains__)
                ).stored_rows()
                output_df = output_df.unionByName(updated_df.drop(ACTION))
            return Written(
                inserted_rows=self._replace(set(rewrite_counts), output_df, load_id)
                - sum(rewrite_counts.values()),
                updated_rows=sum(row.updated_rows for row in metrics),
                unchanged_rows=sum(row.unchanged_rows for row in metrics),
            )

    def revise(self, revision: Revision) -> int:
        with self.undisturbed():
            if not self.is_divided():
                return super().revise(revision)
            counts = dict(
                revision.count_affected(
                    self._with_part(self.read()), _PARTITION_COLUMN
                ).collect()
            )
            self._replace(
                set(counts), revision.applied_to(self._rows_in(counts.__contains__))
            )
            return sum(counts.values())

    def replace_period(self, df: DataFrame, period: Period) -> Written:
        with self.undisturbed():
            if not self.is_divided():
                return super().replace_period(df, period)
            first_month, last_month = (
                bound.isoformat()[:7] for bound in period.first_and_last
            )
            needs_full_scan = self.partitioning != Partitioning.by_month(period.column)
            candidate_df = self._rows_in(
                lambda partition: needs_full_scan
                or first_month <= partition <= last_month
            )
            by_partition = self._with_part(candidate_df).groupBy(_PARTITION_COLUMN)
            counts = by_partition.agg(
                count_if(period.contains()), F.count("*")
            ).collect()
            retained_counts = {
                partition: total - in_period
                for partition, in_period, total in counts
                if in_period
            }
            retained_df = self._rows_in(retained_counts.__contains__).where(
                ~period.contains()
            )
            source_df = conform_to_schema(df, retained_df.schema).where(
                period.contains()
            )
            written_count = self._replace(
                set(retained_counts), retained_df.unionByName(source_df)
            )
            deleted_count = sum(in_period for _, in_period, _ in counts)
            return Written(
                inserted_rows=written_count - sum(retained_counts.values()),
                deleted_rows=deleted_count,
            )

    def settle(self) -> None:
        """Finalize partition swaps: archive the old partitions if committed, else restore them."""
        location = self._location()
        if location is None:
            return
        for backup_dir in folders.glob_paths(
            self.spark, f"{location}/{_OUTGOING_PREFIX}*"
        ):
            if not folders.exists(
                self.spark, f"{location}/{backup_dir.rpartition(_OUTGOING_PREFIX)[2]}"
            ):
                for path in folders.glob_paths(self.spark, f"{backup_dir}/*/*"):
                    folders.move_directory(
                        self.spark, path, location + path.removeprefix(backup_dir)
                    )
                self.spark.catalog.refreshTable(self.name)
            folders.move_directory(self.spark, backup_dir, self._new_version().path)

    def _layout(self) -> dict[str, str]:
        return {**super()._layout(), PARTITIONING_PROPERTY: self.partitioning.to_json()}

    def _may_match(self, merge: Merge) -> Callable[[str], bool]:
        """Return a predicate for the partitions that may contain the batch's keys.

        Partitions can be pruned only if the partitioning column is part of the natural key.
        """
        if not exclude_names([self.partitioning.column], merge.rules.natural_key):
            partitions = (
                merge.batch.select(self.partitioning.label())
                .distinct()
                .take(MAX_PARTS + 1)
            )
            if len(partitions) <= MAX_PARTS:
                return {partition for (partition,) in partitions}.__contains__
        return lambda _: True

    def _folders_of(self, wanted: Callable[[str], bool]) -> list[str]:
        paths = folders.glob_paths(
            self.spark, f"{self._location()}/load-*/{_PARTITION_COLUMN}=*"
        )
        return [path for path in paths if wanted(path.rpartition("=")[2])]

    def _rows_in(self, wanted: Callable[[str], bool]) -> DataFrame:
        """Read the partitions matching ``wanted``, without listing files in the others."""
        return self._read_folders(self._folders_of(wanted))

    @staticmethod
    def _with_part(df: DataFrame) -> DataFrame:
        path_suffix = substring_index(
            df.metadataColumn("_metadata")["file_path"], "=", -1
        )
        return df.withColumn(_PARTITION_COLUMN, substring_index(path_suffix, "/", 1))

    def _stage(self, df: DataFrame, staging_dir: OwnedDirectory, label: str) -> int:
        """Write ``df`` to the staging directory by partition and return the row count.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        observation = Observation()
        metrics = F.count("*").alias("rows"), approx_count_distinct(
            _PARTITION_COLUMN
        ).alias("parts")
        rebalanced_df = df.withColumn(
            _PARTITION_COLUMN, self.partitioning.label()
        ).hint("rebalance", _PARTITION_COLUMN)
        self._write(
            rebalanced_df.observe(observation, *metrics),
            staging_dir,
            label,
            _PARTITION_COLUMN,
        )
        if observation.get["parts"] > MAX_PARTS:
            staging_dir.discard()
            raise SettingsError(
                f"{self.name} would be divided into over {MAX_PARTS} parts."
            )
        return observation.get["rows"]

    def _replace(
        self, partitions: set[str], df: DataFrame, load_id: str | None = None
    ) -> int:
        """Replace the rows in ``partitions`` with ``df`` and return the number of rows written."""
        if not partitions:
            return self.append(df, load_id)
        staging_dir = self._new_version()
        label = make_load_label(load_id)
        location = self._location()
        count = self._stage(
            conform_to_schema(df, self.read().schema), staging_dir, label
        )
        self._check_undisturbed(staging_dir)
        try:
            for path in self._folders_of(partitions.__contains__):
                backup_path = (
                    f"{location}/{_OUTGOING_PREFIX}{label}{path.removeprefix(location)}"
                )
                folders.move_directory(self.spark, path, backup_path)
            self._move_in(staging_dir, label, location)
        finally:
            self.settle()
        return count
