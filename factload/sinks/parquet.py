"""Parquet tables whose writes are staged and then committed.

Spark cannot overwrite a table it is reading, and a failed overwrite has already deleted the old
data. Rows are therefore written to a staging directory that readers cannot see, then committed in
a single step: an append renames the directory into the table location, and a rewrite points the
table at it. Committed files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from factload import catalog, folders
from factload.errors import TargetChanged
from factload.folders import OwnedDirectory
from factload.functions.literals import quote_sql_string
from factload.operators.columns import conform_to_schema
from factload.sinks.table import Period, Table, Written, make_load_label

# Table properties: the base directory for all of a table's loads, and an external directory that
# the table's owner has enabled for appends.
HOME_PROPERTY = "factload.home"
ADOPTED_PROPERTY = "factload.adopted"


class ParquetTable(Table):
    """A table whose files are stored under ``<home>/<version>/<load>/``.

    An append writes only the new rows and requires a file system with atomic directory renames.
    Updating a row rewrites the whole table as a new version, so large tables that receive updates
    should use ``PartitionedParquetTable`` or a transactional format.
    """

    def __init__(self, spark: SparkSession, name: str, home: str):
        super().__init__(spark, name)
        self.home = folders.qualify_path(spark, home)
        self._expected_state: str | None = None

    def state(self) -> str:
        return self._state_of(self._describe())

    @contextmanager
    def undisturbed(self) -> Iterator[None]:
        if self._expected_state is not None:
            yield
            return
        self._expected_state = self.state()
        try:
            if self.exists():
                self.spark.catalog.refreshTable(self.name)
            yield
        finally:
            self._expected_state = None

    def rows_of_load(self, load_id: str | None) -> int | None:
        location = None if load_id is None else self._location()
        load_path = f"{location}/{make_load_label(load_id)}"
        if location is None or not folders.exists(self.spark, load_path):
            return None
        return self._read_folders([load_path]).count()

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        details = self._describe()
        if details is None:
            return self.overwrite(df, load_id)
        committed_count = self.rows_of_load(load_id)
        if committed_count is not None:
            return committed_count

        label = make_load_label(load_id)
        schema = self.read().schema
        staging_dir = self._new_version()
        count = self._stage(conform_to_schema(df, schema), staging_dir, label)
        if not count:
            staging_dir.discard()
        elif self._takes_loads(details):
            self._check_undisturbed(staging_dir)
            self._move_in(
                staging_dir, label, folders.qualify_path(self.spark, details.location)
            )
        else:
            with self.undisturbed():
                self._stage(self.read(), staging_dir, make_load_label(None))
                self._point_at(staging_dir, schema)
        return count

    def overwrite(self, df: DataFrame, load_id: str | None = None) -> int:
        with self.undisturbed():
            staging_dir = self._new_version()
            count = self._stage(df, staging_dir, make_load_label(load_id))
            self._point_at(staging_dir, df.schema)
        return count

    def replace_period(self, df: DataFrame, period: Period) -> Written:
        with self.undisturbed():
            target_df = self.read()
            total_count, deleted_count = target_df.agg(
                F.count("*"), count_if(period.contains())
            ).first()
            source_df = conform_to_schema(df, target_df.schema).where(period.contains())
            if not deleted_count:
                return Written(inserted_rows=self.append(source_df))
            written_count = self.overwrite(
                target_df.where(~period.contains()).unionByName(source_df)
            )
        return Written(
            inserted_rows=written_count - (total_count - deleted_count),
            deleted_rows=deleted_count,
        )

    def unused_folders(self) -> list[str]:
        """List superseded versions and directories orphaned by killed loads, for a retention job.

        Call this only when no load is running, or its staging directory will be listed too.
        """
        current_location = self._location()
        paths = folders.glob_paths(self.spark, f"{self.home}/version-*")
        return [path for path in paths if path != current_location]

    def _describe(self) -> catalog.TableDetails | None:
        return catalog.describe_table(self.spark, self.name)

    def _location(self) -> str | None:
        details = self._describe()
        return details and folders.qualify_path(self.spark, details.location)

    def _read_folders(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.read().schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _layout(self) -> dict[str, str]:
        """Return the table properties that describe the configured storage layout."""
        return {HOME_PROPERTY: self.home}

    def _has_layout(self, details: catalog.TableDetails | None) -> bool:
        return (
            details is not None and self._layout().items() <= details.properties.items()
        )

    def _takes_loads(self, details: catalog.TableDetails | None) -> bool:
        """Return whether loads can be appended in place. If not, the table must be copied."""
        if not self._has_layout(details):
            return False
        location = folders.qualify_path(self.spark, details.location)
        is_adopted = location == details.properties.get(ADOPTED_PROPERTY)
        return is_adopted or location.startswith(f"{self.home}/version-")

    def _new_version(self) -> OwnedDirectory:
        return OwnedDirectory(self.spark, self.home, "version-")

    def _stage(self, df: DataFrame, staging_dir: OwnedDirectory, label: str) -> int:
        """Write ``df`` as a load under ``staging_dir`` and return the row count.

        The count is observed in the write stage, where Spark counts a retried task only once.
        """
        observation = Observation()
        self._write(
            df.observe(observation, F.count("*").alias("rows")), staging_dir, label
        )
        return observation.get["rows"]

    def _write(
        self, df: DataFrame, staging_dir: OwnedDirectory, label: str, *partition_by: str
    ) -> None:
        """Write ``df`` to a subdirectory of ``staging_dir``, deleting ``staging_dir`` on failure."""
        try:
            df.write.parquet(
                f"{staging_dir.path}/{label}", partitionBy=list(partition_by) or None
            )
        except Exception:
            staging_dir.discard()
            raise

    def _check_undisturbed(
        self, staging_dir: OwnedDirectory
    ) -> catalog.TableDetails | None:
        """Check for concurrent writes just before a commit and return the table's details."""
        details, expected_state, self._expected_state = (
            self._describe(),
            self._expected_state,
            None,
        )
        if expected_state is not None and self._state_of(details) != expected_state:
            staging_dir.discard()
            raise TargetChanged(f"Something else wrote to {self.name} during the load.")
        return details

    def _state_of(self, details: catalog.TableDetails | None) -> str:
        return (
            folders.hash_directory_listing(self.spark, details.location)
            if details
            else "missing"
        )

    def _move_in(self, staging_dir: OwnedDirectory, label: str, location: str) -> None:
        try:
            staging_dir.move_out(label, f"{location}/{label}")
        finally:
            staging_dir.discard()
        # Cached DataFrames hold file listings that refreshTable does not invalidate.
        self.spark.catalog.refreshByPath(location)
        self.spark.catalog.refreshTable(self.name)

    def _point_at(self, version_dir: OwnedDirectory, schema: StructType) -> None:
        details = self._check_undisturbed(version_dir)
        if self._has_layout(details) and self._has_schema(schema):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(version_dir.path)}"
            )
            return
        staging_table = catalog.add_table_suffix(
            self.name, f"__incoming_{uuid.uuid4().hex[:8]}"
        )
        properties = {**(details.properties if details else {}), **self._layout()}
        comment = details and details.comment
        catalog.register_parquet(
            self.spark, staging_table, version_dir.path, schema, properties, comment
        )
        catalog.swap_table(self.spark, self.name, staging_table)

    def _has_schema(self, schema: StructType) -> bool:
        return self.read().schema.simpleString() == schema.simpleString()
