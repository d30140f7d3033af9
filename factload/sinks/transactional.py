"""Tables in a transactional format with native MERGE support, such as Delta Lake or Iceberg.

No staging is needed: writes go through Spark's table API and the format commits them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from factload.functions.comparisons import all_of
from factload.functions.literals import quote_sql_string
from factload.functions.names import quote_identifier
from factload.operators.columns import conform_to_schema
from factload.operators.merge import Merge
from factload.scratch import cached
from factload.sinks.table import Period, Table, Written

# Table property that records the most recent load id and its row count.
LAST_LOAD_PROPERTY = "factload.last_load"


class TransactionalTable(Table):
    """A table written using its format's native transactions.

    The load id is recorded just after the commit, not atomically with it. A crash between the two
    causes the load to be rerun, which duplicates only rows with a null key column.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str):
        super().__init__(spark, name)
        self.table_format = table_format

    def rows_of_load(self, load_id: str | None) -> int | None:
        if load_id is None or not self.exists():
            return None
        properties_df = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}")
        last_load = properties_df.where(col("key") == LAST_LOAD_PROPERTY).first()
        return json.loads(last_load.value).get(load_id) if last_load else None

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        if not self.exists():
            return self.overwrite(df, load_id)
        committed_count = self.rows_of_load(load_id)
        if committed_count is not None:
            return committed_count
        with cached(conform_to_schema(df, self.read().schema)) as conformed_df:
            count = conformed_df.count()
            if count:
                conformed_df.write.insertInto(self.name)
                self._record(load_id, count)
        return count

    def overwrite(self, df: DataFrame, load_id: str | None = None) -> int:
        df.write.saveAsTable(
            self.name, self.table_format, "overwrite", overwriteSchema=True
        )
        count = self.read().count()
        self._record(load_id, count)
        return count

    def _write_merged(self, merge: Merge, load_id: str | None) -> int:
        def target_col(name: str) -> Column:
            return col(f"{self.name}.{quote_identifier(name)}")

        def source_col(name: str) -> Column:
            return col(f"_incoming.{quote_identifier(name)}")

        def key_matches(name: str) -> Column:
            if merge.rules.null_safe_keys:
                return target_col(name).eqNullSafe(source_col(name))
            return target_col(name) == source_col(name)

        def build_assignments(values: dict[str, Column]) -> dict[str, Column]:
            return {quote_identifier(name): value for name, value in values.items()}

        (
            merge.batch.alias("_incoming")
            .mergeInto(self.name, all_of(map(key_matches, merge.rules.natural_key)))
            .whenMatched(merge.is_change(target_col, source_col))
            .update(build_assignments(merge.updated_values(source_col)))
            .whenNotMatched()
            .insert(build_assignments(merge.inserted_values(source_col)))
            .merge()
        )
        count = self.read().count()
        self._record(load_id, count)
        return count

    def replace_period(self, df: DataFrame, period: Period) -> Written:
        target_df = self.read()
        deleted_count = target_df.where(period.contains()).count()
        source_df = conform_to_schema(df, target_df.schema).where(period.contains())
        source_df.writeTo(self.name).overwrite(period.contains())
        inserted_count = self.read().where(period.contains()).count()
        return Written(inserted_rows=inserted_count, deleted_rows=deleted_count)

    def _record(self, load_id: str | None, count: int) -> None:
        if load_id is not None:
            entry = f"{quote_sql_string(LAST_LOAD_PROPERTY)} = {quote_sql_string(json.dumps({load_id: count}))}"
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({entry})")
