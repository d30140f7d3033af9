"""MERGE (upsert) using joins: update changed target rows and insert unmatched batch rows.

A full outer join would do both at once, but Spark can neither broadcast it nor split its skewed
partitions. The merge therefore uses a left join for existing rows and an anti-join for inserts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from factload.errors import SettingsError
from factload.functions.comparisons import any_of, differs
from factload.functions.keys import is_complete_key, key_text
from factload.functions.literals import to_literal
from factload.functions.names import (
    as_name_tuple,
    column,
    columns,
    require_columns,
    exclude_names,
)
from factload.operators.change_log import AFTER, BEFORE, CHANGE_KIND, INSERT
from factload.operators.columns import cast_to_schema, conform_to_schema, remove_columns
from factload.operators.joins import lookup, hint_shuffle_join_if_large
from factload.operators.new_records import new_records, repeated_keys, get_existing_keys
from factload.operators.versions import drop_superseded, latest_per_key

# Target audit columns: when a row was created and when it was last updated.
CREATED_AT = "tbl_crt_dttm"
UPDATED_AT = "tbl_updt_dttm"
AUDIT_COLUMNS = (CREATED_AT, UPDATED_AT)

# The column that records each row's merge action, and its possible values.
ACTION = "_merge_action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNMATCHED = "unmatched"

_INCOMING = "_merge_incoming"
_CHANGED = "_merge_changed"

ColumnResolver = Callable[[str], Column]


@dataclass(frozen=True)
class MergeRules:
    """Settings for matching batch rows to target rows and detecting changes.

    Attributes:
        natural_key: The columns that identify a row.
        excluded_columns: Columns that are inserted, but never compared or updated.
        null_safe_keys: Treat nulls in key columns as equal. By default they never match, so rows
            with a null in their key are inserted on every run.
        null_safe_changes: Treat a transition to or from null as a change. By default a row is
            updated only if some column is non-null on both sides and differs; the update then
            writes any incoming nulls too.
        latest_by: Columns that order a key's versions in the batch; only the latest is merged.
            They do not have to exist in the target.
        only_newer: Update if and only if the batch row is newer than the target row according to
            ``latest_by``. The target must store those columns. Late and replayed changes are no-ops.
        on_insert: Values for inserted rows, overriding those in the batch.
        on_update: Values for updated rows. These columns are not compared.
    """

    natural_key: Sequence[str]
    excluded_columns: Sequence[str] = AUDIT_COLUMNS
    null_safe_keys: bool = False
    null_safe_changes: bool = False
    latest_by: Sequence[str] = ()
    only_newer: bool = False
    on_insert: Mapping[str, Any] = field(default_factory=dict)
    on_update: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for setting in ("natural_key", "excluded_columns", "latest_by"):
            object.__setattr__(self, setting, as_name_tuple(getattr(self, setting)))
        if not self.natural_key:
            raise SettingsError("A natural key needs at least one column.")
        if self.only_newer and not self.latest_by:
            raise SettingsError(
                "only_newer needs the latest_by columns to tell which is newer."
            )

    def stamped(self, load_time: datetime) -> MergeRules:
        """Return a copy that sets the audit columns from ``load_time`` instead of the batch."""
        return replace(
            self,
            excluded_columns=(*self.excluded_columns, *AUDIT_COLUMNS),
            on_insert={**self.on_insert, CREATED_AT: load_time, UPDATED_AT: load_time},
            on_update={**self.on_update, UPDATED_AT: load_time},
        )


def get_latest_versions(batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Deduplicate ``batch`` to the latest row per matchable key, if ``rules.latest_by`` is set."""
    if not rules.latest_by:
        return batch
    deduplicate = latest_per_key if rules.null_safe_keys else drop_superseded
    return deduplicate(batch, rules.natural_key, rules.latest_by)


@dataclass(frozen=True)
class Merge:
    """A merge of one batch into one target, exposed as lazy DataFrames. Create with ``Merge.of``.

    Attributes:
        target: The existing rows.
        batch: The incoming rows, with a subset of the target's columns, cast to the target's types.
        rules: The matching and change detection settings.
        unique_keys: Whether the batch's matchable keys are known to be unique, saving a shuffle.
    """

    target: DataFrame
    batch: DataFrame
    rules: MergeRules
    unique_keys: bool = False

    @classmethod
    def of(cls, target: DataFrame, batch: DataFrame, rules: MergeRules) -> Merge:
        """Prepare ``batch`` for merging into ``target``. Raises ``SchemaMismatch`` if incompatible."""
        require_columns([*rules.natural_key, *rules.latest_by], batch.columns, "batch")
        transient_columns = (
            [] if rules.only_newer else exclude_names(rules.latest_by, target.columns)
        )
        written_columns = [
            *exclude_names(batch.columns, transient_columns),
            *rules.on_insert,
            *rules.on_update,
        ]
        require_columns(written_columns, target.columns, "target")

        batch = remove_columns(
            get_latest_versions(cast_to_schema(batch, target.schema), rules),
            transient_columns,
        )
        return cls(target, batch, rules, unique_keys=bool(rules.latest_by))

    @property
    def compared_columns(self) -> list[str]:
        """The columns updated from the batch. If there are none, the merge is insert-only."""
        rules = self.rules
        ignored_columns = [
            *rules.natural_key,
            *rules.excluded_columns,
            *rules.on_update,
        ]
        return exclude_names(self.batch.columns, ignored_columns)

    def is_change(
        self, target_column: ColumnResolver, batch_column: ColumnResolver
    ) -> Column:
        """Build the update condition for matched rows, given a column resolver for each side."""
        if self.rules.only_newer:
            order_by = self.rules.latest_by
            return struct(
                *[batch_column(name).alias(name) for name in order_by]
            ) > struct(*[target_column(name).alias(name) for name in order_by])
        return any_of(
            differs(
                target_column(name), batch_column(name), self.rules.null_safe_changes
            )
            for name in self.compared_columns
        )

    def updated_values(self, batch_column: ColumnResolver) -> dict[str, Column]:
        """Return the update assignments, keyed by target column."""
        batch_values = {name: batch_column(name) for name in self.compared_columns}
        return {**batch_values, **self._constants(self.rules.on_update)}

    def inserted_values(self, batch_column: ColumnResolver) -> dict[str, Column]:
        """Return the insert assignments, keyed by target column. Unassigned columns are null."""
        batch_values = {name: batch_column(name) for name in self.batch.columns}
        return {**batch_values, **self._constants(self.rules.on_insert)}

    def batch_summary(self) -> DataFrame:
        """Return one row with the batch's ``batch_rows`` and ``repeated_keys`` counts."""
        key = self.rules.natural_key
        is_matchable = lit(True) if self.rules.null_safe_keys else is_complete_key(key)
        key_counts = self.batch.groupBy(columns(key)).agg(count("*").alias("_rows"))
        return key_counts.agg(
            coalesce(F.sum("_rows"), lit(0)).alias("batch_rows"),
            count_if(is_matchable & (col("_rows") > 1)).alias("repeated_keys"),
        )

    def ambiguous_keys(self) -> DataFrame:
        """Return target keys duplicated in the batch, with ``batch_rows`` and ``target_rows``."""
        key = self.rules.natural_key
        null_safe = self.rules.null_safe_keys
        duplicate_keys = repeated_keys(self.batch, key, null_safe)
        existing_keys = get_existing_keys(self.target, self.batch, key, null_safe)
        target_counts = existing_keys.groupBy(columns(key)).agg(
            count("*").alias("target_rows")
        )
        return lookup(duplicate_keys, target_counts, key, "inner", null_safe)

    def stored_rows(self) -> DataFrame:
        """Return every existing target row with its post-merge values and ``ACTION``."""
        action = (
            when(col(_CHANGED), UPDATED)
            .when(col(_INCOMING).isNotNull(), UNCHANGED)
            .otherwise(UNMATCHED)
        )
        return self._paired().select(*self._values_after(), action.alias(ACTION))

    def outcomes(self, *group_by: str) -> DataFrame:
        """Return counts of ``stored_rows``, ``updated_rows`` and matched ``unchanged_rows``."""
        counts = [
            count_if(col(ACTION) == action).alias(f"{action}_rows")
            for action in (UPDATED, UNCHANGED)
        ]
        return (
            self.stored_rows()
            .groupBy(*group_by)
            .agg(count("*").alias("stored_rows"), *counts)
        )

    def inserted_rows(self) -> DataFrame:
        """Return the rows to insert, conformed to the target schema."""
        rules = self.rules
        unmatched_df = new_records(
            self.batch, self.target, rules.natural_key, rules.null_safe_keys
        )
        values = [
            value.alias(name) for name, value in self.inserted_values(column).items()
        ]
        return conform_to_schema(unmatched_df.select(values), self.target.schema)

    def all_rows(self) -> DataFrame:
        """Return the full target after the merge, with each row's ``ACTION``."""
        inserts = self.inserted_rows().withColumn(ACTION, lit(INSERTED))
        return self.stored_rows().unionByName(inserts)

    def change_log(self) -> DataFrame:
        """Return the merge's change log: ``change_kind`` followed by the target's columns.

        Each insert produces an ``insert`` row; each update produces a ``before`` and ``after`` row.
        """

        def build_row_image(change_kind: str, values: Sequence[Column]) -> Column:
            return struct(lit(change_kind).alias(CHANGE_KIND), *values)

        target_columns = columns(self.target.columns)
        row_images = array(
            build_row_image(BEFORE, target_columns),
            build_row_image(AFTER, self._values_after()),
        )
        updates = self._paired().where(col(_CHANGED)).select(inline(row_images))
        inserts = self.inserted_rows().select(
            lit(INSERT).alias(CHANGE_KIND), *target_columns
        )
        return updates.unionByName(inserts)

    def classified_batch(self) -> DataFrame:
        """Add ``matched_rows``, ``changed_rows`` and ``change_kind`` to every batch row.

        ``change_kind`` is ``insert``, ``update`` (if any matched row changes) or ``unchanged``.
        """
        key = self.rules.natural_key
        match_counts = (
            self._paired()
            .where(col(_INCOMING).isNotNull())
            .groupBy(columns(key))
            .agg(
                count("*").alias("matched_rows"),
                count_if(_CHANGED).alias("changed_rows"),
            )
        )
        change_kind = (
            when(col("matched_rows") == 0, "insert")
            .when(col("changed_rows") > 0, "update")
            .otherwise("unchanged")
        )
        return (
            lookup(self.batch, match_counts, key, null_safe=self.rules.null_safe_keys)
            .fillna(0, ["matched_rows", "changed_rows"])
            .withColumn("change_kind", change_kind)
        )

    def _paired(self) -> DataFrame:
        """Left join the target to the batch and flag the rows that change."""
        key = self.rules.natural_key
        null_safe = self.rules.null_safe_keys
        payload_columns = dict.fromkeys(self.compared_columns)
        if self.rules.only_newer:
            payload_columns.update(
                dict.fromkeys(exclude_names(self.rules.latest_by, payload_columns))
            )
        payload = struct(*columns(payload_columns))

        if self.unique_keys:
            batch_by_key = self.batch.select(*columns(key), payload.alias(_INCOMING))
            joined_df = lookup(
                self.target,
                hint_shuffle_join_if_large(batch_by_key),
                key,
                null_safe=null_safe,
            )
        else:
            batch_by_key = self.batch.groupBy(columns(key)).agg(
                any_value(payload).alias(_INCOMING), count("*").alias("_batch_rows")
            )
            # Referencing the target key also stops the optimizer from checking unmatched batch rows.
            duplicate_error = raise_error(
                concat(lit("Several batch rows match "), key_text(key))
            )
            validated_payload = when(col("_batch_rows") > 1, duplicate_error).otherwise(
                col(_INCOMING)
            )
            joined_df = lookup(
                self.target,
                hint_shuffle_join_if_large(batch_by_key),
                key,
                null_safe=null_safe,
            )
            joined_df = joined_df.withColumn(_INCOMING, validated_payload)

        is_changed = col(_INCOMING).isNotNull() & self.is_change(
            column, col(_INCOMING).getField
        )
        return joined_df.withColumn(_CHANGED, is_changed)

    def _values_after(self) -> list[Column]:
        """Return the post-update expression for each target column, to select from ``_paired``."""
        assignments = self.updated_values(col(_INCOMING).getField)
        return [
            (
                when(col(_CHANGED), assignments[name])
                .otherwise(column(name))
                .alias(name)
                if name in assignments
                else column(name)
            )
            for name in self.target.columns
        ]

    def _constants(self, values: Mapping[str, Any]) -> dict[str, Column]:
        values_by_name = {name.lower(): value for name, value in values.items()}
        return {
            target_field.name: to_literal(
                values_by_name[target_field.name.lower()]
            ).cast(target_field.dataType)
            for target_field in self.target.schema
            if target_field.name.lower() in values_by_name
        }


def merge_frame(target: DataFrame, batch: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the result of merging ``batch`` into ``target``, without writing it.

    Evaluating the result fails if multiple batch rows match the same target row.
    """
    return Merge.of(target, batch, rules).all_rows().drop(ACTION)
