"""Load configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from factload.functions.keys import DEFAULT_KEY_LENGTH, check_key_length
from factload.functions.names import (
    as_name_tuple,
    columns,
    require_columns,
    exclude_names,
)
from factload.operators.columns import add_surrogate_key, cast_to_schema
from factload.operators.merge import AUDIT_COLUMNS, MergeRules
from factload.plans.progress import KEYS, QUERY, reach
from factload.sinks.table import Table
from factload.sources.sql import sql_source


@dataclass(frozen=True)
class LoadSpec:
    """Source, target and key configuration for a load.

    Attributes:
        source: A SQL query over named tables, or a DataFrame, that provides the batch.
        target: The name of the table to load, or a table from ``open_table``.
        natural_key: The columns that identify a row. Their order affects the surrogate key.
        surrogate_key: The name of the surrogate key column, or ``None`` to omit it.
        surrogate_length: The number of characters in a surrogate key.
        excluded_columns: Columns that an upsert inserts, but never compares or updates.
        params: Values for the ``:name`` markers in the source SQL.
        null_safe_keys: Use null-safe key matching, so reruns do not reinsert rows with null keys.
        null_safe_changes: Detect changes to or from null in an upsert.
        latest_by: Ordering columns for deduplication; only the latest row per key is loaded.
        refuse_repeated_keys: Fail an incremental load that would insert duplicate keys.
        min_share: Fail a full load if the batch row count is below this fraction of the target's.
    """

    source: str | DataFrame
    target: str | Table
    natural_key: Sequence[str]
    surrogate_key: str | None = None
    surrogate_length: int = DEFAULT_KEY_LENGTH
    excluded_columns: Sequence[str] = AUDIT_COLUMNS
    params: Mapping[str, Any] = field(default_factory=dict)
    null_safe_keys: bool = False
    null_safe_changes: bool = False
    latest_by: Sequence[str] = ()
    refuse_repeated_keys: bool = False
    min_share: float = 0

    def __post_init__(self) -> None:
        check_key_length(self.surrogate_length)
        object.__setattr__(self, "natural_key", self.merge_rules.natural_key)
        object.__setattr__(self, "latest_by", as_name_tuple(self.latest_by))

    @property
    def merge_rules(self) -> MergeRules:
        """The settings for matching and updating rows."""
        return MergeRules(
            self.natural_key,
            self.excluded_columns,
            self.null_safe_keys,
            self.null_safe_changes,
            self.latest_by,
        )

    def with_params(self, params: Mapping[str, Any]) -> LoadSpec:
        """Return a copy of this spec with ``params`` merged over its own parameters."""
        return replace(self, params={**self.params, **params})

    def read_batch(
        self, spark: SparkSession, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the source batch. Raises ``SchemaMismatch`` if a required column is missing.

        If the target DataFrame ``like`` is given, the natural key is cast to its types, so the key
        is matched and hashed as it will be stored.
        """
        reach(QUERY, "Reading the source.")
        batch = self.source
        if isinstance(batch, str):
            batch = sql_source(spark, batch, self.params)
        require_columns([*self.natural_key, *self.latest_by], batch.columns, "batch")
        if self._matches_on_surrogate_key:
            batch = self._with_surrogate_key(batch)
        if like is None:
            return batch
        require_columns(self.natural_key, like.columns, "target")
        return cast_to_schema(batch, like.select(columns(self.natural_key)).schema)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the surrogate key, if one is configured and ``read_batch`` has not already added it.

        Loads call this as late as possible to avoid hashing rows they discard.
        """
        if self.surrogate_key is None or self._matches_on_surrogate_key:
            return df
        return self._with_surrogate_key(df)

    @property
    def _matches_on_surrogate_key(self) -> bool:
        """Whether the surrogate key replaces a natural key column and must be derived up front."""
        return bool(self.surrogate_key) and not exclude_names(
            [self.surrogate_key], self.natural_key
        )

    def _with_surrogate_key(self, df: DataFrame) -> DataFrame:
        reach(
            KEYS, f"Deriving {self.surrogate_key} from {', '.join(self.natural_key)}."
        )
        return add_surrogate_key(
            df, self.natural_key, self.surrogate_key, self.surrogate_length
        )
