"""Range predicates that cover all of a batch's keys, used for data skipping on the target.

With IDs that increase over time, a batch holds the newest IDs, some late arrivals, and perhaps an
old key that is still active. A single min/max range would cover the whole target, so ranges are
split at the largest gaps, each with its own bounds on the remaining key columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    struct,
    try_subtract,
)
from pyspark.sql.types import IntegralType

from factload.functions.keys import is_complete_key
from factload.functions.names import column, columns, quote_identifier

_MAX_RANGES = 64
_LEADING_BITS = 8


@dataclass(frozen=True)
class KeyRanges:
    """The value ranges of a batch's keys. Create with ``KeyRanges.of``.

    Attributes:
        ids: The integer key columns.
        groups: The min and max of each ID column, per group of nearby keys.
        keyless_rows: The number of batch rows with a null in any key column.
    """

    ids: Sequence[str]
    groups: Sequence[Sequence[Row]]
    keyless_rows: int

    @classmethod
    def of(cls, batch: DataFrame, key: Sequence[str]) -> KeyRanges:
        """Bucket keys by the first ID's offset from its maximum, giving fewer than 8,000 groups."""
        id_columns = _get_integer_columns(batch, key)
        bounds = [
            struct(
                F.min(id_column).cast("long").alias("least"),
                F.max(id_column).cast("long").alias("greatest"),
                bool_or(id_column.isNull()).alias("has_null"),
            )
            for id_column in columns(id_columns)
        ]
        first_id = column(id_columns[0]).cast("long") if id_columns else lit(0)
        offset = (
            try_subtract(batch.agg(F.max(first_id)).scalar(), first_id)
            if id_columns
            else first_id
        )
        buckets = batch.select(*columns(key), offset.alias("_age")).groupBy(
            _truncate_to_leading_bits(col("_age"))
        )
        stats = buckets.agg(count_if(~is_complete_key(key)), array(*bounds)).collect()
        return cls(id_columns, [row[2] for row in stats], sum(row[1] for row in stats))

    def restrict(self, target: DataFrame, null_safe: bool = False) -> DataFrame:
        """Filter ``target`` to the batch's key ranges. The filter is pushed down to the scan."""
        if not self.ids or len(_get_integer_columns(target, self.ids)) < len(self.ids):
            return target
        predicates = [
            " AND ".join(
                _build_range_predicate(name, bounds, null_safe)
                for name, *bounds in zip(self.ids, *run)
            )
            for run in self._runs()
        ]
        return target.where(
            " OR ".join(f"({predicate})" for predicate in predicates) or "false"
        )

    def _runs(self) -> list[list[Sequence[Row]]]:
        """Sort the groups by their first ID and split them into runs at the largest gaps."""
        null_groups = [group for group in self.groups if group[0].least is None]
        non_null_groups = [group for group in self.groups if group[0].least is not None]
        non_null_groups.sort(key=lambda group: group[0].least)
        gaps = [
            (current[0].least - previous[0].greatest, index)
            for index, (previous, current) in enumerate(
                pairwise(non_null_groups), start=1
            )
        ]
        split_points = sorted(
            index for gap, index in sorted(gaps)[1 - _MAX_RANGES :] if gap > 1
        )
        runs = [
            non_null_groups[start:end]
            for start, end in pairwise([0, *split_points, len(non_null_groups)])
        ]
        return [run for run in [*runs, null_groups] if run]


def _get_integer_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    fields = df.select(columns(names)).schema
    return [field.name for field in fields if isinstance(field.dataType, IntegralType)]


def _truncate_to_leading_bits(value: Column) -> Column:
    """Keep the ``_LEADING_BITS`` most significant bits of ``value`` and clear the rest."""
    magnitude = floor(log2(value)).cast("int")
    shift = greatest(magnitude + 1 - _LEADING_BITS, lit(0))
    return call_function("shiftleft", call_function("shiftright", value, shift), shift)


def _build_range_predicate(name: str, bounds: Sequence[Row], null_safe: bool) -> str:
    values = [value for bound in bounds for value in bound[:2] if value is not None]
    quoted_name = quote_identifier(name)
    predicates = (
        [f"{quoted_name} >= {min(values)} AND {quoted_name} <= {max(values)}"]
        if values
        else []
    )
    if null_safe and any(bound.has_null for bound in bounds):
        predicates.append(f"{quoted_name} IS NULL")
    return f"({' OR '.join(predicates) or 'false'})"
