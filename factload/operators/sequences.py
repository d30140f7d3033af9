"""Aggregate ordered sequences of any length, such as the steps of a ticket.

Adjacent rows are aggregated into chunks, and adjacent chunks into larger ones. Sequence numbers are
unique within a key, so the chunk width bounds the row count regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
)

from factload.functions.names import column, columns

# First-level chunks span 2 ** 14 sequence numbers and second-level chunks 2 ** 39, so no window
# partition holds more than 16,384 rows or 2 ** 25 partial aggregates.
_CHUNK_BITS = (14, 39)


def summarize_sequences(
    df: DataFrame,
    key: Sequence[str],
    number: str,
    state: str,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Return one row per ``key`` with its ``measures`` and a count of ``state`` transitions.

    The ``changes`` column counts non-null states that differ from the previous non-null state.

    Args:
        number: Integer column that orders the rows. Must be non-null and unique within a key.
        measures: Maps each output name to an aggregate function and its input. The function is
            reapplied to partial results, which works for ``sum``, ``min``, ``max``, and ``min_by``
            over ``number``.
    """
    partials_df = df.select(
        *columns(key),
        column(number),
        *[value.alias(name) for name, (_, value) in measures.items()],
        column(state).alias("_first_state"),
        column(state).alias("_last_state"),
        lit(0).alias("changes"),
    )
    position = column(number)
    state_position = when(col("_first_state").isNotNull(), position)
    preceding_window = (
        Window.partitionBy(*columns(key), "_stretch")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_state = last("_last_state", ignorenulls=True).over(preceding_window)
    agg_exprs = [
        F.min(position).alias(number),
        *[
            aggregate(column(name)).alias(name)
            for name, (aggregate, _) in measures.items()
        ],
        min_by("_first_state", state_position).alias("_first_state"),
        max_by("_last_state", state_position).alias("_last_state"),
        (F.sum("changes") + count_if(col("_first_state") != col("_before"))).alias(
            "changes"
        ),
    ]
    chunk_ids = [shiftright(position.cast("bigint"), bits) for bits in _CHUNK_BITS]
    whole_sequence = lit(0)
    for chunk_id in [*chunk_ids, whole_sequence]:
        partials_df = (
            partials_df.withColumn("_stretch", chunk_id)
            .withColumn("_before", previous_state)
            .groupBy(*columns(key), "_stretch")
            .agg(*agg_exprs)
        )
    return partials_df.select(*columns(key), *columns(measures), "changes")
