"""Incremental load that quarantines invalid rows instead of failing and logs each row's outcome."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from factload.functions.names import exclude_names
from factload.operators.columns import remove_columns
from factload.operators.new_records import new_records
from factload.operators.triage import (
    INSERTED,
    OUTCOME,
    REASON,
    REJECTED,
    classify_records,
)
from factload.plans.progress import FILTER, WRITE, reach
from factload.plans.result import LoadResult, reported
from factload.plans.spec import LoadSpec
from factload.sinks.opening import loading, open_table
from factload.sinks.table import Table, Written


@dataclass(frozen=True)
class Validation:
    """Validation rules and the tables that store their results.

    Attributes:
        faults: Rejection conditions by name. The first match becomes the row's ``reason``.
        quarantine: The table to which rejected rows are appended.
        ledger: The table overwritten with all batch rows and their ``reason`` and ``outcome``.
        quarantined: The columns to store for rejected rows; defaults to all columns and the reason.
        identity: The quarantined columns that identify a source row. If set, rows quarantined by
            an earlier run are not appended again.
    """

    faults: Mapping[str, Column]
    quarantine: str | Table
    ledger: str | Table
    quarantined: Sequence[Column | str] = ("*",)
    identity: Sequence[str] = ()


@reported
def validated_load(
    spark: SparkSession,
    spec: LoadSpec,
    validation: Validation,
    load_id: str | None = None,
) -> LoadResult:
    """Insert valid batch rows with new keys and quarantine the invalid ones.

    Batch columns missing from the target are used only for validation. Rows are classified once
    and saved to the ledger, which keeps the quarantine and target consistent with it. A retry with
    the same ``load_id`` reuses the saved results.
    """
    ledger = open_table(spark, validation.ledger)
    with loading(spark, spec.target) as table:
        target_df = table.read()
        batch_df = spec.read_batch(spark, like=target_df)
        reach(FILTER, f"Judging the batch rows, into {ledger.name}.")
        batch_rows = ledger.rows_of_load(load_id)
        if batch_rows is None:
            classified_df = classify_records(
                batch_df, target_df, spec.merge_rules, validation.faults
            )
            batch_rows = ledger.overwrite(classified_df, load_id)

        ledger_df = ledger.read()
        _quarantine_rows(
            ledger_df.where(col(OUTCOME) == REJECTED).drop(OUTCOME), validation, load_id
        )
        validation_cols = [
            REASON,
            OUTCOME,
            *exclude_names(batch_df.columns, target_df.columns),
        ]
        accepted_df = remove_columns(
            ledger_df.where(col(OUTCOME) == INSERTED), validation_cols
        )
        keyed_df = spec.keyed(accepted_df)
        reach(WRITE, f"Appending the accepted rows to {table.name}.")
        inserted_rows = table.append(keyed_df, load_id)
    return LoadResult.of(table, batch_rows, Written(inserted_rows=inserted_rows))


def _quarantine_rows(
    rejected_df: DataFrame, validation: Validation, load_id: str | None
) -> None:
    quarantine = open_table(rejected_df.sparkSession, validation.quarantine)
    df = rejected_df.select(*validation.quarantined)
    if validation.identity and quarantine.exists():
        df = new_records(df, quarantine.read(), validation.identity, null_safe=True)
    quarantine.append(df, load_id)
