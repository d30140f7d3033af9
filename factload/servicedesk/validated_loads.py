"""Validated loads for untrusted sources. Invalid rows are quarantined with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from factload.functions.keys import is_complete_key
from factload.functions.text_formats import (
    AMOUNT,
    DATE_SINCE_1900,
    IDENTIFIER,
    WHOLE_NUMBER,
)
from factload.operators.columns import add_surrogate_key, validate_columns
from factload.operators.joins import lookup
from factload.operators.triage import INSERTED, OUTCOME, REASON
from factload.plans.result import LoadResult
from factload.plans.spec import LoadSpec
from factload.plans.validated import Validation, validated_load
from factload.scratch import spooled
from factload.servicedesk.tables import (
    RECORD_ORDER,
    STEP_KEY,
    STEP_VALUES,
    TICKET_KEY,
    current_accounts,
    deduplicate_records,
    get_table_path,
    get_table_schema,
)
from factload.servicedesk.warehouse import Warehouse
from factload.sources.files import register_source

# Tables that store the outcome of each import line and interaction record in the latest run.
IMPORT_LEDGER = "ticket_import_ledger"
INTERACTION_LEDGER = "interaction_ledger"

# Maps each import field that needs casting to its column in the ticket fact table and its
# required text format. Fields are validated in this order.
IMPORT_FIELDS = {
    "ticket_ref": ("ticket_id", IDENTIFIER),
    "priority": ("priority", WHOLE_NUMBER),
    "refund": ("refund", AMOUNT),
    "opened_on": ("opened_on", DATE_SINCE_1900),
}


def import_ticket_lists(warehouse: Warehouse) -> LoadResult:
    """Cast the resellers' raw ticket lists to the fact table's types and insert new tickets."""
    target = warehouse.target("fact_tickets")
    target_schema = warehouse.spark.table(target).schema

    typed_columns, reject_conditions = {}, {}
    for field, (target_column, text_format) in IMPORT_FIELDS.items():
        raw_value = col("received")[field]
        data_type = target_schema[target_column].dataType
        typed_columns[target_column] = text_format.convert(raw_value, data_type)
        reject_conditions[field] = text_format.rejects(raw_value, data_type)
    imports_df = (
        warehouse.read("ticket_imports")
        .select("line_id", "desk_code", "status", struct("*").alias("received"))
        .withColumns(typed_columns)
    )

    validation = Validation(
        reject_conditions,
        quarantine=warehouse.name("rejected_ticket_imports"),
        ledger=warehouse.name(IMPORT_LEDGER),
        quarantined=["received.*", col(REASON).alias("bad_field")],
        identity=["line_id"],
    )
    return validated_load(
        warehouse.spark, LoadSpec(imports_df, target, TICKET_KEY), validation
    )


def load_valid_interactions(warehouse: Warehouse) -> LoadResult:
    """Validate the source columns, then insert the latest valid record for each new step."""
    source_df = validate_columns(
        warehouse.read("interactions"), get_table_schema("interactions")
    )
    accounts_df = current_accounts(warehouse.read("accounts"), "segment", "version_id")
    records_df = deduplicate_records(source_df, *STEP_KEY, *STEP_VALUES, "ingested_at")
    validation = Validation(
        faults={
            "null_key": ~is_complete_key(STEP_KEY),
            "bad_time": col("started_at").isNull()
            | (col("started_at") > col("ingested_at")),
            "bad_duration": col("handle_secs") < 0,
            "unknown_account": col("account_id").isNotNull()
            & col("version_id").isNull(),
        },
        quarantine=warehouse.name("rejected_interactions"),
        ledger=warehouse.name(INTERACTION_LEDGER),
        identity=["record_id"],
    )
    target = warehouse.target("fact_interactions")
    with spooled(lookup(records_df, accounts_df, "account_id")) as (batch_df, _):
        spec = LoadSpec(
            batch_df, target, STEP_KEY, "interaction_sk", latest_by=RECORD_ORDER
        )
        return validated_load(warehouse.spark, spec, validation)


def import_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ticket lists and return each line's typed values and load outcome."""
    warehouse = Warehouse.trial(spark, data_dir)
    import_ticket_lists(warehouse)
    return spark.table(warehouse.name(IMPORT_LEDGER)).select(
        *["line_id", *TICKET_KEY, "status", "priority", "refund", "opened_on"],
        col(REASON).alias("bad_field"),
        OUTCOME,
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid interactions and return the load outcome of every record."""
    warehouse = Warehouse.trial(spark, data_dir)
    # Register without an explicit schema so that validation checks the files' actual columns.
    register_source(
        spark, warehouse.name("interactions"), get_table_path(data_dir, "interactions")
    )
    load_valid_interactions(warehouse)

    outcome = when(col(OUTCOME) == INSERTED, "loaded").otherwise(
        coalesce(REASON, OUTCOME)
    )
    ledger_df = spark.table(warehouse.name(INTERACTION_LEDGER))
    records_df = ledger_df.select("record_id", *STEP_KEY, outcome.alias(OUTCOME))
    was_loaded = col(OUTCOME) == "loaded"
    loaded_df = add_surrogate_key(
        records_df.where(was_loaded), STEP_KEY, "interaction_sk"
    )
    return loaded_df.unionByName(
        records_df.where(~was_loaded), allowMissingColumns=True
    )
