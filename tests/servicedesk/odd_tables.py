"""Generate small service desk tables with frequent nulls, ties, duplicates and boundary values.

All values are synthetic. They are sampled from short lists so that collisions are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from factload.servicedesk.tables import SCHEMAS, get_table_path, get_table_schema

# Day and month boundaries, fractional seconds, and a time in the daylight saving gap.
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 2),
    datetime(2025, 3, 2, 0, 0, 0, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 500000),
    datetime(2025, 4, 1),
]
OUTLIER_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2025, 6, 1),
    datetime(2025, 7, 1),
]
IDS = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 2**53 + 1]
TEXTS = ["retail", "Retail", "retail ", "", "café", "café", "a/b=c%20", "a!!@#%*1"]

VALUES_BY_COLUMN = {
    "ticket_id": IDS,
    "step_no": range(-1, 9),
    "account_id": [*IDS, *range(8, 24)],
    "merged_into": [*IDS, *range(8, 26)],
    "queue_id": range(14),
    "parent_id": range(14),
    "status": ["new", "open", "pending", "closed", "Open", ""],
    "handle_secs": [-1, 0, 30, 2**31 - 1],
    "priority": [1, 2],
    "is_current": [False, True],
    "limit_secs": [0, 60],
    "refund": [Decimal("0.50"), Decimal("-3.00"), Decimal("9999999999.99")],
    "opened_on": [date(1900, 1, 1), date(2025, 2, 28)],
    "health": [0.0, -0.0, 0.5, float("nan")],
    "tags": [[], [None], ["a", "b"], ["b", "a"]],
    "address": [{"city": None, "postcode": None}, {"city": "Lyon", "postcode": None}],
    "ingested_at": TIMES,
    "tbl_crt_dttm": TIMES[:3],
    "job_name": ["load", "Load", "load ", ""],
    "params_json": ["{}", '{"day": 1}'],
    "batch_rows": [0, 1, 1000, 250_000, 4_000_000],
    "merged_rows": [0, 7],
}
VALUE_OVERRIDES_BY_TABLE = {
    "dim_account_history": {
        "valid_from": TIMES[:4],
        "valid_to": [None] * 6 + TIMES[:4],
    },
    "job_runs": {
        "status": ["SUCCESS"] * 4 + ["FATAL_ERROR", "ERROR", "IN_PROGRESS", "success"]
    },
    "ticket_imports": {
        "desk_code": ["retail", "a", "a!!@#%*1", "1", ""],
        "ticket_ref": [
            "1",
            " 002 ",
            "3",
            "",
            "a",
            "-1",
            "1\n",
            "\t1",
            "١",
            "9" * 18,
            "9" * 19,
        ],
        "priority": ["1", "-2", " ", "007", "+1", "1.0", "9" * 10],
        "refund": ["0.5", "-3", "1.25", "", "1,5", "1.234", ".5", "1e3", "9" * 11],
        "opened_on": [
            "2024-02-29",
            " 1900-01-01",
            "",
            "2025-02-29",
            "1899-12-31",
            "2025-3-7",
        ],
    },
}

# Per table: (base row count, sequential ID column, other non-null columns).
TABLE_SPECS = {
    "interactions": (240, "record_id", ["ingested_at"]),
    "tickets": (10, "ticket_id", []),
    "ticket_changes": (160, "change_id", ["changed_at", "ingested_at"]),
    "ticket_imports": (300, "line_id", []),
    "accounts": (50, "version_id", ["account_id", "updated_at"]),
    "queues": (12, "queue_id", []),
    "fact_interactions": (90, None, []),
    "fact_tickets": (120, None, []),
    "dim_accounts": (25, None, []),
    "dim_account_history": (30, "version_id", ["account_id", "valid_from"]),
    "job_runs": (200, "run_id", ["job_name", "status", "start_time", "message"]),
}
UNIQUE_KEY_TABLES = {"tickets", "ticket_imports", "accounts", "queues", "job_runs"}


def generate_edge_case_rows(table: str, seed: int) -> list[dict]:
    """Generate random rows that satisfy only the constraints guaranteed by the table's source."""
    rng = random.Random(f"{table} {seed}")
    row_count, id_column, non_null_columns = TABLE_SPECS[table]
    choices_by_column = VALUES_BY_COLUMN | VALUE_OVERRIDES_BY_TABLE.get(table, {})

    def generate_value(field):
        if field.name not in non_null_columns and rng.random() < 0.15:
            return None
        default_choices = (
            TEXTS if field.dataType.typeName() == "string" else TIMES + OUTLIER_TIMES
        )
        return rng.choice(choices_by_column.get(field.name, default_choices))

    schema = get_table_schema(table)
    rows = [
        {
            field.name: row_id if field.name == id_column else generate_value(field)
            for field in schema
        }
        for row_id in range(row_count)
    ]
    return (
        rows
        if table in UNIQUE_KEY_TABLES
        else rows + rng.choices(rows, k=row_count // 4)
    )


def write_tables(output_dir: str, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all service desk tables to ``output_dir``. Tables not in ``rows_by_table`` are empty."""
    for table in SCHEMAS:
        schema = to_arrow_schema(get_table_schema(table))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), schema),
            get_table_path(output_dir, table),
        )
    return output_dir
