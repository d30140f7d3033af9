"""Parameterized source queries and their JSON parameters."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from factload.errors import CallRefused


def parse_params(params_json: str) -> dict[str, Any]:
    """Parse job parameters. Raises ``CallRefused`` unless the input is a valid JSON object."""
    try:
        params = json.loads(params_json)
    except (TypeError, ValueError) as error:
        raise CallRefused(f"The parameters are not valid JSON: {error}") from error
    if not isinstance(params, dict):
        raise CallRefused("The parameters must be a JSON object.")
    return params


def sql_source(
    spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return the result of ``sql``, with ``params`` bound to its ``:name`` parameter markers.

    Use ``IDENTIFIER(:name)`` to parameterize a table or column name. Values are bound rather than
    interpolated, which prevents SQL injection. Unused parameters are ignored.
    """
    return spark.sql(
        sql,
        args={name: _param_to_column(value) for name, value in (params or {}).items()},
    )


def _param_to_column(value: Any) -> Column:
    """Convert a parameter to a literal: lists to arrays, objects to JSON text for ``from_json``."""
    if isinstance(value, Mapping):
        return lit(json.dumps(value))
    if isinstance(value, list):
        return array([_param_to_column(item) for item in value])
    return lit(value)
