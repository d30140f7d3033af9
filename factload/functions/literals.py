"""Convert Python values to Spark literals."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit


def to_literal(value: Any) -> Column:
    """Like ``lit``, but map a naive ``datetime`` to ``timestamp_ntz`` to avoid time zone shifts."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(value.isoformat(" ")).cast("timestamp_ntz")
    return lit(value)


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
