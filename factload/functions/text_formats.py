"""Strict parsing of staged strings into typed values.

Spark's casts are too lenient for ingestion: they accept ``2025-3-7``, ``1e3`` and ``+5``, and round
off extra decimal places. A ``TextFormat`` casts only strings that match the expected format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import DataType

from factload.functions.comparisons import null_as_false


@dataclass(frozen=True)
class TextFormat:
    """A regular expression that a field must fully match after trimming spaces."""

    pattern: str

    def convert(self, text: Column, data_type: DataType | str) -> Column:
        """Cast ``text`` to ``data_type``, returning null if blank or invalid. Never raises."""
        trimmed = trim(text)
        return when(
            trimmed.rlike(rf"\A(?:{self.pattern})\z"), trimmed.try_cast(data_type)
        )

    def rejects(self, text: Column, data_type: DataType | str) -> Column:
        """Check whether ``text`` is invalid. Null and blank strings count as valid nulls."""
        return null_as_false(trim(text) != "") & self.convert(text, data_type).isNull()


IDENTIFIER = TextFormat(r"[0-9]{1,18}")
WHOLE_NUMBER = TextFormat(r"-?[0-9]{1,9}")
AMOUNT = TextFormat(r"-?[0-9]{1,10}(\.[0-9]{1,2})?")
DATE_SINCE_1900 = TextFormat(r"(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}")
