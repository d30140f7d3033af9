"""Tests for strict type conversion of staged strings. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from factload.functions.text_formats import (
    AMOUNT,
    DATE_SINCE_1900,
    IDENTIFIER,
    WHOLE_NUMBER,
)
from tests.support import assert_rows_equal, make_df

BLANKS = [None, "", "   "]


@pytest.mark.parametrize(
    "text_format, data_type, valid, invalid",
    [
        (
            IDENTIFIER,
            "bigint",
            {" 007 ": 7, "9" * 18: 10**18 - 1},
            ["-1", "+1", "1.0", "9" * 19, "1\n", "\t1", "١", "T-1"],
        ),
        (WHOLE_NUMBER, "int", {"-0": 0, "-12": -12}, ["--1", "1 2", "9" * 10, "1e3"]),
        (
            AMOUNT,
            "decimal(12,2)",
            {"-3": Decimal("-3.00"), "0.5": Decimal("0.50")},
            ["1,5", "1.234", ".5", "5.", "9" * 11, "NaN"],
        ),
        (
            DATE_SINCE_1900,
            "date",
            {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)},
            ["2025-02-29", "1899-12-31", "2025-3-7", "2025-01-01T00", "2025-13-01"],
        ),
    ],
)
def test_converts_only_values_matching_the_format(
    spark, text_format, data_type, valid, invalid
):
    df = make_df("text string", [(text,) for text in [*BLANKS, *valid, *invalid]])
    text = col("text")
    value = text_format.convert(text, data_type)
    rejected = text_format.rejects(text, data_type)
    assert_rows_equal(
        df.select(text, value, rejected),
        [(blank, None, False) for blank in BLANKS]
        + [(raw, expected, False) for raw, expected in valid.items()]
        + [(raw, None, True) for raw in invalid],
    )
