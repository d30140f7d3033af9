"""Tests for date and time arithmetic on ``timestamp_ntz`` columns."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from factload.functions.literals import to_literal, quote_sql_string
from factload.functions.times import (
    date_key,
    hour_start,
    month_label,
    month_start,
    seconds_between,
)
from tests.support import make_df

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1)


def test_results_are_independent_of_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = col("at")
    result_df = make_df("at timestamp_ntz", [(DST_GAP_TIMESTAMP,)]).select(
        hour_start(timestamp),
        month_start(timestamp),
        month_label(timestamp),
        date_key(timestamp),
        seconds_between(timestamp, to_literal(datetime(2025, 3, 9, 1))),
    )
    expected = datetime(2025, 3, 9, 2), date(2025, 3, 1), "2025-03", 20250309
    assert tuple(result_df.first()) == (*expected, Decimal("-5400.000001"))


def test_quote_sql_string_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ and a \\'"
    assert spark.sql(f"SELECT {quote_sql_string(text)}").first()[0] == text
