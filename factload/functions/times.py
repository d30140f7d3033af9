"""Date and time functions that keep ``timestamp_ntz`` values independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_timestamp`` first convert to the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    year,
)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour, returning a ``timestamp_ntz``."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def month_start(ts: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(ts.cast("date"), "month")


def month_label(ts: Column) -> Column:
    """Format the month as yyyy-MM."""
    return date_format(month_start(ts), "yyyy-MM")


def date_key(ts: Column) -> Column:
    """Return the date as a yyyyMMdd integer, the conventional date dimension key."""
    return year(ts) * 10_000 + month(ts) * 100 + day(ts)
