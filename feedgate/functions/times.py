"""Column expressions for ``timestamp_ntz`` values stored in UTC.

Spark's standard formatting and difference functions convert these values through the session time zone,
which shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDIA_TIMEZONE = "Asia/Kolkata"
INDIA_OFFSET = "+05:30"


def local_time(utc_ts: Column, timezone: str = INDIA_TIMEZONE) -> Column:
    """Format a UTC timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``timezone``, truncating fractional seconds."""
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ts)
    return F.substring_index(local_ts.cast("string"), ".", 1)


def to_utc(local_ts: Column, timezone: str) -> Column:
    """Convert a local timestamp in ``timezone`` to UTC."""
    return F.convert_timezone(F.lit(timezone), F.lit("UTC"), local_ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def utc_literal(text: str) -> Column:
    """Build a UTC timestamp literal from a string such as ``2024-02-24`` or ``2024-02-24 06:30:00``."""
    return F.lit(text).cast("timestamp_ntz")
