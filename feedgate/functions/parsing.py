"""Strict parsers for raw string values. Invalid input returns null and never raises.

Spark's built-in casts are lenient (``'1e3'`` is a number, ``'2021-3'`` a date), so the format is
validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.text import is_full_match

WHOLE_NUMBER = r"[+-]?[0-9]{1,18}"
DECIMAL_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

TRUE_VALUES = ("t", "true", "y", "yes", "1")
FALSE_VALUES = ("f", "false", "n", "no", "0")


def to_amount(text: Column, data_type: str = "decimal(12,2)") -> Column:
    """Parse a plain decimal number that fits ``data_type``, rounding half away from zero."""
    return F.when(is_full_match(text, DECIMAL_NUMBER), text.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(is_full_match(text, ISO_DATE), text.try_cast("date"))


def to_flag(text: Column) -> Column:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    lowered = F.lower(text)
    return F.when(lowered.isin(*TRUE_VALUES), True).when(
        lowered.isin(*FALSE_VALUES), False
    )
