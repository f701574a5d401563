"""Validation rules and transforms for contact data, shared by the loads, reports and streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from feedgate.operators.groups import newest
from feedgate.operators.rules import STOP, Forbid, NotEmpty, is_clean
from feedgate.operators.transforms import Cast, Concat

# Columns that are validated by the rules and cast to string during a load.
CHECKED_FIELDS = ("first_name", "last_name", "company_name", "address", "city")

# The standard rules in evaluation order, keyed by the reason reported for a failing row.
RULES_BY_REASON = {
    "first_name_null": NotEmpty("first_name"),
    "last_name_null": NotEmpty("last_name"),
    "company_name_at": Forbid("company_name", "@"),
    "city_at": Forbid("city", "@"),
    "address_at": Forbid("address", "@"),
}
STANDARD_RULES = tuple(RULES_BY_REASON.values())

# Variant that fails a file if no row has a first name, and forbids a different character in each column.
STOP_SKIP_RULES = (
    NotEmpty("first_name", STOP),
    NotEmpty("last_name"),
    Forbid("company_name", "@"),
    Forbid("city", "#"),
    Forbid("address", "&"),
)

# Deduplicated union of both rule lists, with the standard rules first.
STRICT_RULES = (*STANDARD_RULES, Forbid("city", "#"), Forbid("address", "&"))
PATTERN_RULES = tuple(rule for rule in STRICT_RULES if isinstance(rule, Forbid))

with_full_name = Concat("FULLNAME", ("first_name", "last_name"))
STANDARD_TRANSFORMS = (Cast(CHECKED_FIELDS), with_full_name)

# Sort key for contact versions: the sender's edit time, with delivery id and line number as tiebreakers.
VERSION_ORDER = ("changed_at", "delivery_id", "line_no")


def failure_conditions() -> dict[str, Column]:
    """Return the failure predicate of each standard rule, keyed by reason."""
    return {reason: rule.fails() for reason, rule in RULES_BY_REASON.items()}


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest line for each contact, excluding lines with a null contact id."""
    return newest(lines.filter("contact_id IS NOT NULL"), ["contact_id"], VERSION_ORDER)


def get_latest_valid_versions(lines: DataFrame) -> DataFrame:
    """Return the latest line for each contact among those that pass the standard rules."""
    return get_latest_versions(lines.filter(is_clean(STANDARD_RULES)))
