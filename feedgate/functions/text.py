"""Column expressions for strings."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

REGEX_SYNTAX = r"[\\^$.|?*+()\[\]{}]"


def contains_pattern(value: Column, pattern: str) -> Column:
    """Return whether the Java regex matches anywhere in ``value``; null for null input.

    A pattern without regex syntax uses a substring search, which is cheaper and supports predicate pushdown.
    """
    return (
        value.rlike(pattern)
        if re.search(REGEX_SYNTAX, pattern)
        else value.contains(pattern)
    )


def is_full_match(value: Column, pattern: str) -> Column:
    """Return whether all of ``value`` matches. Unlike ``$``, this does not ignore a trailing newline."""
    return value.rlike(rf"\A(?:{pattern})\z")


def is_blank(value: Column) -> Column:
    """Return whether ``value`` is empty or contains only spaces."""
    return F.trim(value) == ""


def shape(value: Column) -> Column:
    """Return the format mask of ``value``: each ASCII digit becomes ``9`` and each ASCII letter ``a``."""
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return F.translate(value, string.digits + string.ascii_letters, mask_chars)


def coarse_shape(value: Column) -> Column:
    """Return a coarser mask for free text: each run of words in any script becomes ``a``, each run of digits ``9``."""
    masked = F.regexp_replace(value, r"[\p{L}\p{M}]++(?: [\p{L}\p{M}]++)*+", "a")
    return F.regexp_replace(masked, "[0-9]+", "9")


def extract_digits(value: Column) -> Column:
    """Remove everything except ASCII digits from ``value``."""
    return F.regexp_replace(value, "[^0-9]+", "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
