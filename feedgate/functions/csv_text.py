"""Column expressions for parsing a single physical CSV line.

Spark's CSV parser silently repairs bad quoting and needs the number of fields in advance. These expressions
validate each line against a strict grammar: a field either contains no quotes or is fully quoted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.text import is_full_match

BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte-order mark from ``line``, if present."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def is_well_formed(line: Column, delimiter: str = ",") -> Column:
    """Check whether ``line`` is a complete CSV record with the single-character ``delimiter``."""
    sep = rf"\x{{{ord(delimiter):x}}}"
    return ~line.contains('"') | is_full_match(
        line, f"(?:{_field_pattern(sep)})(?:{sep}(?:{_field_pattern(sep)}))*+"
    )


def fields(line: Column) -> Column:
    """Split a comma-delimited line into unquoted, untrimmed fields; return null if it is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_field_pattern(',')}),")
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed(line), unquoted
    )


def _field_pattern(delimiter: str) -> str:
    """Build the regex for one field. Possessive quantifiers keep matching linear and avoid stack overflows."""
    return f'"[^"]*+(?:""[^"]*+)*+"|[^"{delimiter}]*+'


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
