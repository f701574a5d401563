"""Casts between typed columns and strings for load inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from feedgate.functions.parsing import to_amount, to_date, to_flag
from feedgate.functions.text import concat_matching_names
from feedgate.operators.transforms import Cast
from feedgate.sources.tables import LINE_KEY, read_table

_PARSERS = {"credit_limit": to_amount, "signup_date": to_date, "opt_in": to_flag}


def cast_columns_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar columns of the company records as strings, preserving nulls and time zones."""
    records = read_table(spark, data_dir, "company_records")
    scalar_columns = [
        field.name for field in records.schema if isinstance(field.dataType, AtomicType)
    ]
    return records.select(*scalar_columns).transform(Cast(scalar_columns))


def cast_text_to_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw amounts, dates and flags into typed columns.

    Unparseable values become null instead of failing the load, and their columns are listed in ``failed_columns``.
    """
    trimmed = read_table(spark, data_dir, "contact_rows").select(
        *LINE_KEY, *[F.trim(name).alias(f"{name}_text") for name in _PARSERS]
    )
    parsed = trimmed.withColumns(
        {name: parse(F.col(f"{name}_text")) for name, parse in _PARSERS.items()}
    )
    failure_conditions = {
        name: (F.col(f"{name}_text") != "") & F.col(name).isNull() for name in _PARSERS
    }
    return parsed.select(
        *LINE_KEY,
        *_PARSERS,
        concat_matching_names(failure_conditions).alias("failed_columns"),
    )
