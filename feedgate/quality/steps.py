"""Jobs that run a single load step on a stored table, to inspect its output before composing a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import PATTERN_RULES, STANDARD_RULES, with_full_name
from feedgate.functions.times import local_time
from feedgate.operators import gate
from feedgate.operators.profiles import table_shape
from feedgate.operators.rules import STOP, NotEmpty, is_kept
from feedgate.operators.transforms import Cast, cap, drop_nulls, filter_by_regex
from feedgate.sources.tables import CONTACT_FIELDS, read_table


def contact_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts that a load of the contact table would log."""
    return table_shape(read_table(spark, data_dir, "contacts"))


def first_contacts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Preview the ``n`` contacts with the lowest IDs."""
    return cap(read_table(spark, data_dir, "contacts"), n, ["contact_id"])


def contacts_with_value(
    spark: SparkSession, data_dir: str, column: str = "email"
) -> DataFrame:
    """Return the contacts where ``column`` is not null."""
    return drop_nulls(read_table(spark, data_dir, "contacts"), column)


def contacts_matching(
    spark: SparkSession, data_dir: str, column: str = "address", pattern: str = "[@&]"
) -> DataFrame:
    """Return the contacts where ``column`` contains a match for the regex ``pattern``."""
    return filter_by_regex(read_table(spark, data_dir, "contacts"), column, pattern)


def named_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that pass the standard Skip rules."""
    return read_table(spark, data_dir, "contacts").filter(is_kept(STANDARD_RULES))


def contacts_with_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contacts with an added ``FULLNAME`` column, which is null if either name is null."""
    return with_full_name(read_table(spark, data_dir, "contacts"))


def deliveries_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries table with every column cast to string in place."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return deliveries.transform(Cast(deliveries.columns))


def deliveries_in_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's landing time in India Standard Time, the time zone used in the logs."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return deliveries.select(
        "delivery_id", local_time(F.col("landed_at")).alias("local_time")
    )


def deliveries_left_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries left with no rows by not-empty Stop rules on all contact fields, and the failing field."""
    rules = [NotEmpty(name, STOP) for name in CONTACT_FIELDS]
    results = gate.validate_groups(
        read_table(spark, data_dir, "contact_rows"), rules, ["delivery_id"]
    )
    failures = results.filter(F.col("failed_rule").isNotNull())
    return failures.select(
        "delivery_id",
        "n_rows",
        gate.failed_rule_value(CONTACT_FIELDS).alias("failed_column"),
    )


def contact_table_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first pattern rule that would stop a load of the unfiltered contact table."""
    return gate.validate_groups(
        read_table(spark, data_dir, "contacts"), PATTERN_RULES
    ).select(
        "n_rows",
        gate.failed_rule_value([rule.column for rule in PATTERN_RULES]).alias(
            "failed_column"
        ),
        gate.failed_rule_value([rule.pattern for rule in PATTERN_RULES]).alias(
            "pattern"
        ),
        "n_violations",
    )


def contact_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts that violate each pattern rule."""
    return gate.violation_counts(read_table(spark, data_dir, "contacts"), PATTERN_RULES)
