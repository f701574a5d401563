"""Jobs for raw CSV files with differing headers, provided as numbered lines.

Spark's CSV reader applies one header to all files and does not expose line numbers. These jobs parse each line
against its own file's header while still processing files of any size in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import CHECKED_FIELDS, STANDARD_RULES, with_full_name
from feedgate.functions import csv_text
from feedgate.functions.parsing import DECIMAL_NUMBER, WHOLE_NUMBER, to_date
from feedgate.functions.text import is_full_match
from feedgate.operators.gate import filter_valid_rows
from feedgate.operators.joins import lookup_join
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import Snapshot, output_folder, snapshot, store
from feedgate.sources.tables import CONTACT_FIELDS, read_table


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``header_line_no``, the ``header`` text and ``header_fields`` (null if malformed) per file."""
    headers = lines.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.min("line_no").alias("header_line_no"),
        csv_text.strip_byte_order_mark(F.min_by("line", "line_no")).alias("header"),
    )
    return headers.withColumn("header_fields", csv_text.fields(F.col("header")))


def read_lines(
    lines: DataFrame, headers: Snapshot, *extra_columns: Column
) -> DataFrame:
    """Parse each line into ``fields`` and set ``reason`` on malformed lines.

    Valid header lines are excluded. ``extra_columns`` are additional columns to compute from each header.
    """
    header_lookup = headers.rows.select(
        "file_id",
        "header_line_no",
        "header",
        F.array_size("header_fields").alias("width"),
        *extra_columns,
    )
    joined = lookup_join(
        lines, headers.narrowed(header_lookup), ["file_id"], sizes=headers.rows
    )
    data_lines = joined.filter(
        F.col("width").isNull() | (F.col("line_no") != F.col("header_line_no"))
    )
    # A generator prevents Spark from inlining the parse expression into every downstream filter and projection.
    parsed = data_lines.withColumn(
        "fields", F.explode(F.array(csv_text.fields(F.col("line"))))
    )
    n_fields = F.array_size("fields")
    reason = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(F.col("line") == "", "empty")
        .when(F.col("line") == F.col("header"), "repeated_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(n_fields < F.col("width"), "too_few_fields")
        .when(n_fields > F.col("width"), "too_many_fields")
    )
    return parsed.withColumn("reason", reason)


def read_values(lines: DataFrame, headers: Snapshot) -> DataFrame:
    """Return ``(file_id, position, value)`` for each non-empty field of the valid lines; positions are 1-based."""
    records = read_lines(lines, headers).filter(F.col("reason").isNull())
    return _explode_with_position(records, "fields", "value").filter(
        F.col("value") != ""
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the contact schema for missing, unexpected, duplicate or reordered columns."""
    headers = read_headers(read_table(spark, data_dir, "csv_lines"))
    names = F.col("names")
    expected = F.lit(list(CONTACT_FIELDS))
    normalized = headers.withColumn(
        "names", F.coalesce(_lower_case_names(), F.array().cast("array<string>"))
    )
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    return normalized.select(
        "file_id",
        F.col("header_fields").isNotNull().alias("well_formed"),
        F.array_join(F.array_except(expected, names), ",").alias("missing"),
        F.array_size(F.array_except(names, expected)).alias("n_unexpected"),
        F.array_size(F.array_distinct(duplicates)).alias("n_repeated"),
        (
            F.array_intersect(names, expected) != F.array_intersect(expected, names)
        ).alias("reordered"),
    )


def quarantine_malformed_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that cannot be parsed against their file's header, with the reason and original text."""
    lines = read_table(spark, data_dir, "csv_lines")
    malformed = read_lines(lines, snapshot(read_headers(lines))).filter(
        F.col("reason").isNotNull()
    )
    quarantine_uri = join_uri(
        output_folder(spark, output, "malformed-csv"), "quarantine"
    )
    return store(
        malformed.select("file_id", "line_no", "reason", "line"), quarantine_uri
    )


def load_raw_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load contact files by header name, validating each file independently against the standard rules.

    A header must contain each checked column exactly once, ignoring case and order.
    """
    lines = read_table(spark, data_dir, "csv_lines")
    names = F.col("names")
    headers = read_headers(lines).withColumn("names", _lower_case_names())
    has_each_column_once = F.forall(
        F.lit(list(CHECKED_FIELDS)),
        lambda name: F.size(names) - F.size(F.array_remove(names, name)) == 1,
    )
    valid_headers = snapshot(headers.filter(names.isNotNull() & has_each_column_once))

    positions = [
        F.array_position(names, name).cast("int").alias(f"{name}_at")
        for name in CHECKED_FIELDS
    ]
    records = read_lines(lines, valid_headers, *positions).filter(
        F.col("reason").isNull()
    )
    values = [
        F.nullif(F.try_element_at("fields", F.col(f"{name}_at")), F.lit("")).alias(name)
        for name in CHECKED_FIELDS
    ]
    contacts = snapshot(records.select("file_id", "line_no", *values)).rows

    valid_contacts = with_full_name(
        filter_valid_rows(contacts, STANDARD_RULES, ["file_id"])
    )
    return store(
        valid_contacts, join_uri(output_folder(spark, output, "raw-csv"), "target")
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag types that would drop leading zeros."""
    lines = read_table(spark, data_dir, "csv_lines")
    headers = snapshot(read_headers(lines))
    value = F.col("value")
    type_checks = {
        "bigint": is_full_match(value, WHOLE_NUMBER),
        "double": is_full_match(value, DECIMAL_NUMBER),
        "boolean": is_full_match(value, "(?i:true|false)"),
        "date": to_date(value).isNotNull(),
    }
    column_stats = (
        read_values(lines, headers)
        .groupBy("file_id", "position")
        .agg(
            F.count("*").alias("n_values"),
            F.coalesce(
                *[F.when(F.bool_and(cond), name) for name, cond in type_checks.items()]
            ).alias("inferred_type"),
            F.bool_or(value.rlike(r"\A0[0-9]")).alias("leading_zero"),
        )
    )
    header_columns = _explode_with_position(
        headers.rows, "header_fields", "column_name"
    )
    column_profiles = header_columns.join(column_stats, ["file_id", "position"], "left")
    inferred_type = F.coalesce("inferred_type", F.lit("string"))
    return column_profiles.select(
        "file_id",
        "position",
        "column_name",
        F.zeroifnull("n_values").alias("n_values"),
        inferred_type.alias("inferred_type"),
        (inferred_type.isin("bigint", "double") & F.col("leading_zero")).alias(
            "loses_zeros"
        ),
    )


def _lower_case_names() -> Column:
    return F.transform("header_fields", lambda name: F.lower(name))


def _explode_with_position(
    df: DataFrame, array_column: str, output_column: str
) -> DataFrame:
    exploded = df.select(
        "file_id", F.posexplode(array_column).alias("index", output_column)
    )
    return exploded.select(
        "file_id", (F.col("index") + 1).alias("position"), output_column
    )
