"""Schemas and readers for the tables used by the jobs, each stored as ``<data_dir>/<name>.parquet``.

Timestamps are in UTC. Explicit schemas avoid inference from Parquet footers and are required for streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.sources.filesystem import join_uri

CONTACT_FIELDS = (
    "first_name",
    "last_name",
    "company_name",
    "address",
    "city",
    "state",
    "zip",
    "phone",
    "email",
)
TYPED_FIELDS = ("credit_limit", "signup_date", "opt_in")

# Ingestion is at-least-once: rows in contact_rows with the same LINE_KEY are exact duplicates.
LINE_KEY = ("delivery_id", "line_no")


def string_columns_ddl(names: tuple[str, ...] | list[str]) -> str:
    """Return a DDL schema that declares each of ``names`` as a string column."""
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "contacts": f"contact_id bigint, {string_columns_ddl(CONTACT_FIELDS)}",
    "contact_rows": (
        "delivery_id bigint, line_no int, feed_id bigint, received_at timestamp_ntz, contact_id bigint, "
        f"{string_columns_ddl(CONTACT_FIELDS + TYPED_FIELDS)}, changed_at timestamp_ntz"
    ),
    "deliveries": "delivery_id bigint, feed_id bigint, file_name string, landed_at timestamp_ntz, declared_rows bigint",
    "feed_specs": "feed_id bigint, rule_set string, schedule string, spec string",
    "check_rules": "rule_id bigint, rule_set string, kind string, column_name string, pattern string, policy string",
    "csv_lines": "file_id bigint, line_no int, line string",
    "json_lines": "file_id bigint, line_no int, line string",
    "audit_lines": "log_id bigint, line_no int, line string",
    "audit_records": (
        "run_id bigint, seq int, feed_id bigint, logged_at timestamp_ntz, log_level string, log_message string"
    ),
    "pair_reviews": "pair_id bigint, left_id bigint, right_id bigint, fold string, same_person boolean",
}


def table_uri(data_dir: str, name: str) -> str:
    """Return the storage URI of the table ``name``."""
    return join_uri(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, using its declared schema if there is one and inferring it otherwise."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_uri(data_dir, name))
