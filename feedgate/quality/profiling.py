"""Data profiling of the source tables before any rules are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import CHECKED_FIELDS
from feedgate.operators import profiles
from feedgate.operators.groups import first_rows
from feedgate.sources.tables import (
    CONTACT_FIELDS,
    LINE_KEY,
    TYPED_FIELDS,
    read_table,
    table_uri,
)

SOURCE_TABLES = (
    "contacts",
    "contact_rows",
    "company_records",
    "audit_records",
    "lineitem",
)

# 2**14 registers give a standard error of 0.8%; small sets are counted almost exactly, in less space.
_SKETCH_BITS = 14


def profile_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count and the stored columns of each source table."""
    return profiles.table_shapes(
        {name: spark.read.parquet(table_uri(data_dir, name)) for name in SOURCE_TABLES}
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` lines of each feed, latest delivery first, without validation or truncation."""
    lines = read_table(spark, data_dir, "contact_rows").select(
        "feed_id", "received_at", *LINE_KEY, *CHECKED_FIELDS
    )
    order = [F.desc("received_at"), F.desc("delivery_id"), F.asc("line_no")]
    latest = first_rows(lines, ["feed_id"], order, n, "position")
    return latest.select("feed_id", "position", *LINE_KEY, *CHECKED_FIELDS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered text column: missing values, distinct count, lengths and most frequent value."""
    return profiles.text_profile(
        read_table(spark, data_dir, "contact_rows"), CONTACT_FIELDS + TYPED_FIELDS
    )


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of ZIP codes, phone numbers, amounts and dates, as a basis for pattern rules and casts."""
    lines = read_table(spark, data_dir, "contact_rows")
    shapes = profiles.shape_profile(
        lines, ("zip", "phone", "credit_limit", "signup_date"), sender="feed_id"
    )
    return shapes.withColumnRenamed("n_senders", "n_feeds")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lengths of the text columns, for sizing columns in a target database."""
    lines = read_table(spark, data_dir, "contact_rows")
    return profiles.length_quantiles(
        lines, (*CHECKED_FIELDS, "email"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find values that make up at least ``share`` of a column, e.g. placeholders, defaults or very large companies."""
    lines = read_table(spark, data_dir, "contact_rows")
    return profiles.dominant_values(
        lines, ("company_name", "city", "zip", "phone", "email"), share
    )


def approx_distinct_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contacts and emails, per feed and overall.

    The overall estimates come from merging the per-feed HyperLogLog sketches, so the input is scanned once.
    """
    # Hash the email because the sketch skips empty strings, which count as a value here.
    email_hash = F.when(F.col("email").isNotNull(), F.xxhash64("email"))
    feed_sketches = (
        read_table(spark, data_dir, "contact_rows")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("contact_id", _SKETCH_BITS).alias("contacts"),
            F.hll_sketch_agg(email_hash, _SKETCH_BITS).alias("emails"),
        )
    )
    estimates = feed_sketches.rollup("feed_id").agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_distinct_count("contacts").alias("approx_contacts"),
        _estimate_distinct_count("emails").alias("approx_emails"),
    )
    return estimates.select(
        F.when(F.col("feed_id").isNull(), "all").otherwise("feed").alias("level"), "*"
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
