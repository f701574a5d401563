"""Delivery-level quality checks: row count reconciliation, drift, duplicate keys and resent deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import STANDARD_RULES
from feedgate.operators.joins import lookup_join, sparse_lookup_join
from feedgate.operators.rules import is_kept
from feedgate.operators.running import running_max, with_running_aggregates
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import CONTACT_FIELDS, LINE_KEY, TYPED_FIELDS, read_table

# Sort key for the deliveries within a feed.
DELIVERY_ORDER = ("landed_at", "delivery_id")

_CONTENT_COLUMNS = ("contact_id", "changed_at", *CONTACT_FIELDS, *TYPED_FIELDS)
_DIGEST_PARTS, _HEX_DIGITS_PER_PART = 4, 15


def reconcile_declared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and declared line counts to detect truncated, empty, duplicated and unlisted files."""
    received_counts = (
        read_table(spark, data_dir, "contact_rows")
        .groupBy("delivery_id")
        .agg(F.count_distinct("line_no").alias("lines"), F.count("*").alias("rows"))
    )
    declared_counts = read_table(spark, data_dir, "deliveries").select(
        "delivery_id", "declared_rows", F.lit(True).alias("listed")
    )
    n_lines = F.zeroifnull("lines")
    difference = n_lines - F.col("declared_rows")
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("match")
    )
    return received_counts.join(declared_counts, "delivery_id", "full").select(
        "delivery_id",
        "declared_rows",
        n_lines.alias("n_lines"),
        (F.zeroifnull("rows") - n_lines).alias("n_repeats"),
        difference.alias("difference"),
        status.alias("status"),
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery with the previous delivery of the same feed.

    A delivery is flagged if its line count falls below half or more than doubles, or if the share of lines
    with a null name rises by more than 25 percentage points.
    """
    lines = read_table(spark, data_dir, "contact_rows").select(
        *LINE_KEY, (~is_kept(STANDARD_RULES)).alias("unnamed")
    )
    by_delivery = lines.distinct().groupBy("delivery_id")
    counts = by_delivery.agg(
        F.count("*").alias("lines"), F.count_if("unnamed").alias("unnamed")
    )
    deliveries = read_table(spark, data_dir, "deliveries").select(
        "feed_id", *DELIVERY_ORDER
    )
    metrics = deliveries.join(counts, "delivery_id", "left").fillna(
        0, ["lines", "unnamed"]
    )
    previous = running_max(F.struct(*DELIVERY_ORDER, "lines", "unnamed"))
    with_previous = with_running_aggregates(
        metrics, ["feed_id"], DELIVERY_ORDER, before={"previous": previous}
    )

    n_lines, n_nulls, prev_lines, prev_nulls = (
        F.col(name).cast("decimal(12,0)")
        for name in ("lines", "unnamed", "previous.lines", "previous.unnamed")
    )
    # Cross-multiply so that rounding cannot trigger an alert on a rise of exactly 25 percentage points.
    null_alert = (
        4 * (n_nulls * prev_lines - prev_nulls * n_lines) > n_lines * prev_lines
    )
    size_alert = (2 * n_lines < prev_lines) | (n_lines > 2 * prev_lines)
    return with_previous.select(
        "delivery_id",
        "feed_id",
        F.col("lines").alias("n_lines"),
        F.try_divide("unnamed", "lines").alias("null_share"),
        F.col("previous.delivery_id").alias("previous_id"),
        F.col("previous.lines").alias("previous_lines"),
        F.try_divide("previous.unnamed", "previous.lines").alias("previous_null_share"),
        F.coalesce(size_alert, F.lit(False)).alias("size_alert"),
        F.coalesce(null_alert, F.lit(False)).alias("null_alert"),
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contacts that appear on multiple lines of a delivery, with their number of distinct versions.

    Duplicate keys are found from three narrow columns first, so text is compared only for the few affected contacts.
    """
    key = ["delivery_id", "contact_id"]
    lines = read_table(spark, data_dir, "contact_rows").filter(
        F.col("contact_id").isNotNull()
    )
    key_counts = lines.groupBy(*key).agg(
        F.count_distinct("line_no").alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    duplicates = sparse_lookup_join(lines, key_counts.filter(F.col("n_lines") > 1), key)
    versions = duplicates.select(
        *key_counts.columns, *CONTACT_FIELDS, *TYPED_FIELDS
    ).distinct()
    return versions.groupBy(*key_counts.columns).agg(F.count("*").alias("n_versions"))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with the same content as one with a lower ID, ignoring line order.

    A delivery's fingerprint is the sum of the SHA-256 digests of its lines. Summing avoids sorting or collecting
    the lines, so a delivery of any size is aggregated in parallel and no text is shuffled.
    """
    parts = [f"part_{index}" for index in range(_DIGEST_PARTS)]
    digests = read_table(spark, data_dir, "contact_rows").select(
        *LINE_KEY, _content_digest().alias("digest")
    )
    lines = digests.select(
        *LINE_KEY,
        *[_digest_part(index).alias(part) for index, part in enumerate(parts)],
    )
    sums = [F.sum(F.col(part).cast("decimal(20,0)")).alias(part) for part in parts]
    deliveries = snapshot(
        lines.distinct()
        .groupBy("delivery_id")
        .agg(F.count("*").alias("n_lines"), *sums)
    ).rows

    fingerprint = ["n_lines", *parts]
    originals = (
        deliveries.groupBy(*fingerprint)
        .agg(F.min("delivery_id").alias("original_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = lookup_join(deliveries, originals, fingerprint).filter(
        F.col("delivery_id") > F.col("original_id")
    )
    return duplicates.select("delivery_id", "original_id", "n_lines")


def _content_digest() -> Column:
    """Hash the content columns as JSON, which distinguishes nulls, empty strings and text shifted between columns."""
    content = F.struct(
        *[F.col(name).cast("string").alias(name) for name in _CONTENT_COLUMNS]
    )
    return F.sha2(F.to_json(content), 256)


def _digest_part(index: int) -> Column:
    hex_digits = F.substring(
        "digest", 1 + index * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART
    )
    return F.conv(hex_digits, 16, 10).cast("bigint")
