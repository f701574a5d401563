"""Run all feeds in one batch, including feeds that read another feed's output.

Rules only drop lines with a missing field, so a feed's input at any depth is its chain's root delivery minus the
lines missing a field required upstream. All feeds can therefore be validated at once, without waiting for their
upstream feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.feeds.rule_sets import (
    validate_lines,
    missing_fields_mask,
    build_rule_set_table,
    summarize_validation,
)
from feedgate.feeds.specs import read_folders
from feedgate.operators.graphs import propagate_ancestor_bits
from feedgate.operators.groups import newest
from feedgate.operators.joins import lookup_join, sparse_lookup_join
from feedgate.quality.deliveries import DELIVERY_ORDER
from feedgate.sources.feed_targets import FeedTargets
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import Snapshot, checkpoint, output_folder, snapshot
from feedgate.sources.tables import CONTACT_FIELDS, read_table

# Feeds with the same key have the same input lines and validation result.
_VALIDATION_KEY = ["root", "inherited", "rule_set"]


def run_feed_chains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every configured feed with its own rule set, passing its output to downstream feeds.

    A feed reads from the feed with the highest id that writes its source folder, or else from its own latest delivery.
    It is ``blocked`` if it is in a cycle or downstream of a feed that did not load, and ``invalid`` if its source or
    target folder is unset. Only ``loaded`` feeds write, and a rerun overwrites all targets with the same rows.
    """
    specs = read_table(spark, data_dir, "feed_specs")
    rule_sets = snapshot(
        build_rule_set_table(read_table(spark, data_dir, "check_rules"))
    )
    feeds = _resolve_feed_chains(specs, rule_sets)
    lines = _read_root_lines(spark, data_dir, feeds)

    validated = lookup_join(
        feeds.filter("root IS NOT NULL"),
        _validate_feeds(feeds, lines, rule_sets),
        _VALIDATION_KEY,
        "left",
    )
    # Empty input fails the first stop rule, which requires at least one remaining line.
    failed_rule = F.when(F.col("n_rows").isNull(), F.col("first_stop")).otherwise(
        F.col("failed_rule_id")
    )
    results = validated.withColumn("failed_rule_id", failed_rule).withColumnRenamed(
        "inherited", "required_above"
    )
    propagated = propagate_ancestor_bits(
        results.withColumn("bits", F.col("failed_rule_id").isNotNull().cast("int"))
    )
    unblocked = checkpoint(
        propagated.filter("inherited = 0").withColumnRenamed("node", "feed_id")
    )

    is_loaded = F.col("failed_rule_id").isNull()
    required_mask = (
        F.col("required").bitwiseOR(F.col("required_above")).alias("required")
    )
    feed_lines = lookup_join(
        lines,
        unblocked.filter(is_loaded).select("feed_id", "root", required_mask),
        ["root"],
    )
    valid_lines = feed_lines.filter(_has_required_fields("required")).drop(
        "root", "required"
    )
    FeedTargets(
        join_uri(output_folder(spark, output, "feed-chains"), "targets")
    ).replace(valid_lines)

    outcomes = unblocked.select(
        "feed_id",
        F.when(is_loaded, "loaded").otherwise("stopped").alias("outcome"),
        "failed_rule_id",
        F.col("n_rows").alias("n_read"),
        F.when(is_loaded, F.col("n_kept")).alias("n_written"),
    )
    valid_feeds = feeds.select(F.col("node").alias("feed_id")).join(
        outcomes, "feed_id", "left"
    )
    report = specs.select("feed_id").join(
        valid_feeds.fillna({"outcome": "blocked"}), "feed_id", "left"
    )
    return report.fillna({"outcome": "invalid", "n_read": 0, "n_written": 0})


def _resolve_feed_chains(specs: DataFrame, rule_sets: Snapshot) -> DataFrame:
    """Return the valid feeds as graph nodes, each with its ``root`` and a bitmask of the fields required upstream."""
    folders = read_folders(specs).dropna(subset=["source", "target"])
    valid_feeds = checkpoint(
        folders.join(specs.select("feed_id", "rule_set"), "feed_id")
    )
    writers = valid_feeds.groupBy(F.col("target").alias("source")).agg(
        F.max("feed_id").alias("parent")
    )
    rule_lookup = rule_sets.narrowed(
        rule_sets.rows.select(
            "rule_set", "required", F.array_min("stops").alias("first_stop")
        )
    )
    with_rules = lookup_join(
        lookup_join(valid_feeds, writers, ["source"], "left"),
        rule_lookup,
        ["rule_set"],
        "left",
    )
    nodes = with_rules.select(
        F.col("feed_id").alias("node"),
        "parent",
        # Null join keys never match, so feeds without a known rule set share a struct with a null name.
        F.struct(
            F.when(F.col("required").isNotNull(), F.col("rule_set")).alias("name")
        ).alias("rule_set"),
        F.zeroifnull("required").alias("required"),
        F.zeroifnull("required").alias("bits"),
        "first_stop",
    )
    return propagate_ancestor_bits(nodes)


def _read_root_lines(spark: SparkSession, data_dir: str, feeds: DataFrame) -> DataFrame:
    """Read the lines of each root feed's latest delivery, with that feed's id in ``root``."""
    deliveries = read_table(spark, data_dir, "deliveries").select(
        "feed_id", *DELIVERY_ORDER
    )
    latest = newest(deliveries, ["feed_id"], DELIVERY_ORDER).select(
        F.col("feed_id").alias("root"), "delivery_id"
    )
    root_deliveries = latest.join(feeds.filter("parent IS NULL").select("root"), "root")
    return checkpoint(
        sparse_lookup_join(
            read_table(spark, data_dir, "contact_rows").drop("feed_id"),
            root_deliveries,
            ["delivery_id"],
        )
    )


def _validate_feeds(
    feeds: DataFrame, lines: DataFrame, rule_sets: Snapshot
) -> DataFrame:
    keys = feeds.filter("root IS NOT NULL").select(*_VALIDATION_KEY).distinct()
    inputs = lookup_join(lines.select("root", *CONTACT_FIELDS), keys, ["root"]).filter(
        _has_required_fields("inherited")
    )
    rule_lookup = rule_sets.narrowed(
        rule_sets.rows.withColumn("rule_set", F.struct(F.col("rule_set").alias("name")))
    )
    return summarize_validation(
        validate_lines(
            lookup_join(inputs, rule_lookup, ["rule_set"], "left"), _VALIDATION_KEY
        ),
        _VALIDATION_KEY,
    )


def _has_required_fields(mask_col: str) -> Column:
    return missing_fields_mask().bitwiseAND(F.col(mask_col)) == 0
