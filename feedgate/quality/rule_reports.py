"""Dry-run reports that evaluate the validation rules on delivered lines without loading any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import (
    CHECKED_FIELDS,
    PATTERN_RULES,
    STANDARD_RULES,
    STOP_SKIP_RULES,
    failure_conditions,
)
from feedgate.functions.text import first_matching_name, is_blank
from feedgate.operators import gate
from feedgate.operators.groups import first_rows
from feedgate.operators.profiles import long_form
from feedgate.operators.rules import (
    Forbid,
    NotEmpty,
    has_forbidden,
    is_clean,
    is_kept,
    is_violating,
)
from feedgate.sources.tables import LINE_KEY, read_table


def rows_matching_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered row that matches a forbidden pattern, once per rule, so the sender can fix it."""
    lines = read_table(spark, data_dir, "contact_rows").filter(
        has_forbidden(PATTERN_RULES)
    )
    matches = [
        F.when(
            rule.fails(),
            F.struct(*_rule_columns(rule), F.col(rule.column).alias("value")),
        )
        for rule in PATTERN_RULES
    ]
    return lines.select(
        *LINE_KEY, "feed_id", F.inline(F.array_compact(F.array(*matches)))
    )


def count_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per pattern rule, split by whether a load checks the row or drops it beforehand."""
    lines = read_table(spark, data_dir, "contact_rows").filter(
        has_forbidden(PATTERN_RULES)
    )
    has_name = is_kept(STANDARD_RULES)
    per_delivery = lines.groupBy("delivery_id").agg(
        *[
            F.count_if(rule.fails()).alias(f"all_{index}")
            for index, rule in enumerate(PATTERN_RULES)
        ],
        *[
            F.count_if(rule.fails() & has_name).alias(f"seen_{index}")
            for index, rule in enumerate(PATTERN_RULES)
        ],
    )
    totals = []
    for index, rule in enumerate(PATTERN_RULES):
        n_rows = F.zeroifnull(F.sum(f"all_{index}"))
        n_seen = F.zeroifnull(F.sum(f"seen_{index}"))
        totals.append(
            F.struct(
                F.lit(index + 1).alias("rule_no"),
                *_rule_columns(rule),
                n_rows.alias("n_rows"),
                n_seen.alias("n_seen"),
                (n_rows - n_seen).alias("n_hidden"),
                F.count_if(F.col(f"seen_{index}") > 0).alias("n_deliveries"),
            )
        )
    return per_delivery.agg(F.array(*totals).alias("rules")).select(F.inline("rules"))


def not_empty_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed, the rows remaining after each not-empty rule and the rows that pass with a blank name."""
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    has_name = is_kept(STANDARD_RULES)
    return (
        read_table(spark, data_dir, "contact_rows")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(first_name).alias("n_after_first_name"),
            F.count_if(has_name).alias("n_after_last_name"),
            F.count_if(has_name & (is_blank(first_name) | is_blank(last_name))).alias(
                "n_blank_kept"
            ),
        )
    )


def delivery_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the Stop and Skip rules on each delivery and report the first rule that would stop its load."""
    rules = STOP_SKIP_RULES
    results = gate.validate_groups(
        read_table(spark, data_dir, "contact_rows"), rules, ["delivery_id"]
    )
    deliveries = read_table(spark, data_dir, "deliveries").select("delivery_id")
    # An empty delivery fails the first rule because no rows remain.
    failed_rule = F.when(F.col("n_rows").isNull(), 0).otherwise(F.col("failed_rule"))
    all_results = results.join(deliveries, "delivery_id", "full").withColumn(
        "failed_rule", failed_rule
    )
    reasons = [
        "no_rows_left" if isinstance(rule, NotEmpty) else "forbidden_pattern"
        for rule in rules
    ]
    return all_results.select(
        "delivery_id",
        F.zeroifnull("n_rows").alias("n_rows"),
        F.zeroifnull("n_kept").alias("n_kept"),
        F.coalesce(gate.failed_rule_value(reasons), F.lit("passed")).alias("verdict"),
        gate.failed_rule_value([rule.column for rule in rules]).alias("failed_column"),
        F.zeroifnull("n_violations").alias("n_violations"),
    )


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dropped, violating and clean lines per feed and day, with feed subtotals and a grand total."""
    lines = read_table(spark, data_dir, "contact_rows").select(
        *LINE_KEY,
        "feed_id",
        F.col("received_at").cast("date").alias("day"),
        (~is_kept(STANDARD_RULES)).alias("dropped"),
        is_violating(STANDARD_RULES).alias("violating"),
    )
    # Pre-aggregate by delivery because the rollup triples its input rows.
    delivery_counts = (
        lines.distinct()
        .groupBy("feed_id", "day", "delivery_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("dropped").alias("dropped"),
            F.count_if("violating").alias("violating"),
        )
    )
    scores = delivery_counts.rollup("feed_id", "day").agg(
        F.grouping_id().alias("rolled_up"),
        F.sum("lines").alias("n_lines"),
        F.sum("dropped").alias("n_dropped"),
        F.sum("violating").alias("n_violating"),
        F.count_distinct("delivery_id").alias("n_deliveries"),
    )
    level = (
        F.when(F.col("rolled_up") == 0, "feed_day")
        .when(F.col("rolled_up") == 1, "feed")
        .otherwise("all")
    )
    clean_share = (
        F.col("n_lines") - F.col("n_dropped") - F.col("n_violating")
    ) / F.col("n_lines")
    return scores.select(
        level.alias("level"),
        "feed_id",
        "day",
        "n_lines",
        "n_dropped",
        "n_violating",
        "n_deliveries",
        clean_share.alias("clean_share"),
    )


def sampled_violation_rates(
    spark: SparkSession, data_dir: str, sample_size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate each standard rule's failure rate from a seeded random sample, as a cheap pre-load check.

    Rows are sampled uniformly. Sampling is skipped if the table is at most 10% larger than ``sample_size``.
    """
    lines = read_table(spark, data_dir, "contact_rows").select(*CHECKED_FIELDS)
    n_rows = lines.count()
    sample = (
        lines
        if n_rows <= 1.1 * sample_size
        else lines.sample(fraction=sample_size / n_rows, seed=seed)
    )
    rates = sample.agg(
        F.count("*").alias("sample_rows"),
        *[
            F.avg(condition.cast("int")).alias(reason)
            for reason, condition in failure_conditions().items()
        ],
    )
    per_rule = long_form(
        rates, {reason: F.col(reason) for reason in failure_conditions()}, "sample_rows"
    )
    return per_rule.select(
        F.col("column_name").alias("rule_name"),
        "sample_rows",
        F.col("value").alias("rate"),
    )


def review_sample(
    spark: SparkSession, data_dir: str, picks: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``picks`` rejected lines per feed and reason for manual review.

    Lines are ranked by a hash of their key, so the sample does not depend on the row order.
    """
    rejected = (
        read_table(spark, data_dir, "contact_rows")
        .filter(~is_clean(STANDARD_RULES))
        .select(
            "feed_id",
            first_matching_name(failure_conditions()).alias("reason"),
            *LINE_KEY,
        )
    )
    strata = ["feed_id", "reason"]
    stratum_sizes = rejected.groupBy(*strata).agg(
        F.count_distinct(*LINE_KEY).alias("n_rejected")
    )
    sample = first_rows(
        rejected,
        strata,
        [F.xxhash64(F.lit(seed), *LINE_KEY), *LINE_KEY],
        picks,
        "pick_no",
    )
    return sample.join(stratum_sizes, strata).select(
        *strata, "pick_no", "n_rejected", *LINE_KEY
    )


def _rule_columns(rule: Forbid) -> list:
    return [
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.pattern).alias("pattern"),
    ]
