"""Suggest data quality rules for each feed based on its delivery history.

A good rule holds for nearly all of a feed's data, so it catches errors without
discarding valid rows:

* ``not_empty`` on a column that is nearly always populated. The policy is ``stop`` if a delivery with no values
  in that column would be anomalous, and ``skip`` if that can happen by chance or has happened often.
* ``forbid`` for a known pattern that would have stopped few of the feed's deliveries, after excluding the rows
  dropped by the suggested not-empty rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import STRICT_RULES
from feedgate.feeds.rule_sets import is_valid_rule
from feedgate.operators.joins import lookup_join
from feedgate.operators.rules import SKIP, STOP, Forbid, NotEmpty, Rule
from feedgate.sources.scratch import Snapshot, checkpoint, snapshot
from feedgate.sources.tables import CONTACT_FIELDS, LINE_KEY, read_table

MAX_NULL_RATE = 0.05
MAX_STOP_RATE = 0.25
MAX_STOP_PROBABILITY = 0.01
# Prior weight, in lines, that shrinks the null rate of small feeds towards the global rate.
_PRIOR_LINES = 50
_PATTERNS_PER_PASS = 64

_TABLES = ("contact_rows", "deliveries", "check_rules")
_NOT_EMPTY = tuple(NotEmpty(name) for name in CONTACT_FIELDS)


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed and suggested rule, with supporting statistics and whether it is already assigned.

    ``fail_share`` is the fraction of lines that fail, and ``n_would_stop`` counts past deliveries it would stop.
    """
    lines, deliveries, check_rules = (
        read_table(spark, data_dir, name) for name in _TABLES
    )
    pattern = F.when(F.col("kind") == "forbid", F.col("pattern")).alias("pattern")
    rule = F.struct("kind", "column_name", pattern).alias("rule")
    rules = checkpoint(check_rules.filter(is_valid_rule()).select("rule_set", rule))

    not_empty_rules = suggestions = None
    for patterns in _iter_pattern_batches(rules):
        history = _history(lines, deliveries, patterns)
        if not_empty_rules is None:
            not_empty_rules = suggestions = checkpoint(
                _suggest_not_empty_rules(history)
            )
        suggestions = suggestions.unionByName(
            _suggest_forbid_rules(history.rows, not_empty_rules, patterns)
        )

    specs = read_table(spark, data_dir, "feed_specs").select("feed_id", "rule_set")
    with_rule_set = checkpoint(suggestions.join(specs, "feed_id", "left"))
    flagged = lookup_join(
        with_rule_set,
        rules.distinct().withColumn("assigned", F.lit(True)),
        ["rule_set", "rule"],
        "left",
    )
    detail_cols = ["policy", "n_deliveries", "n_lines", "fail_share", "n_would_stop"]
    return flagged.select(
        "feed_id",
        "rule.*",
        *detail_cols,
        F.col("assigned").isNotNull().alias("already_assigned"),
    )


def _iter_pattern_batches(rules: DataFrame) -> Iterator[tuple[Forbid, ...]]:
    """Lazily yield one batch of patterns per pass: the standard patterns first, then the custom ones in use."""
    standard = [rule for rule in STRICT_RULES if isinstance(rule, Forbid)]
    in_use = (
        rules.filter("rule.kind = 'forbid'")
        .select("rule.column_name", "rule.pattern")
        .distinct()
        .toLocalIterator()
    )
    custom = (rule for row in in_use if (rule := Forbid(*row)) not in standard)
    batch = (*standard, *islice(custom, _PATTERNS_PER_PASS))
    while batch:
        yield batch
        batch = tuple(islice(custom, _PATTERNS_PER_PASS))


def _history(
    lines: DataFrame, deliveries: DataFrame, patterns: tuple[Forbid, ...]
) -> Snapshot:
    """Count lines by delivery and combination of failed checks. The suggestions need only these counts.

    A listed delivery with no lines is included with a count of 0.
    """
    checks = {"nulls": _NOT_EMPTY, "matches": patterns}
    failure_flags = lines.select(
        "feed_id",
        *LINE_KEY,
        *[
            F.array(*[rule.fails() for rule in rules]).alias(name)
            for name, rules in checks.items()
        ],
    )
    line_counts = (
        failure_flags.distinct()
        .groupBy("feed_id", "delivery_id", *checks)
        .agg(F.count("*").alias("n"))
    )
    zero_counts = deliveries.select("feed_id", "delivery_id", F.lit(0).alias("n"))
    global_null_rates = {
        rule.column: F.try_divide(_count_lines_where(F.col("nulls")[i]), F.sum("n"))
        for i, rule in enumerate(_NOT_EMPTY)
    }
    return snapshot(
        line_counts.unionByName(zero_counts, allowMissingColumns=True),
        **global_null_rates,
    )


def _suggest_not_empty_rules(history: Snapshot) -> DataFrame:
    null_counts = [
        _count_lines_where(F.col("nulls")[index]) for index in range(len(_NOT_EMPTY))
    ]
    feed_stats = _compute_failure_stats(
        history.rows, null_counts, stops=F.col("failing") == F.col("lines")
    )
    # Exclude deliveries missing the whole column from the baseline: they are the anomaly the rule should catch.
    n_baseline = F.col("n_lines") - F.col("lines_stopped")
    global_rate = F.get(
        F.lit([history.metrics[rule.column] or 0.0 for rule in _NOT_EMPTY]), "index"
    )
    null_rate = (
        F.col("n_failing") - F.col("lines_stopped") + _PRIOR_LINES * global_rate
    ) / (n_baseline + _PRIOR_LINES)

    all_null_probability = F.pow(null_rate, F.col("n_lines") / F.col("n_deliveries"))
    policy = F.when(
        _has_low_stop_rate() & (all_null_probability <= MAX_STOP_PROBABILITY), STOP
    ).otherwise(SKIP)
    is_usually_present = F.col("lines_stopped") < F.col("n_lines") / 2
    suggested = feed_stats.filter(is_usually_present & (null_rate <= MAX_NULL_RATE))
    return _build_suggestions(suggested, _NOT_EMPTY, policy)


def _suggest_forbid_rules(
    history: DataFrame, not_empty_rules: DataFrame, patterns: tuple[Forbid, ...]
) -> DataFrame:
    required = not_empty_rules.groupBy("feed_id").agg(
        F.collect_set("rule.column_name").alias("required")
    )
    null_columns = F.filter(
        F.lit(list(CONTACT_FIELDS)), lambda _, index: F.col("nulls")[index]
    )
    is_dropped = F.coalesce(F.arrays_overlap(null_columns, "required"), F.lit(False))
    retained = lookup_join(history, required, ["feed_id"], "left").withColumn(
        "n", F.when(is_dropped, 0).otherwise(F.col("n"))
    )
    match_counts = [
        _count_lines_where(F.col("matches")[index]) for index in range(len(patterns))
    ]
    feed_stats = _compute_failure_stats(
        retained, match_counts, stops=F.col("failing") > 0
    )
    return _build_suggestions(
        feed_stats.filter(_has_low_stop_rate() & (F.col("n_lines") > 0)),
        patterns,
        F.lit(STOP),
    )


def _compute_failure_stats(
    history: DataFrame, failure_counts: list[Column], stops: Column
) -> DataFrame:
    """Count failing lines and deliveries where ``stops`` is true, per feed and ``index`` into ``failure_counts``."""
    per_delivery = history.groupBy("feed_id", "delivery_id").agg(
        F.sum("n").alias("lines"), F.array(*failure_counts).alias("tests")
    )
    per_check = per_delivery.select(
        "feed_id", "lines", F.posexplode("tests").alias("index", "failing")
    )
    return per_check.groupBy("feed_id", "index").agg(
        F.count("*").alias("n_deliveries"),
        F.sum("lines").alias("n_lines"),
        F.sum("failing").alias("n_failing"),
        F.count_if(stops).alias("n_stopped"),
        F.sum(F.when(stops, F.col("lines")).otherwise(0)).alias("lines_stopped"),
    )


def _build_suggestions(
    feed_stats: DataFrame, rules: tuple[Rule, ...], policy: Column
) -> DataFrame:
    return feed_stats.select(
        "feed_id",
        F.get(F.array(*map(_as_struct, rules)), "index").alias("rule"),
        policy.alias("policy"),
        "n_deliveries",
        "n_lines",
        (F.col("n_failing") / F.col("n_lines")).alias("fail_share"),
        F.when(policy == STOP, F.col("n_stopped")).otherwise(0).alias("n_would_stop"),
    )


def _has_low_stop_rate() -> Column:
    return F.col("n_stopped") <= MAX_STOP_RATE * F.col("n_deliveries")


def _count_lines_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _as_struct(rule: Rule) -> Column:
    kind, pattern = (
        ("forbid", rule.pattern) if isinstance(rule, Forbid) else ("not_empty", None)
    )
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(rule.column).alias("column_name"),
        F.lit(pattern).cast("string").alias("pattern"),
    )
