"""Table-driven validation rules, grouped into named, ordered sets and assigned to feeds.

Rules are evaluated as data: each set is aggregated into one row and joined to the lines it validates. The table can
therefore hold any number of rules, and each line is validated only against its own set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.text import REGEX_SYNTAX
from feedgate.operators.joins import lookup_join, sparse_lookup_join
from feedgate.operators.rules import STOP
from feedgate.sources.feed_targets import FeedTargets
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import checkpoint, output_folder, snapshot
from feedgate.sources.tables import CONTACT_FIELDS, read_table

# Target size of the rule table batch sent to the tasks for each pass over the lines.
_BYTES_PER_PASS = 2**18


def is_valid_rule() -> Column:
    """Check that a rule has a known kind and column and, for forbid rules, a pattern that compiles."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern")
    )
    is_supported = (F.col("kind") == "not_empty") | (
        (F.col("kind") == "forbid") & compiled.isNotNull()
    )
    return F.col("column_name").isin(*CONTACT_FIELDS) & is_supported


def build_rule_set_table(check_rules: DataFrame) -> DataFrame:
    """Aggregate the rules into one row per ``rule_set`` for use by ``validate_lines``.

    For each contact field, ``drops`` holds the first rule that drops lines missing it, and ``stops`` the first stop
    rule at or after that rule. ``required`` is a bitmask of the required fields, and ``forbids`` lists the patterns.
    """
    rules = check_rules.withColumn("kind", F.when(is_valid_rule(), F.col("kind")))
    rule_id = F.col("rule_id")
    not_empty = F.col("kind") == "not_empty"
    field_index = (
        F.array_position(F.lit(list(CONTACT_FIELDS)), F.col("column_name"))
        .cast("int")
        .alias("field")
    )
    forbid_rule = F.struct(
        "rule_id",
        field_index,
        "pattern",
        F.col("pattern").rlike(REGEX_SYNTAX).alias("is_regex"),
    )
    drop_ids = [
        F.min(F.when(not_empty & (F.col("column_name") == name), rule_id))
        for name in CONTACT_FIELDS
    ]
    rule_sets = rules.groupBy("rule_set").agg(
        F.array(*drop_ids).alias("drops"),
        F.collect_list(F.when(not_empty & (F.col("policy") == STOP), rule_id)).alias(
            "stop_rules"
        ),
        F.collect_list(F.when(F.col("kind") == "forbid", forbid_rule)).alias("forbids"),
    )
    stop_ids = F.transform(
        "drops",
        lambda drop_id: F.array_min(
            F.filter("stop_rules", lambda stop_id: stop_id >= drop_id)
        ),
    )
    required_mask = _to_bitmask(
        [F.col("drops")[index].isNotNull() for index in range(len(CONTACT_FIELDS))]
    )
    return rule_sets.select(
        "rule_set",
        "drops",
        stop_ids.alias("stops"),
        required_mask.alias("required"),
        "forbids",
    )


def missing_fields_mask() -> Column:
    """Return a bitmask of the contact fields that are null in a line."""
    return _to_bitmask([F.col(name).isNull() for name in CONTACT_FIELDS])


def validate_lines(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Validate ``lines`` joined to the output of ``build_rule_set_table``; null rule columns mean no rules apply.

    Lines are counted by group and ``missing`` bitmask, which together determine whether a rule drops them.
    """

    def first_rule_id(ids_col: str) -> Column:
        return F.least(
            *[
                F.when(F.col(name).isNull(), F.col(ids_col)[i])
                for i, name in enumerate(CONTACT_FIELDS)
            ]
        )

    def matches_pattern(rule: Column) -> Column:
        value = F.elt(rule.field, *CONTACT_FIELDS)
        return F.when(rule.is_regex, F.rlike(value, rule.pattern)).otherwise(
            F.contains(value, rule.pattern)
        )

    null_checks = [
        first_rule_id("drops").alias("dropped_by"),
        first_rule_id("stops").alias("stopped_by"),
    ]
    matched_by = F.array_min(F.filter("forbids", matches_pattern)["rule_id"]).alias(
        "matched_by"
    )
    flagged = lines.select(
        *group_cols, missing_fields_mask().alias("missing"), *null_checks, matched_by
    )
    grouped = flagged.groupBy(*group_cols, "missing", "dropped_by", "stopped_by")
    return grouped.agg(F.count("*").alias("n"), F.min("matched_by").alias("matched_by"))


def summarize_validation(validated: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``validate_lines`` output into each group's ``n_rows``, ``n_kept`` and ``failed_rule_id``, if any."""
    is_kept = F.col("dropped_by").isNull()
    forbid_rule_id = F.min(
        F.when(
            is_kept | (F.col("matched_by") < F.col("dropped_by")), F.col("matched_by")
        )
    )
    stop_rule_id = F.when(F.count("stopped_by") == F.count("*"), F.max("stopped_by"))
    return validated.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_kept, F.col("n")).otherwise(0)).alias("n_kept"),
        F.least(forbid_rule_id, stop_rule_id).alias("failed_rule_id"),
    )


def load_by_feed_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivery using its feed's rule set and report the outcome.

    A stopped delivery writes nothing and does not affect the others. A feed without known rules loads all its lines.
    """
    lines = read_table(spark, data_dir, "contact_rows")
    delivery_key = ["feed_id", "delivery_id"]
    assignments = (
        read_table(spark, data_dir, "feed_specs").select("feed_id", "rule_set").dropna()
    )
    assigned = lookup_join(
        lines.select(*delivery_key, *CONTACT_FIELDS), assignments, ["feed_id"], "left"
    )
    with_rules = lookup_join(
        assigned,
        build_rule_set_table(read_table(spark, data_dir, "check_rules")),
        ["rule_set"],
        "left",
    )
    validated = checkpoint(validate_lines(with_rules, delivery_key))
    outcomes = summarize_validation(validated, delivery_key)

    is_loaded = F.col("failed_rule_id").isNull()
    rejected = validated.join(outcomes, delivery_key).filter(
        ~is_loaded | F.col("dropped_by").isNotNull()
    )
    join_key = [*delivery_key, "missing"]
    with_mask = lines.withColumn("missing", missing_fields_mask())
    rejected_keys = snapshot(rejected.select(*join_key, F.col("n").alias("n_rows")))
    valid_lines = sparse_lookup_join(
        with_mask, rejected_keys, join_key, "left_anti", sizes=rejected_keys.rows
    ).select(*lines.columns)
    FeedTargets(
        join_uri(output_folder(spark, output, "feed-rules"), "targets")
    ).replace(valid_lines)

    return outcomes.select(
        *delivery_key,
        "n_rows",
        F.when(is_loaded, "loaded").otherwise("stopped").alias("outcome"),
        "failed_rule_id",
        F.when(is_loaded, F.col("n_kept")).otherwise(0).alias("n_written"),
    )


def rule_set_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule set on all past deliveries, reporting what it would have stopped, dropped and written."""
    rule_sets = snapshot(
        build_rule_set_table(read_table(spark, data_dir, "check_rules"))
    )
    lines = read_table(spark, data_dir, "contact_rows")
    group_cols = ["rule_set", "delivery_id"]
    n_passes = rule_sets.n_bytes // _BYTES_PER_PASS + 1
    # Seed a placeholder row per rule set so that it is reported even if there are no deliveries.
    results = rule_sets.rows.select("rule_set")
    for pass_index in range(n_passes):
        batch = rule_sets.rows.filter(
            F.pmod(F.xxhash64("rule_set"), n_passes) == pass_index
        )
        with_rules = lines.withColumn(
            "sets", batch.agg(F.collect_list(F.struct("*"))).scalar()
        )
        validated = validate_lines(
            with_rules.select("delivery_id", *CONTACT_FIELDS, F.inline("sets")),
            group_cols,
        )
        results = results.unionByName(
            summarize_validation(validated, group_cols), allowMissingColumns=True
        )

    is_stopped = F.col("failed_rule_id").isNotNull()
    is_loaded = F.col("delivery_id").isNotNull() & ~is_stopped
    return results.groupBy("rule_set").agg(
        F.count_if(is_loaded).alias("n_loaded"),
        F.count_if(is_stopped).alias("n_stopped"),
        F.sum(F.when(is_loaded, F.col("n_kept")).otherwise(0)).alias("rows_written"),
        F.sum(F.when(is_loaded, F.col("n_rows") - F.col("n_kept")).otherwise(0)).alias(
            "rows_dropped"
        ),
        F.sum(F.when(is_stopped, F.col("n_rows")).otherwise(0)).alias("rows_blocked"),
    )


def _to_bitmask(flags: Sequence[Column]) -> Column:
    return reduce(
        add, [F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)]
    )
