"""Validate a table, or each group within it, against an ordered list of rules.

A rule applies to a row if and only if the row passed all earlier not-empty rules. The rules can therefore
be evaluated in a single aggregation with one counter per rule instead of one pass each, and only the
counters are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.operators.joins import sparse_lookup_join
from feedgate.operators.rules import STOP, Forbid, NotEmpty, Rule, is_kept
from feedgate.operators.transforms import cap
from feedgate.sources.scratch import snapshot


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one table against a list of rules."""

    n_rows: int
    n_kept: int
    failed_rule: Rule | None = None
    n_violations: int = 0

    @property
    def passed(self) -> bool:
        return self.failed_rule is None

    def describe(self) -> str:
        if self.passed:
            return f"{self.n_kept} of {self.n_rows} rows passed"
        count_suffix = f", {self.n_violations} rows" if self.n_violations else ""
        return self.failed_rule.describe() + count_suffix


def validation_aggregate(rules: Sequence[Rule]) -> Column:
    """Build a struct aggregate with the fields ``n_kept``, ``failed_rule`` and ``n_violations``.

    ``failed_rule`` is the index of the first rule that fails validation, or null. Row caps are not applied here.
    """
    is_retained, checks = F.lit(True), []
    for index, rule in enumerate(rules):
        if isinstance(rule, Forbid):
            n_matches = F.count_if(is_retained & rule.fails())
            checks.append((n_matches > 0, index, n_matches))
            continue
        is_retained = is_retained & ~rule.fails()
        if rule.policy == STOP:
            checks.append((F.count_if(is_retained) == 0, index, F.lit(0)))
    failed_rule = F.coalesce(
        *[F.when(failed, index) for failed, index, _ in checks], F.lit(None).cast("int")
    )
    n_violations = F.coalesce(
        *[F.when(failed, count) for failed, _, count in checks], F.lit(0).cast("bigint")
    )
    return F.struct(
        F.count_if(is_retained).alias("n_kept"),
        failed_rule.alias("failed_rule"),
        n_violations.alias("n_violations"),
    )


def validate_groups(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``group_by``, ``n_rows``, ``n_kept``, ``failed_rule`` and ``n_violations``."""
    results = df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), validation_aggregate(rules).alias("_verdict")
    )
    return results.select(*group_by, "n_rows", "_verdict.*")


def violation_counts(df: DataFrame, rules: Sequence[Forbid]) -> DataFrame:
    """Count the matches of each pattern rule in a single pass, as ``(rule_no, column_name, pattern, n_rows)``."""
    counts = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.pattern).alias("pattern"),
            F.count_if(rule.fails()).alias("n_rows"),
        )
        for rule_no, rule in enumerate(rules, start=1)
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def filter_valid_rows(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Drop groups that fail validation and rows that fail a not-empty rule. Group keys must be non-null."""
    return drop_stopped_groups(df, rules, group_by).filter(is_kept(rules))


def drop_stopped_groups(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str]
) -> DataFrame:
    """Return all rows of the groups that pass validation. Group keys must be non-null."""
    failed_groups = (
        validate_groups(df, rules, group_by)
        .filter(F.col("failed_rule").isNotNull())
        .select(*group_by)
    )
    return sparse_lookup_join(df, failed_groups, group_by, "left_anti").select(
        *map(column, df.columns)
    )


def failed_rule_value(values: Sequence[object]) -> Column:
    """Look up a validation result's ``failed_rule`` index in ``values``, which has one entry per rule."""
    return F.get(F.array(*[F.lit(value) for value in values]), F.col("failed_rule"))


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], order_by: Sequence[str] = ()
) -> tuple[DataFrame, ValidationResult]:
    """Apply the rules and return the remaining rows with the table's validation result.

    Without row caps this takes a single pass. A cap changes the input to later rules, so rules are evaluated
    in batches split after each cap. Capped rows are materialized, so the rows validated are the rows returned
    even when no ``order_by`` makes the selection deterministic.
    """
    n_rows = None
    for batch in _split_rules_at_caps(rules):
        result = validate_groups(df, batch).first()
        n_rows = result.n_rows if n_rows is None else n_rows
        df = df.filter(is_kept(batch))
        n_kept = result.n_kept
        if result.failed_rule is not None:
            return df, ValidationResult(
                n_rows, n_kept, batch[result.failed_rule], result.n_violations
            )
        if batch and _get_cap(batch[-1]):
            capped = snapshot(cap(df, batch[-1].cap, order_by))
            df, n_kept = capped.rows, capped.n_rows
    return df, ValidationResult(n_rows, n_kept)


def has_caps(rules: Sequence[Rule]) -> bool:
    return any(_get_cap(rule) for rule in rules)


def _get_cap(rule: Rule) -> int | None:
    return rule.cap if isinstance(rule, NotEmpty) else None


def _split_rules_at_caps(rules: Sequence[Rule]) -> list[list[Rule]]:
    batches = [[]]
    for rule in rules:
        if batches[-1] and _get_cap(batches[-1][-1]):
            batches.append([])
        batches[-1].append(rule)
    return batches
