"""Run a validated load: read, profile, apply rules, transform, write, and publish an audit log.

A load scans its source twice, once to validate and once to write. It shuffles only aggregate counts and, at
most, the rows of failed groups. Nothing is written until every rule has passed, so a load that fails validation
leaves the existing target unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations, product

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.errors import (
    DestinationsFailed,
    InvalidLoad,
    LoadStopped,
    MalformedSource,
    TargetExists,
)
from feedgate.functions.names import column
from feedgate.operators import gate
from feedgate.operators.gate import ValidationResult
from feedgate.operators.joins import sparse_lookup_join
from feedgate.operators.rules import Forbid, Rule, find_invalid_patterns, is_kept
from feedgate.operators.transforms import Transform
from feedgate.plans.audit import ERROR, AuditLog, AuditTrail
from feedgate.plans.rejects import Rejects
from feedgate.sources import filesystem
from feedgate.sources.csv_grammar import MALFORMED
from feedgate.sources.databases import DatabaseSource, DatabaseTarget
from feedgate.sources.files import CombinedSource, FileSource, FileTarget
from feedgate.sources.scratch import measure_without_storing, snapshot

Source = FileSource | CombinedSource | DatabaseSource
Target = FileTarget | DatabaseTarget

_GROUP_COLUMN = "_feedgate_group"


@dataclass(frozen=True)
class Load:
    """Configuration for a load.

    With ``judge_by``, such as a delivery id, each group is validated independently: a failed group is skipped
    and recorded in the audit log, and the others still load. ``order_by`` determines which rows a cap keeps.
    The targets in ``also_to`` receive exactly the same rows as ``target``. With ``rejects``, malformed CSV records
    are quarantined up to a threshold instead of failing the load, at the cost of an extra source scan.
    """

    name: str
    source: Source
    target: Target
    rules: Sequence[Rule] = ()
    transforms: Sequence[Transform] = ()
    audit: AuditLog | None = None
    judge_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    also_to: Sequence[Target] = ()
    rejects: Rejects | None = None

    def __post_init__(self) -> None:
        if self.rejects and isinstance(self.source, DatabaseSource):
            raise InvalidLoad("A database table has no malformed records to set aside")
        if self.judge_by and gate.has_caps(self.rules):
            raise InvalidLoad(
                "Caps apply to a whole source and cannot be combined with judge_by"
            )

    @property
    def targets(self) -> tuple[Target, ...]:
        return (self.target, *self.also_to)


@dataclass(frozen=True)
class LoadResult:
    """Metrics for a completed load. ``schema`` is the output schema."""

    run_id: str
    rows_read: int
    rows_written: int
    groups_stopped: int
    schema: StructType
    records_rejected: int = 0


def run_load(spark: SparkSession, load: Load, run_id: str | None = None) -> LoadResult:
    """Run ``load``. Exceptions propagate after the audit log is published, unless the log itself caused them.

    Raises ``InvalidLoad`` or ``TargetExists`` before any rows are read, ``MalformedSource`` for malformed CSV records,
    ``LoadStopped`` when a rule aborts the whole load, and ``DestinationsFailed`` if any of multiple targets fail.
    """
    _check_audit_log(spark, load)
    secrets = [
        secret
        for endpoint in (load.source, *load.targets)
        for secret in endpoint.secrets
    ]
    secrets += load.rejects.access.values() if load.rejects else ()
    with AuditTrail(spark, load.name, load.audit, secrets, run_id) as trail:
        _check_targets(spark, load)
        _check_rejects(spark, load)
        try:
            rows, parse_results = (
                load.source.sift(spark)
                if load.rejects
                else (load.source.read(spark), None)
            )
            _check_columns(rows, load)
            n_rejected = (
                _set_aside(parse_results, load.rejects, trail) if load.rejects else 0
            )
            result = (_run_with_rules if load.rules else _run_copy)(rows, load, trail)
            return replace(result, records_rejected=n_rejected)
        except Exception as error:
            is_malformed = MALFORMED in str(error) and not isinstance(
                load.source, DatabaseSource
            )
            if is_malformed and (
                parse_errors := _summarize_malformed(
                    load.source.malformed_records(spark)
                )
            ):
                _fail_on_malformed(trail, parse_errors)
            raise


def roll_back(spark: SparkSession, load: Load, run_id: str | None = None) -> int:
    """Roll back the latest complete or partial overwrite of each target and return the number of targets changed.

    The source is not read. A load that aborted before writing all its rows replaced nothing and is ignored. With
    ``run_id``, a directory is rolled back only if that run replaced it, which makes the call idempotent. Raises
    ``NoEarlierVersion`` if there is no version to restore. All outcomes are recorded in the audit log.
    """
    _check_audit_log(spark, load)
    secrets = [secret for target in load.targets for secret in target.secrets]
    n_changed = 0
    with AuditTrail(spark, load.name, load.audit, secrets) as trail:
        for target in load.targets:
            has_changed = target.roll_back(spark, run_id)
            outcome = (
                "Previous version brought back"
                if has_changed
                else "Nothing left to undo"
            )
            trail.record("roll_back", f"{outcome}: {target.describe()}", scope=run_id)
            n_changed += has_changed
    return n_changed


def run_and_read_targets(spark: SparkSession, load: Load) -> list[DataFrame]:
    """Run ``load`` and read back each target, or return empty DataFrames if a rule aborted the load."""
    try:
        schema = run_load(spark, load).schema
    except LoadStopped:
        return [_apply_transforms(load.source.read(spark), load).limit(0)] * len(
            load.targets
        )
    return [target.read(spark, schema) for target in load.targets]


def run_and_read_first_target(spark: SparkSession, load: Load) -> DataFrame:
    """Run ``load`` and read back its first target, or return an empty DataFrame if a rule aborted the load."""
    return run_and_read_targets(spark, load)[0]


def _summarize_malformed(malformed: DataFrame) -> list[tuple[str, int, str]]:
    """Return each error type with its record count and a sample file. There are few types, so collecting is safe."""
    return sorted(
        map(
            tuple,
            malformed.groupBy("problem").agg(F.count("*"), F.min("file")).collect(),
        )
    )


def _fail_on_malformed(
    trail: AuditTrail, parse_errors: list[tuple[str, int, str]]
) -> None:
    error = MalformedSource(sum(n for _, n, _ in parse_errors), parse_errors)
    trail.record_error(str(error), num_rows=error.n_records)
    raise error from None


def _set_aside(parse_results: DataFrame, rejects: Rejects, trail: AuditTrail) -> int:
    """Quarantine malformed records and return their count. Raise if a threshold is exceeded or an error is fatal."""
    counts = rejects.store(parse_results, trail.run_id)
    message = f"Malformed records set aside: {counts.n_rejected} of {counts.n_records}, at {rejects.uri}"
    trail.record("sift", message, num_rows=counts.n_rejected)
    if not rejects.bears(counts):
        _fail_on_malformed(
            trail,
            _summarize_malformed(
                rejects.read(parse_results.sparkSession, trail.run_id)
            ),
        )
    return counts.n_rejected


def _run_copy(rows: DataFrame, load: Load, trail: AuditTrail) -> LoadResult:
    """Run a load without rules. No validation pass is needed, so rows are read once and counted during the write."""
    output = _apply_transforms(rows, load)
    n_rows, errors = _write(output, load.targets, trail.run_id)
    _record_profile(trail, load, n_rows, len(rows.columns))
    _record_writes(trail, load.targets, n_rows, errors)
    return LoadResult(trail.run_id, n_rows, n_rows, 0, output.schema)


def _run_with_rules(rows: DataFrame, load: Load, trail: AuditTrail) -> LoadResult:
    if load.source.can_change_while_read:
        rows = snapshot(rows).rows
    validate = _validate_groups if load.judge_by else _validate_source
    valid_rows, n_rows, n_failed_groups = validate(rows, load, trail)
    output = _apply_transforms(valid_rows, load)
    # A row cap may select different rows each time it is evaluated.
    is_deterministic = load.source.can_change_while_read and not gate.has_caps(
        load.rules
    )
    n_written, errors = _write(output, load.targets, trail.run_id, is_deterministic)
    _record_writes(trail, load.targets, n_written, errors)
    return LoadResult(trail.run_id, n_rows, n_written, n_failed_groups, output.schema)


def _write(
    rows: DataFrame,
    targets: Sequence[Target],
    run_id: str,
    is_deterministic: bool = False,
) -> tuple[int, dict[int, Exception]]:
    """Write to all targets and return the row count and any errors, keyed by target number.

    With multiple targets, rows are materialized once and every write is attempted. A database write requires rows
    known to evaluate without errors. Deterministic output from a source snapshot only needs a dry run for that,
    not a second snapshot.
    """
    if len(targets) == 1:
        use_dry_run = is_deterministic and isinstance(targets[0], DatabaseTarget)
        return (
            targets[0].write(
                measure_without_storing(rows) if use_dry_run else rows, run_id
            ),
            {},
        )
    materialized, errors = snapshot(rows), {}
    for target_number, target in enumerate(targets, start=1):
        try:
            target.write(
                (
                    materialized
                    if isinstance(target, DatabaseTarget)
                    else materialized.rows
                ),
                run_id,
            )
        except Exception as error:
            errors[target_number] = error
    return materialized.n_rows, errors


def _record_writes(
    trail: AuditTrail,
    targets: Sequence[Target],
    n_rows: int,
    errors: dict[int, Exception],
) -> None:
    for target_number, target in enumerate(targets, start=1):
        scope = f"destination {target_number}" if len(targets) > 1 else None
        if target_number in errors:
            trail.record(
                "write",
                f"Target not written: {target.describe()}: {errors[target_number]}",
                ERROR,
                scope=scope,
            )
        else:
            trail.record(
                "write",
                f"Target written: {target.describe()}",
                num_rows=n_rows,
                scope=scope,
            )
    if errors:
        raise DestinationsFailed(errors)


def _validate_source(
    rows: DataFrame, load: Load, trail: AuditTrail
) -> tuple[DataFrame, int, int]:
    valid_rows, result = gate.apply_rules(rows, load.rules, load.order_by)
    _record_profile(trail, load, result.n_rows, len(rows.columns))
    trail.record(
        "validate",
        f"Rules applied: {result.n_kept} rows remain",
        num_rows=result.n_kept,
    )
    if not result.passed:
        _fail_on_rule_violation(trail, result)
    return valid_rows, result.n_rows, 0


def _fail_on_rule_violation(trail: AuditTrail, result: ValidationResult) -> None:
    trail.record_error(
        result.describe(),
        num_rows=result.n_violations,
        failed_column=result.failed_rule.column,
    )
    raise LoadStopped(result)


def _validate_groups(
    rows: DataFrame, load: Load, trail: AuditTrail
) -> tuple[DataFrame, int, int]:
    # A struct join key is null-safe in its fields, so rows with a null group id are validated as their own group.
    keyed_rows = rows.withColumn(_GROUP_COLUMN, F.struct(*map(column, load.judge_by)))
    has_failed = F.col("failed_rule").isNotNull()
    group_results = snapshot(
        gate.validate_groups(keyed_rows, load.rules, [_GROUP_COLUMN]),
        read=F.zeroifnull(F.sum("n_rows")),
        kept=F.zeroifnull(F.sum(F.when(~has_failed, F.col("n_kept")))),
        stopped=F.count("failed_rule"),
    )
    n_rows, n_valid, n_failed_groups = (
        group_results.metrics[name] for name in ("read", "kept", "stopped")
    )
    failed_groups = group_results.rows.filter(has_failed)

    _record_profile(trail, load, n_rows, len(rows.columns))
    trail.record(
        "validate",
        f"Rules applied: {n_failed_groups} of {group_results.n_rows} groups stopped",
        num_rows=n_valid,
    )
    trail.attach_errors(
        failed_groups.select(
            F.to_json(_GROUP_COLUMN).alias("scope"),
            F.col("n_violations").alias("num_rows"),
            gate.failed_rule_value([rule.column for rule in load.rules]).alias(
                "failed_column"
            ),
            gate.failed_rule_value(
                [f"Stopped: {rule.describe()}" for rule in load.rules]
            ).alias("log_message"),
        )
    )
    valid_rows = keyed_rows.filter(is_kept(load.rules))
    if n_failed_groups:
        valid_rows = sparse_lookup_join(
            valid_rows,
            failed_groups.select(_GROUP_COLUMN),
            [_GROUP_COLUMN],
            "left_anti",
            sizes=failed_groups,
        )
    return valid_rows.drop(_GROUP_COLUMN), n_rows, n_failed_groups


def _record_profile(trail: AuditTrail, load: Load, n_rows: int, n_columns: int) -> None:
    message = (
        f"Source read: {load.source.describe()}, {n_rows} rows, {n_columns} columns"
    )
    trail.record("profile", message, num_rows=n_rows, num_cols=n_columns)


def _apply_transforms(rows: DataFrame, load: Load) -> DataFrame:
    return reduce(DataFrame.transform, load.transforms, rows)


def _check_audit_log(spark: SparkSession, load: Load) -> None:
    """Validate the audit log's time zone and check that its path does not overlap a source or target.

    A misconfigured log cannot be written, so these errors are not audited.
    """
    if load.audit is None:
        return
    for role, endpoints in [("source", load.source.parts), ("target", load.targets)]:
        uris = [
            endpoint.uri
            for endpoint in endpoints
            if isinstance(endpoint, FileSource | FileTarget)
        ]
        if any(filesystem.overlaps(spark, load.audit.uri, uri) for uri in uris):
            raise InvalidLoad(f"The audit log must be stored apart from the {role}")
    load.audit.check_zone(spark)


def _check_rejects(spark: SparkSession, load: Load) -> None:
    endpoints = [*load.source.parts, *load.targets, load.audit] if load.rejects else []
    uris = [
        endpoint.uri
        for endpoint in endpoints
        if isinstance(endpoint, FileSource | FileTarget | AuditLog)
    ]
    if any(filesystem.overlaps(spark, load.rejects.uri, uri) for uri in uris):
        raise InvalidLoad(
            "Rejected records must be stored apart from the source, the targets and the audit log"
        )


def _check_targets(spark: SparkSession, load: Load) -> None:
    """Reject targets that overlap a source or another target, since an overwrite would destroy that data."""
    if any(
        _targets_overlap(spark, *pair)
        for pair in product(load.targets, load.source.parts)
    ):
        raise InvalidLoad(
            "A target is the source table, equals or contains the source, or lies in it"
        )
    if any(_targets_overlap(spark, *pair) for pair in combinations(load.targets, 2)):
        raise InvalidLoad("Two destinations are the same, or one contains the other")
    for target in load.targets:
        # Fail fast: the write would also raise, but only after a wasted source scan.
        if target.mode == "errorifexists" and target.exists(spark):
            raise TargetExists(f"The target exists: {target.describe()}")


def _targets_overlap(
    spark: SparkSession, target: Target, other: Source | Target
) -> bool:
    if isinstance(other, DatabaseSource | DatabaseTarget):
        return isinstance(target, DatabaseTarget) and target.is_same_table(other)
    return isinstance(target, FileTarget) and filesystem.overlaps(
        spark, target.uri, other.uri
    )


def _check_columns(rows: DataFrame, load: Load) -> None:
    """Validate column names, types and regex patterns without scanning the data."""
    invalid_patterns = find_invalid_patterns(
        rows.sparkSession,
        [rule.pattern for rule in load.rules if isinstance(rule, Forbid)],
    )
    if invalid_patterns:
        raise InvalidLoad(f"Invalid regular expressions: {sorted(invalid_patterns)}")
    try:
        rows.select(
            *[
                column(name)
                for name in (
                    *[rule.column for rule in load.rules],
                    *load.judge_by,
                    *load.order_by,
                )
            ]
        )
        _apply_transforms(rows, load)
    except (AnalysisException, ParseException) as error:
        raise InvalidLoad(
            f"The rules or transforms do not fit the source: {error.getMessage()}"
        ) from error
