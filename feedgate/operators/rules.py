"""Validation rules. Rules run in order, and each applies only to the rows retained by earlier rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import InvalidLoad
from feedgate.functions import names
from feedgate.functions.text import contains_pattern

STOP, SKIP = "stop", "skip"


@dataclass(frozen=True)
class NotEmpty:
    """Drops rows where ``column`` is null. Empty and whitespace-only strings are retained.

    The ``stop`` policy fails the load if no rows remain; ``skip`` never fails it. ``cap`` limits the number
    of retained rows, for trial loads. Rows dropped by later rules are not replaced.
    """

    column: str
    policy: str = SKIP
    cap: int | None = None

    def __post_init__(self) -> None:
        if self.policy not in (STOP, SKIP):
            raise InvalidLoad(f"Unknown policy {self.policy!r}; use {STOP} or {SKIP}")
        if self.cap is not None and (type(self.cap) is not int or self.cap < 1):
            raise InvalidLoad(
                f"A cap must be a positive whole number, not {self.cap!r}"
            )

    def fails(self) -> Column:
        return names.column(self.column).isNull()

    def describe(self) -> str:
        return f"no row left after the not-empty rule on {self.column}"


@dataclass(frozen=True)
class Forbid:
    """Fails the load if the Java regular expression ``pattern`` is found in ``column`` of any row."""

    column: str
    pattern: str

    def __post_init__(self) -> None:
        if not isinstance(self.pattern, str):
            raise InvalidLoad(f"The rule on {self.column} needs a pattern")

    def fails(self) -> Column:
        """Return a predicate for rows that match the pattern. Null values never match."""
        value = names.column(self.column)
        return value.isNotNull() & contains_pattern(value.cast("string"), self.pattern)

    def describe(self) -> str:
        return f"forbidden pattern {self.pattern!r} in {self.column}"


Rule = NotEmpty | Forbid


def is_kept(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass all not-empty rules."""
    return reduce(
        and_,
        [~rule.fails() for rule in rules if isinstance(rule, NotEmpty)],
        F.lit(True),
    )


def has_forbidden(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that match any forbidden pattern."""
    return reduce(
        or_, [rule.fails() for rule in rules if isinstance(rule, Forbid)], F.lit(False)
    )


def is_violating(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass all not-empty rules but match a forbidden pattern."""
    return is_kept(rules) & has_forbidden(rules)


def is_clean(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass every rule."""
    return is_kept(rules) & ~has_forbidden(rules)


def find_invalid_patterns(spark: SparkSession, patterns: Iterable[str]) -> set[str]:
    """Return the patterns that Spark cannot compile.

    Patterns are compiled on the JVM because Spark uses Java regex syntax, which differs from Python's.
    """
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    invalid = set()
    for pattern in set(patterns):
        try:
            compile_pattern(pattern)
        except IllegalArgumentException:
            invalid.add(pattern)
    return invalid
