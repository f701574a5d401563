"""Row filters and the transforms that a load applies after validation.

A transform is any function from DataFrame to DataFrame; ``Cast`` and ``Concat`` are the two
available in a JSON job description.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.functions.text import contains_pattern

Transform = Callable[[DataFrame], DataFrame]


def drop_nulls(rows: DataFrame, column_name: str) -> DataFrame:
    """Drop rows where the column is null. Empty and blank strings are kept."""
    return rows.filter(column(column_name).isNotNull())


def filter_by_regex(rows: DataFrame, column_name: str, pattern: str) -> DataFrame:
    """Return rows where the regular expression matches anywhere in the column value."""
    return rows.filter(contains_pattern(column(column_name), pattern))


def cap(rows: DataFrame, max_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``max_rows`` rows in ascending ``order_by`` order, or arbitrary rows if it is empty."""
    return (rows.orderBy(*map(column, order_by)) if order_by else rows).limit(max_rows)


@dataclass(frozen=True)
class Cast:
    """Cast columns in place. Values that cannot be cast become null, regardless of the session's ANSI mode."""

    columns: Sequence[str]
    to: str = "string"

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: column(name).try_cast(self.to) for name in self.columns}
        )


@dataclass(frozen=True)
class Concat:
    """Concatenate columns into the column ``name`` without a separator. The result is null if any input is null."""

    name: str
    columns: Sequence[str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.name, F.concat(*[column(name).cast("string") for name in self.columns])
        )
