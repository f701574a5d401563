"""Split a database table into range partitions with equal row counts for balanced parallel JDBC reads.

Partition bounds are quantiles computed by the database under its own collation, so outliers, gaps and string keys
do not cause skew. When many rows share a value, the next key column is used as a tiebreaker.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from feedgate.errors import InvalidLoad
from feedgate.sources.connections import Connection, TableColumn

# Sortable java.sql.Types codes, in descending order of typical column cardinality.
_INTEGER_TYPES = (-5, 4)
_TEMPORAL_AND_FRACTIONAL_TYPES = (93, 91, 2, 3, 6, 7, 8)
_STRING_TYPES = (1, 12, -15, -9)
_SMALL_INTEGER_TYPES = (5, -6)
_CLOB = 2005

_MAX_KEY_COLUMNS = 4
# Probe more quantiles than there are ranges to detect frequent values that would skew a range.
_PROBES_PER_RANGE = 4
_MAX_BOUND_LENGTH = 200
# Databases parse backslashes and control characters in literals differently, so truncate bounds at the first one.
_UNSAFE_IN_BOUND = re.compile(r"[\\\x00-\x1f].*", re.DOTALL)

Bound = tuple[str | None, ...]


class _SplitKey(NamedTuple):
    sql: str
    is_nullable: bool


def build_range_predicates(
    connection: Connection, table: str, split_by: Sequence[str], n_ranges: int
) -> list[str]:
    """Build up to ``n_ranges`` predicates such that every possible row matches exactly one.

    If ``split_by`` is empty, use the primary key, falling back to the columns likely to have the highest cardinality.
    Return an empty list if the table has too few rows or no sortable column.
    """
    keys = _keys(connection, table, split_by)
    n_rows = connection.count(table) if keys and n_ranges > 1 else 0
    if n_rows < 2:
        return []
    n_probes = n_ranges * _PROBES_PER_RANGE
    ranks = [n_rows * i // n_probes + 1 for i in range(n_probes)]
    for n_keys in range(1, len(keys) + 1):
        quantiles = _fetch_bounds_at_ranks(
            connection, table, keys[:n_keys], sorted(set(ranks))
        )
        if all(lower != upper for lower, upper in pairwise(quantiles.values())):
            break
    bounds = dict.fromkeys(
        quantiles.get(rank)
        for rank in ranks[_PROBES_PER_RANGE::_PROBES_PER_RANGE]
        if rank > 1
    )
    less_than = [_less_than_predicate(keys, bound) for bound in bounds if bound]
    # Excluding all earlier ranges keeps them disjoint even if the database sorts and compares by different rules.
    ranges = [
        [*less_than[i : i + 1], *[f"NOT {prev}" for prev in less_than[:i]]]
        for i in range(len(less_than) + 1)
    ]
    return [" AND ".join(conditions) for conditions in ranges] if less_than else []


def _keys(
    connection: Connection, table: str, split_by: Sequence[str]
) -> list[_SplitKey]:
    # Spark stores strings in Derby as CLOB, which is not sortable without a cast.
    type_groups = [
        _INTEGER_TYPES,
        _TEMPORAL_AND_FRACTIONAL_TYPES,
        _STRING_TYPES,
        (_CLOB,) * (connection.vendor == "derby"),
        _SMALL_INTEGER_TYPES,
    ]
    columns = connection.columns(table)
    sortable = {
        column.name.lower(): column
        for codes in type_groups
        for column in columns
        if column.type_code in codes
    }
    if invalid_names := [name for name in split_by if name.lower() not in sortable]:
        raise InvalidLoad(
            f"{table} has no ordered column {', '.join(invalid_names)} to split by"
        )
    primary_key = [
        name
        for name in map(str.lower, connection.primary_key(table))
        if name in sortable
    ]
    key_names = (
        split_by or list(dict.fromkeys([*primary_key, *sortable]))[:_MAX_KEY_COLUMNS]
    )
    return [_build_split_key(connection, sortable[name.lower()]) for name in key_names]


def _build_split_key(connection: Connection, column: TableColumn) -> _SplitKey:
    name = connection.identifier(column.name)
    return _SplitKey(
        (
            f"CAST({name} AS VARCHAR({_MAX_BOUND_LENGTH}))"
            if column.type_code == _CLOB
            else name
        ),
        column.is_nullable,
    )


def _fetch_bounds_at_ranks(
    connection: Connection, table: str, keys: list[_SplitKey], ranks: list[int]
) -> dict[int, Bound]:
    """Fetch the key values at the given row numbers as SQL literals, sorting nulls first."""
    aliases = ", ".join(f"k{i}" for i in range(len(keys)))
    select_list = ", ".join(f"{key.sql} AS k{i}" for i, key in enumerate(keys))
    order_by = ", ".join(
        f"CASE WHEN {sql} IS NULL THEN 0 ELSE 1 END, {sql}" if nullable else sql
        for sql, nullable in keys
    )
    if connection.vendor == "derby":
        # Derby's ROW_NUMBER does not support ORDER BY, and a subquery is only sorted if it has an OFFSET.
        sorted_query = (
            f"SELECT {select_list} FROM {table} ORDER BY {order_by} OFFSET 0 ROWS"
        )
        ranked_query = f"SELECT ROW_NUMBER() OVER () AS place, {aliases} FROM ({sorted_query}) in_order"
    else:
        ranked_query = f"SELECT ROW_NUMBER() OVER (ORDER BY {order_by}) AS place, {select_list} FROM {table}"
    rows = connection.rows(
        f"SELECT * FROM ({ranked_query}) numbered WHERE place IN ({', '.join(map(str, ranks))})"
    )
    return dict(
        sorted(
            (int(rank), tuple(_to_sql_literal(connection, value) for value in key))
            for rank, *key in rows
        )
    )


def _to_sql_literal(connection: Connection, value: object) -> str | None:
    """Convert a bound value to a SQL literal. Truncation is safe because any value near the quantile works."""
    if value is None or isinstance(value, float) and not math.isfinite(value):
        return None
    return connection.literal(
        _UNSAFE_IN_BOUND.sub("", value[:_MAX_BOUND_LENGTH])
        if isinstance(value, str)
        else value
    )


def _less_than_predicate(keys: Sequence[_SplitKey], bound: Bound) -> str:
    """Build a predicate for rows sorting before ``bound``. It is never null, so its negation matches all others."""
    (sql, is_nullable), value = keys[0], bound[0]
    if value is None:
        less, equal = "1 = 0", f"{sql} IS NULL"
    else:
        less = f"{sql} IS NULL OR " * is_nullable + f"{sql} < {value}"
        equal = f"{sql} = {value}"
    return (
        f"({less} OR {equal} AND {_less_than_predicate(keys[1:], bound[1:])})"
        if bound[1:]
        else f"({less})"
    )
