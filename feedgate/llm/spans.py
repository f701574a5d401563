"""Locate and replace regex matches using only Spark SQL functions.

Spark returns the matches and the gaps between them, but not their offsets. These are derived from prefix sums of the
lengths, so the cost stays near linear even for long texts with many matches. Offsets are zero-based, in code points.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Match(NamedTuple):
    """A regex match, its offsets, and the text between it and the adjacent matches."""

    value: Column
    start: Column
    end: Column
    before: Column
    after: Column


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), fn)[0]


def map_matches(text: Column, pattern: str, fn: Callable[[Match], Column]) -> Column:
    """Apply ``fn`` to each leftmost, non-overlapping match and return an array. Matches must not be empty."""

    def map_with_offsets(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: fn(
                Match(values[i], end - F.length(values[i]), end, gaps[i], gaps[i + 1])
            ),
        )

    def split_and_map(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: map_with_offsets(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_map)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride at each step. ``combine`` must have 0 as its identity."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with its ``placeholder``, merging overlaps. ``spans`` must be sorted."""

    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to avoid losing a U+FEFF that is part of the text.
            encoded = F.substr(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def concat_segments(max_ends: Column) -> Column:
            segments = F.transform(
                inputs["spans"],
                lambda span, i: F.when(
                    span["start"] >= max_ends[i],
                    F.concat(slice_text(max_ends[i], span["start"]), placeholder(span)),
                ),
            )
            return F.concat(
                F.array_join(segments, ""),
                slice_text(F.element_at(max_ends, -1), F.length(text)),
            )

        return let(
            prefix_scan(F.array_prepend(inputs["spans"]["end"], 0), F.greatest),
            concat_segments,
        )

    # UTF-32 is fixed-width, so a substring can be located without scanning the preceding characters.
    return let(
        F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans")),
        rebuild_text,
    )
