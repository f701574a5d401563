"""Per-key running aggregates that stay parallel on skewed data.

A window function processes each key in a single task. This module range-partitions large keys into slices at
sampled boundaries, runs the window within each slice, and merges in the other slices using one partial aggregate
row per slice. The result is exact for any choice of boundaries; sampling only affects load balancing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.session import get_min_slice_rows, get_shuffle_partitions
from feedgate.sources.scratch import Snapshot, snapshot

_SAMPLES_PER_SLICE = 32
_SLICE, _CUTS = "_slice", "_cuts"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum that is 0 for an empty frame."""
    return RunningAggregate(
        value,
        lambda column: F.sum(column),
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls.

    Used in ``before`` on a struct that starts with the sort columns, it returns the previous row, like ``lag``.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum that ignores nulls.

    Used in ``after`` on a struct that starts with the sort columns, it returns the next row, like ``lead``.
    """
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame | Snapshot,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add columns that aggregate the rows with the same key strictly ``before`` or ``after`` each row.

    The ``order`` columns are sorted ascending and must uniquely identify a row within its key.
    """
    source = snapshot(rows)
    agg_specs = {name: (agg, F.asc) for name, agg in (before or {}).items()}
    agg_specs |= {name: (agg, F.desc) for name, agg in (after or {}).items()}
    boundaries = _compute_slice_boundaries(source, keys, order)
    if boundaries is None:
        return _apply_window_aggregates(
            source.rows,
            keys,
            order,
            agg_specs,
            {name: F.lit(None) for name in agg_specs},
        )

    sliced = _with_slice_id(source.rows, boundaries, keys, order)
    carryover = F.broadcast(
        _compute_slice_carryover(
            sliced.filter(F.col(_SLICE).isNotNull()), keys, agg_specs
        )
    )
    joined = sliced.join(carryover, [*keys, _SLICE], "left")
    aggregated = _apply_window_aggregates(
        joined,
        [*keys, _SLICE],
        order,
        agg_specs,
        {name: F.col(f"_carried_{name}") for name in agg_specs},
    )
    return aggregated.select(*source.rows.columns, *agg_specs)


def _preceding_window(keys: Sequence[str], order: Sequence[str], direction: Callable):
    """Build a window over all rows strictly before the current row in the given sort direction.

    To cover later rows, reverse the direction: Spark takes quadratic time for an unbounded following frame.
    """
    window = Window.partitionBy(*keys).orderBy(*[direction(name) for name in order])
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_specs: dict,
    carryover: dict,
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.merge(
                agg.aggregate(agg.value).over(
                    _preceding_window(keys, order, direction)
                ),
                carryover[name],
            )
            for name, (agg, direction) in agg_specs.items()
        }
    )


def _compute_slice_boundaries(
    source: Snapshot, keys: Sequence[str], order: Sequence[str]
) -> Snapshot | None:
    """Return sorted slice boundaries for each key larger than one slice, or None if there are no such keys.

    The target slice size scales with the rows per shuffle partition, so the sample size and the total number
    of boundaries are limited by the partition count rather than the data volume.
    """
    spark = source.rows.sparkSession
    rows_per_slice = max(
        get_min_slice_rows(spark), source.n_rows // (2 * get_shuffle_partitions(spark))
    )
    if source.n_rows <= rows_per_slice:
        return None
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = source.rows.select(*keys, F.struct(*order).alias("_point")).sample(
        fraction=stride / rows_per_slice, seed=0
    )
    ranked = sample.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_point"))
    )
    split_points = ranked.filter(F.col("_rank") % stride == 0)
    boundaries = split_points.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_point")).alias(_CUTS)
    )
    boundaries_snapshot = snapshot(boundaries, most=F.max(F.size(_CUTS)))
    return boundaries_snapshot if boundaries_snapshot.n_rows else None


def _with_slice_id(
    rows: DataFrame, boundaries: Snapshot, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice id by binary search over its key's boundaries. Unsplit keys get a null id."""
    sliced = rows.join(F.broadcast(boundaries.rows), list(keys), "left")
    sliced = sliced.withColumn(_SLICE, F.when(F.col(_CUTS).isNotNull(), 0))
    for power in reversed(range(boundaries.metrics["most"].bit_length())):
        candidate_id = F.col(_SLICE) + 2**power
        reaches_boundary = F.try_element_at(_CUTS, candidate_id) <= F.struct(*order)
        sliced = sliced.withColumn(
            _SLICE, F.when(reaches_boundary, candidate_id).otherwise(F.col(_SLICE))
        )
    return sliced.drop(_CUTS)


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], agg_specs: dict
) -> DataFrame:
    """For each slice, aggregate the preceding or following slices of the same key.

    The result has at most two rows per slice boundary.
    """
    partial_aggs = sliced.groupBy(*keys, _SLICE).agg(
        *[
            agg.aggregate(agg.value).alias(f"_own_{name}")
            for name, (agg, _) in agg_specs.items()
        ]
    )
    carryover_cols = [
        agg.aggregate(F.col(f"_own_{name}"))
        .over(_preceding_window(keys, [_SLICE], direction))
        .alias(f"_carried_{name}")
        for name, (agg, direction) in agg_specs.items()
    ]
    return partial_aggs.select(*keys, _SLICE, *carryover_cols)
