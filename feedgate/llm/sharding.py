"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every dimension, so each shard covers a narrow range of each column
and a filter on any one of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedgate.functions.names import column
from feedgate.llm.runtime import make_batch_udf, unique_column_name
from feedgate.operators.running import with_running_aggregates, total
from feedgate.session import get_shuffle_partitions
from feedgate.sources.scratch import checkpoint, snapshot

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = (),
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the consecutive row index within the shard.

    Each dimension is binned into ``2**bits`` quantile cells of roughly equal row count, with nulls in the lowest.
    Shard sizes differ by at most one row, regardless of skew. Rows in the same cell are ordered by ``tie_breakers``,
    and duplicate rows get consecutive positions. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs a shard and a dimension, and at most 63 bits over all dimensions"
        )

    def compute_curve_index(*cells: pa.Array) -> np.ndarray:
        return hilbert_index(np.stack([cell.to_numpy() for cell in cells]), bits)

    index_col = unique_column_name(df, "index")
    position_col = unique_column_name(df, "position")
    cells = [_quantile_cell(df, name, bits) for name in dimensions]
    indexed = df.withColumn(
        index_col,
        make_batch_udf(df.sparkSession, "bigint", compute_curve_index)(*cells),
    )
    ordered, n_rows = _sort_with_index(
        indexed, [F.col(index_col), *map(column, tie_breakers)], position_col
    )

    shard = F.expr(f"{position_col} * {n_shards} div {max(n_rows, 1)}")
    shard_start = F.call_function(
        "div", shard * n_rows + (n_shards - 1), F.lit(n_shards)
    )
    output_cols = {
        "curve_index": F.col(index_col),
        "shard": shard.cast("int"),
        "slot": F.col(position_col) - shard_start,
    }
    return ordered.withColumns(output_cols).drop(index_col, position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table, partitioned by shard and sorted in curve order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the ``min`` and ``max`` of each dimension per shard, for data skipping."""
    ranges = [
        F.struct(F.min(column(name)).alias("min"), F.max(column(name)).alias("max"))
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(
        *[bounds.alias(name) for bounds, name in zip(ranges, dimensions)]
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells`` (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis >> level ^ index) & 1
    return index


def _quantile_cell(df: DataFrame, name: str, bits: int) -> Column:
    """Map each value to the quantile cell containing its midpoint rank, using exact counts over all rows."""
    counts = (
        df.groupBy(column(name).alias("value"))
        .agg(F.count("*").alias("n"))
        .dropna(subset="value")
    )
    histogram = snapshot(counts.withColumn("axis", F.lit(0)), n_values=F.sum("n"))
    if not histogram.n_rows:
        return F.lit(0)
    ranked = with_running_aggregates(
        histogram, ["axis"], ["value"], before={"before": total(F.col("n"))}
    )
    cell = F.floor(
        (F.col("before") + F.col("n") / 2) / histogram.metrics["n_values"] * 2**bits
    )
    lower_bounds = sorted(ranked.groupBy(cell).agg(F.min("value")).collect())
    return F.when(column(name).isNull(), 0).otherwise(
        _binary_search(column(name), histogram.rows.schema[0].dataType, lower_bounds)
    )


def _binary_search(
    value: Column, data_type: DataType, lower_bounds: Sequence[tuple]
) -> Column:
    if len(lower_bounds) == 1:
        return F.lit(lower_bounds[0][0])
    mid = len(lower_bounds) // 2
    is_below = value < F.lit(lower_bounds[mid][1]).cast(data_type)
    return F.when(
        is_below, _binary_search(value, data_type, lower_bounds[:mid])
    ).otherwise(_binary_search(value, data_type, lower_bounds[mid:]))


def _sort_with_index(
    df: DataFrame, order_by: Sequence[Column], position_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` sorted across partitions with a zero-based index in ``position_col``, and its row count.

    Input position breaks ties, so rows with equal sort keys do not skew the range partitioning.
    """
    numbered = df.withColumn(position_col, F.monotonically_increasing_id())
    keys = [*order_by, F.col(position_col)]
    ordered = numbered.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    checkpointed = checkpoint(
        ordered.withColumn(position_col, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(position_col, _ROW_BITS).cast("int")
    partition_sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    offset = F.get(
        F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>"),
        partition_id,
    )
    return (
        checkpointed.withColumn(
            position_col, offset + F.col(position_col).bitwiseAND(2**_ROW_BITS - 1)
        ),
        offsets[-1],
    )
