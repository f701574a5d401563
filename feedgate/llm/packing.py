"""Pack document pieces into fixed-length sequences using shortest-pack-first histogram packing.

The packing plan is built from the length histogram, whose size is independent of the corpus size (Krell, Kosec, Perez
and Fitzgibbon, "Efficient sequence packing without cross-contamination", 2021). Each piece is then assigned a position
in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.runtime import unique_column_name, with_computed_columns
from feedgate.llm.tokens import ID_TYPE
from feedgate.session import get_shuffle_partitions
from feedgate.sources.scratch import new_folder, store

_SLICES_PER_TASK = 8
# Approximate per-row overhead of a piece, excluding its token IDs, measured in tokens.
_ROW_WEIGHT = 16


class Placement(NamedTuple):
    """Consecutive sequences with the same layout, each assigned ``repeats`` pieces of ``length`` at ``offset``."""

    length: int
    first_sequence: int
    n_sequences: int
    offset: int
    repeats: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign pieces to the currently shortest packs, in descending order of length.

    Packs with the same layout are tracked as one entry with a count. Each length adds at most two layouts, so there
    are at most ``2 * capacity`` entries regardless of the number of pieces.
    """
    heap, n_sequences = [], 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0][0] + length <= capacity:
                used, first_sequence, count = heapq.heappop(heap)
                if count > remaining:
                    heapq.heappush(
                        heap, (used, first_sequence + remaining, count - remaining)
                    )
                count, repeats = min(count, remaining), 1
            else:
                repeats = min(capacity // length, remaining)
                used = 0
                first_sequence = n_sequences
                count = remaining // repeats
                n_sequences += count
            yield Placement(length, first_sequence, count, used, repeats)
            heapq.heappush(heap, (used + repeats * length, first_sequence, count))
            remaining -= count * repeats


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Every row gets its own position, including duplicates. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``, so long texts must be split beforehand. Empty input gives empty output, and existing output columns
    are overwritten. The pieces are materialized once and shuffled once. To limit skew, lengths that account for many
    of the tokens are salted into multiple slices for ranking.
    """
    spark = pieces.sparkSession
    row_id, salt, base_rank, rank = (
        unique_column_name(pieces, name) for name in ("row", "slice", "first", "rank")
    )
    materialized = store(
        pieces.withColumn(row_id, F.monotonically_increasing_id()),
        new_folder(spark, "pieces"),
    )
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("int")
    )
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    weights = {length: n * (length + _ROW_WEIGHT) for length, n in histogram.items()}
    slice_weight = (
        sum(weights.values()) // (_SLICES_PER_TASK * get_shuffle_partitions(spark)) + 1
    )
    slice_counts_csv = ",".join(
        str(weights.get(length, 0) // slice_weight + 1)
        for length in range(capacity + 1)
    )
    n_slices = F.get(
        F.split(F.lit(slice_counts_csv), ",").cast("array<int>"), valid_length
    )
    salted = materialized.withColumn(salt, F.pmod(F.xxhash64(row_id), n_slices))

    # Safe to collect: one row per slice, so at most one per length plus a few per task.
    sizes = (
        salted.groupBy("length", salt)
        .count()
        .toArrow()
        .sort_by([("length", "descending"), (salt, "ascending")])
    )
    counts = sizes["count"].to_numpy()
    base_ranks = spark.createDataFrame(
        sizes.set_column(2, base_rank, pa.array(np.cumsum(counts) - counts))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", salt).orderBy("doc_id", "start", row_id)
    )
    ranked = salted.withColumn(rank, rank_in_slice).join(
        F.broadcast(base_ranks), ["length", salt]
    )

    plan = np.fromiter(
        plan_packs(histogram, capacity), np.dtype((np.int64, len(Placement._fields)))
    )
    broadcast_plan = spark.sparkContext.broadcast(plan)
    packed = with_computed_columns(
        ranked,
        "sequence_id bigint, offset bigint",
        lambda ranks: _lookup_placements(broadcast_plan.value, ranks),
        F.col(base_rank) + F.col(rank) - 1,
    )
    output_cols = ["sequence_id", "offset"]
    return packed.select(*map(column, pieces.drop(*output_cols).columns), *output_cols)


def _lookup_placements(plan: np.ndarray, ranks: pa.Array) -> pa.StructArray:
    """Map global piece ranks to ``(sequence_id, offset)``.

    The plan and the ranks are both ordered by descending length, so each placement covers a contiguous rank range.
    """
    length, first_sequence, n_sequences, offset, repeats = plan.T
    rank_ends = np.cumsum(n_sequences * repeats)
    plan_idx = np.searchsorted(rank_ends, ranks.to_numpy(), side="right")
    repeat_idx, sequence_idx = np.divmod(
        rank_ends[plan_idx] - 1 - ranks.to_numpy(), n_sequences[plan_idx]
    )
    positions = [
        first_sequence[plan_idx] + sequence_idx,
        offset[plan_idx] + repeat_idx * length[plan_idx],
    ]
    return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, token ``ids`` padded to ``capacity``, and ``pieces`` metadata."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    layout = F.transform("parts", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("ids"), layout.alias("pieces")
    )
