from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from feedgate.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import table
from tests.tables import collect_sorted_rows


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id", "pow(2, id % 32) AS size", "format_string('s%02d', id div 32) AS source"
    )
    sharded_df = assign_shards(grid_df, ["size", "source"], 16, bits=5)
    ranges_df = shard_ranges(sharded_df, ["size", "source"])
    assert ranges_df.filter("1024 BETWEEN size.min AND size.max").count() == 4
    assert ranges_df.filter("'s20' BETWEEN source.min AND source.max").count() == 4
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard"
    ) == collect_sorted_rows(sharded_df, "id", "shard")


@pytest.mark.parametrize("n_rows", [0, 3, 203])
def test_shards_are_balanced_and_contiguous_with_nulls_and_duplicates(
    either_spark, n_rows
):
    rows = [
        (
            (None, "hot", 1)
            if n % 3 == 0
            else (n, None if n % 5 == 0 else f"s{n % 7}", n % 11)
        )
        for n in range(n_rows)
    ]
    input_df = table(either_spark, "id bigint, source string, size int", rows)
    input_df = input_df.selectExpr("*", "'x' AS shard", "1 AS position")
    sharded_rows = assign_shards(
        input_df, ["source", "size"], 8, tie_breakers=["id"]
    ).collect()
    assert Counter((row.id, row.source, row.size) for row in sharded_rows) == Counter(
        rows
    )
    assert all(row.position == 1 for row in sharded_rows)

    slots = [
        sorted(row.slot for row in sharded_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == n_rows
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    curve_indexes = [
        row.curve_index
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indexes == sorted(curve_indexes)


def test_shard_assignment_matches_reference(either_spark):
    rng = Random(0)
    shuffled_ids = rng.sample(range(999), 301)
    rows = [
        (n, rng.choice([None, *"abbbcdef"]), int(rng.expovariate(0.1)))
        for n in shuffled_ids
    ]

    def quantize(values: list) -> list[int]:
        sorted_values = sorted(value for value in values if value is not None)
        midranks = {
            value: sorted_values.index(value) + sorted_values.count(value) / 2
            for value in sorted_values
        }
        return [
            int(midranks.get(value, 0) / len(sorted_values) * 8) for value in values
        ]

    ids, *dimensions = zip(*rows)
    # Rows in the same cell are ordered by the tie breaker.
    ordered_ids = [
        row_id
        for _, row_id in sorted(
            zip(hilbert_index(np.array(list(map(quantize, dimensions))), 3), ids)
        )
    ]
    shards = [rank * 5 // len(rows) for rank in range(len(rows))]
    slots = [rank - shards.index(shard) for rank, shard in enumerate(shards)]
    input_df = table(either_spark, "id bigint, source string, size int", rows)
    sharded_df = assign_shards(input_df, ["source", "size"], 5, ["id"], bits=3)
    assert collect_sorted_rows(sharded_df, "id", "shard", "slot") == sorted(
        zip(ordered_ids, shards, slots)
    )


def test_empty_input_produces_no_ranges_or_files(spark, tmp_path):
    sharded_df = assign_shards(spark.range(0), ["id"], 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert shard_ranges(sharded_df, ["id"]).count() == 0 and not list(
        tmp_path.rglob("*.parquet")
    )
