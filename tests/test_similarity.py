"""Tests for the edit-distance join against a brute-force pairwise comparison."""

from __future__ import annotations

from functools import cache
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from feedgate.operators import similarity
from tests.tables import collect_sorted_rows

ALPHABET = "ab é𝒜"


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, distance(left[1:], right) + 1, distance(left, right[1:]) + 1
    )


def apply_random_edits(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("growth_per_piece", [8, 3, 2])
def test_finds_all_similar_pairs_regardless_of_segment_size(
    spark, monkeypatch, growth_per_piece
):
    monkeypatch.setattr(similarity, "_GROWTH_PER_PIECE", growth_per_piece)
    monkeypatch.setattr(similarity, "_COPIES_PER_BLOCK", growth_per_piece)
    monkeypatch.setattr(similarity, "_TEXTS_PER_KEY", growth_per_piece)
    rng = Random(0)
    base_strings = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in (0, 1, 2, 3, 5, 7, 8, 11, 16)
    ]
    rows = [
        (n, rng.choice("xxxy"), apply_random_edits(rng, rng.choice(base_strings)))
        for n in range(350)
    ]
    expected = [
        (left_id, right_id, left_group, distance(left, right))
        for (left_id, left_group, left), (right_id, right_group, right) in combinations(
            rows, 2
        )
        if left_group == right_group
        and abs(len(left) - len(right)) <= 2
        and distance(left, right) <= 2
    ]
    df = spark.createDataFrame(pa.table(dict(zip(["id", "group", "text"], zip(*rows)))))
    assert collect_sorted_rows(similarity.find_similar_pairs(df)) == expected


def test_names_with_shared_prefix_generate_few_candidate_pairs(spark):
    rng = Random(0)
    names = {
        "christopher" + "".join(rng.choices(ascii_lowercase, k=6))
        for _ in range(16_000)
    }
    names_df = spark.createDataFrame(
        pa.table({"group": ["00000"] * len(names), "text": list(names)})
    )
    assert similarity._generate_candidate_pairs(names_df).filter(
        "text <> other"
    ).count() < 200 * len(names)
