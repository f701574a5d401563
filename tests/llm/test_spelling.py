from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import combinations, product
from os.path import commonprefix
from random import Random

import pytest

from feedgate.llm import spelling
from feedgate.llm.spelling import group_variants, find_single_edit_pairs, explode_words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table, random_words
from tests.tables import collect_sorted_rows


def is_one_edit_apart(first: str, second: str) -> bool:
    (shorter, longer), prefix_len = sorted([first, second], key=len), len(
        commonprefix([first, second])
    )
    return (
        shorter != longer
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_groups(counts: Mapping[str, int]) -> list[tuple]:
    vocab = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    neighbors = {word: set() for word in vocab}
    buckets = defaultdict(list)
    # In a word of five or more characters, a single edit preserves the first two or the last two.
    for word in vocab:
        buckets[word[:2], ""].append(word)
        buckets["", word[-2:]].append(word)
    for first, second in (
        pair for bucket in buckets.values() for pair in combinations(bucket, 2)
    ):
        if abs(len(first) - len(second)) <= 1 and is_one_edit_apart(first, second):
            neighbors[first].add(second)
            neighbors[second].add(first)
    top_neighbors = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if vocab[neighbor] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    sorted_counts = sorted(vocab.items())
    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            vocab.get(parents.get(word)),
        )
        for word, n in sorted_counts
    ]


def occurrences(spark, counts: Mapping[str | None, int]):
    counts_df = table(spark, "word string, n int", list(counts.items()))
    return counts_df.selectExpr("*", "explode(sequence(1, n)) AS root")


@pytest.mark.parametrize("pairs_per_word", [1, 1000])
def test_finds_each_single_edit_pair_once_regardless_of_bucket_splits(
    spark, monkeypatch, pairs_per_word
):
    monkeypatch.setattr(spelling, "_PAIRS_PER_WORD", pairs_per_word)
    rng = Random(0)
    vocab = {"".join(rng.choices("aaé𝒜", k=rng.randint(1, 11))) for _ in range(900)}
    pairs_df = find_single_edit_pairs(
        table(spark, "word string", [(word,) for word in vocab])
    )
    expected = [
        list(pair)
        for pair in combinations(sorted(vocab), 2)
        if is_one_edit_apart(*pair)
    ]
    assert (
        sorted(map(sorted, collect_sorted_rows(pairs_df, "a.word", "b.word")))
        == expected
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    member_dfs = []
    original_verify = spelling._verified
    monkeypatch.setattr(
        spelling, "_verified", lambda df: member_dfs.append(df) or original_verify(df)
    )
    vocab = [
        ("common" + word[:6],)
        for word in {
            word[:6] for word in random_words(Random(0), 6000) if len(word) >= 6
        }
    ]
    find_single_edit_pairs(table(spark, "word string", vocab))
    bucket_sizes = [
        n for df in member_dfs for _, n in df.groupBy("bucket").count().collect()
    ]
    assert sum(n * n for n in bucket_sizes) < 10 * len(vocab)


def test_groups_match_reference_with_ties_chains_and_long_words(large_data_spark):
    rng = Random(0)
    spellings = [
        "".join(letters) for n in (4, 5, 6) for letters in product("zÀé", repeat=n)
    ]
    counts = {word: rng.choice([2, 3, 3, 6, 12]) for word in spellings}
    counts |= {"chain" + "s" * step: 3 * 2**step for step in range(9)}
    counts |= {"xy" * 900: 3, "xy" * 400 + "y" + "xy" * 500: 6, "xy" * 899 + "yx": 20}
    assert collect_sorted_rows(
        group_variants(occurrences(large_data_spark, {**counts, None: 9, "": 9}))
    ) == reference_groups(counts)


def test_explode_words_extracts_letter_runs_and_lowercases_only_ascii(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, "ÉCOLE d'Été, A×b Łódź"]
    ).selectExpr("*", "1 AS word", "2 AS run")
    actual = Counter(
        collect_sorted_rows(
            explode_words(docs.union(docs), min_length=2), "word", "run"
        )
    )
    expected = Counter(
        ["very", "long", "text"] * 30_000 + ["endoftext", "École", "Été", "a×b", "ód"]
    )
    assert actual == {(word, 2): 2 * n for word, n in expected.items()}


def test_empty_input_produces_no_words(spark):
    assert group_variants(explode_words(make_documents(spark, []))).count() == 0
