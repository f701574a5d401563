from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgate.llm import fingerprints
from feedgate.llm.fingerprints import (
    compare_trees,
    merkle_tree,
    is_same_text,
    with_comparisons,
    with_trees,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, column_by_id, random_text, table

TEXTS = st.text("ab#\r\n𝒜", max_size=40)


@given(TEXTS, TEXTS)
def test_tree_diff_matches_brute_force_paragraph_diff(old, new):
    assert (merkle_tree(old).root == merkle_tree(new).root) == (old == new)
    similarity, removed, added = compare_trees(merkle_tree(old), merkle_tree(new))
    before, after = (
        Counter(fingerprints._PARAGRAPH.findall(text)) for text in (old, new)
    )
    assert sum(len(paragraph) for paragraph in before.elements()) == len(old)
    assert Counter("".join(old[start:end] for start, end in removed)) == Counter(
        "".join((before - after).elements())
    )
    assert Counter("".join(new[start:end] for start, end in added)) == Counter(
        "".join((after - before).elements())
    )
    assert 0 <= similarity <= 1 and (similarity == 1) == (before == after)


def test_insertion_changes_only_adjacent_sections():
    rng = Random(0)
    paragraphs = [random_text(rng, 12) + "\n" for _ in range(400)]
    edited = "".join([*paragraphs[:100], "𝒜 new paragraph\n", *paragraphs[100:]])
    old = merkle_tree("".join(paragraphs))
    new = merkle_tree(edited)
    _, removed, ((start, end),) = compare_trees(old, new)
    assert removed == [] and edited[start:end] == "𝒜 new paragraph\n"
    old_sections, new_sections = (
        {node[0] for node in fingerprints._unpack_nodes(tree.sections)}
        for tree in (old, new)
    )
    assert len(old_sections) > 20 and len(new_sections - old_sections) <= 2


@pytest.mark.parametrize("gap", [" ", ""])
def test_locates_edits_within_long_paragraph(gap):
    text, other = (
        random_text(Random(seed), 2500).replace(" ", gap)[:10_000] for seed in range(2)
    )
    similarity, _, ((start, end),) = compare_trees(
        merkle_tree(text), merkle_tree(text[:4321] + "é" + text[4321:])
    )
    assert similarity > 0.93 and start <= 4321 < end
    assert (
        0.45
        < compare_trees(merkle_tree(text), merkle_tree(text[:5000] + other[:5000]))[0]
        <= 0.5
    )
    assert compare_trees(merkle_tree(text), merkle_tree(other))[0] == 0
    assert (
        compare_trees(
            merkle_tree(f"{text}\n{other}\n"), merkle_tree(f"{other}\n{text}\n")
        )[0]
        == 1
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (n, text, (text or "") + "!" * (n % 2), "taken")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(spark, "doc_id bigint, text string, other string, old string", rows)
    compared = with_comparisons(
        with_trees(docs, old="text", new="other"), change=("old", "new")
    )
    result = compared.withColumn("same", is_same_text("old", "new")).selectExpr(
        "doc_id", "same", "change.*"
    )
    assert column_by_id(result, "same") == [
        n % 2 == 0 for n in range(len(EDGE_CASE_TEXTS))
    ]
    assert column_by_id(result, "likeness")[:3] == [1.0, 0.0, 1.0]
    assert (
        with_trees(docs.union(docs), tree="text").groupBy("tree.root").count().count()
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert with_trees(docs.limit(0), tree="text").count() == 0
