"""Merkle trees over the paragraphs and sections of a text, for fingerprinting and change detection.

Equal root hashes mean equal texts. When roots differ, the diff only descends into subtrees whose digests differ.
A paragraph is a line plus its trailing line breaks, so paragraphs cover every character. A section ends at a blank
line, before a Markdown heading, or after a paragraph whose digest marks a boundary. Long paragraphs are split into
roughly sentence-sized leaves by content-defined chunking, using a hash of the preceding characters. An insertion
therefore only changes nearby leaves and sections.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import compress, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.runtime import make_batch_udf, text_or_empty

TREE_SCHEMA = "root string, sections binary, paragraphs binary, leaves binary"
COMPARISON_SCHEMA = "likeness double, removed array<struct<start:int,end:int>>, added array<struct<start:int,end:int>>"

_PARAGRAPH = re.compile(r"[^\n]+(?:\n[\r\n]*)?|\n[\r\n]*")
_BLANK_LINE = ("\n\n", "\n\r\n")
_PARAGRAPHS_PER_SECTION = 8
# About one offset in _CUT_SPACING is a candidate boundary, based on a hash of the preceding _CUT_WINDOW characters.
_CUT_WINDOW = 8
_CUT_SPACING = 96
_SHORTEST_LEAF = 24
_LONGEST_LEAF = 512
_MULTIPLIER = np.uint32(0x9E3779B1)
# Domain separation: each level has its own hash prefix, so leaf text cannot collide with an internal node.
_LEAF = b"\x00"
_SECTION = b"\x01"
_ROOT = b"\x02"
_PARAGRAPH_NODE = b"\x03"
# Serialized node: a truncated digest and an end offset (an index into the child level, or code points for a leaf).
_NODE_DTYPE = np.dtype([("digest", "V16"), ("end", "<u4")])


class MerkleTree(NamedTuple):
    """A hex root hash and the three levels below it, stored as packed nodes."""

    root: str
    sections: bytes
    paragraphs: bytes
    leaves: bytes


def with_trees(docs: DataFrame, **text_cols: str) -> DataFrame:
    """Add a Merkle tree column for each ``name="text column"``. Its ``root`` field is the text's fingerprint.

    Null text is treated as an empty string, whose tree has no sections. Texts are never truncated.
    """
    tree_udf = make_batch_udf(
        docs.sparkSession,
        TREE_SCHEMA,
        lambda texts: map(merkle_tree, texts.to_pylist()),
    )
    return docs.withColumns(
        {
            name: tree_udf(text_or_empty(text_col))
            for name, text_col in text_cols.items()
        }
    )


def with_comparisons(docs: DataFrame, **comparisons: tuple[str, str]) -> DataFrame:
    """Add a diff column for each ``name=("old tree column", "new tree column")``; null if either tree is null.

    ``likeness`` is the fraction of characters across both texts that are in matching leaves (1 for equal texts).
    ``removed`` and ``added`` hold the unmatched leaves as code point spans in the old and new text respectively.
    Moved leaves do not count as edits, and duplicate leaves are matched one-to-one.
    """

    def compare_batch(old: pa.Array, new: pa.Array) -> Iterator[tuple | None]:
        for pair in zip(old.to_pylist(), new.to_pylist()):
            yield (
                compare_trees(*[MerkleTree(**tree) for tree in pair])
                if all(pair)
                else None
            )

    compare_udf = make_batch_udf(docs.sparkSession, COMPARISON_SCHEMA, compare_batch)
    return docs.withColumns(
        {
            name: compare_udf(*map(column, tree_cols))
            for name, tree_cols in comparisons.items()
        }
    )


def is_same_text(old_col: str, new_col: str) -> Column:
    """Return whether two tree columns have the same root hash, using null-safe equality."""
    return F.equal_null(column(old_col)["root"], column(new_col)["root"])


def merkle_tree(text: str) -> MerkleTree:
    """Build the Merkle tree for a single text."""
    paragraph_ends = [match.end() for match in _PARAGRAPH.finditer(text)]
    leaf_ends = _leaf_ends(text, paragraph_ends)
    leaves = [
        sha256(_LEAF + text[start:end].encode()).digest()
        for start, end in pairwise([0, *leaf_ends])
    ]
    paragraph_child_ends = [bisect_right(leaf_ends, end) for end in paragraph_ends]
    paragraphs = _hash_parents(_PARAGRAPH_NODE, leaves, paragraph_child_ends)

    def is_section_end(digest: bytes, end: int) -> bool:
        is_hash_boundary = digest[-1] % _PARAGRAPHS_PER_SECTION == 0
        return (
            is_hash_boundary
            or end == len(text)
            or text[end] == "#"
            or text.endswith(_BLANK_LINE, 0, end)
        )

    section_child_ends = list(
        compress(count(1), map(is_section_end, paragraphs, paragraph_ends))
    )
    sections = _hash_parents(_SECTION, paragraphs, section_child_ends)
    levels = [
        (sections, section_child_ends),
        (paragraphs, paragraph_child_ends),
        (leaves, leaf_ends),
    ]
    return MerkleTree(
        sha256(_ROOT + b"".join(sections)).hexdigest(),
        *[_pack_nodes(*level) for level in levels],
    )


def compare_trees(old: MerkleTree, new: MerkleTree) -> tuple[float, list, list]:
    """Diff two trees and return ``(similarity, removed spans, added spans)``."""
    if old.root == new.root:
        return 1.0, [], []
    removed = added = [(b"", 0, None)]
    for old_level, new_level in zip(
        map(_unpack_nodes, old[1:]), map(_unpack_nodes, new[1:])
    ):
        old_nodes = [node for _, start, end in removed for node in old_level[start:end]]
        new_nodes = [node for _, start, end in added for node in new_level[start:end]]
        removed, added = _find_unmatched_nodes(
            old_nodes, new_nodes
        ), _find_unmatched_nodes(new_nodes, old_nodes)
    removed, added = _leaves_to_spans(removed), _leaves_to_spans(added)
    n_chars = sum(leaves[-1][2] for leaves in (old_level, new_level) if leaves)
    return (
        1 - sum(end - start for start, end in removed + added) / n_chars,
        removed,
        added,
    )


def _leaf_ends(text: str, paragraph_ends: list[int]) -> list[int]:
    """Return leaf end offsets using content-defined chunking.

    A candidate boundary is skipped if it is too close to the previous candidate or to either end of its paragraph,
    so the choice depends only on nearby text.
    """
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    width = 1
    while width < _CUT_WINDOW:
        hashes = (hashes[:-width] ^ hashes[width:] * _MULTIPLIER >> 7) * _MULTIPLIER
        width = 2 * width
    candidates = (np.flatnonzero(hashes < 2**32 // _CUT_SPACING) + _CUT_WINDOW).tolist()
    ends = [0]
    for start, end in pairwise([0, *paragraph_ends]):
        cuts = candidates[
            bisect_right(candidates, start + _CUT_WINDOW) : bisect_right(
                candidates, end - _SHORTEST_LEAF
            )
        ]
        for cut in [
            *[
                pos
                for prev, pos in pairwise([start, *cuts])
                if pos - prev >= _SHORTEST_LEAF
            ],
            end,
        ]:
            ends += [*range(ends[-1] + _LONGEST_LEAF, cut, _LONGEST_LEAF), cut]
    return ends[1:]


def _hash_parents(prefix: bytes, digests: list[bytes], ends: list[int]) -> list[bytes]:
    return [
        sha256(prefix + b"".join(digests[start:end])).digest()
        for start, end in pairwise([0, *ends])
    ]


def _pack_nodes(digests: list[bytes], ends: list[int]) -> bytes:
    digest_size = _NODE_DTYPE["digest"].itemsize
    return b"".join(
        [
            digest[:digest_size] + end.to_bytes(4, "little")
            for digest, end in zip(digests, ends)
        ]
    )


def _unpack_nodes(packed: bytes) -> list[tuple[bytes, int, int]]:
    """Deserialize one tree level into ``(digest, start, end)`` tuples."""
    nodes = np.frombuffer(packed, _NODE_DTYPE)
    ends = nodes["end"].tolist()
    return list(zip(nodes["digest"].tolist(), [0, *ends], ends))


def _find_unmatched_nodes(nodes: list[tuple], other_nodes: list[tuple]) -> list[tuple]:
    remaining_counts = Counter([node[0] for node in other_nodes])
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _leaves_to_spans(leaves: list[tuple]) -> list[tuple[int, int]]:
    spans = []
    for _, start, end in leaves:
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
        )
    return spans
