from __future__ import annotations

import heapq
import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgate.llm import tokens
from feedgate.llm.jobs import TOKENIZER_FILE, pack_documents
from feedgate.llm.packing import assemble_sequences, pack_pieces, plan_packs
from feedgate.llm.tokens import ID_TYPE, token_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, table

CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint"


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def reference_pack_sizes(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted pack sizes produced by worst-fit decreasing bin packing."""
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        size = (
            heapq.heappop(pack_sizes)
            if pack_sizes and pack_sizes[0] + length <= capacity
            else 0
        )
        heapq.heappush(pack_sizes, size + length)
    return sorted(pack_sizes)


@given(st.lists(st.integers(1, 16), max_size=80))
def test_plan_matches_worst_fit_decreasing_reference(lengths):
    sizes = Counter()
    for step in plan_packs(Counter(lengths), 16):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.n_sequences
        ):
            assert sizes[sequence_id] == step.offset
            sizes[sequence_id] += step.length * step.repeats
    assert sorted(sizes.values()) == reference_pack_sizes(lengths, 16) and set(
        sizes
    ) == set(range(len(sizes)))


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(list(plan_packs({length: 10**12 for length in range(1, 513)}, 512))) < 5000
    )


def test_full_word_cache_and_small_blocks_preserve_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 400)
    monkeypatch.setattr(tokens, "_BLOCK_BYTES", 25)
    encoder = tokens._Encoder(vocabulary.read_text("utf-8"))
    rng = Random(0)
    fragments = [
        *"abAB,.'s \n\t\x0b\x1c\u00a0\u2003é\u0301İΣß1𝒜中",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(60):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(8)]
        )
        assert all(
            map(np.array_equal, encoder.by_words(texts), encoder.by_texts(texts))
        )


@pytest.mark.parametrize("word_by_word", [False, True])
def test_tokens_round_trip_through_packed_sequences(spark, vocabulary, word_by_word):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(str(vocabulary))
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(rng, rng.randrange(200)) for _ in range(60)],
        *["Same text."] * 90,
    ]
    docs = make_documents(spark, texts).selectExpr("*", "'x' AS length")
    chunks = token_pieces(docs, str(vocabulary), 2, 256, word_by_word=word_by_word)
    sequences = assemble_sequences(pack_pieces(chunks, 256), 256, pad_id=9).collect()

    actual = {}
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert ids[sequence.n_tokens :] == [9] * (256 - sequence.n_tokens)
        actual |= {
            (chunk.doc_id, chunk.start): ids[chunk.offset : chunk.offset + chunk.length]
            for chunk in sequence.pieces
        }
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [
            token
            for start in range(0, len(expected), 256)
            for token in actual.pop((doc_id, start))
        ] == expected
    assert not actual and sorted(
        sequence.sequence_id for sequence in sequences
    ) == list(range(len(sequences)))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    chunks = table(
        spark, CHUNKS_SCHEMA, [(1, 0, 3)] * 7 + [(None, None, 2)]
    ).selectExpr("*", "'x' AS offset", "5 AS rank")
    packed = pack_pieces(chunks, 8).collect()
    assert len({(row.sequence_id, row.offset) for row in packed}) == 8 and {
        row.rank for row in packed
    } == {5}
    assert pack_pieces(chunks.limit(0), 8).count() == 0
    assert (
        assemble_sequences(
            pack_pieces(chunks.limit(0).selectExpr("*", "X'' AS ids"), 8), 8
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(table(spark, CHUNKS_SCHEMA, [(1, 0, length)]), 8)


def test_padding_is_below_one_percent(spark, sample_dir):
    efficiency = (
        pack_documents(spark, sample_dir)
        .selectExpr("sum(length) / 4096 / count(DISTINCT sequence_id)")
        .first()[0]
    )
    assert efficiency > 0.99
