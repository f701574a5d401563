from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from math import exp, log
from random import Random

import numpy as np
import pytest

from feedgate.llm import language
from feedgate.llm.jobs import predict_languages
from feedgate.llm.language import codewords, identify_languages, train_language_model
from feedgate.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    random_text,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages, each with an alphabet that overlaps those of its neighbours.
LETTERS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöü"[2 * n : 2 * n + 8] for n in range(10)
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (random_text(rng, 60, letters), lang)
        for lang, letters in LETTERS.items()
        for _ in range(20)
    ]
    return train_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "l0"), ("abc", None), ("12", "digits")],
        )
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 10, 100])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codebook = codewords(n_languages)
    assert (
        min((left != right).mean() for left, right in combinations(codebook, 2)) >= 0.5
    )
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors(model):
    margins = 3 * model.codewords[4]
    margins[:3] *= -1
    assert model.decode(margins)[0] == model.languages[4]


def test_identifies_unseen_texts_and_flags_mixed_languages(spark, model):
    rng = Random(1)
    monolingual = [random_text(rng, 80, letters) for letters in LETTERS.values()]
    predictions = identify_languages(
        make_documents(spark, [*monolingual, f"{monolingual[0]} {monolingual[9]}"]),
        model,
    )
    assert column_by_id(predictions, "lang_pred")[:10] == list(LETTERS)
    assert column_by_id(predictions, "ambiguous") == [False] * 10 + [True]


def test_long_text_is_not_truncated(spark, model):
    rng = Random(2)
    text = (
        random_text(rng, 12_000, LETTERS["l0"])
        + " "
        + random_text(rng, 60_000, LETTERS["l9"])
    )
    assert (
        identify_languages(make_documents(spark, [text]), model).first().lang_pred
        == "l9"
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs = make_documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'old' AS score", "7 AS result"
    )
    predictions = identify_languages(docs.union(docs), model)
    assert predictions.columns == [
        "doc_id",
        "text",
        "score",
        "result",
        "lang_pred",
        "ambiguous",
    ]
    assert [lang == "und" for lang in column_by_id(predictions, "lang_pred")] == [
        True
    ] * 8 + [False] * 6
    assert all(0 <= score <= 1 for score in column_by_id(predictions, "score"))
    assert identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("only one", "en")], "en")]
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = train_language_model(table(spark, LABELLED_SCHEMA, rows))
    assert (
        identify_languages(make_documents(spark, ["words"]), model).first().lang_pred
        == expected
    )


def test_scales_to_hundreds_of_languages_with_bounded_codeword_length(spark):
    codebook = codewords(3000)
    assert (
        codebook.shape == (3000, 127)
        and (codebook @ codebook.T - 127 * np.eye(3000)).max() <= 127 - 2 * 56
    )
    rng = Random(0)
    alphabets = {
        f"l{n:03}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzαβγδεζηθ", 6))
        for n in range(200)
    }
    rows = [
        (random_text(rng, 150, letters), lang)
        for _ in range(3)
        for lang, letters in alphabets.items()
    ]
    test_docs = make_documents(
        spark, [random_text(rng, 100, letters) for letters in alphabets.values()]
    )
    predictions = column_by_id(
        identify_languages(
            test_docs, train_language_model(table(spark, LABELLED_SCHEMA, rows))
        ),
        "lang_pred",
    )
    assert np.mean(np.array(predictions) == list(alphabets)) > 0.95


def reference_buckets(text: str) -> list[int]:
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    buckets = []
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 4]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            )
            buckets.append(ngram_hash >> 15)
    return buckets


@pytest.mark.parametrize("block_chars", [1, 2, 7, 2**16])
def test_ngram_counts_are_independent_of_block_size(monkeypatch, block_chars):
    monkeypatch.setattr(language, "_BLOCK_CHARS", block_chars)
    text = "Ünïcode,   words 12 and" + "long" * 9 + " x!"
    assert sorted(np.concatenate(list(language._iter_ngram_buckets(text)))) == sorted(
        reference_buckets(text)
    )


def test_margins_and_decoding_match_reference_implementation(spark):
    rng, langs = Random(0), ["l0", "l1", "l2"]
    rows = [(random_text(rng, 40, LETTERS[name]), name) for name in [*langs, "l1"]]
    model = train_language_model(table(spark, LABELLED_SCHEMA, rows))
    text = random_text(rng, 30, LETTERS["l2"])
    counts = [
        Counter(
            bucket
            for doc, lang in rows
            if lang == name
            for bucket in reference_buckets(doc)
        )
        for name in langs
    ]

    def compute_log_score(group: list[int]) -> float:
        total = log(sum(langs.index(lang) in group for _, lang in rows))
        for bucket in reference_buckets(text):
            frequencies = [
                lang_counts[bucket] / lang_counts.total() for lang_counts in counts
            ]
            total += log(
                0.95 * np.mean([frequencies[row] for row in group])
                + 0.05 * (sum(frequencies) + 2**-17) / 4
            )
        return total

    splits = [
        [[row for row in range(3) if bit[row] == sign] for sign in (1, -1)]
        for bit in model.codewords.T
    ]
    margins = [
        4
        * (compute_log_score(pos) - compute_log_score(neg))
        / (len(reference_buckets(text)) + 1)
        for pos, neg in splits
    ]
    losses = [
        sum(
            weight * log(1 + exp(-sign * margin))
            for weight, sign, margin in zip(weights, codeword, margins)
        )
        for weights, codeword in zip(model.trust, model.codewords)
    ]
    prediction = identify_languages(make_documents(spark, [text]), model).first()
    assert prediction.lang_pred == langs[np.argmin(losses)] == "l2"
    assert prediction.score == pytest.approx(
        exp(-min(losses)) / sum(exp(-loss) for loss in losses), rel=1e-4
    )


def test_breaks_language_ties_alphabetically(spark):
    model = train_language_model(
        table(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    )
    assert tuple(identify_languages(make_documents(spark, ["same"]), model).first())[
        2:
    ] == ("a", 0.5, True)


def test_held_out_accuracy(spark, sample_dir):
    predictions = predict_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )
