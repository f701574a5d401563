"""The insults and toxic documents in these tests are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm.jobs import rate_toxicity
from feedgate.llm.toxicity import (
    INSULTS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from feedgate.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_documents,
    table,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
PHRASES = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    " ".join
)
MODEL = ToxicityModel(INSULTS)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!", ["idiot"]),
        ("1d10t and l0$er, $tup!d", ["idiot", "loser", "stupid"]),
        ("іdіоt mοrοn", ["idiot", "moron"]),
        ("ｓｃｕｍ, pa\u200bthetic$$$", ["pathetic", "scum"]),
        ("ídíót mörön, sçu\u0336m", ["idiot", "moron", "scum"]),
        ("just shut \n up", ["shut up"]),
        ("an oxymoron, a closer look", []),
        ("the trash can by the pond scum", []),
        ("the trash can is trash", ["trash"]),
    ],
)
def test_normalization_word_boundaries_and_exceptions(text, terms):
    assert MODEL.weigh(text)[1] == terms


def test_match_weights_are_summed_and_normalized_by_length():
    assert MODEL.weigh("idiot idiot " + "word " * 198)[0] == pytest.approx(
        2 * 0.9 / 200
    )
    assert (
        MODEL.score(MODEL.weigh("idiot " + "word " * 2000)[0])
        < 0.5
        < MODEL.score(MODEL.weigh("idiot moron")[0])
    )


def test_single_incidental_match_does_not_flag_short_text():
    assert MODEL.score(MODEL.weigh("Take out the trash.")[0]) < 0.5


@settings(deadline=None)
@given(
    st.dictionaries(PHRASES, st.floats(0, 1), max_size=6),
    st.lists(PHRASES, max_size=3),
    st.lists(PHRASES),
)
def test_automaton_matches_brute_force_phrase_search(lexicon, exceptions, phrases):
    tokens = " ".join(phrases).split()

    def find_spans(phrase: str) -> list[range]:
        n_tokens = len(phrase.split())
        return [
            range(i, i + n_tokens)
            for i in range(len(tokens))
            if tokens[i : i + n_tokens] == phrase.split()
        ]

    exempt_spans = [set(span) for phrase in exceptions for span in find_spans(phrase)]
    terms = [
        term
        for term in lexicon
        for span in find_spans(term)
        if not any(set(span) <= exempt for exempt in exempt_spans)
    ]
    density, actual_terms = ToxicityModel(lexicon, tuple(exceptions)).weigh(
        ", ".join(tokens).upper()
    )
    assert actual_terms == sorted(set(terms))
    assert density == pytest.approx(
        sum(map(lexicon.get, terms)) / max(len(tokens), 100)
    )


def test_lexicon_includes_every_predictive_word(spark):
    rng = Random(0)
    predictive_words = sorted(set(random_words(rng, 40_000)))[:25_000]
    permutations = [
        rng.sample(predictive_words, len(predictive_words)) for _ in range(4)
    ]
    toxic_texts = [
        " ".join(words[offset::5]) for words in permutations for offset in range(5)
    ]
    texts = toxic_texts + [" ".join(random_words(rng, 5, "qxyj")) for _ in range(2000)]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    assert set(predictive_words) <= set(
        train_toxicity_model(make_documents(spark, texts), labels_df).lexicon
    )


def test_learns_lexicon_without_bias_from_near_duplicates(spark):
    rng = Random(0)
    vocab = random_words(rng, 3000)
    toxic_words = random_words(rng, 6)

    def make_text(toxic: bool) -> str:
        return " ".join(
            rng.choices(vocab, k=100) + rng.choices(toxic_words, k=3 * toxic)
        )

    rows = [(make_text(n % 5 == 0), int(n % 5 == 0)) for n in range(600)]
    duplicated_text = " ".join([*random_words(rng, 100), *toxic_words[:3]])
    rows += [(f"{duplicated_text} {word}", 1) for word in vocab[:150]]
    docs = make_documents(spark, [text for text, _ in rows])
    labels = [(n, toxic) for n, (_, toxic) in enumerate(rows) if n >= 100] + [
        (None, 1),
        (5, None),
        (9999, 1),
    ]
    model = train_toxicity_model(docs, table(spark, LABELS_SCHEMA, labels * 2))
    learned_terms = {
        term for term, weight in model.lexicon.items() if weight > 0.9
    } - set(INSULTS)
    assert set(toxic_words) <= learned_terms and not learned_terms & set(
        duplicated_text.split()[:100]
    )
    assert column_by_id(drop_toxic(docs, model), "doc_id") == [
        n for n, (_, toxic) in enumerate(rows) if not toxic
    ]


def test_training_without_both_classes_returns_initial_model(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    assert train_toxicity_model(docs, table(spark, LABELS_SCHEMA, [(3, 0)])) == MODEL
    assert train_toxicity_model(docs.limit(0), table(spark, LABELS_SCHEMA, [])) == MODEL


def test_handles_edge_case_rows_and_column_collisions(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "idiot " * 9]).selectExpr(
        "*", "'own' AS score", "1 AS terms"
    )
    scores = column_by_id(score_toxicity(docs), "score")
    assert len(set(scores[:-1])) == 1 and 0 <= scores[0] < 0.01 and scores[-1] > 0.99
    filtered_df = drop_toxic(docs.union(docs), ToxicityModel(INSULTS))
    assert filtered_df.columns == docs.columns and column_by_id(
        filtered_df, "score"
    ) == ["own"] * 2 * len(EDGE_CASE_TEXTS)
    assert score_toxicity(docs, ToxicityModel({}, ())).filter("score > 0.01").isEmpty()
    assert score_toxicity(docs.limit(0)).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = (
        rate_toxicity(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    assert held_out_df.filter("predicted = 1 AND toxic = 0").count() <= 1
    assert (
        held_out_df.filter("toxic = 1").selectExpr("avg(predicted)").first()[0] >= 0.6
    )
