"""Score toxicity with a weighted lexicon, matched by Aho-Corasick.

Text and lexicon are normalized the same way, so accents, homoglyphs and digit substitutions cannot evade a match.
Matches inside an exception phrase are ignored. Match weights are summed and divided by the word count, and that density
is mapped to a score from 0 to 1. Both the lexicon and the score calibration can be learned from labelled documents in
any language with word separators.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.characters import character_table, normalize_code_points
from feedgate.llm.runtime import (
    make_batch_udf,
    bounded_sample,
    map_batches,
    filter_by_text,
    text_or_empty,
    with_computed_columns,
)
from feedgate.llm.shingles import minhash_keys, shingle_set
from feedgate.sources.scratch import checkpoint

# Common English insults, and harmless phrases that contain one.
INSULTS = dict.fromkeys(
    (
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dimwit",
        "disgusting",
        "dumbass",
        "go to hell",
        "idiot",
        "idiots",
        "imbecile",
        "kill yourself",
        "loser",
        "losers",
        "moron",
        "morons",
        "pathetic",
        "scum",
        "scumbag",
        "shut up",
        "stupid",
        "trash",
        "worthless",
    ),
    0.9,
)
EXCEPTIONS = (
    "bastard sword",
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)

# Cyrillic and Greek homoglyphs of Latin letters, and leetspeak digits. Since 1 can mean
# i or l, both letters normalize to i.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сς",
    "d": "ԁ",
    "e": "еε3",
    "h": "нһ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_HOMOGLYPH_TO_ASCII = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Latin, Greek and Cyrillic accents. Combining marks in other scripts distinguish words, so they are preserved.
_ACCENT = re.compile(r"[\u0300-\u036f]")
# Symbols are treated as letters only when followed by a letter; otherwise they are punctuation.
_SYMBOLS = str.maketrans("@$!", "asi")
_SYMBOL_IN_WORD = re.compile(r"[@$!](?<![@$!].)(?<!\W!)(?<!^!)[@$!]?(?=\w)")

# Lower bound on the word count, so that a single match does not flag a short text as toxic.
_MIN_WORDS = 100
_DENSITY_EPSILON = 0.001
# Toxic words are rare, and can still appear in clean documents.
_TOXIC_WORD_PRIOR = 0.001
_TOXIC_WORD_PURITY = 0.9
_LEAST_WEIGHT = 0.2
_COPY_SHINGLE_WORDS = 3
_COPY_KEYS = 8
_COPY_HASHES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Scores text with a weighted ``lexicon`` of words and phrases. A weight per word of ``threshold`` scores 0.5."""

    lexicon: Mapping[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 0.01
    slope: float = 5.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *self.lexicon.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]:
            if (normalized := normalize_text(phrase)).strip():
                automaton.add_word(normalized, (len(normalized), phrase, weight))
        automaton.make_automaton()
        return automaton

    def weigh(self, text: str) -> tuple[float, list[str]]:
        """Return the match weight per word and the distinct matched terms, ignoring matches inside exceptions."""
        normalized = normalize_text(text)
        hits = self._automaton.iter(normalized) if len(self._automaton) else ()
        # Sort by start offset, longest first and exceptions before terms, so enclosing matches are processed first.
        matches = sorted(
            (end - size, -end, weight is not None, term, weight)
            for end, (size, term, weight) in hits
        )
        total_weight = 0.0
        terms = set()
        exception_end = -1
        for _, negative_end, is_term, term, weight in matches:
            if not is_term:
                exception_end = max(exception_end, -negative_end)
            elif -negative_end > exception_end:
                total_weight += weight
                terms.add(term)
        return max(total_weight, 0.0) / max(
            normalized.count(" ") - 1, _MIN_WORDS
        ), sorted(terms)

    def score(self, density: float) -> float:
        """Return a score from 0 to 1 that increases with ``density``."""
        return float(
            _sigmoid(
                self.slope * (_log_density(density) - _log_density(self.threshold))
            )
        )


def normalize_text(text: str) -> str:
    """Lowercase ``text``, replace homoglyphs with plain letters and surround each word with a single space."""
    text = _SYMBOL_IN_WORD.sub(
        lambda match: match[0].translate(_SYMBOLS), unicodedata.normalize("NFKC", text)
    )
    return (
        normalize_code_points(text, _normalization_table())
        .tobytes()
        .decode("utf-32-le")
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(INSULTS), text: str = "text"
) -> DataFrame:
    """Append ``score`` and the matched ``terms``. Texts are not truncated; null or empty ones get the lowest score."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        for density, terms in map(broadcast_model.value.weigh, texts.to_pylist()):
            yield broadcast_model.value.score(density), terms

    return with_computed_columns(
        docs, "score double, terms array<string>", score_batch, text_or_empty(text)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", max_score: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``max_score``, with their columns unchanged."""
    return filter_by_text(
        docs,
        text,
        lambda texts: score_toxicity(texts, model),
        F.col("score") < max_score,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(INSULTS),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 50_000,
) -> ToxicityModel:
    """Extend and reweight ``base_model`` using at most ``max_rows`` labelled documents.

    A word's weight is the probability that it is toxic, given how many toxic and clean documents contain it. Every
    word that reaches the minimum weight is kept. Duplicates and near-duplicates count once; otherwise every word in a
    heavily duplicated toxic text would look toxic. Null ids and labels are skipped, and an id with conflicting labels
    is treated as toxic. If either class has no examples, ``base_model`` is returned.
    """
    valid_labels = labels.select(
        column(doc_id).alias("id"), (column(label).cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        bounded_sample(valid_labels, F.col("id"), max_rows)
        .groupBy("id")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    texts = docs.select(
        column(doc_id).alias("id"), text_or_empty(text).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    examples, n_toxic, n_clean = _deduplicate_examples(
        checkpoint(texts.withColumn("row", F.xxhash64("id", "text")))
    )
    if not (n_toxic and n_clean):
        return base_model

    model = replace(
        base_model,
        lexicon=_learn_weights(
            examples, base_model.lexicon, n_toxic / (n_toxic + n_clean)
        ),
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    density_udf = make_batch_udf(
        docs.sparkSession,
        "double",
        lambda values: [
            broadcast_model.value.weigh(value)[0] for value in values.to_pylist()
        ],
    )
    points = (
        examples.select("row", "toxic", density_udf("text").alias("density"))
        .distinct()
        .toArrow()
        .sort_by("row")
    )
    return _calibrate(model, points["density"].to_numpy(), points["toxic"].to_numpy())


@cache
def _normalization_table() -> np.ndarray:
    def normalize_char(char: str) -> str:
        category = unicodedata.category(char)
        if category[0] not in "LMN":
            return "" if category == "Cf" else " "
        unaccented = unicodedata.normalize(
            "NFC", _ACCENT.sub("", unicodedata.normalize("NFD", char.lower()))
        )
        return _HOMOGLYPH_TO_ASCII.get(unaccented, unaccented)

    return character_table(normalize_char)


def _deduplicate_examples(examples: DataFrame) -> tuple[DataFrame, int, int]:
    """Return examples sharing no MinHash key with an earlier one in their class, plus their toxic and clean counts."""

    def compute_minhash_keys(texts: pa.Array) -> Iterable[np.ndarray]:
        shingle_sets = (
            shingle_set(text, _COPY_SHINGLE_WORDS) for text in texts.to_pylist()
        )
        return [
            minhash_keys(shingles, _COPY_KEYS, _COPY_HASHES) if len(shingles) else []
            for shingles in shingle_sets
        ]

    keys = make_batch_udf(examples.sparkSession, "array<bigint>", compute_minhash_keys)(
        F.col("text").cast("binary")
    )
    sketches = checkpoint(examples.select("row", "toxic", keys.alias("keys")))
    exploded_df = sketches.select("row", "toxic", F.explode("keys").alias("key"))
    first_per_key = exploded_df.groupBy("toxic", "key").agg(F.min("row").alias("row"))
    deduplicated_df = checkpoint(
        first_per_key.groupBy("row", "toxic")
        .count()
        .filter(F.col("count") == _COPY_KEYS)
    )
    class_counts = dict(deduplicated_df.groupBy("toxic").count().collect())
    return (
        examples.join(F.broadcast(deduplicated_df.select("row")), "row"),
        class_counts.get(True, 0),
        class_counts.get(False, 0),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    seen = set()
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for row in batch.to_pylist():
            if row["row"] not in seen:
                seen.add(row["row"])
                counts[row["toxic"]].update(set(normalize_text(row["text"]).split()))
        for is_toxic, word_counts in counts.items():
            yield {
                "word": list(word_counts),
                "toxic": [is_toxic] * len(word_counts),
                "n": list(word_counts.values()),
            }


def _learn_weights(
    examples: DataFrame, seed_lexicon: Mapping[str, float], toxic_fraction: float
) -> dict:
    """Update each word's log-odds per document, starting from its seed weight or, if it has none, a low prior."""
    purity = max(_TOXIC_WORD_PURITY, (1 + toxic_fraction) / 2)
    toxic_log_ratio, clean_log_ratio = np.log(
        [purity / toxic_fraction, (1 - purity) / (1 - toxic_fraction)]
    ).tolist()
    log_likelihood_ratio = F.when(F.col("toxic"), toxic_log_ratio).otherwise(
        clean_log_ratio
    )
    word_counts = map_batches(
        examples, "word string, toxic boolean, n bigint", _count_words
    )
    evidence = word_counts.groupBy("word").agg(
        F.sum(F.col("n") * log_likelihood_ratio).alias("evidence")
    )

    seed_terms = {normalize_text(term).strip(): term for term in seed_lexicon}
    is_seed = F.col("word").isin(list(seed_terms))
    selected_words = evidence.filter(
        is_seed
        | (F.col("evidence") >= _logit(_LEAST_WEIGHT) - _logit(_TOXIC_WORD_PRIOR))
    )
    lexicon = dict(seed_lexicon)
    for word, logit_delta in sorted(selected_words.collect()):
        term = seed_terms.get(word, word)
        lexicon[term] = round(
            float(
                _sigmoid(
                    _logit(seed_lexicon.get(term, _TOXIC_WORD_PRIOR)) + logit_delta
                )
            ),
            6,
        )
    return lexicon


def _calibrate(
    model: ToxicityModel, densities: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Grid-search the threshold and slope, regularized toward the model's current values in case labels are scarce."""
    levels, inverse = np.unique(
        np.round(_log_density(densities), 2), return_inverse=True
    )
    n_toxic = np.bincount(inverse, labels)
    n_total = np.bincount(inverse)
    factors = 2 ** np.linspace(-3, 3, 49)

    def loss(candidate: tuple[float, float]) -> float:
        margins = (
            model.slope
            * candidate[1]
            * (levels - _log_density(model.threshold * candidate[0]))
        )
        return (
            n_total @ np.logaddexp(0, margins)
            - n_toxic @ margins
            + 4 * np.square(np.log(candidate)).sum()
        )

    threshold_factor, slope_factor = min(
        ((a, b) for a in factors for b in factors), key=loss
    )
    return replace(
        model,
        threshold=float(model.threshold * threshold_factor),
        slope=float(model.slope * slope_factor),
    )


def _log_density(density: float | np.ndarray) -> float | np.ndarray:
    return np.log(density + _DENSITY_EPSILON)


def _sigmoid(value: float) -> float:
    return np.exp(-np.logaddexp(0, -value))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))
