"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed character n-grams
separates the languages with that bit set from the rest. Loss-weighted decoding picks the codeword nearest to the
predicted bits, weighting each bit by its accuracy for that language (Escalera, Pujol and Radeva, "On the
decoding process in ternary error-correcting output codes", 2010).
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.characters import character_table, append_code_points
from feedgate.llm.runtime import (
    make_batch_udf,
    deterministic_random,
    map_batches,
    text_or_empty,
    with_computed_columns,
)
from feedgate.sources.scratch import checkpoint

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_TEXT_COUNT = _BUCKETS
_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 2**16
_SMOOTHING = 0.05
_MAX_CONFIDENCE = 4.0
_MAX_EXHAUSTIVE_CODE_BITS = 31
# The finite field GF(128), modulo x^7 + x + 1.
_FIELD_SIZE, _FIELD_POLYNOMIAL = 128, 0b1000_0011
_MAX_LANGUAGES_IN_MEMORY = 16


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` and ``trust`` (the per-bit reliability weights) have shape ``(n_languages, n_bits)``.
    ``weights`` has shape ``(n_buckets, n_bits)``.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each classifier's mean log-odds, scaled by the square root of the n-gram count.

        The scale factor is capped so that long mixed-language texts still get low confidence.
        """
        log_odds, n_grams = self.bias.copy(), 1
        for buckets in _iter_ngram_buckets(text):
            log_odds += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            n_grams += len(buckets)
        return log_odds / n_grams * min(np.sqrt(n_grams), _MAX_CONFIDENCE)

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the language of the nearest codeword, its softmax probability, and its lead over the runner-up."""
        distances = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        likelihoods = np.exp(distances.min() - distances)
        runner_up, best = np.sort(np.append(likelihoods / likelihoods.sum(), 0))[-2:]
        return self.languages[distances.argmin()], float(best), float(best - runner_up)


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with a large Hamming distance between rows, using at most 127 bits.

    Small language sets use an exhaustive code, and up to 128 languages use the rows of a Hadamard matrix. Beyond
    that, each additional base-128 digit of the language index multiplies in a row with permuted columns. This yields
    Gold codes, which still have a minimum distance of 56 bits at 16,384 codewords.
    """
    indices = np.arange(n_languages)
    n_splits = 2 ** max(n_languages - 1, 0) - 1
    if n_splits <= _MAX_EXHAUSTIVE_CODE_BITS:
        return 2.0 * (np.arange(1, n_splits + 1) >> indices[:, None] & 1) - 1
    hadamard = np.ones((1, 1))
    while len(hadamard) < min(n_languages, _FIELD_SIZE):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    code = hadamard[indices % _FIELD_SIZE, 1:]
    exponent = 1
    while (indices := indices // _FIELD_SIZE).any():
        exponent += 2
        code = code * hadamard[indices % _FIELD_SIZE][:, _field_powers(exponent)]
    return code


def _field_powers(exponent: int) -> np.ndarray:
    """Raise each of the elements 1 to 127 to ``exponent`` in GF(128)."""
    elements = [1]
    while len(elements) < _FIELD_SIZE - 1:
        doubled = 2 * elements[-1]
        elements.append(
            doubled ^ _FIELD_POLYNOMIAL if doubled >= _FIELD_SIZE else doubled
        )
    return np.take(elements, np.argsort(elements) * exponent % len(elements))


def train_language_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "lang",
    tuning_rows: int = 2000,
) -> LanguageModel:
    """Train on the ``examples`` that have a label and at least one letter. If there are none, the model is empty.

    N-gram counts are pre-aggregated in each task before the shuffle, and the classifiers consume one language's
    counts at a time, so training scales to any number of languages. Per-bit reliability is then estimated on about
    ``tuning_rows`` rows per language.
    """
    labelled = examples.select(
        text_or_empty(text).alias("text"), column(label).cast("string").alias("label")
    )
    labelled = labelled.filter(F.col("label").isNotNull())
    partial_counts = map_batches(
        labelled, "label string, bucket int, n bigint", _count_ngrams
    )
    totals = checkpoint(
        partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    )
    doc_counts = dict(
        sorted(
            totals.filter(F.col("bucket") == _TEXT_COUNT).select("label", "n").collect()
        )
    )

    model = _fit_bit_classifiers(
        doc_counts, _counts_by_language(totals, list(doc_counts))
    )
    if len(doc_counts) < 2:
        return model
    sample_fractions = {language: tuning_rows / n for language, n in doc_counts.items()}
    fraction_map = F.from_json(
        F.lit(json.dumps(sample_fractions)), "map<string, double>"
    )
    sample = labelled.filter(
        deterministic_random(F.col("text"))
        < F.try_element_at(fraction_map, F.col("label"))
    )
    return replace(model, trust=_measure_bit_reliability(model, sample))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_lead: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the lead over the runner-up is below ``min_lead``).

    Long texts are processed in blocks and never truncated. If the text is null or has no letters, or the model has
    no languages, the result is ``und`` with score 0 and is marked ambiguous. Ties are broken by language name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Iterator[tuple]:
        local_model = broadcast_model.value
        for value in texts.to_pylist():
            if local_model.languages and _has_letter(value):
                language, score, lead = local_model.decode(local_model.margins(value))
                yield language, score, lead < min_lead
            else:
                yield UNDETERMINED, 0.0, True

    return with_computed_columns(
        docs,
        "lang_pred string, score double, ambiguous boolean",
        predict,
        text_or_empty(text),
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def _letter_table() -> np.ndarray:
    return character_table(
        lambda char: char.lower() if unicodedata.category(char)[0] in "LM" else " "
    )


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets for each block of text.

    Each block is prefixed with the tail of the previous one, so n-grams at block boundaries are counted exactly once.
    """
    padded, overlap = f" {text} ", np.empty(0, np.uint32)
    for start in range(0, len(padded), _BLOCK_CHARS):
        code_points = append_code_points(
            overlap, padded[start : start + _BLOCK_CHARS], _letter_table()
        )
        hashes = [code_points * _MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[length:])
                * _MULTIPLIER
            )
        new_hashes = [
            ngrams[max(len(overlap) - length, 0) :]
            for length, ngrams in enumerate(hashes)
        ]
        yield (np.concatenate(new_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)
        overlap = code_points[1 - _MAX_NGRAM_LENGTH :]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield partial n-gram counts per language.

    To bound memory, only the first languages seen are accumulated for the whole task. The rest are flushed per batch.
    """
    counts = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))

    def flush_counts(label: str) -> dict:
        nonzero = np.flatnonzero(totals := counts.pop(label))
        return {
            "label": [label] * len(nonzero),
            "bucket": nonzero,
            "n": totals[nonzero],
        }

    for batch in batches:
        rows = sorted(
            zip(batch["label"].to_pylist(), batch["text"].to_pylist()),
            key=itemgetter(0),
        )
        for label, label_rows in groupby(rows, itemgetter(0)):
            for text in filter(_has_letter, map(itemgetter(1), label_rows)):
                counts[label][_TEXT_COUNT] += 1
                for buckets in _iter_ngram_buckets(text):
                    np.add.at(counts[label], buckets, 1)
            if len(counts) > _MAX_LANGUAGES_IN_MEMORY:
                yield flush_counts(label)
    yield from map(flush_counts, list(counts))


def _counts_by_language(
    totals: DataFrame, languages: list[str]
) -> Iterator[np.ndarray]:
    for start in range(0, len(languages), _MAX_LANGUAGES_IN_MEMORY):
        batch = languages[start : start + _MAX_LANGUAGES_IN_MEMORY]
        indexed = totals.select(
            (F.array_position(F.lit(batch), F.col("label")) - 1).alias("row"),
            "bucket",
            "n",
        )
        table = indexed.filter(
            (F.col("row") >= 0) & (F.col("bucket") < _BUCKETS)
        ).toArrow()
        counts = np.zeros((len(batch), _BUCKETS))
        counts[table["row"].to_numpy(), table["bucket"].to_numpy()] = table[
            "n"
        ].to_numpy()
        yield from counts


def _fit_bit_classifiers(
    doc_counts: Mapping[str, int], ngram_counts: Iterable[np.ndarray]
) -> LanguageModel:
    """Fit one naive Bayes classifier per bit.

    Languages are weighted equally within each class, so high-resource languages do not dominate.
    """
    code = codewords(len(doc_counts))
    n_docs = np.array(list(doc_counts.values()))
    is_pos, is_neg = code > 0, code < 0
    pos_probs, neg_probs = (
        np.zeros((_BUCKETS, code.shape[1]), np.float32) for _ in range(2)
    )
    background = np.full(_BUCKETS, 1 / _BUCKETS)
    for counts, pos_weights, neg_weights in zip(
        ngram_counts, is_pos / is_pos.sum(axis=0), is_neg / is_neg.sum(axis=0)
    ):
        nonzero = np.flatnonzero(counts)
        frequencies = counts[nonzero] / counts.sum()
        background[nonzero] += frequencies
        for probs, mixture_weights in [
            (pos_probs, pos_weights),
            (neg_probs, neg_weights),
        ]:
            probs[nonzero] += np.multiply.outer(
                frequencies, (1 - _SMOOTHING) * mixture_weights, dtype=np.float32
            )
    for probs in (pos_probs, neg_probs):
        probs += _SMOOTHING * background[:, None] / (len(n_docs) + 1)
    weights = np.log(np.divide(pos_probs, neg_probs, out=pos_probs), out=pos_probs)
    bias = np.log(n_docs @ is_pos) - np.log(n_docs @ is_neg)
    return LanguageModel(tuple(doc_counts), code, weights, bias, np.ones_like(code))


def _measure_bit_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Return each bit's accuracy per language, normalized so that each language's weights average 1."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    margins_udf = make_batch_udf(
        sample.sparkSession,
        "array<double>",
        lambda texts: [
            broadcast_model.value.margins(text) for text in texts.to_pylist()
        ],
    )
    bits = sample.select(
        "label", F.posexplode(margins_udf("text")).alias("bit", "margin")
    )
    accuracy = np.ones_like(model.codewords)
    for label, bit, n, n_pos in (
        bits.groupBy("label", "bit")
        .agg(F.count("*"), F.count_if(bits.margin > 0))
        .collect()
    ):
        row = model.languages.index(label)
        n_correct = n_pos if model.codewords[row, bit] > 0 else n - n_pos
        accuracy[row, bit] = (n_correct + 1) / (n + 2)
    return accuracy / accuracy.mean(axis=1, keepdims=True)
