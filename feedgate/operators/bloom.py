"""Bloom filters built and queried using only Spark SQL expressions.

The bitset is a single array of bounded size. It is passed to tasks as a scalar subquery, so membership
tests need no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.sources.scratch import checkpoint

MAX_BYTES = 16 * 2**20

# Each probe sets four bits in one 64-bit word. _PASS_RATE is its false positive rate at eight probes per word.
_BITS_PER_PROBE = 4
_PROBES_PER_WORD = 8
_PASS_RATE = 0.035
_WORD_BYTES = 8


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    bits: DataFrame
    n_words: int
    n_probes: int
    seed: int

    def might_contain(self, *key_cols: Column, words: Column | None = None) -> Column:
        """Return a predicate that is false only if the key is definitely not in the set.

        ``key_cols`` must have the same types as the columns the filter was built from. Spark does not allow
        subqueries in lambdas, so inside one the caller must supply ``bits.scalar()`` as ``words``.
        """
        words = self.bits.scalar() if words is None else words
        probes = _probes(key_cols, self.n_words, self.n_probes, self.seed)
        return reduce(
            and_,
            [
                F.get(words, word_index).bitwiseAND(mask) == mask
                for word_index, mask in probes
            ],
        )


def estimate_filter_bytes(n_keys: int, error_rate: float) -> int:
    """Estimate the bytes needed to hold ``n_keys`` keys at a false positive rate of ``error_rate``."""
    return _WORD_BYTES * max(
        1, math.ceil(n_keys * _probe_count(error_rate) / _PROBES_PER_WORD)
    )


def build_bloom_filter(
    df: DataFrame,
    key_cols: Sequence[Column],
    n_keys: int,
    error_rate: float = 0.002,
    seed: int = 0,
    max_bytes: int = MAX_BYTES,
) -> BloomFilter:
    """Build a Bloom filter from the ``n_keys`` keys in ``df``.

    The size is capped at ``max_bytes``, at the cost of a higher false positive rate.
    """
    n_words = max(
        1, min(estimate_filter_bytes(n_keys, error_rate), max_bytes) // _WORD_BYTES
    )
    n_probes = max(
        1, min(_probe_count(error_rate), n_words * _PROBES_PER_WORD // max(n_keys, 1))
    )
    probes = [
        F.struct(word_index.alias("word"), mask.alias("mask"))
        for word_index, mask in _probes(key_cols, n_words, n_probes, seed)
    ]
    zero_words = df.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS mask"
    )
    masks = df.select(F.inline(F.array(*probes))).unionByName(zero_words)
    words = masks.groupBy("word").agg(F.bit_or("mask").alias("mask"))
    bits = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"].alias("bits")
    )
    return BloomFilter(checkpoint(bits), n_words, n_probes, seed)


def _probe_count(error_rate: float) -> int:
    return max(1, math.ceil(math.log(error_rate) / math.log(_PASS_RATE)))


def _probes(
    key_cols: Sequence[Column], n_words: int, n_probes: int, seed: int
) -> list[tuple[Column, Column]]:
    """Return the word index and bit mask for each probe."""
    one, probes = F.expr("1L"), []
    for probe_index in range(n_probes):
        key_hash = F.xxhash64(F.lit(f"{seed}.{probe_index}"), *key_cols)
        offsets = [
            F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(_BITS_PER_PROBE)
        ]
        mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.call_function("shiftleft", one, offset) for offset in offsets],
        )
        probes.append(
            (
                (F.shiftrightunsigned(key_hash, 6 * _BITS_PER_PROBE) % n_words).cast(
                    "int"
                ),
                mask,
            )
        )
    return probes
