"""Compute 64-bit word shingle hashes and MinHash LSH keys for a text."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SHINGLES = 1024


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``shingle_size``-word shingles. A shorter text yields one shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with no words yields an empty array.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = _mix_hashes(shingles) + hashes[offset : offset + n_shingles]
    shingles = np.sort(_mix_hashes(shingles))
    return (
        shingles[np.append(True, shingles[1:] != shingles[:-1])] if words else shingles
    )


def minhash_keys(shingles: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per band. Two sets share each key with probability ``jaccard ** rows_per_band``."""
    multipliers = _permutation_multipliers(n_bands * rows_per_band)
    block_starts = range(0, len(shingles), _BLOCK_SHINGLES)
    signature = np.min(
        [
            (multipliers * shingles[start : start + _BLOCK_SHINGLES]).min(axis=1)
            for start in block_starts
        ],
        axis=0,
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in signature.reshape(rows_per_band, n_bands):
        keys = _mix_hashes(keys + row)
    return keys.view(np.int64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two arrays of unique values."""
    return len(np.intersect1d(left, right, assume_unique=True))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return values ^ values >> np.uint64(32)


@cache
def _permutation_multipliers(n: int) -> np.ndarray:
    """Return ``n`` multipliers. Each is odd, so multiplying by it permutes the 64-bit hash space."""
    return np.array(
        [[xxh3_64_intdigest(str(i).encode()) | 1] for i in range(n)], np.uint64
    )
