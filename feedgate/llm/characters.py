"""Vectorized character mapping using a code point lookup table."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np

SPACE = ord(" ")


def character_table(replacement: Callable[[str], str]) -> np.ndarray:
    """Build a lookup table from each code point to the first code point of its ``replacement``, or 0 if empty."""
    codes = (
        ord(replacement(chr(code))[:1] or "\0") for code in range(sys.maxunicode + 1)
    )
    return np.fromiter(codes, np.uint32)


def normalize_code_points(text: str, table: np.ndarray) -> np.ndarray:
    """Map ``text`` to code points through ``table``, dropping zeros and leaving exactly one space around each word."""
    return append_code_points(np.empty(0, np.uint32), f" {text} ", table)


def append_code_points(prefix: np.ndarray, text: str, table: np.ndarray) -> np.ndarray:
    """Map ``text`` through ``table`` and append it to ``prefix``, dropping zeros and collapsing repeated spaces."""
    codes = table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    if len(prefix):
        codes = np.concatenate([prefix, codes])
    if not codes.all():
        codes = codes[codes != 0]
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    return codes[keep_mask]
