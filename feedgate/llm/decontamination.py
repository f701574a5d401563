"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

Documents and benchmark items are normalized to words with one space around each. The patterns are the word n-grams
of each item. A shift table, indexed by the hash of the current byte block, gives the minimum distance to the next
possible pattern end. When the shift is zero, the bucket of patterns with that suffix is compared directly
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.runtime import (
    filter_by_text,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from feedgate.operators.joins import sparse_lookup_join
from feedgate.sources.scratch import checkpoint, snapshot

_HITS_SCHEMA = (
    "hit_spans array<struct<start:bigint,end:bigint>>, item_ids array<string>"
)
OVERLAP_SCHEMA = f"n_words bigint, n_hit bigint, {_HITS_SCHEMA}"

# Words consist of digits, lowercased ASCII letters and any non-ASCII bytes.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower()) if byte < 128 and chr(byte).isalnum() else 32
    for byte in range(128)
)
_NORMALIZATION_TABLE += bytes(range(128, 256))

_BLOCK_BYTES = 8
_MAX_SUFFIX_BYTES = 64
_LENGTH_CLASSES = (4, 8, 16, 32)
_LANE_BYTES = 512
_TABLE_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = 2**24,
) -> DataFrame:
    """Append columns describing each document's overlap with the benchmark, using n-grams of ``window`` words.

    ``n_words`` is the word count, and ``n_hit`` the number of words covered by a match. ``hit_spans`` holds their
    ranges as zero-based word offsets, and ``item_ids`` the distinct ids of the matched items, sorted as strings.

    An item shorter than ``window`` words is a single n-gram. Null or wordless texts and items never match; an item
    with a null id produces hits but is not listed. Texts are read in full and never persisted. A benchmark larger than
    ``pass_bytes`` is searched in multiple passes, each broadcasting about four times that size. Only the hits
    are persisted between passes, and only documents that may have hits are shuffled.
    """
    items = benchmark.select(
        column(item_id).cast("string").alias("id"),
        text_or_empty(item_text).alias("text"),
    ).distinct()
    n_passes = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // pass_bytes + 1
    text_bytes = text_or_empty(text).cast("binary")
    null_hits = F.lit(None).cast(f"array<struct<{_HITS_SCHEMA}>>")

    def broadcast_matcher(pass_index: int) -> Broadcast:
        batch = items.filter(
            F.pmod(F.xxhash64("id", "text"), n_passes) == pass_index
        ).collect()
        return docs.sparkSession.sparkContext.broadcast(WindowSearch(batch, window))

    def with_overlap(
        df: DataFrame, matcher: Broadcast, texts: Column, prior_hits: Column
    ) -> DataFrame:
        return with_computed_columns(
            df,
            OVERLAP_SCHEMA,
            lambda *columns: matcher.value.overlaps(*columns),
            texts,
            prior_hits,
        )

    def compute_hits(pass_index: int) -> DataFrame:
        """Checkpoint one pass's hits. They depend only on the text, so its hash is the join key, not a row id."""
        matcher = broadcast_matcher(pass_index)
        matched = with_overlap(
            docs.select(text_bytes.alias("text")), matcher, F.col("text"), null_hits
        ).filter("n_hit > 0")
        hits = F.struct("hit_spans", "item_ids").alias("hits")
        checkpointed = checkpoint(
            matched.groupBy(F.sha2("text", 256).alias(key_col), hits).count()
        )
        matcher.destroy()
        return checkpointed

    if n_passes == 1:
        return with_overlap(docs, broadcast_matcher(0), text_bytes, null_hits)
    key_col = unique_column_name(docs, "text_key")
    hits_col = unique_column_name(docs, "earlier")
    hits_by_text = reduce(
        DataFrame.union, map(compute_hits, range(1, n_passes))
    ).groupBy(key_col)
    lookup = snapshot(
        hits_by_text.agg(
            F.collect_list("hits").alias(hits_col), F.max("count").alias("n_rows")
        )
    )
    keyed = docs.withColumn(key_col, F.sha2(text_bytes, 256))
    joined = sparse_lookup_join(
        keyed,
        lookup.narrowed(lookup.rows.drop("n_rows")),
        [key_col],
        "left",
        sizes=lookup.rows,
    )
    reordered = joined.select(*map(column, docs.columns), hits_col)
    return with_overlap(
        reordered, broadcast_matcher(0), text_bytes, F.col(hits_col)
    ).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, leaving all columns unchanged."""
    return filter_by_text(
        docs,
        text,
        lambda texts: find_overlap(texts, benchmark, window),
        F.col("n_hit") == 0,
    )


class WindowSearch:
    """Index of the word n-grams of ``(id, text)`` items, stored as offsets into a buffer holding each item once."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int):
        normalized = [_join_words(_split_words(text.encode())) for _, text in items]
        self._ids = [item_id for item_id, _ in items]
        self._item_ends = np.cumsum([len(text) for text in normalized])
        buffer = b"".join(normalized)
        space_offsets = np.flatnonzero(
            np.frombuffer(buffer, np.uint8) == ord(" ")
        ).astype(np.int32)
        n_words = np.array([text.count(b" ") - 1 for text in normalized], np.int32)
        widths = np.repeat(np.minimum(n_words, window), n_words + 1)
        end_indices = np.arange(len(space_offsets), dtype=np.int32) + widths
        is_valid = (widths > 0) & (
            end_indices < np.repeat(np.cumsum(n_words + 1, dtype=np.int32), n_words + 1)
        )
        starts = space_offsets[is_valid]
        ends = space_offsets[end_indices[is_valid]] + 1
        # The shortest pattern bounds the maximum shift, so short patterns get separate tables.
        classes = np.searchsorted(_LENGTH_CLASSES, ends - starts, side="right")
        self._tables = [
            WuManber(buffer, starts[classes == i], ends[classes == i])
            for i in np.unique(classes)
        ]

    def overlaps(self, texts: pa.Array, prior_hits: pa.Array) -> Iterator[tuple]:
        """Yield an ``OVERLAP_SCHEMA`` row for each text, merged with ``prior_hits`` from previous passes."""
        normalized = [_join_words(_split_words(text)) for text in texts.to_pylist()]
        buffer = b"\n".join(normalized)
        doc_offsets = np.cumsum([0, *[len(text) + 1 for text in normalized]])
        matches_by_doc = defaultdict(list)
        ids_by_pattern = {}
        for table in self._tables:
            for start, pattern, offsets in table.occurrences(buffer):
                doc_index = doc_offsets.searchsorted(start, side="right") - 1
                matches_by_doc[doc_index].append(
                    (int(start - doc_offsets[doc_index]), pattern)
                )
                if pattern not in ids_by_pattern:
                    ids_by_pattern[pattern] = {
                        self._ids[i]
                        for i in self._item_ends.searchsorted(offsets, "right")
                    }

        for doc_index, (text, doc_hits) in enumerate(
            zip(normalized, prior_hits.to_pylist())
        ):
            spans = [
                (span["start"], span["end"])
                for hits in doc_hits or ()
                for span in hits["hit_spans"]
            ]
            item_ids = {
                item_id for hits in doc_hits or () for item_id in hits["item_ids"]
            }
            word_index, prev_start = 0, 0
            for start, pattern in sorted(matches_by_doc.get(doc_index, ())):
                word_index = word_index + text.count(b" ", prev_start, start)
                prev_start = start
                spans.append((word_index, word_index + pattern.count(b" ") - 1))
                item_ids |= ids_by_pattern[pattern]
            spans = _merge_spans(spans)
            yield text.count(b" ") - 1, sum(
                end - start for start, end in spans
            ), spans, sorted(item_ids - {None})


class WuManber:
    """Finds every occurrence of the patterns ``buffer[start:end]``. Only pattern suffixes are indexed."""

    def __init__(self, buffer: bytes, starts: np.ndarray, ends: np.ndarray):
        suffix_length = min(_MAX_SUFFIX_BYTES, int((ends - starts).min()))
        self._block = min(_BLOCK_BYTES, suffix_length // 2 + 1)
        self._longest_shift = suffix_length - self._block + 1
        blocks = self._blocks(buffer)
        last_block_offsets = ends - self._block

        self._shifts = np.full(2**_TABLE_BITS, self._longest_shift, np.uint8)
        for shift in reversed(range(self._longest_shift)):
            self._shifts[self._slots(blocks, last_block_offsets - shift)] = shift
        keys = self._bucket_keys(blocks, last_block_offsets)
        order = np.argsort(keys)
        self._buffer = buffer
        self._keys = keys[order]
        self._starts = starts[order]
        self._ends = ends[order]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes, list[int]]]:
        """Yield the start offset, pattern and pattern buffer offsets of every match, including overlapping ones."""
        blocks = self._blocks(text)
        get_bucket = cache(self._bucket)
        candidates = self._stops(blocks, len(text))
        keys = self._bucket_keys(blocks, candidates)
        bucket_starts = self._keys.searchsorted(keys)
        has_key = self._keys.take(bucket_starts, mode="clip") == keys
        for end, bucket_start in zip(
            (candidates[has_key] + self._block).tolist(),
            bucket_starts[has_key].tolist(),
        ):
            for length, patterns in get_bucket(bucket_start).items():
                if length <= end and (pattern := text[end - length : end]) in patterns:
                    yield end - length, pattern, patterns[pattern]

    def _bucket(self, bucket_start: int) -> dict[int, dict[bytes, list[int]]]:
        """Group a bucket's distinct patterns by length, so even a large bucket needs only one lookup per length."""
        entries = slice(
            bucket_start, self._keys.searchsorted(self._keys[bucket_start], "right")
        )
        by_length = defaultdict(dict)
        for start, end in zip(
            self._starts[entries].tolist(), self._ends[entries].tolist()
        ):
            by_length[end - start].setdefault(self._buffer[start:end], []).append(start)
        return by_length

    def _stops(self, blocks: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return the offsets of zero-shift blocks. The text is scanned in vectorized lanes that shift independently."""
        n_blocks = n_bytes - self._block + 1
        offsets = np.arange(self._longest_shift - 1, n_blocks, _LANE_BYTES)
        lane_ends = np.minimum(offsets + _LANE_BYTES, n_blocks)
        candidates = [offsets[:0]]
        while len(offsets):
            shifts = self._shifts[self._slots(blocks, offsets)]
            candidates.append(offsets[shifts == 0])
            offsets = offsets + np.maximum(shifts, 1)
            in_bounds = offsets < lane_ends
            offsets = offsets[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    @staticmethod
    def _blocks(text: bytes) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(text), "<u8", text + bytes(_BLOCK_BYTES), strides=1)

    def _hashes(self, blocks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (blocks[offsets] & np.uint64(256**self._block - 1)) * _MULTIPLIER

    def _slots(self, blocks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (self._hashes(blocks, offsets) >> np.uint64(64 - _TABLE_BITS)).astype(
            np.intp
        )

    def _bucket_keys(
        self, blocks: np.ndarray, last_block_offsets: np.ndarray
    ) -> np.ndarray:
        """Hash the entire indexed suffix, to separate patterns that end in the same block."""
        keys = self._hashes(blocks, last_block_offsets)
        for shift in range(self._longest_shift - 1, 0, -self._block):
            keys = (keys ^ keys >> np.uint64(32)) * _MULTIPLIER + self._hashes(
                blocks, last_block_offsets - shift
            )
        return keys


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
