"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedgate.functions.names import column
from feedgate.llm.runtime import map_batches, text_or_empty
from feedgate.sources.filesystem import read_text, get_scheme

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 32 * 2**20
# Slightly larger than a typical batch of texts.
_BLOCK_BYTES = 5 * 2**20
_WORDS_PER_CALL = 2_000
_WORDS_PER_GATHER = 2**15
_WHITE_SPACE = re.compile(rb"\s")


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int,
    doc_id: str = "doc_id",
    text: str = "text",
    word_by_word: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, length, doc_tokens, ids)`` for each piece of at most ``max_length`` tokens.

    Each document is encoded with the given ``tokenizers`` file and terminated with ``eos_token_id``, so a null or
    empty text yields only that token. ``ids`` holds little-endian 32-bit integers, and ``start`` is the piece's token
    offset in the document. Every row is treated as a document, even if its id is null or duplicated. Other columns
    are dropped, and empty input produces no rows.

    ``word_by_word`` encodes each distinct word only once, which is many times faster. The ids are identical as long
    as the tokenizer discards whitespace and never merges across it. This mode also processes very long texts in
    blocks, so it needs little memory beyond the text and its ids. Neither mode truncates texts.
    """
    spark = docs.sparkSession
    is_local = get_scheme(tokenizer_file) is None
    definition = (
        Path(tokenizer_file).read_text("utf-8")
        if is_local
        else read_text(spark, tokenizer_file)
    )
    broadcast_definition = spark.sparkContext.broadcast(definition)
    texts_df = docs.select(
        column(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _get_encoder(broadcast_definition.value)
        for batch in batches:
            ids, ends = (encoder.by_words if word_by_word else encoder.by_texts)(
                batch["text"]
            )
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, ends, eos_token_id),
                np.diff(ends, prepend=0) + 1,
                max_length,
            )

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return map_batches(
        texts_df,
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary",
        tokenize_batches,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> dict:
    n_pieces = -(-doc_tokens // max_length)
    doc_idx = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = _concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
    length = np.minimum(doc_tokens[doc_idx] - start, max_length)
    offsets = np.append(0, np.cumsum(length) * ID_TYPE.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    return {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "ids": packed,
    }


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield blocks of about ``_BLOCK_BYTES``, split at word boundaries, each with the index of its first text."""
    _, offset_buffer, data = texts.buffers()
    offset_type = np.int64 if texts.type == pa.large_string() else np.int32
    offsets = np.frombuffer(offset_buffer, offset_type)[texts.offset :][
        : len(texts) + 1
    ]
    start = int(offsets[0])
    while start < offsets[-1]:
        min_end = min(start + _BLOCK_BYTES, int(offsets[-1]))
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(min_end)
        whitespace_match = _WHITE_SPACE.search(data, min_end, offsets[last])
        end = whitespace_match.start() if whitespace_match else int(offsets[last])
        block_offsets = pa.py_buffer(offsets[first : last + 1].clip(start, end))
        yield first, pa.Array.from_buffers(
            texts.type, last - first, [None, block_offsets, data]
        )
        start = end


class _WordCache:
    """Cache of token ids by word, backed by buffers that total ``_CACHE_BYTES`` and are never copied.

    When a buffer fills up, the newest entries are evicted, since frequent words are among the first to be cached.
    """

    def __init__(self, id_type: np.dtype):
        self._text = np.zeros(_CACHE_BYTES * 3 // 8, np.uint8)
        self._ids = np.zeros(_CACHE_BYTES * 3 // 8 // id_type.itemsize, id_type)
        self._text_ends, self._id_ends = np.zeros((2, _CACHE_BYTES // 32), np.int32)
        self._n_words = 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, token ids and token counts of the cache hits among the distinct ``words``."""
        buffers = [None, pa.py_buffer(self._text_ends), pa.py_buffer(self._text)]
        positions = pc.index_in(
            pa.Array.from_buffers(pa.string(), self._n_words, buffers), value_set=words
        )
        entries = np.flatnonzero(positions.is_valid())
        starts = self._id_ends[entries]
        lengths = self._id_ends[entries + 1] - starts
        return (
            positions.drop_null().to_numpy(),
            self._ids[_concat_ranges(starts, lengths)],
            lengths,
        )

    def add(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Cache ``words``, which must be an unsliced array, unless they would not fit even after eviction."""
        sizes = pc.binary_length(words).to_numpy()
        text = np.frombuffer(words.buffers()[2], np.uint8)[: sizes.sum()]
        updates = [
            (self._text, self._text_ends, text, sizes),
            (self._ids, self._id_ends, ids, lengths),
        ]
        for n_retained in (self._n_words, self._n_words * 3 // 4):
            has_capacity = all(
                ends[n_retained] + len(values) <= len(buffer)
                for buffer, ends, values, _ in updates
            )
            if has_capacity and n_retained + len(words) < len(self._id_ends):
                for buffer, ends, values, counts in updates:
                    buffer[ends[n_retained] : ends[n_retained] + len(values)] = values
                    ends[n_retained + 1 : n_retained + 1 + len(words)] = ends[
                        n_retained
                    ] + np.cumsum(counts)
                self._n_words = n_retained + len(words)
                return


class _Encoder:
    """Encodes a batch of texts into a flat array of token ids and the end offset of each text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )

    def by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        encoded = [
            np.array(encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.cumsum([len(ids) for ids in encoded])

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, ID_TYPE)]
        token_counts = np.zeros(len(texts), np.int64)
        for first, block in _blocks(texts):
            word_lists = pc.ascii_split_whitespace(block)
            words = word_lists.flatten().dictionary_encode()
            ids, starts, lengths = self._table(words.dictionary.cast(pa.string()))
            indices = words.indices.to_numpy()
            offsets = word_lists.offsets.to_numpy()
            for start in range(0, len(indices), _WORDS_PER_GATHER):
                chunk = indices[start : start + _WORDS_PER_GATHER]
                id_chunks.append(ids[_concat_ranges(starts[chunk], lengths[chunk])])
                id_offsets = np.append(0, np.cumsum(lengths[chunk]))
                token_counts[first : first + len(block)] += np.diff(
                    id_offsets[(offsets - start).clip(0, len(chunk))]
                )
        return np.concatenate(id_chunks), np.cumsum(token_counts)

    def _table(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of the distinct ``words``, with each word's start offset and token count."""
        hits, cached_ids, cached_lengths = self._cache.look_up(words)
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids, new_lengths = self._encoded(new_words, cached_ids.dtype)
        self._cache.add(new_words, new_ids, new_lengths)
        lengths = np.concatenate([cached_lengths, new_lengths])
        order = np.argsort(np.concatenate([hits, misses]))
        return (
            np.concatenate([cached_ids, new_ids]),
            (np.cumsum(lengths) - lengths)[order],
            lengths[order],
        )

    def _encoded(
        self, words: pa.Array, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, id_type)]
        lengths = [np.empty(0, np.int64)]
        for chunk_start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[chunk_start : chunk_start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in chunk])
            ids.append(np.array(encoded.ids, id_type))
            lengths.append(
                np.diff(
                    np.searchsorted([start for start, _ in encoded.offsets], word_ends),
                    prepend=0,
                )
            )
        return np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return a cached encoder shared by all tasks on a Python worker."""
    return _Encoder(definition)
