"""Compress vectors to one byte per subvector using product quantization and equal-average nearest neighbor search.

Two subvectors ("parts") whose component sums differ by ``gap`` have a squared distance of at least ``gap**2 / width``.
Each codebook is therefore sorted by sum. The search starts at the subvector's sum and expands in both directions until
that lower bound exceeds the best distance found (Guan and Kamel, "Equal-average hyperplane partitioning method for
vector quantization of image data", 1992).

All arithmetic is on integer values, so results do not depend on partitioning or retries. Vectors are never shuffled:
each training iteration broadcasts the codebooks, and each task returns one table of partial sums of the same size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.runtime import map_batches, with_computed_columns
from feedgate.sources import filesystem

# Entries are searched in blocks of this size, so that one matrix multiplication handles many subvectors.
_STEP_ENTRIES = 16
_EXACT_IN_DOUBLE = 2**53


@dataclass(frozen=True)
class Codebooks:
    """Codebook ``entries`` indexed by subvector, entry and component. A value x is stored as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    def save(self, spark: SparkSession, uri: str) -> None:
        """Write the codebooks to a new JSON file. Never overwrites, since stored codes depend on their codebooks."""
        if filesystem.exists(spark, uri):
            raise FileExistsError(uri)
        fields = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "components": self.entries.ravel().tolist(),
        }
        filesystem.write_bytes(spark, uri, json.dumps(fields).encode())

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> Codebooks:
        """Load saved codebooks, so that a later job can decode stored codes or encode new vectors consistently."""
        fields = json.loads(filesystem.read_text(spark, uri))
        return cls(
            np.array(fields["components"], np.int64).reshape(fields["shape"]),
            fields["scale"],
        )

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Return fixed-point values indexed by subvector, vector and component. Short vectors are zero-padded."""
        n_parts, _, width = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        if lengths.max(initial=0) > n_parts * width:
            raise ValueError(
                f"These codebooks are for vectors of at most {n_parts * width} components"
            )
        limit = _EXACT_IN_DOUBLE / self.scale
        padded = np.zeros((len(vectors), n_parts * width))
        padded[np.arange(n_parts * width) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        fixed_point = np.floor(padded.clip(-limit, limit) * self.scale).astype(np.int64)
        return fixed_point.reshape(len(vectors), n_parts, width).swapaxes(0, 1)


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    n_rounds: int = 4,
    scale: int = 1024,
    vec_id: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``n_parts`` contiguous, equal-width subvectors by k-means on all valid vectors.

    Entries are initialized from the vectors with the smallest ids; null ids sort last, and ties are broken by vector.
    Each iteration replaces an entry with the floored mean of the subvectors assigned to it, and leaves unused entries
    unchanged. Duplicate rows all count. With fewer than ``n_entries`` vectors, there is one entry per vector, possibly
    none. Vectors are zero-padded to the maximum length, rounded up to a multiple of ``n_parts``.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256:
        raise ValueError(
            "Codes need at least one part, and from 1 to 256 entries for each"
        )
    valid_df = vectors.filter(is_finite_vector(vector_col)).select(
        column(vec_id).alias("id"), column(vector_col).alias("vector")
    )
    width = math.ceil((valid_df.agg(F.max(F.size("vector"))).first()[0] or 0) / n_parts)
    codebooks = Codebooks(np.zeros((n_parts, 0, width), np.int64), scale)
    seed_rows = valid_df.orderBy(F.asc_nulls_last("id"), "vector").take(n_entries)
    if seed_rows:
        seed_vectors = pa.array(
            [row.vector for row in seed_rows], pa.list_(pa.float64())
        )
        codebooks = replace(codebooks, entries=codebooks.parts_of(seed_vectors))
        for _ in range(n_rounds):
            codebooks = _refine_codebooks(codebooks, valid_df.select("vector"))
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Append ``code``, one byte per subvector indexing its nearest entry, and ``error``, the sum of squared distances.

    Rows whose vector is null or contains a null or non-finite component are dropped. Ties go to the lowest entry index.
    An empty vector is treated as all zeros. Scaled components are clipped at 2**53, and an error that overflows 64 bits
    is null. Duplicate rows are kept, existing output columns are overwritten, and empty input produces no rows.
    """
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(values: pa.Array) -> Iterator[tuple]:
        assignments, distances = zip(
            *map(
                nearest_entries,
                broadcast_codebooks.value.parts_of(values),
                broadcast_codebooks.value.entries,
            )
        )
        errors = (
            sum(map(int, row_dists))
            for row_dists in zip(*[part_dists.tolist() for part_dists in distances])
        )
        codes = map(bytes, np.column_stack(assignments).astype(np.uint8))
        return (
            (code, error if error < 2**63 else None)
            for code, error in zip(codes, errors)
        )

    return with_computed_columns(
        vectors.filter(is_finite_vector(vector_col)),
        "code binary, error bigint",
        encode,
        column(vector_col),
    )


def decode_vectors(
    encoded_df: DataFrame, codebooks: Codebooks, code_col: str = "code"
) -> DataFrame:
    """Append ``approximation``, the vector reconstructed from each code, or null if the code is null."""
    broadcast_entries = encoded_df.sparkSession.sparkContext.broadcast(
        (codebooks.entries + 0.5) / codebooks.scale
    )

    def decode(codes: pa.Array) -> Iterator[tuple]:
        for code in codes.to_pylist():
            yield (
                (
                    None
                    if code is None
                    else broadcast_entries.value[range(len(code)), list(code)].ravel()
                ),
            )

    return with_computed_columns(
        encoded_df, "approximation array<double>", decode, column(code_col)
    )


def is_finite_vector(vector_col: str) -> Column:
    """Check whether all components are finite. Evaluates to null if the vector is null or contains a null."""
    values = column(vector_col).cast("array<double>")
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(values, value) for value in (math.nan, math.inf, -math.inf)
    )
    return ~(has_nan | has_pos_inf | has_neg_inf)


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row of ``parts``, the index of the nearest row of ``entries`` and the squared distance to it."""
    width = parts.shape[1]
    max_gap = (
        2 * width * int(max(abs(parts).max(initial=0), abs(entries).max(initial=0)))
    )
    parts, entries = (
        values.astype(_select_exact_dtype(max_gap**2)) for values in (parts, entries)
    )
    sums = parts.sum(axis=1)
    entry_sums = entries.sum(axis=1)
    sort_order = np.argsort(entry_sums, kind="stable")
    blocks = np.split(sort_order, range(_STEP_ENTRIES, len(sort_order), _STEP_ENTRIES))
    start_blocks = np.searchsorted(entry_sums[sort_order][:-1], sums) // _STEP_ENTRIES

    best_idx = np.zeros(len(parts), np.intp)
    best_dist = np.full(len(parts), np.inf, parts.dtype)
    for start_block in np.unique(start_blocks):
        active_rows = dict.fromkeys(
            [False, True], np.flatnonzero(start_blocks == start_block)
        )
        for block_idx in sorted(
            range(len(blocks)), key=lambda block_idx: abs(block_idx - start_block)
        ):
            block = blocks[block_idx]
            is_upward = block_idx > start_block
            rows = active_rows[is_upward]
            gaps = sums[rows] - sums[rows].clip(
                entry_sums[block[0]], entry_sums[block[-1]]
            )
            # Keep searching when the bound equals the best distance, since an equidistant entry may have a lower index.
            rows = active_rows[is_upward] = rows[gaps * gaps <= width * best_dist[rows]]
            if len(rows):
                index, distance = _nearest_among(parts[rows], entries, np.sort(block))
                is_better = (distance < best_dist[rows]) | (
                    distance == best_dist[rows]
                ) & (index < best_idx[rows])
                best_idx[rows[is_better]], best_dist[rows[is_better]] = (
                    index[is_better],
                    distance[is_better],
                )
    return best_idx, best_dist


def _nearest_among(
    parts: np.ndarray, entries: np.ndarray, indexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    candidates = entries[indexes]
    distances = (candidates * candidates).sum(axis=1) - 2 * (parts @ candidates.T)
    nearest = distances.argmin(axis=1)
    return indexes[nearest], distances[np.arange(len(parts)), nearest] + (
        parts * parts
    ).sum(axis=1)


def _select_exact_dtype(max_value: int) -> type:
    """Use float64 for speed when it is exact, as it is for typical vectors; otherwise fall back to Python integers."""
    return np.float64 if max_value < _EXACT_IN_DOUBLE else object


def _refine_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each entry accumulates its subvectors' per-component sums, followed by their count."""
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)
    n_parts, n_entries, width = codebooks.entries.shape
    shape = (n_parts, n_entries, width + 1)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(shape, object)
        for batch in batches:
            for part_totals, parts, entries in zip(
                totals,
                broadcast_codebooks.value.parts_of(batch["vector"]),
                broadcast_codebooks.value.entries,
            ):
                fits_int64 = len(parts) * int(abs(parts).max(initial=0)) < 2**63
                sums = np.zeros(part_totals.shape, np.int64 if fits_int64 else object)
                parts_with_count = np.insert(parts, width, 1, axis=1).astype(sums.dtype)
                np.add.at(sums, nearest_entries(parts, entries)[0], parts_with_count)
                part_totals += sums
        cells = np.flatnonzero(totals)
        yield {"cell": cells, "total": totals.ravel()[cells].tolist()}

    cells = (
        map_batches(vectors, "cell int, total decimal(28, 0)", compute_partial_sums)
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    totals = np.zeros(shape, object)
    for cell, total in cells.collect():
        totals.flat[cell] = int(total)
    broadcast_codebooks.destroy()
    sums = totals[..., :width]
    counts = totals[..., width:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means.astype(np.int64))
