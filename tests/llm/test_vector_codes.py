from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm import vector_codes
from feedgate.llm.jobs import compress_embeddings
from feedgate.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    nearest_entries,
    train_codebooks,
)
from tests.llm.corpus import table, write_corpus
from tests.tables import collect_sorted_rows
from tests.test_lost_tasks import failing_once

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(
    subvectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(rows: list[tuple]) -> list[tuple]:
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    scaled_vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(scaled_vectors, 4, axis=1):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments, _ = brute_force_search(subvectors, centroids)
            for cluster in set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        assignments, distances = brute_force_search(subvectors, centroids)
        codebooks = [*codebooks, *centroids.ravel()]
        codes = [*codes, assignments.tolist()]
        errors = errors + distances
    checksum = sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    encoded = zip(valid_rows, zip(*codes), errors)
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], checksum)
        for (vec_id, _, label), code, error in encoded
    ]


@settings(deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([2, 50, 2**52]),
)
def test_search_matches_brute_force_with_ties_and_large_values(
    seed, n_centroids, n_dimensions, bound
):
    rng = np.random.default_rng(seed)
    subvectors, centroids = (
        rng.integers(-bound, bound, (n, n_dimensions)) for n in (40, n_centroids)
    )
    expected = brute_force_search(subvectors.astype(object), centroids.astype(object))
    assert all(map(np.array_equal, nearest_entries(subvectors, centroids), expected))


def test_search_prunes_centroids_by_component_sum(monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_search = vector_codes._nearest_among

    def search_spy(subvectors, centroids, indexes):
        comparison_counts.append(len(subvectors) * len(indexes))
        return original_search(subvectors, centroids, indexes)

    monkeypatch.setattr(vector_codes, "_nearest_among", search_spy)
    nearest_entries(
        *(
            rng.integers(0, 1000, (n, 1)) + rng.integers(0, 30, (n, 16))
            for n in (500, 256)
        )
    )
    assert sum(comparison_counts) < 0.15 * 500 * 256


def test_compression_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(Path(sample_dir) / "embeddings.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        compress_embeddings(spark, sample_dir)
    ) == reference_codes(rows)


def test_compression_matches_reference_with_edge_cases_and_skew(
    large_data_spark, tmp_path
):
    rng = Random(0)
    vectors = [
        [rng.randint(-40, 40) / 4096 for _ in range(8)] if n % 3 else [0.25] * 8
        for n in range(900)
    ]
    vectors[1:6] = [
        None,
        *[[invalid, *[0.0] * 7] for invalid in (None, math.nan, math.inf, -math.inf)],
    ]
    vectors[800] = [2.0**20] * 2 + [-0.0] * 6
    rows = [(n - 9, vector, [None, 1, 1, 2][n % 4]) for n, vector in enumerate(vectors)]
    rng.shuffle(rows)
    assert collect_sorted_rows(
        compress_embeddings(large_data_spark, write_corpus(tmp_path, embeddings=rows))
    ) == reference_codes(rows)


def test_codebooks_do_not_depend_on_partitioning_or_task_retries(spark):
    vectors_df = spark.range(600, numPartitions=3).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id * 3)) AS embedding"
    )
    results = [
        train_codebooks(df, 2, 9, n_rounds=2).entries
        for df in (vectors_df.coalesce(1), failing_once(vectors_df))
    ]
    assert np.array_equal(*results)


def test_handles_ragged_duplicate_and_extreme_vectors_and_column_collisions(spark):
    rows = [(1, [0.5, 0.25, -1.0]), (1, [0.5, 0.25, -1.0]), (None, []), (2, [1e300])]
    vectors_df = table(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'old' AS code", "7 AS result"
    )
    codebooks = train_codebooks(vectors_df, n_parts=2)
    decoded_df = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
    assert collect_sorted_rows(decoded_df, "vec_id", "result", "error") == [
        (None, 7, 0),
        (1, 7, 0),
        (1, 7, 0),
        (2, 7, 0),
    ]
    assert decoded_df.filter("vec_id = 1").first().approximation == pytest.approx(
        [0.5, 0.25, -1, 0], abs=1 / 1024
    )
    assert (
        encode_vectors(table(spark, VECTORS_SCHEMA, [(3, [-1e300])]), codebooks)
        .first()
        .error
        is None
    )
    assert (
        encode_vectors(
            vectors_df.limit(0), train_codebooks(vectors_df.limit(0))
        ).count()
        == 0
    )


@pytest.mark.parametrize("shape", [(4, 3, 2), (4, 0, 0)])
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, shape):
    saved = Codebooks(np.random.default_rng(0).integers(-(2**53), 2**53, shape), 512)
    uri = str(tmp_path / "books.json")
    saved.save(spark, uri)
    with pytest.raises(FileExistsError):
        saved.save(spark, uri)
    loaded = Codebooks.load(spark, uri)
    assert loaded.scale == 512 and np.array_equal(loaded.entries, saved.entries)
