"""Check that the jobs match their reference SQL and handle edge-case and empty tables."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedgate.catalog import get_reference_sql
from feedgate.llm import jobs
from tests.comparing import checked_side_by_side, diff_against_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.tables import collect_sorted_rows

EXACT_JOBS = [
    "benchmark_overlap",
    "group_near_duplicates",
    "filter_page_urls",
    "compress_embeddings",
]
OTHER_JOBS = [
    "predict_languages",
    "shard_documents",
    "archive_pages",
    "pack_documents",
    "scan_secrets",
    "rate_toxicity",
    "compress_embeddings",
    "scan_personal_data",
]
TEXTS = [*EDGE_CASE_TEXTS[:-1], "A b c d e", "a B c d e f", "x", None]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_dir) -> dict[str, str]:
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (n, text, [None, "en", "de"][n % 3], None, None)
            for n, text in enumerate(TEXTS)
        ],
        pages=[
            (n, [None, "http://A.net/x", "net/", "x://org/fr/"][n % 4], text)
            for n, text in enumerate(TEXTS)
        ],
        labels=[(n, None, [None, 0, 1][n % 3]) for n in range(len(TEXTS))],
        embeddings=[(n, [n / 7] * (n % 6), None) for n in range(len(TEXTS))],
        benchmark=[(1, None), (10, "b c"), (9, "C, d"), (None, "x")],
    )
    return {
        "sample": sample_dir,
        "odd": edge_case_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("none")),
    }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_jobs_match_reference_sql(spark, folders, tables):
    def diff_job(name: str) -> str | None:
        job = getattr(jobs, name)
        return diff_against_sql(
            job(spark, folders[tables]), get_reference_sql(job), folders[tables]
        )

    with checked_side_by_side(EXACT_JOBS, diff_job) as futures:
        assert {
            name: future.result() for name, future in futures.items()
        } == dict.fromkeys(EXACT_JOBS)


@pytest.mark.parametrize(("tables", "n_rows"), [("odd", len(TEXTS)), ("empty", 0)])
def test_other_jobs_return_one_row_per_input_row(spark, folders, tables, n_rows):
    def run_job(name: str) -> list:
        return getattr(jobs, name)(spark, folders[tables]).collect()

    with checked_side_by_side(OTHER_JOBS, run_job) as futures:
        for name, future in futures.items():
            assert sorted(row[0] for row in future.result()) == list(
                range(n_rows)
            ), name


def test_shards_report_text_size_and_checksum(spark, folders):
    actual = collect_sorted_rows(
        jobs.shard_documents(spark, folders["odd"]),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    encoded = [(text or "").encode() for text in TEXTS]
    assert actual == [
        (doc_id, len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in enumerate(encoded)
    ]


def test_chunks_report_token_id_checksum(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    packed = jobs.pack_documents(
        spark, write_corpus(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS)))
    )
    assert (
        collect_sorted_rows(
            packed, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
        == expected
    )


def test_secret_scan_reports_counts_by_type_and_span_digest(spark, tmp_path):
    # These are fake keys used only for this test.
    text = "é token=" + "ab12" * 6 + " AKIA" + "Q" * 16
    expected_spans = "assign:2:32,hex:8:32,access:33:53"
    result = jobs.scan_secrets(
        spark, write_corpus(tmp_path, documents=[(1, text), (2, None)])
    ).drop("spans")
    assert collect_sorted_rows(result) == [
        (1, 1, 1, 1, sha256(expected_spans.encode()).hexdigest()),
        (2, 0, 0, 0, sha256().hexdigest()),
    ]
