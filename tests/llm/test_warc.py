from __future__ import annotations

import gzip
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from feedgate.llm.warc import (
    coalesce_ranges,
    read_payloads,
    read_records,
    write_archives,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.tables import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
ROWS = [
    *[(n, f"https://example.org/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    *[(n, f"https://example.org/{n}", "<p>copy</p>") for n in range(20, 50)],
    (
        10,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (11, None, "no url"),
    (11, None, "no url"),
    (None, "https://example.org/no-id", "<p>copy</p>"),
]


def expected_record(page_id: int | None, html: str | None) -> tuple:
    payload = (html or "").encode()
    response_id = max(
        other_id
        for other_id, _, text in ROWS
        if (text or "") == (html or "") and other_id is not None
    )
    record_fields = (
        ("response", None, payload)
        if response_id == page_id
        else ("revisit", response_id, None)
    )
    return (
        page_id,
        len(payload),
        b32encode(sha1(payload).digest()).decode(),
        *record_fields,
    )


def test_records_round_trip_and_payloads_are_deduplicated(either_spark, tmp_path):
    pages_df = table(either_spark, PAGES_SCHEMA, ROWS).selectExpr(
        "*", "1 AS sha1", "2 AS response_id"
    )
    index_df = write_archives(pages_df, str(tmp_path), file_bytes=2000)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    records = read_records(index_df, str(tmp_path)).select(*columns).collect()
    assert Counter(map(tuple, records)) == Counter(
        expected_record(page_id, html) for page_id, _, html in ROWS
    )

    entries = index_df.collect()
    assert len({entry.file for entry in entries}) > 3
    for entry in entries:
        record = gzip.decompress(
            (tmp_path / entry.file).read_bytes()[
                entry.offset : entry.offset + entry.length
            ]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type") == 1
        )
        assert f"Content-Length: {len(body) - 4}".encode() in header and body.endswith(
            b"\r\n\r\n"
        )

    payloads_df = read_payloads(index_df.filter("page_id IN (3, 21)"), str(tmp_path))
    assert collect_sorted_rows(payloads_df, "page_id", "payload") == [
        (3, b"123 456"),
        (21, b"<p>copy</p>"),
    ]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    index_df = write_archives(
        table(spark, PAGES_SCHEMA, ROWS), str(tmp_path), min_revisit_bytes=12
    )
    assert collect_sorted_rows(index_df.select("record_type").distinct()) == [
        ("response",)
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    index_df = write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert (
        read_records(index_df, str(tmp_path)).count()
        == read_payloads(index_df, str(tmp_path)).count()
        == 0
    )


def test_corrupt_record_raises_only_when_selected(spark, tmp_path):
    index_df = write_archives(
        table(spark, PAGES_SCHEMA, [(1, "a", "first"), (2, "b", "second")]).coalesce(1),
        str(tmp_path),
    )
    corrupt_entry = index_df.filter("page_id = 1").first()
    with open(tmp_path / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + 40)
        file.write(b"damage")
    assert (
        read_records(index_df.filter("page_id = 2"), str(tmp_path)).first().payload
        == b"second"
    )
    with pytest.raises(PySparkException, match="CorruptArchive"):
        read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 100, 110, 120, 130, 140)
    ]
    reads = [
        (start, end, len(group))
        for start, end, group in coalesce_ranges(entries, max_gap=5, max_read=40)
    ]
    assert reads == [(0, 35, 4), (100, 140, 4), (140, 150, 1)]
