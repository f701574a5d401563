"""Write indexed WARC archives and read selected records by byte range.

Each record is a separate gzip member, so it can be read independently. Tasks write the archives and emit each
record's file, offset, length, URL and digest; Spark commits those rows as the index. Each task attempt uses
unique file names, so orphaned files from a lost executor are never indexed or read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import FeedgateError
from feedgate.functions.names import column
from feedgate.llm.runtime import map_batches
from feedgate.llm.task_folders import TaskFolder, resolve_task_folder
from feedgate.operators.joins import lookup_join, sparse_lookup_join
from feedgate.session import get_shuffle_partitions
from feedgate.sources.filesystem import join_uri, qualify_uri
from feedgate.sources.scratch import snapshot

INDEX_SCHEMA = "file string, offset bigint, length bigint, url string, payload_digest string, page_id bigint, record_type string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

# Constants defined by the WARC 1.1 specification.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_TYPE = "application/http;msgtype=response"
_END_OF_HEADER = b"\r\n\r\n"

_NO_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP, _GZIP_LEVEL = 31, 3
_BATCH_BYTES = 4 * 2**20


class CorruptArchive(FeedgateError):
    """Raised when a record cannot be parsed or does not match its index entry."""


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row to ``folder``, which must not already contain an index, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a response
    record and the others become revisit records with no payload. Only those pages are shuffled. A null payload is
    treated as empty, a null URL becomes ``about:blank``, and a null ID sorts lowest. Duplicate rows produce
    duplicate records, and other columns are not stored. Files roll over at ``file_bytes``, but an oversized
    payload is always written in full as a single record. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder = qualify_uri(pages.sparkSession, folder)
    payload = F.coalesce(column(payload_col).cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        column(page_id_col).cast("bigint").alias("page_id"),
        column(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    digest_groups = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    digest_counts_df = digest_groups.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n_rows")
    )
    duplicates = snapshot(digest_counts_df.filter("n_rows > 1"))
    annotated_df = sparse_lookup_join(
        hashed_df, duplicates, ["sha1"], "left", sizes=duplicates.rows
    )

    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    run_id = uuid.uuid4()
    archive_folder = resolve_task_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (
            _record(row, run_id, warc_date)
            for batch in batches
            for row in batch.to_pylist()
        )
        return _iter_batches(
            _write_files(records, archive_folder, file_bytes),
            lambda entry: len(entry["url"] or "") + 256,
        )

    map_batches(annotated_df, INDEX_SCHEMA, write_partition).write.parquet(
        join_uri(folder, "index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index in ``folder``. Filter it and pass the result to ``read_records``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(join_uri(folder, "index"))


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 2**16, max_read: int = 2**23
) -> DataFrame:
    """Read the record for each row of ``index_df``, skipping rows with a null file, offset or length.

    Rows are sorted by file and offset, and records at most ``max_gap`` bytes apart are coalesced into one read of
    up to ``max_read`` bytes. Each record is verified against its digest. A revisit record has a null ``payload``
    but reports the size and digest of the original payload.
    """
    spark = index_df.sparkSession
    archive_folder = resolve_task_folder(index_df.sparkSession, folder)
    locations_df = index_df.select("file", "offset", "length", "payload_digest").dropna(
        subset=["file", "offset", "length"]
    )
    sorted_df = locations_df.repartitionByRange(
        get_shuffle_partitions(spark), "file", "offset"
    ).sortWithinPartitions("file", "offset")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records = _read_files(entries, archive_folder, max_gap, max_read)
        return _iter_batches(
            records,
            lambda record: len(record["payload"] or b"") + len(record["url"]) + 256,
        )

    return map_batches(sorted_df, RECORD_SCHEMA, read_partition)


def read_payloads(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``(page_id, url, payload)`` for each row of ``index_df``, resolving revisits to their responses."""
    requested = snapshot(index_df.select("page_id", "url", "payload_digest"))
    responses_df = read_index(index_df.sparkSession, folder).filter(
        F.col("record_type") == "response"
    )
    digests_df = requested.rows.select("payload_digest").distinct()
    matched_df = sparse_lookup_join(
        responses_df, digests_df, ["payload_digest"], "left_semi"
    )
    locations_df = matched_df.groupBy("payload_digest").agg(
        F.min(F.struct("file", "offset", "length")).alias("place")
    )
    payloads_df = read_records(
        snapshot(locations_df.select("payload_digest", "place.*")).rows, folder
    )
    return lookup_join(
        requested.rows,
        payloads_df.select("payload_digest", "payload"),
        ["payload_digest"],
    ).drop("payload_digest")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge nearby byte ranges in one file into ``(start, end, entries)`` reads. Input must be sorted by offset."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        entry_start = entry["offset"]
        entry_end = entry["offset"] + entry["length"]
        if range_entries and (
            entry_start - end > max_gap or entry_end - start > max_read
        ):
            yield start, end, range_entries
            range_entries = []
        start, end = (
            (start, max(end, entry_end)) if range_entries else (entry_start, entry_end)
        )
        range_entries.append(entry)
    if range_entries:
        yield start, end, range_entries


def _iter_batches(
    rows: Iterable[dict], size_of: Callable[[dict], int]
) -> Iterator[dict]:
    batch, size = [], 0
    for row in chain(rows, [None]):
        if batch and (row is None or size >= _BATCH_BYTES):
            yield {name: [batch_row[name] for batch_row in batch] for name in batch[0]}
            batch, size = [], 0
        if row is not None:
            batch.append(row)
            size += size_of(row)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADER


def _record_id(run_id: uuid.UUID, page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(run_id, f'{page_id} {digest}').urn}>"


def _record(page: dict, run_id: uuid.UUID, warc_date: str) -> tuple[dict, bytes]:
    """Build the index entry and compressed WARC record for a page."""
    digest = b32encode(page["sha1"]).decode()
    is_revisit = page["response_id"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(run_id, page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or _NO_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": _BLOCK_TYPE,
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(run_id, page["response_id"], digest)
        warc_headers["Refers-To-Page-ID"] = page["response_id"]
    entry = {"url": page["url"], "payload_digest": digest, "page_id": page["page_id"]}
    record = zlib.compress(
        _format_header(_VERSION, warc_headers) + block + _END_OF_HEADER,
        _GZIP_LEVEL,
        _GZIP,
    )
    return entry | {"record_type": warc_headers["WARC-Type"]}, record


def _write_files(
    records: Iterator[tuple[dict, bytes]], folder: TaskFolder, file_bytes: int
) -> Iterator[dict]:
    fs, path = folder.connect(), folder.path
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            join_uri(path, file_name), compression=None, buffer_size=2**20
        ) as file:
            for entry, record in chain([first_record], records):
                file.write(record)
                yield entry | {
                    "file": file_name,
                    "offset": offset,
                    "length": len(record),
                }
                offset += len(record)
                if offset >= file_bytes:
                    break


def _read_files(
    entries: Iterator[dict], folder: TaskFolder, max_gap: int, max_read: int
) -> Iterator[dict]:
    fs, path = folder.connect(), folder.path
    for name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(join_uri(path, name)) as file:
            for start, end, range_entries in coalesce_ranges(
                file_entries, max_gap, max_read
            ):
                data = file.read_at(end - start, start)
                for entry in range_entries:
                    relative_offset = entry["offset"] - start
                    try:
                        yield _parse_record(
                            data[relative_offset : relative_offset + entry["length"]],
                            entry["payload_digest"],
                        )
                    except (zlib.error, KeyError, ValueError) as error:
                        raise CorruptArchive(
                            f"{name} at offset {entry['offset']}: {error}"
                        ) from error


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, body = data.split(_END_OF_HEADER, 1)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(gzip_member: bytes, indexed_digest: str) -> dict:
    warc_headers, body = _split_header(zlib.decompress(gzip_member, _GZIP))
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    header_digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    digest = header_digest if is_revisit else b32encode(sha1(payload).digest()).decode()
    if not digest == header_digest == indexed_digest:
        raise ValueError("the payload does not have the indexed digest")
    return {
        "page_id": int(warc_headers["Page-ID"]) if "Page-ID" in warc_headers else None,
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": int(warc_headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
