"""Check that every row is output exactly once when tasks fail after processing their input and are retried."""

from __future__ import annotations

from feedgate.llm.packing import pack_pieces
from feedgate.llm.warc import read_records, write_archives
from tests.tables import collect_sorted_rows
from tests.test_lost_tasks import failing_once

N_ROWS = 3000


def test_index_excludes_archives_from_failed_attempts(spark, tmp_path):
    pages = spark.range(N_ROWS, numPartitions=3).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(id, 2000) AS html"
    )
    records = read_records(
        write_archives(failing_once(pages), str(tmp_path)), str(tmp_path)
    )
    assert collect_sorted_rows(records, "page_id") == [(n,) for n in range(N_ROWS)]


def test_chunks_get_unique_positions_after_task_retry(spark):
    chunks = spark.range(N_ROWS, numPartitions=3).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 7 AS length"
    )
    packed = pack_pieces(failing_once(chunks), 8).collect()
    assert (
        len(packed)
        == len({(chunk.sequence_id, chunk.offset) for chunk in packed})
        == N_ROWS
    )
