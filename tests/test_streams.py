"""Streams resume without data loss or duplicates, even when the last micro-batch is replayed."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from feedgate.sources.keyed_table import KeyedTable
from feedgate.sources.tables import read_table
from feedgate.streaming.landing import LandingZone
from feedgate.streaming.run_monitor import RunMonitor
from tests.tables import make_line, collect_sorted_rows, write_table

OLD = datetime(2023, 1, 1)
NEW = datetime(2024, 1, 1)
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


@pytest.fixture
def follow(tmp_path):
    """Stream two batches, simulating a crash after the first is written but before its checkpoint commit."""

    def run(
        stream, table_name: str, first_batch: list[dict], second_batch: list[dict]
    ) -> list[tuple]:
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        write_table(landing_dir / "1.parquet", table_name, first_batch)
        stream.start(
            LandingZone(str(landing_dir), files_per_batch=1)
        ).awaitTermination()
        rows_before_restart = collect_sorted_rows(stream.read())
        for commit_file in (Path(stream.folder) / "checkpoint" / "commits").glob("*0*"):
            commit_file.unlink()
        write_table(landing_dir / "2.parquet", table_name, second_batch)
        stream.start(
            LandingZone(str(landing_dir), files_per_batch=1)
        ).awaitTermination()
        return rows_before_restart

    return run


def test_late_arriving_error_marks_finished_run_as_failed(spark, tmp_path, follow):
    def make_audit_record(
        feed_id: int, run_id: int, seq: int, level: str, message: str
    ) -> dict:
        base_fields = {
            "feed_id": feed_id,
            "run_id": run_id,
            "seq": seq,
            "logged_at": datetime(2024, 3, run_id, seq),
        }
        return {**base_fields, "log_level": level, "log_message": message}

    stream = RunMonitor(spark, str(tmp_path / "stream"))
    first_batch = [
        make_audit_record(feed_id, run_id, 2, "INFO", "Run finished")
        for feed_id, run_id in ((1, 1), (1, 2), (2, 9))
    ]
    first_batch.append(make_audit_record(1, 3, 1, "ERROR", "Run failed"))
    second_batch = [
        first_batch[-1],
        make_audit_record(1, 2, 1, "ERROR", "Run failed"),
        make_audit_record(1, 4, 1, "INFO", "Run started"),
    ]
    rows_before_restart = follow(stream, "audit_records", first_batch, second_batch)
    assert rows_before_restart[0] == (1, 3, 3, "failed", datetime(2024, 3, 2, 2), 1)
    assert collect_sorted_rows(stream.read()) == [
        (1, 4, 4, "incomplete", datetime(2024, 3, 1, 2), 2),
        (2, 1, 9, "finished", datetime(2024, 3, 9, 2), 0),
    ]


def test_batch_reads_only_affected_weeks_and_run_can_move_to_earlier_week(
    spark, tmp_path
):
    stream = RunMonitor(spark, str(tmp_path / "stream"))
    landing_dir = tmp_path / "landing"

    def ingest_batch(file_name: str, *records: tuple[int, int, str]) -> None:
        rows = [
            {"feed_id": 1, "run_id": run_id, "logged_at": datetime(2024, month, 1)}
            | {"log_level": message, "log_message": message}
            for run_id, month, message in records
        ]
        write_table(landing_dir / file_name, "audit_records", rows)
        stream.start(LandingZone(str(landing_dir))).awaitTermination()

    landing_dir.mkdir()
    ingest_batch("1.parquet", (1, 1, "Run finished"), (2, 2, "ERROR"))
    history_files = list((tmp_path / "stream" / "runs").rglob("*.parquet"))
    for file in history_files:
        file.write_text("spoiled on purpose, so that reading it would fail")
    ingest_batch("2.parquet", (3, 4, "ERROR"), (4, 5, "Run started"))
    assert collect_sorted_rows(stream.read()) == [
        (1, 4, 4, "incomplete", datetime(2024, 1, 1), 2)
    ]
    ingest_batch("3.parquet", (4, 3, "Run finished"))
    assert len(history_files) == 2 and collect_sorted_rows(stream.read()) == [
        (1, 4, 3, "failed", datetime(2024, 5, 1), 1)
    ]


def count_files_per_partition(table: KeyedTable, stream, tmp_path) -> set[int]:
    """Ingest one batch whose keys span all tasks and buckets; return the distinct file counts per ``table`` partition."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        make_line(n, 64 * block, feed_id=n, contact_id=n)
        for n in range(400)
        for block in range(2)
    ]
    write_table(landing_dir / "1.parquet", "contact_rows", lines)
    stream.start(LandingZone(str(landing_dir))).awaitTermination()
    assert stream.read().count() == 400
    return {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in Path(table.folder).glob("parts/*/*")
    }
