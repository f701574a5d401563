"""Delivery comparisons keep task sizes bounded, regardless of delivery size or contact key skew."""

from __future__ import annotations

from feedgate.loads import changes
from feedgate.loads.changes import delivery_changes
from tests.events import EventLogReader
from tests.tables import make_line, collect_sorted_rows, write_tables

DELIVERIES = [{"delivery_id": n, "feed_id": 1} for n in (1, 2)]


def test_partition_count_scales_with_line_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "_LINES_PER_TASK", 10, raising=False)
    lines = [
        make_line(delivery_id, n, contact_id=n + delivery_id)
        for delivery_id in (1, 2)
        for n in range(400)
    ]
    changes_df = delivery_changes(
        spark, write_tables(tmp_path, deliveries=DELIVERIES, contact_rows=lines)
    )
    assert changes_df.rdd.getNumPartitions() >= len(lines) / 10
    assert collect_sorted_rows(changes_df) == [
        (2, 1, 1, "removed", None),
        (2, 401, 1, "added", None),
    ]


def test_hot_contact_key_does_not_cause_shuffle_skew(large_data_spark, tmp_path):
    lines = [make_line(1, n, contact_id=7, city=f"Town {n}") for n in range(5000)]
    lines += [
        make_line(1, 5000, contact_id=8),
        make_line(2, 1, contact_id=7, city="Town 4999", zip="01234"),
    ]
    tables_dir = write_tables(tmp_path, deliveries=DELIVERIES, contact_rows=lines)
    events = EventLogReader(large_data_spark)
    actual = collect_sorted_rows(delivery_changes(large_data_spark, tables_dir))
    assert actual == [(2, 7, 1, "changed", "zip"), (2, 8, 1, "removed", None)]
    assert events.shuffled_rows() < 500
