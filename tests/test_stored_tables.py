"""Tables written by multiple runs must stay consistent after a failure or rerun."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedgate.contacts import STANDARD_RULES, STRICT_RULES
from feedgate.feeds.rule_sets import load_by_feed_rules
from feedgate.loads.changes import contact_table, upsert_contacts
from feedgate.loads.day_folders import DailyPartitions
from feedgate.loads.incremental import IncrementalLoad
from feedgate.loads.reloads import scheduled_full_reload
from feedgate.sources.feed_targets import FeedTargets
from feedgate.sources.keyed_table import KeyedTable
from feedgate.sources.tables import read_table
from tests.events import EventLogReader
from tests.tables import (
    get_file_mtimes,
    make_line,
    collect_sorted_rows,
    write_table,
    write_tables,
)


def create_contact_rows_table(spark, tmp_path, *lines: dict):
    return read_table(
        spark,
        write_tables(tmp_path / "tables", contact_rows=list(lines)),
        "contact_rows",
    )


def test_keyed_table_applies_each_version_once_and_compacts_old_changes(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], n_buckets=1, fold_every=3
    )
    assert table.read().count() == 0
    for version in range(5):
        assert table.upsert(
            spark.range(version, version + 2).withColumn("value", F.lit(version)),
            version,
        )
    assert table.upsert(spark.range(9).withColumn("value", F.lit(-1)), 4) is None
    assert collect_sorted_rows(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "slot=4",
        "slot=0",
    }


def test_small_upsert_writes_only_its_bucket_and_cleans_up_old_parts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], n_buckets=4, fold_every=2
    )
    table.upsert(spark.range(100).withColumn("value", F.lit(0)))
    single_row_df = spark.range(7, 8)
    initial_mtimes = get_file_mtimes(tmp_path / "parts")
    for value in range(1, 9):
        table.upsert(single_row_df.withColumn("value", F.lit(value)))
    (bucket,) = {
        file.split("/")[-3] for file in table.read(near=single_row_df).inputFiles()
    }
    changed_files = dict(
        get_file_mtimes(tmp_path / "parts").items() - initial_mtimes.items()
    )
    assert {file.parts[-3] for file in changed_files if file.suffix == ".parquet"} == {
        bucket
    }
    assert (
        len(list((tmp_path / "parts" / bucket).iterdir())) <= 4
        and len(list(tmp_path.glob("manifest*"))) == 2
    )
    assert collect_sorted_rows(table.read()) == [(n, 8 * (n == 7)) for n in range(100)]


def test_keyed_table_file_listing_tasks_scale_with_cores_not_buckets(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], n_buckets=cores + 50)
    table.upsert(spark.range(5000))
    events = EventLogReader(spark)
    df = table.read()
    assert events.widest_stage() <= cores
    assert df.count() == 5000 and spark.conf.getAll == original_conf


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.upsert(spark.range(2).withColumn("value", F.lit("old")))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.upsert(
            spark.range(2).withColumn(
                "value",
                F.when(F.col("id") == 0, "new").otherwise(F.raise_error("lost")),
            )
        )
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "old")]
    table.upsert(spark.range(1).withColumn("value", F.lit("new")))
    assert collect_sorted_rows(table.read()) == [(0, "new"), (1, "old")]


def test_upsert_contacts_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        upsert_contacts(spark, awkward_dir, str(tmp_path))
    )
    upsert_contacts(spark, awkward_dir, str(tmp_path))
    assert (
        collect_sorted_rows(contact_table(spark, str(tmp_path / "target")).read())
        == first_run_rows
    )


def test_uncommitted_increment_is_invisible_and_reloaded_by_next_run(spark, tmp_path):
    days = [datetime(2024, 2, day) for day in (20, 21, 22)]
    lines_df = create_contact_rows_table(
        spark,
        tmp_path,
        *[make_line(1, n, received_at=day) for n, day in enumerate(days)] * 2,
    )
    load = IncrementalLoad(spark, str(tmp_path / "load"))
    load.run(lines_df, 1, until=days[1])
    load.write_increment(lines_df, 2, until=days[2])
    assert collect_sorted_rows(load.read(), "line_no", "run_no") == [(0, 1)]

    load.run(lines_df, 3)
    assert collect_sorted_rows(load.read(), "line_no", "run_no") == [
        (0, 1),
        (1, 3),
        (2, 3),
    ]
    mtimes_before = get_file_mtimes(tmp_path / "load")
    load.run(lines_df, 4)
    assert get_file_mtimes(tmp_path / "load") == mtimes_before


def test_late_arriving_lines_are_loaded_exactly_once_by_next_run(
    either_spark, tmp_path
):
    source_dir = tmp_path / "contact_rows.parquet"
    load = IncrementalLoad(either_spark, str(tmp_path / "load"))
    source_dir.mkdir()
    batches = [
        [make_line(1, 2)],
        [
            make_line(1, 2),
            make_line(1, 3),
            make_line(1, 4, received_at=datetime(2024, 1, 1)),
        ],
        [make_line(1, 3)],
    ]
    for run_no, lines in enumerate(batches, start=1):
        write_table(source_dir / f"{run_no}.parquet", "contact_rows", lines)
        load.run(read_table(either_spark, str(tmp_path), "contact_rows"), run_no)
    assert collect_sorted_rows(load.read(), "line_no", "run_no") == [
        (2, 1),
        (3, 2),
        (4, 2),
    ]


def test_rebuild_clears_partition_without_valid_rows_and_preserves_those_out_of_range(
    spark, tmp_path
):
    cities_by_day = {1: ["#1"], 2: ["#1"], 3: ["#1", "Troy", "York"], 5: ["#1"]}
    rows = [
        make_line(
            10 * day + n, 2, received_at=datetime(2024, 3, day, 23, 59), city=city
        )
        for day, cities in cities_by_day.items()
        for n, city in enumerate(cities)
    ]
    lines_df = create_contact_rows_table(spark, tmp_path, *rows).repartition(4)
    table_dir = tmp_path / "days"
    table = DailyPartitions(str(table_dir))
    table.build(lines_df, STANDARD_RULES)
    out_of_range_mtimes = get_file_mtimes(
        table_dir / "day=2024-03-01"
    ) | get_file_mtimes(table_dir / "day=2024-03-05")

    for _ in range(2):
        table.rebuild(lines_df, STRICT_RULES, date(2024, 3, 2), date(2024, 3, 4))
        assert [
            (day.day, city)
            for day, city in collect_sorted_rows(table.read(spark), "day", "city")
        ] == [
            (1, "#1"),
            (3, "Troy"),
            (3, "York"),
            (5, "#1"),
        ]
    assert out_of_range_mtimes.items() <= get_file_mtimes(table_dir).items()
    assert len(list((table_dir / "day=2024-03-03").glob("*.parquet"))) == 1


def test_full_reload_is_idempotent_and_read_feed_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_sorted_rows(
        scheduled_full_reload(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(scheduled_full_reload(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )
    feed_id = first_run_rows[0][0]
    feed_df = FeedTargets(str(tmp_path / "targets")).read_feed(spark, feed_id)
    assert collect_sorted_rows(feed_df) == [
        row for row in first_run_rows if row[0] == feed_id
    ]
    assert (
        "PartitionFilters: [isnotnull(bucket"
        in feed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_load_by_feed_rules_reports_actual_written_row_counts(
    either_spark, awkward_dir, tmp_path
):
    outcomes_df = load_by_feed_rules(either_spark, awkward_dir, str(tmp_path)).filter(
        "n_written > 0"
    )
    written_counts_df = (
        FeedTargets(str(tmp_path / "targets"))
        .read(either_spark)
        .groupBy("feed_id", "delivery_id")
        .count()
    )
    assert collect_sorted_rows(written_counts_df) == collect_sorted_rows(
        outcomes_df, "feed_id", "delivery_id", "n_written"
    )
