"""Tests for load output, source/target overlap checks, and audit logging."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from feedgate import (
    AuditLog,
    FileSource,
    FileTarget,
    Forbid,
    InvalidLoad,
    Load,
    run_load,
)
from feedgate.loads.drills import restart_after_stop
from feedgate.loads.quarantine import load_with_quarantine
from feedgate.plans.load import run_and_read_first_target
from tests.tables import make_line, collect_sorted_rows, write_tables

# Synthetic contacts. The forbidden character in VALID_CSV is in a row that is dropped before the pattern check.
CSV_HEADER = "delivery_id,first_name,last_name,company_name,address,city,zip\n"
VALID_CSV = (
    CSV_HEADER
    + '1, Ada,Stone,"Stone, ""S"" Ltd","1 Elm St\nFloor 2",Dover,01234\n1,,Reed,a@b,,,\n2,Bo,Nash,,,Troy,\n'
)
INVALID_CSV = VALID_CSV + "2,Cy,Orr,Acme,x@y,a@b,\n2,Di,Orr,Acme,,a@b,\n"
EXPECTED_LOADED_ROWS = [
    (
        "1",
        " Ada",
        "Stone",
        'Stone, "S" Ltd',
        "1 Elm St\nFloor 2",
        "Dover",
        "01234",
        " AdaStone",
    ),
    ("2", "Bo", "Nash", None, None, "Troy", None, "BoNash"),
]


@pytest.fixture
def source(tmp_path) -> Path:
    csv_path = tmp_path / "in" / "contacts.csv"
    csv_path.parent.mkdir()
    csv_path.write_text(VALID_CSV)
    return csv_path


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ("/data/in", "/data/in/"),
        ("/data/in/contacts.csv", "/data"),
        ("/data/in/*.csv", "file:///data/other/../in"),
        ("/data/{a,in}/part-*", "/data/in"),
        ("s3://bucket/in/a.csv", "s3a://bucket/in"),
        ("s3a://bucket/in", "s3a://bucket"),
        ("/data/in", "/data/in/day=1"),
        ("/data/*", "/data/in/day=1"),
        ("/data/{a/b,in/day=1}/part-*", "/data/in/day=1"),
    ],
)
def test_rejects_target_overlapping_source(spark, source, target):
    with pytest.raises(InvalidLoad, match="contains the source"):
        run_load(
            spark,
            Load(
                "copy", FileSource(source, "csv"), FileTarget(target, mode="overwrite")
            ),
        )


def test_group_validation_preserves_all_source_columns(either_spark, tmp_path):
    (tmp_path / "in.csv").write_text("_group,_salt,city\n1,x,Troy\n2,y,a@b\n")
    source = FileSource(str(tmp_path / "in.csv"), "csv")
    target = FileTarget(str(tmp_path / "out"))
    load = Load("groups", source, target, [Forbid("city", "@")], judge_by=["_group"])
    assert collect_sorted_rows(run_and_read_first_target(either_spark, load)) == [
        ("1", "x", "Troy")
    ]


def test_accepts_target_in_sibling_directory(spark, source):
    target = FileTarget(str(source.parent)[:-1], mode="overwrite")
    assert (
        run_load(
            spark, Load("copy", FileSource(str(source.parent), "csv"), target)
        ).rows_written
        == 3
    )


@pytest.mark.parametrize(
    ("pattern", "target"), [("in/*.csv", "in/out"), ("{in,other}/*.csv", "out/in")]
)
def test_accepts_target_not_matched_by_source_glob(
    spark, source, tmp_path, pattern, target
):
    load = Load(
        "copy",
        FileSource(f"{tmp_path}/{pattern}", "csv"),
        FileTarget(f"{tmp_path}/{target}"),
    )
    assert run_load(spark, load).rows_written == 3


def test_quarantine_and_restart_drill_write_audit_records(spark, tmp_path):
    lines = [
        make_line(1, 2),
        make_line(1, 2),
        make_line(1, 3),
        make_line(2, 2, city="a@b"),
    ]
    data_dir = write_tables(
        tmp_path / "tables", contacts=[{"contact_id": 1}], contact_rows=lines
    )
    load_with_quarantine(spark, data_dir, str(tmp_path / "a"))
    row_counts_df = (
        AuditLog(str(tmp_path / "a" / "audit"))
        .read(spark)
        .filter("num_rows IS NOT NULL")
    )
    assert collect_sorted_rows(row_counts_df, "stage", "num_rows") == [
        ("profile", 4),
        ("quarantine", 1),
        ("write", 2),
    ]

    restart_after_stop(spark, data_dir, str(tmp_path / "b"))
    final_stages_df = (
        AuditLog(str(tmp_path / "b" / "audit"))
        .read(spark)
        .filter("stage IN ('complete', 'error')")
    )
    assert [
        stage for _, stage in collect_sorted_rows(final_stages_df, "job", "stage")
    ] == ["complete", "error", "complete", "complete"]


def test_concurrent_loads_can_share_audit_log(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a\n1\n")
    source = FileSource(str(tmp_path / "in.csv"), "csv")
    audit_log = AuditLog(str(tmp_path / "audit"))
    loads = [
        Load(
            f"feed_{n}", source, FileTarget(str(tmp_path / f"out_{n}")), audit=audit_log
        )
        for n in range(8)
    ]
    with ThreadPoolExecutor(len(loads)) as pool:
        results = list(pool.map(partial(run_load, spark), loads))
    completed_df = audit_log.read(spark).filter(
        "stage = 'complete' AND day >= to_date(logged_at)"
    )
    assert collect_sorted_rows(completed_df, "run_id") == sorted(
        (result.run_id,) for result in results
    )
