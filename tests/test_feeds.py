"""Tests for large rule tables, feed specs with duplicate keys, and feed chains."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedgate.feeds import rule_sets
from feedgate.feeds.chains import run_feed_chains
from feedgate.feeds.dependencies import feed_run_order, stale_downstream_feeds
from feedgate.feeds.specs import target_collisions, validate_feed_specs
from feedgate.learning.rule_suggestions import suggest_rules
from feedgate.sources.feed_targets import FeedTargets
from feedgate.sources.tables import CONTACT_FIELDS
from tests.tables import make_line, collect_sorted_rows, write_tables

NOW = datetime(2024, 3, 1)


def make_endpoint(path: str) -> dict:
    return {
        "connector": "s3",
        "details": {"filetype": "csv", "bucket": "b", "path": path},
    }


def make_spec(source: str, target: str) -> str:
    return json.dumps(
        {"source": make_endpoint(source), "destination": make_endpoint(target)}
    )


def make_rule(
    rule_id: int,
    rule_set: str,
    column: str,
    pattern: str | None = None,
    policy: str = "stop",
) -> dict:
    kind = "not_empty" if pattern is None else "forbid"
    definition = {
        "kind": kind,
        "column_name": column,
        "pattern": pattern,
        "policy": policy,
    }
    return {"rule_id": rule_id, "rule_set": rule_set, **definition}


def test_supports_large_rule_tables(spark, tmp_path):
    rules = [
        make_rule(n, "long" if n < 6000 else f"set{n % 1500}", "city", f"^x{n % 70}$")
        for n in range(10_000)
    ]
    data_dir = write_tables(
        tmp_path,
        check_rules=[*rules, make_rule(10_000, "long", "city", "Tro[y]")],
        feed_specs=[{"feed_id": 1, "rule_set": "long"}],
        contact_rows=[
            make_line(1, 2, city="Troy"),
            make_line(2, 2, city="York"),
            make_line(3, 2, city="x69"),
        ],
    )
    outcomes_df = rule_sets.load_by_feed_rules(spark, data_dir)
    assert collect_sorted_rows(outcomes_df, "delivery_id", "failed_rule_id") == [
        (1, 10_000),
        (2, None),
        (3, 69),
    ]
    impact = dict(
        collect_sorted_rows(
            rule_sets.rule_set_impact(spark, data_dir), "rule_set", "n_stopped"
        )
    )
    assert len(impact) == 1501 and impact["long"] == 2
    assigned_df = suggest_rules(spark, data_dir).filter("already_assigned")
    assert collect_sorted_rows(assigned_df, "pattern") == sorted(
        (f"^x{n}$",) for n in range(69)
    )


def test_duplicate_spec_keys_use_last_value(spark, tmp_path):
    duplicate_key_spec = (
        '{"name": "a", "name": "b", "source": 5, ' + make_spec("in/", "mid/")[1:]
    )
    spec_texts = [
        duplicate_key_spec,
        make_spec("mid/", "mid2/"),
        make_spec("x/", "mid/a/"),
    ]
    specs = [{"feed_id": n, "spec": text} for n, text in enumerate(spec_texts)]
    failure = dict(
        run_id=1,
        seq=1,
        feed_id=0,
        logged_at=NOW,
        log_level="ERROR",
        log_message="Run failed: x",
    )
    data_dir = write_tables(tmp_path, feed_specs=specs, audit_records=[failure])
    assert collect_sorted_rows(validate_feed_specs(spark, data_dir)) == [
        (0, None),
        (1, None),
        (2, None),
    ]
    assert collect_sorted_rows(
        target_collisions(spark, data_dir), "feed_id", "n_inside"
    ) == [(0, 1)]
    assert collect_sorted_rows(feed_run_order(spark, data_dir), "feed_id", "wave") == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(stale_downstream_feeds(spark, data_dir)) == [
        (0, 0, 0),
        (1, 1, 0),
    ]


def parse_spec_folders(spec_json: str | None) -> tuple | None:
    try:
        spec = json.loads(spec_json)
        destination = spec["destination"]
        endpoints = spec["source"], (
            destination[0] if isinstance(destination, list) else destination
        )
        folders = tuple(
            (endpoint["details"]["bucket"], endpoint["details"]["path"])
            for endpoint in endpoints
        )
    except (TypeError, ValueError, LookupError):
        return None
    return (
        folders
        if all(
            isinstance(part, str) and part not in ("", "None")
            for part in sum(folders, ())
        )
        else None
    )


def apply_rules(rows: list[dict], rules: list[dict]) -> tuple[int | None, list[dict]]:
    for rule in sorted(
        (rule for rule in rules if rule["column_name"] in CONTACT_FIELDS),
        key=lambda rule: rule["rule_id"],
    ):
        values = [
            row[rule["column_name"]]
            for row in rows
            if row[rule["column_name"]] is not None
        ]
        if rule["kind"] == "not_empty":
            rows = [row for row in rows if row[rule["column_name"]] is not None]
            if not rows and rule["policy"] == "stop":
                return rule["rule_id"], []
        elif rule["kind"] == "forbid" and rule["pattern"] is not None:
            try:
                if any(map(re.compile(rule["pattern"]).search, values)):
                    return rule["rule_id"], []
            except re.error:
                continue
    return None, rows


def reference_feed_results(data_dir: str) -> tuple[dict, dict]:
    """Compute each feed's expected report and output rows by running the feeds sequentially."""
    specs, rules, deliveries, contact_rows = (
        pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in ("feed_specs", "check_rules", "deliveries", "contact_rows")
    )
    valid_feeds = {
        row["feed_id"]: folders
        for row in specs
        if (folders := parse_spec_folders(row["spec"]))
    }
    feed_by_target = {target: feed for feed, (_, target) in sorted(valid_feeds.items())}
    sorted_deliveries = sorted(
        deliveries, key=lambda row: (row["landed_at"], row["delivery_id"])
    )
    latest_delivery_ids = {
        row["feed_id"]: row["delivery_id"] for row in sorted_deliveries
    }
    report = {
        row["feed_id"]: (
            "blocked" if row["feed_id"] in valid_feeds else "invalid",
            None,
            0,
            0,
        )
        for row in specs
    }
    rule_set_by_feed = {row["feed_id"]: row["rule_set"] for row in specs}
    written_rows = {}
    ready_feeds = [
        feed
        for feed, (source, _) in valid_feeds.items()
        if source not in feed_by_target
    ]
    for feed in ready_feeds:
        upstream = feed_by_target.get(valid_feeds[feed][0])
        input_rows = (
            [
                row
                for row in contact_rows
                if row["delivery_id"] == latest_delivery_ids.get(feed)
            ]
            if upstream is None
            else written_rows[upstream]
        )
        failed_rule_id, valid_rows = apply_rules(
            input_rows,
            [rule for rule in rules if rule["rule_set"] == rule_set_by_feed[feed]],
        )
        report[feed] = (
            "loaded" if failed_rule_id is None else "stopped",
            failed_rule_id,
            len(input_rows),
            len(valid_rows),
        )
        if failed_rule_id is None:
            written_rows[feed] = valid_rows
            ready_feeds += [
                other
                for other in valid_feeds
                if feed_by_target.get(valid_feeds[other][0]) == feed
            ]
    return report, written_rows


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    rule_set_by_feed = {10: "names", 30: "cities", 40: "no_at", 60: "phones"}
    specs = [
        {
            "feed_id": n,
            "rule_set": rule_set_by_feed.get(n),
            "spec": make_spec(f"f{n}/", f"f{n + 1}/"),
        }
        for n in range(70)
    ]
    cycle_edges = enumerate(["pq", "qp", "qr", "ss"], start=100)
    specs += [
        {"feed_id": n, "rule_set": "no_at", "spec": make_spec(source, target)}
        for n, (source, target) in cycle_edges
    ]
    specs.append({"feed_id": 200, "rule_set": "no_at", "spec": make_spec("f20/", "z/")})
    specs.append({"feed_id": 201, "rule_set": "phones", "spec": make_spec("y/", "w/")})
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        feed_specs=specs,
        check_rules=[
            make_rule(1, "names", "last_name", policy="skip"),
            make_rule(2, "cities", "city"),
            make_rule(3, "no_at", "address", "@"),
            make_rule(4, "phones", "phone"),
        ],
        deliveries=[
            {"delivery_id": n, "feed_id": 0, "file_name": "f", "landed_at": NOW}
            for n in (1, 2)
        ],
        contact_rows=[
            make_line(1, 2),
            *[make_line(2, 2, city="Troy")] * 2,
            make_line(2, 3, last_name=None),
            make_line(2, 4, address="a@b"),
        ],
    )


@pytest.mark.parametrize(
    ("session", "tables"),
    [
        ("spark", "sample_dir"),
        ("spark", "chain_dir"),
        ("large_data_spark", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
)
def test_feed_chains_match_sequential_execution(request, tmp_path, session, tables):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    expected_report, written_rows = reference_feed_results(data_dir)
    actual_report = collect_sorted_rows(run_feed_chains(spark, data_dir, str(tmp_path)))
    assert actual_report == sorted(
        (feed, *row) for feed, row in expected_report.items()
    )
    output_df = FeedTargets(str(tmp_path / "targets")).read(
        spark, "feed_id bigint, delivery_id bigint, line_no int"
    )
    expected = Counter(
        (feed, row["delivery_id"], row["line_no"])
        for feed, rows in written_rows.items()
        for row in rows
    )
    assert Counter(collect_sorted_rows(output_df)) == expected
