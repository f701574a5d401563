"""Tests for JSON job descriptions and the CLI that runs them."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from feedgate import (
    Cast,
    Concat,
    DatabaseTarget,
    Forbid,
    InvalidLoad,
    NotEmpty,
    parse_description,
    read_description,
    run_description,
    run_load,
)
from feedgate.catalog import JOBS
from feedgate.cli import REFUSED, STOPPED, main
from feedgate.feeds.specs import validate_feed_specs
from feedgate.sources.tables import read_table
from tests.tables import make_line, collect_sorted_rows, write_tables

SOURCE = {
    "connector": "S3",
    "details": {
        "filetype": "CSV",
        "bucket": "in.example",
        "path": "a/",
        "filename": "*.csv",
    },
}
TARGET = {
    "connector": "s3",
    "details": {"filetype": "parquet", "bucket": "out.example", "path": "b/"},
}


def make_description(**sections) -> dict:
    return {"name": "contacts", "source": SOURCE, "destination": TARGET, **sections}


def with_details(endpoint: dict, **details) -> dict:
    return {**endpoint, "details": {**endpoint["details"], **details}}


def test_parses_description_into_load():
    rules = [
        {"kind": "not_empty", "column": "a", "policy": "stop", "cap": 5},
        {"kind": "forbid", "column": "b", "pattern": "${x}"},
    ]
    transforms = [
        {"kind": "cast", "columns": ["a"]},
        {"kind": "concat", "name": "c", "columns": ["a", "b"]},
    ]
    load = parse_description(make_description(rules=rules, transforms=transforms))
    assert (load.source.uri, load.source.format) == ("s3a://in.example/a/*.csv", "csv")
    assert (load.target.uri, load.target.mode) == (
        "s3a://out.example/b/",
        "errorifexists",
    )
    assert load.rules == (NotEmpty("a", "stop", 5), Forbid("b", "${x}"))
    assert load.transforms == (Cast(("a",)), Concat("c", ("a", "b")))


def test_destination_accepts_object_or_list():
    assert parse_description(
        make_description(destination=[TARGET])
    ) == parse_description(make_description())


@pytest.mark.parametrize(
    ("pattern", "folder"), [("daily/contacts", "b/daily/contacts"), ("part-*", "b/")]
)
def test_path_pattern_resolves_relative_to_destination_path(pattern, folder):
    load = parse_description(
        make_description(destination=with_details(TARGET, pathpattern=pattern))
    )
    assert load.target.uri == f"s3a://out.example/{folder}"


def test_parses_all_valid_feed_specs(spark, sample_dir):
    valid_df = validate_feed_specs(spark, sample_dir).filter("problem IS NULL")
    specs = collect_sorted_rows(
        read_table(spark, sample_dir, "feed_specs").join(valid_df, "feed_id"), "spec"
    )
    loads = [parse_description(json.loads(spec)) for (spec,) in specs]
    assert loads and all(load.target.uri.startswith("s3a://") for load in loads)


def test_resolves_endpoint_secrets_from_variables_or_environment(monkeypatch):
    # All credentials in this test are dummy values.
    monkeypatch.setenv("SOURCE_SECRET", "made-up-1")
    source = with_details(
        SOURCE, access_key="made-up-key", secret_key="${SOURCE_SECRET}"
    )
    jdbc_details = {
        "url": "jdbc:postgresql://db.example/crm",
        "table": "valid",
        "user": "loader",
        "password": "${PASSWORD}",
    }
    destination = {"connector": "jdbc", "mode": "overwrite", "details": jdbc_details}
    load = parse_description(
        make_description(source=source, destination=destination),
        {"PASSWORD": "made-up-2"},
    )
    assert load.source.access == {
        "fs.s3a.access.key": "made-up-key",
        "fs.s3a.secret.key": "made-up-1",
    }
    assert (
        isinstance(load.target, DatabaseTarget)
        and load.target.database.password == "made-up-2"
    )
    assert "made-up" not in repr(load)


@pytest.mark.parametrize(
    "sections",
    [
        {"source": None},
        {"source": with_details(SOURCE, bucket="None")},
        {"source": with_details(SOURCE, filename=None)},
        {"source": with_details(SOURCE, filetype="xlsx")},
        {"source": with_details(SOURCE, access_key="made-up-key")},
        {"source": with_details(SOURCE, path="${NOT_SET_ANYWHERE}")},
        {"source": {**SOURCE, "connector": "ftp"}},
        {"source": {"connector": "jdbc", "details": {"url": "jdbc:derby:x"}}},
        {"destination": []},
        {"destination": [TARGET, {}]},
        {"destination": {**TARGET, "mode": "owerwrite"}},
        {"rules": [{"kind": "unique", "column": "a"}]},
        {"rules": [{"kind": "forbid", "column": "a"}]},
        {"rules": [{"kind": "not_empty", "column": "a", "cap": 5}], "judge_by": ["a"]},
        {"transforms": [{"kind": "concat", "name": "c", "columns": []}]},
        {"rulez": []},
        {"source": with_details(SOURCE, delimeter=";")},
        {
            "source": {
                "connector": "jdbc",
                "details": {"url": "jdbc:derby:x", "table": "a", "splitby": "id"},
            }
        },
        {"destination": with_details(TARGET, mode="overwrite")},
        {"destination": with_details(TARGET, pathpattern="None")},
        {"destination": with_details(TARGET, pathpattern="contacts-*.parquet")},
        {"rules": [{"kind": "not_empty", "column": "a", "polcy": "stop"}]},
        {
            "rules": [
                {"kind": "forbid", "column": "a", "pattern": "@", "policy": "skip"}
            ]
        },
        {"transforms": [{"kind": "cast", "columns": ["a"], "to": "int"}]},
    ],
)
def test_rejects_invalid_description(sections):
    with pytest.raises(InvalidLoad):
        parse_description(make_description(**sections))


@pytest.fixture
def description(tmp_path):
    description_path = tmp_path / "load.json"
    source = {
        "connector": "file",
        "details": {"filetype": "csv", "path": "${folder}/in.csv", "delimiter": ";"},
    }
    target = {
        "connector": "file",
        "details": {"filetype": "parquet", "path": "${folder}/out"},
    }
    rules = [{"kind": "forbid", "column": "city", "pattern": "#"}]
    description_path.write_text(
        json.dumps({"source": source, "destination": target, "rules": rules})
    )
    return description_path


def test_reads_description_from_uri_and_rejects_invalid_json(
    spark, description, tmp_path
):
    (tmp_path / "in.csv").write_text("id;city\n1;Troy\n")
    assert (
        run_description(
            spark, description.as_uri(), {"folder": str(tmp_path)}
        ).rows_written
        == 1
    )
    description.write_text('{"source": ')
    with pytest.raises(InvalidLoad, match="not valid JSON"):
        read_description(spark, description)


def test_exit_code_distinguishes_stopped_from_refused_load(
    spark, description, tmp_path, capsys
):
    argv = ["load", str(description), "--set", f"folder={tmp_path}"]
    (tmp_path / "in.csv").write_text("id;city\n1;Zone #9\n")
    assert main(argv) == STOPPED
    (tmp_path / "in.csv").write_text("id;city\n1;Troy\n")
    assert main(argv) == 0
    assert main(argv) == REFUSED
    assert main(["load", str(tmp_path / "missing.json")]) == REFUSED
    assert "1 rows read, 1 written" in capsys.readouterr().out


def test_unexpected_error_propagates_with_distinct_exit_code(
    spark, description, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(["load", str(description), "--set", f"folder={tmp_path}"])
    # Python exits with code 1 on an uncaught exception.
    assert 1 not in (STOPPED, REFUSED)


def test_cli_runs_batch_and_streaming_jobs(spark, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path / "tables", contact_rows=[make_line(1, 2), make_line(1, 3, city="a@b")]
    )
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)

    assert (
        main(
            [
                "run",
                "load_with_quarantine",
                tables_dir,
                "--output",
                str(tmp_path / "job"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "job" / "result").num_rows == 2
    assert pq.read_table(tmp_path / "job" / "quarantine")["city"].to_pylist() == ["a@b"]

    assert (
        main(
            [
                "stream",
                "validated_load",
                str(tmp_path / "job" / "target"),
                str(tmp_path / "stream"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "stream" / "lines" / "outcome=loaded")[
        "line_no"
    ].to_pylist() == [2]


def test_unions_multiple_sources_and_rejects_source_as_destination(spark, tmp_path):
    def endpoint(name: str, filetype: str = "csv", **settings) -> dict:
        return {
            "connector": "file",
            "details": {"filetype": filetype, "path": str(tmp_path / name), **settings},
        }

    (tmp_path / "old.csv").write_text('1,"a \\"b\\""\n')
    (tmp_path / "new.csv").write_text("item;id\n'c;d';2\n")
    sources = [
        endpoint("old.csv", header=False, escape="\\", schema="id string, item string"),
        endpoint("new.csv", delimiter=";", quote="'"),
    ]
    load = parse_description(
        {"source": sources, "destination": endpoint("out", "parquet")}
    )
    run_load(spark, load)
    assert collect_sorted_rows(load.target.read(spark)) == [
        ("1", 'a "b"'),
        ("2", "c;d"),
    ]
    with pytest.raises(InvalidLoad, match="source"):
        run_load(
            spark,
            parse_description({"source": sources, "destination": endpoint("new.csv")}),
        )
