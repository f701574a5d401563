"""CSV reads return the same rows at every split size and always report malformed records."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import combinations
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedgate import (
    AuditLog,
    FileSource,
    FileTarget,
    Forbid,
    Load,
    MalformedSource,
    run_load,
)
from feedgate.loads.conversions import consolidate_csv
from feedgate.plans.load import run_and_read_first_target
from feedgate.session import session_settings
from feedgate.sources import csv_borders
from feedgate.sources.text_blocks import LINE
from tests.events import EventLogReader
from tests.tables import get_file_mtimes, collect_sorted_rows

SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}
NAMES = ["id", "first name", "a.b"]
SPLIT_THRESHOLDS = [0, 3000, 2**40]


def make_edge_case_rows(rng: Random, n_rows: int, delimiter: str) -> list[list[str]]:
    """Generate rows with quotes and line breaks, plus a multi-block field and a row identical to the header."""
    tokens = [
        "a",
        "é",
        " ",
        delimiter,
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "#",
    ]
    rows = [
        [str(n), *["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab"]]
        for n in range(n_rows)
    ]
    rows += [["-1", "x,y\n" * 900, ""], NAMES]
    rng.shuffle(rows)
    return rows


def as_csv(
    rng: Random, rows: list[list[str]], delimiter: str, line_ends: list[str]
) -> str:
    def format_field(value: str) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & {delimiter, *'"\r\n'}
            else value
        )

    records = [delimiter.join(map(format_field, row)) for row in rows]
    return "".join(
        record + rng.choice(line_ends) * rng.choice([1, 1, 2]) for record in records
    )


def read_split(spark, source: FileSource, split_above: int) -> list[tuple]:
    with session_settings(spark, SMALL_BLOCK_SETTINGS):
        return collect_sorted_rows(replace(source, split_above=split_above).read(spark))


@pytest.mark.parametrize(
    ("delimiter", "line_ends", "header"),
    [
        (",", ["\n"], True),
        ("|", ["\r\n"], True),
        (",", ["\n", "\r\n"], True),
        ("\t", ["\r\n", "\n"], False),
    ]
    + [(",", ["\r"], True), (";", ["\r", "\n", "\r\n"], True)],
)
def test_rows_round_trip_at_every_split_threshold(
    spark, tmp_path, delimiter, line_ends, header
):
    rng, written_rows = Random(0), []
    for name, n_rows, encoding in [
        ("a.csv", 300, "utf-8"),
        ("b.csv", 100, "utf-8-sig"),
        ("c.csv.gz", 200, "utf-8"),
    ]:
        rows = make_edge_case_rows(rng, n_rows, delimiter)
        content = as_csv(rng, [NAMES] * header + rows, delimiter, line_ends).encode(
            encoding
        )
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
        written_rows += rows
    (tmp_path / "d.csv").write_text(delimiter.join(NAMES) + "\n" if header else "")
    values = [[value or None for value in row] for row in written_rows]
    expected = collect_sorted_rows(
        spark.createDataFrame(values, "a string, b string, c string")
    )
    source = FileSource(str(tmp_path), "csv", delimiter=delimiter, header=header)
    for split_above in SPLIT_THRESHOLDS:
        assert read_split(spark, source, split_above) == expected


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"a,b\r\n1,x\n2,y\r\n", [("1", "x"), ("2", "y")]),
        (b"a,b\n1,x\r\n2,y", [("1", "x"), ("2", "y")]),
        (b'\r\n\na,b\r\n1,"x\r\ny"\r\n2,"z\r"\n', [("1", "x\r\ny"), ("2", "z\r")]),
    ],
)
def test_reads_mixed_line_endings_and_preserves_quoted_line_breaks(
    spark, tmp_path, content, expected
):
    (tmp_path / "a.csv").write_bytes(content)
    assert [
        read_split(spark, FileSource(str(tmp_path), "csv"), size) for size in (0, 2**40)
    ] == [expected] * 2


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize(
    "odd_line",
    ["", '3,"a\nb",', "id,name,at"],
    ids=["plain", "line_break", "repeated_header"],
)
def test_large_file_read_and_schema_inference_run_in_parallel(
    spark, tmp_path, infer_types, odd_line
):
    records = [
        '1,"Stone, ""S""",2024-03-10 02:30:00.000001',
        "2, é ,",
        ",,",
        '-4,"",1970-01-01 00:00:00',
    ]
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.csv").write_bytes(
        "\r\n".join(["id,name,at", *records * 100, odd_line, ""]).encode()
    )
    source = FileSource(str(tmp_path), "csv", infer_types=infer_types)
    unsplit_df = source.read(spark)
    with session_settings(
        spark, {**SMALL_BLOCK_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        split_df = source.read(spark)
        assert split_df.rdd.getNumPartitions() >= 8
        assert (
            "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()
        )
        assert split_df.dtypes == unsplit_df.dtypes and collect_sorted_rows(
            split_df
        ) == collect_sorted_rows(unsplit_df)
    is_typed = infer_types and odd_line != "id,name,at"
    expected = ["int", "string", "timestamp_ntz"] if is_typed else ["string"] * 3
    assert [dtype for _, dtype in unsplit_df.dtypes] == [*expected, "int"]


def test_inferred_types_and_values_match_spark_csv_reader(spark, tmp_path):
    values = [
        "",
        "7",
        "-1999999999",
        "2147483648",
        "30000000000",
        "9" * 19,
        "007",
        "+5",
        " 1",
        "1.5",
        "1e3",
        "NaN",
    ]
    values += [
        "2024-02-29",
        "2023-02-29",
        "2024-12-31",
        "2024-12-31 23:59:59.5",
        "2024-12-31T24:00:00",
    ]
    values += ["-Inf", "TRUE", "no", "x"]
    columns = list(combinations(values, 2))
    (tmp_path / "a.csv").write_text("\n".join(",".join(row) for row in zip(*columns)))
    actual_df = FileSource(str(tmp_path), "csv", header=False, infer_types=True).read(
        spark
    )
    with session_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        expected_df = spark.read.csv(str(tmp_path), inferSchema=True)
    assert dict(zip(columns, actual_df.dtypes)) == dict(
        zip(columns, expected_df.dtypes)
    )
    assert repr(actual_df.collect()) == repr(expected_df.collect())


def test_explicit_schema_applies_at_every_split_threshold(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "ID,at\n" + '1,2024-03-10\n"no\nid","2024-03-11"\n' * 100
    )
    source = FileSource(str(tmp_path), "csv", schema="id int, at date")
    assert read_split(spark, source, 0) == read_split(spark, source, 2**40) != []


@pytest.mark.parametrize("record", ["Nash,Bo\n", 'Nash,"Bo\nJo"\n'])
@pytest.mark.parametrize("split_above", [0, 2**40])
def test_header_schema_mismatch_raises(spark, tmp_path, record, split_above):
    (tmp_path / "a.csv").write_text("last_name,first_name\n" + record * 200)
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_split(
            spark,
            FileSource(
                str(tmp_path), "csv", schema="first_name string, last_name string"
            ),
            split_above,
        )


@pytest.mark.parametrize(
    ("broken", "settings", "rules"),
    [
        ('1,"Ada,Troy', {}, [Forbid("city", "@")]),
        ('1,Ada,"Troy', {"split_above": 0}, [Forbid("city", "@")]),
        ('1,Ada,"Troy', {"multiline": False}, []),
        ("1,Acme, Inc,a@b", {}, [Forbid("city", "@")]),
        ("1,Acme, Inc,a@b", {"split_above": 0}, []),
        ("1,Ada", {}, []),
        ('1,"Ada"s,Troy', {}, []),
        ('1,Ada,"Troy', {"split_above": 1000, "max_record_bytes": 1500}, []),
    ],
)
def test_malformed_record_fails_load_and_is_counted_in_audit_log(
    spark, tmp_path, broken, settings, rules
):
    file = tmp_path / "in.csv"
    valid_records = "2,Bo,York\n" * 1000
    source = FileSource(str(file), "csv", **settings)
    target = FileTarget(str(tmp_path / "out"), mode="overwrite")
    file.write_text(f"id,name,city\n{valid_records}")
    assert run_load(spark, Load("good", source, target, rules)).rows_written == 1000
    mtimes_before = get_file_mtimes(tmp_path / "out")
    log = AuditLog(str(tmp_path / "audit"))

    file.write_text(f"id,name,city\n{broken}\n{valid_records}")
    with pytest.raises(MalformedSource):
        run_load(spark, Load("bad", source, target, rules, audit=log))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert collect_sorted_rows(
        log.read(spark).filter("log_level = 'ERROR'"), "stage", "num_rows"
    ) == [("error", 1)]
    assert source.malformed_records(spark).first().record.startswith(broken)


@pytest.mark.parametrize("multiline", [True, False])
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("id,item\n" + '1,5" disk\n2,"a, b"\n3,7"\n' * 100)
    expected = [("1", '5" disk')] * 100 + [("2", "a, b")] * 100 + [("3", '7"')] * 100
    source = FileSource(str(tmp_path), "csv", multiline=multiline)
    assert [read_split(spark, source, size) for size in (0, 2**40)] == [expected] * 2


@pytest.mark.parametrize("settings", [{"escape": "\\"}, {"options": {"escape": "\\"}}])
def test_reads_default_spark_csv_output_in_blocks(spark, tmp_path, settings):
    texts = ['say "hi"', "a\\b", 'a\\"b', "c:\\dir\\,\\", 'two\n"lines"\\', '""']
    df = spark.createDataFrame(
        [(str(n), text) for n in range(40) for text in texts], "id string, text string"
    )
    df.coalesce(1).write.csv(str(tmp_path / "out"))
    source = FileSource(str(tmp_path / "out"), "csv", header=False, **settings)
    assert [read_split(spark, source, size) for size in (0, 2**40)] == [
        collect_sorted_rows(df)
    ] * 2


@pytest.mark.parametrize(
    "line_ends", ["\n\n\n\r", "\r" * 30 + "\n"], ids=["mostly_lf", "mostly_cr"]
)
def test_small_block_reads_match_strict_csv_parser_on_random_input(
    spark, tmp_path, line_ends
):
    def parse_strict(text: str) -> list[tuple] | None:
        with suppress(csv.Error):
            rows = [
                row
                for row in csv.reader(io.StringIO(text, newline=""), strict=True)
                if row
            ]
            return (
                [tuple(value or None for value in row) for row in rows]
                if set(map(len, rows)) <= {2}
                else None
            )

    # Generate random fragments in which a quote may open a field, close one, or be a literal character.
    rng = Random(0)
    templates = ["".join(rng.choices('a,,"""$$', k=9)) + "$" for _ in range(9999)]
    fragments = [
        "".join(rng.choice(line_ends) if char == "$" else char for char in template)
        for template in templates
    ]
    valid = list(filter(parse_strict, fragments))
    texts = [
        "".join(
            rng.choice(fragments if i == 12 and n % 2 else valid) for i in range(16)
        )
        for n in range(80)
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.{'good' if parse_strict(text) else 'bad'}").write_bytes(
            text.encode()
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionNum": "4"}):
        source = FileSource(
            str(tmp_path),
            "csv",
            schema="a string, b string",
            header=False,
            split_above=7,
        )
        rows = (
            replace(source, options={"pathGlobFilter": "*.good"}).read(spark).collect()
        )
        malformed_files = {
            Path(row.file).name for row in source.malformed_records(spark).collect()
        }
    assert Counter(map(tuple, rows)) == Counter(
        row for text in texts for row in parse_strict(text) or []
    )
    assert malformed_files == {file.name for file in tmp_path.glob("*.bad")}


def test_shuffles_only_records_that_cross_block_boundaries(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n" + "1,x\n" * 5000)
    (tmp_path / "breaks.csv").write_text("a,b\n" + '2,"x\ny\nz"\n' * 2000)
    events = EventLogReader(spark)
    df = FileSource(str(tmp_path), "csv", split_above=4999).read(spark)
    assert collect_sorted_rows(df) == [("1", "x")] * 5000 + [("2", "x\ny\nz")] * 2000
    assert events.shuffled_rows() < 30


def test_block_boundaries_are_stable_across_session_config_changes(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n" + '1,"x\n2,y\n3,z"\n' * 300)
    with session_settings(spark, SMALL_BLOCK_SETTINGS):
        df = FileSource(str(tmp_path), "csv").read(spark)
    assert df.sparkSession is spark
    with session_settings(
        spark, {**SMALL_BLOCK_SETTINGS, "spark.sql.files.maxPartitionBytes": "333"}
    ):
        assert collect_sorted_rows(df) == [("1", "x\n2,y\n3,z")] * 300


def test_detects_line_separator_for_each_large_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_borders, "LONGEST_USUAL_LINE", 200)
    records = ["a,b", *['1,"x\r\ny"', *["2,z"] * 200] * 3, ""]
    for name, line_end in {"lf 100%": "\n", "cr 100%": "\r", "both": "\r\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(line_end.join(records).encode())
    (tmp_path / "wide.csv").write_text("a,b\n" + "3," + "w" * 300 + "\n")
    source = FileSource(str(tmp_path), "csv", split_above=1000)
    assert collect_sorted_rows(source.read(spark)) == [("1", "x\r\ny")] * 9 + [
        ("2", "z")
    ] * 1800 + [("3", "w" * 300)]
    assert source._lines(spark)[0].rows.agg(F.max(F.length(LINE))).first()[0] == 303


def test_splittable_codec_preserves_multiline_records(spark, tmp_path):
    rng = Random(0)
    rows = [
        (str(n), "\n".join(rng.randbytes(30).hex() for _ in range(5)))
        for n in range(1500)
    ]
    text = "a,b\n" + "".join(f'{row_id},"{lines}"\n' for row_id, lines in rows)
    (tmp_path / "a.csv.bz2").write_bytes(bz2.compress(text.encode(), compresslevel=1))
    assert collect_sorted_rows(
        FileSource(str(tmp_path), "csv", split_above=60_000).read(spark)
    ) == sorted(rows)


def test_header_can_follow_blank_lines_and_cross_block_boundary(spark, tmp_path):
    column_name = "two\n" * 300 + "lines"
    (tmp_path / "a.csv").write_text("\n" * 1500 + f'a,"{column_name}"\n1,2\n')
    df = FileSource(str(tmp_path), "csv", split_above=700).read(spark)
    assert df.columns == ["a", column_name] and collect_sorted_rows(df) == [("1", "2")]


@pytest.mark.parametrize("split_above", [500, 2**40])
def test_record_size_limit_is_independent_of_block_size(spark, tmp_path, split_above):
    fields = ["x\n" * 998, "y\n" * 999, "z\n" * 5000, "ok"]
    (tmp_path / "a.csv").write_text(
        "a,b\n" + "".join(f'{n},"{field}"\n' for n, field in enumerate(fields, start=1))
    )
    source = FileSource(
        str(tmp_path), "csv", split_above=split_above, max_record_bytes=2000
    )
    assert sorted(
        row.record[0] for row in source.malformed_records(spark).collect()
    ) == ["2", "3"]


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    for day, content in {1: "a,b\n1,x\n", 2: "a,b\nbroken on purpose\n"}.items():
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "a.csv").write_text(content)
    assert collect_sorted_rows(
        FileSource(str(tmp_path), "csv").read(spark).filter("day = 1")
    ) == [("1", "x", 1)]


def test_applies_date_format_and_null_value_options(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'at,note\n"10, 03, 2024",n/a\nn/a,caf\xe9\n')
    options = {"dateFormat": "dd, MM, yyyy", "nullValue": "n/a"}
    source = FileSource(
        str(tmp_path), "csv", schema="at date, note string", options=options
    )
    assert collect_sorted_rows(source.read(spark)) == [
        (None, "caf\ufffd"),
        (date(2024, 3, 10), None),
    ]


def test_column_mixing_month_name_dates_and_text_is_inferred_as_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "at,note\nMar 10 2024,Mar 10 2024\nApr 01 2024,Maybe later\n"
    )
    df = FileSource(
        str(tmp_path), "csv", infer_types=True, options={"dateFormat": "MMM dd yyyy"}
    ).read(spark)
    assert collect_sorted_rows(df) == [
        (date(2024, 3, 10), "Mar 10 2024"),
        (date(2024, 4, 1), "Maybe later"),
    ]


def test_reads_single_byte_encoding_in_blocks(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        ("größe,b\r\n" + 'é"€,"ð\r\nÃ"\r\n' * 200).encode("cp1252")
    )
    df = FileSource(
        str(tmp_path), "csv", options={"encoding": "windows-1252"}, split_above=499
    ).read(spark)
    assert (
        df.columns == ["größe", "b"]
        and collect_sorted_rows(df) == [('é"€', "ð\r\nÃ")] * 200
    )


def test_consolidates_csv_dialects_and_fails_on_invalid_files(spark, tmp_path):
    for name, content in {
        "old": b'1,"say \\"hi\\""\n',
        "new": b'id,item\r2,5" disk\r3,"a\nb"\r',
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_bytes(content)
    sources = [
        FileSource(f"{tmp_path}/old", "csv", header=False, escape="\\"),
        FileSource(f"{tmp_path}/new", "csv"),
    ]
    load = consolidate_csv(sources, str(tmp_path / "out"), "id int, item string")
    expected = [(1, 'say "hi"'), (2, '5" disk'), (3, "a\nb")]
    assert collect_sorted_rows(run_and_read_first_target(spark, load)) == expected

    (tmp_path / "old" / "b.csv").write_text("4,too,many\n")
    with pytest.raises(MalformedSource, match="too many fields .1, as in .*old/b.csv"):
        run_load(spark, load)
    (tmp_path / "old" / "b.csv").write_text("four,x\n")
    with pytest.raises(PySparkException, match="not of the type int"):
        run_load(spark, load)
    assert collect_sorted_rows(load.target.read(spark)) == expected
