"""Tests that file sources and targets preserve data and isolate their access settings."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from feedgate import (
    FeedgateError,
    FileSource,
    FileTarget,
    InvalidLoad,
    run_load,
    s3_access,
)
from feedgate.loads import conversions
from feedgate.plans.load import run_and_read_first_target
from feedgate.quality.casts import cast_columns_to_text
from feedgate.rawfiles.json_files import (
    JsonRecords,
    flatten_contacts,
    json_field_census,
)
from feedgate.sources.tables import read_table
from tests.comparing import diff_against_sql
from tests.tables import get_file_mtimes, collect_sorted_rows, write_tables


def viewfs_mount_settings(name: str, folder) -> dict[str, str]:
    """Return the mount settings required to access ``viewfs://<name>/store``, simulating bucket credentials."""
    return {f"fs.viewfs.mounttable.{name}.link./store": folder.as_uri()}


@pytest.mark.parametrize("file_format", ["orc", "avro", "org.apache.spark.sql.avro"])
def test_nested_records_convert_to_snappy_parquet_unchanged(
    large_data_spark, awkward_dir, tmp_path, file_format
):
    source = FileTarget(str(tmp_path / "in"), file_format)
    source.write(read_table(large_data_spark, awkward_dir, "company_records"))
    load = conversions.to_parquet(source.uri, file_format, str(tmp_path / "out"))
    assert (
        diff_against_sql(
            run_and_read_first_target(large_data_spark, load),
            "FROM company_records",
            awkward_dir,
        )
        is None
    )
    metadata = pq.read_metadata(next((tmp_path / "out").glob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    characters = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\0"]
    values = [
        "\r\n first",
        None,
        "NULL",
        *dict.fromkeys("".join(parts) for parts in product(characters, repeat=3)),
    ]
    df = spark.createDataFrame(
        pa.table({"first": values, "id": range(len(values)), "last": values})
    ).coalesce(1)
    target = FileTarget(str(tmp_path / "out"), "csv", header=header)
    assert target.write(df) == len(values)
    for own_output in (True, False):
        source = target.as_source(
            df.schema, keep_empty_text=True, own_output=own_output
        )
        assert collect_sorted_rows(source.read(spark)) == collect_sorted_rows(df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_preserve_microseconds_without_timezone_shift(
    large_data_spark, tmp_path, file_format
):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    target = FileTarget(str(tmp_path / "out"), file_format)
    target.write(
        large_data_spark.sql(
            f"VALUES (TIMESTAMP_NTZ '{timestamps[0]}'), (TIMESTAMP_NTZ '{timestamps[1]}') AS t (at)"
        )
    )
    assert collect_sorted_rows(target.read(large_data_spark, "at timestamp_ntz")) == [
        (timestamps[1],),
        (timestamps[0],),
    ]


def test_csv_types_are_inferred_from_all_files(large_data_spark, tmp_path):
    (tmp_path / "a.csv").write_text("n;x;at;word\n1;2;2024-03-10 02:30:00.000001; a\n")
    (tmp_path / "b.csv").write_text("n;x;at;word\r\n12345678901;0.1;;7\r\n")
    df = FileSource(str(tmp_path), "csv", delimiter=";", infer_types=True).read(
        large_data_spark
    )
    assert (
        df.schema.simpleString()
        == "struct<n:bigint,x:double,at:timestamp_ntz,word:string>"
    )
    assert collect_sorted_rows(df) == [
        (1, 2.0, datetime(2024, 3, 10, 2, 30, 0, 1), " a"),
        (12345678901, 0.1, None, "7"),
    ]
    assert large_data_spark.conf.get("spark.sql.timestampType") == "TIMESTAMP_LTZ"


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("first_name,last_name\nAda,Stone\n")
    (tmp_path / "b.csv").write_text("last_name,first_name\nNash,Bo\n")
    with pytest.raises(PySparkException, match="header"):
        FileSource(str(tmp_path), "csv").read(spark).collect()


def test_csv_copy_omits_header_and_preserves_all_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\n007,NULL\n007,NULL\n")
    run_load(
        spark, conversions.csv_copy(str(tmp_path / "in.csv"), str(tmp_path / "out"))
    )
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == [
        "007,NULL\n007,NULL\n"
    ]


def test_access_settings_are_isolated_between_accounts_on_same_host(spark, tmp_path):
    source_dir = tmp_path / "sender"
    target_dir = tmp_path / "receiver"
    (source_dir / "in").mkdir(parents=True)
    (source_dir / "in" / "a.csv").write_text("a\n1\n")
    access = viewfs_mount_settings("host", source_dir), viewfs_mount_settings(
        "host", target_dir
    )
    run_load(
        spark,
        conversions.to_parquet(
            "viewfs://host/store/in", "csv", "viewfs://host/store/out", *access
        ),
    )
    assert pq.read_table(target_dir / "out").to_pylist() == [{"a": "1"}]
    assert not (source_dir / "out").exists()
    with pytest.raises(Py4JJavaError):
        FileSource("viewfs://host/store/in", "csv").read(spark)


def convert_json(spark, tmp_path, *lines: str):
    (tmp_path / "in.json").write_text("\n".join(lines))
    return run_and_read_first_target(
        spark,
        conversions.to_parquet(
            str(tmp_path / "in.json"), "json", str(tmp_path / "out")
        ),
    )


def test_json_preserves_nesting_and_all_keys_and_captures_corrupt_records(
    spark, tmp_path
):
    # Synthetic records, most of them intentionally malformed.
    corrupt_lines = [
        '{"ref": "cut',
        '{"ref": "a"} x',
        '[{"ref": "b"}, {"ref": "c"}]',
        '{"score": NaN}',
        '{"ref": "d",}',
        "null",
    ]
    valid_lines = [
        '{"location": {"zip": 832}, "score": 1}',
        '{"location": {"zip": "007"}, "score": 0.5, "rare": {"a": [1]}}',
    ]
    records_df = convert_json(
        spark, tmp_path, *valid_lines, "", " \t", "{}", *corrupt_lines
    )
    assert collect_sorted_rows(records_df.filter("rare IS NOT NULL"), "rare.a") == [
        ([1],)
    ]
    assert collect_sorted_rows(
        flatten_contacts(records_df), "corrupt_record", "ref", "zip", "score"
    ) == [
        (None, None, None, None),
        (None, None, "007", 0.5),
        (None, None, "832", 1.0),
        *[(line, None, None, None) for line in sorted(corrupt_lines)],
    ]


def test_json_type_conflict_does_not_affect_other_records(spark, tmp_path):
    valid_line = (
        '{"location": {"city": "Troy"}, "phones": ["1"], "score": 2, "opt_in": true}'
    )
    records_df = convert_json(
        spark,
        tmp_path,
        valid_line,
        '{"location": "none", "phones": 5, "score": "high", "opt_in": 3}',
    )
    assert collect_sorted_rows(
        flatten_contacts(records_df), "city", "phones", "score", "opt_in"
    )[-1] == ("Troy", ["1"], 2.0, True)


def test_json_inference_preserves_case_variant_keys_and_empty_objects_and_ignores_corrupt_lines(
    spark, tmp_path
):
    valid_lines = [
        '{"tags": ["a"], "in": {"K": 1, "k": 2}, "consent": {}}',
        '{"Tags": "b", "OBJECT<x`": 1, "_corrupt_record": 3}',
    ]
    records_df = convert_json(
        spark, tmp_path, *valid_lines, '{"ref": "b", "n": 1} junk'
    )
    disambiguated_columns = {"tags", "Tags_2", "_corrupt_record", "_corrupt_record_2"}
    assert set(records_df.columns) == {
        "in",
        "consent",
        "OBJECT<x`",
        *disambiguated_columns,
    }
    assert collect_sorted_rows(
        records_df, "tags", "Tags_2", "consent", "in.k", "in.K_2"
    ) == [
        (None, None, None, None, None),
        (None, "b", None, None, None),
        (["a"], None, "{}", 2, 1),
    ]


def test_json_numbers_are_inferred_as_first_lossless_type(spark, tmp_path):
    cases = {
        "whole": ("9007199254740993", "-1", "bigint", int),
        "usual": ("12", "0.5", "double", float),
        "printed": ("0.30000000000000004", "1e-7", "double", float),
        "mixed": ("9007199254740993", "0.5", "decimal(21,1)", Decimal),
        "precise": ("123456789012345.67", "1.5", "decimal(17,2)", Decimal),
        "beside_exponent": ("-9007199254740993", "2.5e3", "string", Decimal),
        "wide": ("1" * 45, "0." + "3" * 45, "string", Decimal),
        "out_of_range": ("1e400", "1", "string", Decimal),
    }
    record_fields = [
        ", ".join(f'"{name}": {values[i]}' for name, values in cases.items())
        for i in (0, 1)
    ]
    lines = [
        f'{{"n": {i}, "note": "is 1e999, ]", "in": [{{{fields}}}], {fields}}}'
        for i, fields in enumerate(record_fields)
    ]
    records_df = convert_json(spark, tmp_path, *lines).orderBy("n")
    assert collect_sorted_rows(records_df, "note") == [("is 1e999, ]",)] * 2
    for df in (records_df, records_df.selectExpr("inline(`in`)")):
        rows = df.collect()
        for name, (*literals, expected_type, parse) in cases.items():
            assert (dict(df.dtypes)[name], [parse(row[name]) for row in rows]) == (
                expected_type,
                list(map(parse, literals)),
            )


def test_malformed_json_resembling_long_number_is_marked_corrupt(spark, tmp_path):
    # Synthetic malformed lines.
    corrupt_lines = [
        "{" + "-" * 1200 + "}",
        "{ " + "1" * 45 + ": 1}",
        '{"a": 0' + "1" * 45 + "}",
    ]
    assert collect_sorted_rows(convert_json(spark, tmp_path, *corrupt_lines)) == [
        (line,) for line in sorted(corrupt_lines)
    ]


def test_json_line_is_parsed_once_when_multiple_fields_are_referenced(spark, tmp_path):
    (tmp_path / "in.json").write_text('{"a": 1, "b": {"c": "x"}}')
    df = JsonRecords(str(tmp_path), "json").read(spark).filter("a > 0 AND b.c = 'x'")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and "from_json" not in plan and df.count() == 1


@pytest.mark.parametrize(
    "value",
    ['"' + "x" * 21_000_000 + '"', "[" * 1200 + "]" * 1200, "1" * 1500],
    ids=["string", "nesting", "number"],
)
def test_valid_json_exceeding_parser_limits_raises_instead_of_being_marked_corrupt(
    spark, tmp_path, value
):
    data_dir = write_tables(
        tmp_path, json_lines=[{"file_id": 1, "line_no": 1, "line": f'{{"a": {value}}}'}]
    )
    with pytest.raises(PySparkException, match="beyond the limits"):
        json_field_census(spark, data_dir).collect()


@pytest.mark.parametrize("file_format", ["avro", "csv"])
def test_invalid_source_file_leaves_existing_target_unchanged(
    spark, tmp_path, file_format
):
    source = FileTarget(str(tmp_path / "in"), file_format, header=True)
    source.write(spark.range(1000).selectExpr("string(id) AS a"))
    load = conversions.to_parquet(source.uri, file_format, str(tmp_path / "out"))
    run_load(spark, load)
    original_mtimes = get_file_mtimes(tmp_path / "out")
    # Add a synthetic invalid file.
    (tmp_path / "in" / f"z.{file_format}").write_text("other\nx\n")
    with pytest.raises((Py4JJavaError, PySparkException, FeedgateError)):
        run_load(spark, load)
    assert get_file_mtimes(tmp_path / "out") == original_mtimes
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["in", "out"]


def test_target_on_another_filesystem_is_overwritten_only_on_success(spark, tmp_path):
    (tmp_path / "root").mkdir()
    target = FileTarget(
        "viewfs://top/store/root",
        mode="overwrite",
        access=viewfs_mount_settings("top", tmp_path),
    )
    assert [target.write(spark.range(n)) for n in (3, 2)] == [3, 2]
    with pytest.raises((Py4JJavaError, PySparkException)):
        target.write(
            spark.range(5).selectExpr("if(id < 4, id, raise_error('lost')) AS id")
        )
    assert collect_sorted_rows(target.read(spark)) == [(0,), (1,)]


@pytest.mark.parametrize("scheme", ["s3", "s3n"])
def test_s3_schemes_use_s3a_connector_and_credentials(scheme):
    settings = FileSource(
        f"{scheme}://bucket/in", access=s3_access("made-up-id", "made-up-key")
    ).store_settings()
    assert settings[f"fs.{scheme}.impl"] == "org.apache.hadoop.fs.s3a.S3AFileSystem"
    assert (
        settings[f"fs.{scheme}.impl.disable.cache"] == "true"
        and settings["fs.s3a.access.key"] == "made-up-id"
    )


def test_scalar_columns_are_cast_to_string(large_data_spark, awkward_dir):
    string_df = cast_columns_to_text(large_data_spark, awkward_dir)
    expected_sql = """
        SELECT record_id::VARCHAR AS record_id, company_name, employees::VARCHAR AS employees,
          revenue::VARCHAR AS revenue, rating, active::VARCHAR AS active, founded::VARCHAR AS founded,
          updated_at::VARCHAR AS updated_at
        FROM company_records"""
    assert {data_type for _, data_type in string_df.dtypes} == {"string"}
    assert (
        diff_against_sql(
            string_df.withColumn("rating", string_df.rating.cast("double")),
            expected_sql,
            awkward_dir,
        )
        is None
    )


@pytest.mark.parametrize(
    "settings", [{"uri": "None"}, {"uri": ""}, {"format": "xlsx"}, {"mode": "replace"}]
)
def test_rejects_invalid_endpoint_settings(settings):
    with pytest.raises(InvalidLoad):
        FileTarget(**{"uri": "/data/out", **settings})


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize(
    ("header", "names"), [(",a,b", ["_c0", "a", "b"]), ("a,b,A", ["a0", "b", "A2"])]
)
def test_empty_and_duplicate_header_fields_get_unique_names(
    spark, tmp_path, header, names, infer_types
):
    (tmp_path / "1.csv").write_text(f"{header}\nx,y,z\n")
    (tmp_path / "2.csv").write_bytes(f"{header}\r\nu,v,w\r\n".encode())
    source = FileSource(str(tmp_path), "csv", infer_types=infer_types)
    df = source.read(spark)
    assert df.columns == names and collect_sorted_rows(df) == [
        ("u", "v", "w"),
        ("x", "y", "z"),
    ]

    (tmp_path / "3.csv").write_text("b,a,\nq,p,\n")
    with pytest.raises(PySparkException, match="header"):
        source.read(spark).collect()
