"""Copy data between formats and stores. No validation rules apply, so each load is one scan with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.contacts import with_full_name
from feedgate.functions.names import column
from feedgate.plans.audit import AuditLog
from feedgate.plans.load import Load, run_and_read_first_target
from feedgate.rawfiles.json_files import JsonRecords
from feedgate.sources.files import CombinedSource, FileSource, FileTarget
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import output_folder
from feedgate.sources.tables import read_table, table_uri


def to_parquet(
    source: str,
    source_format: str,
    target: str,
    source_access: Mapping[str, str] | None = None,
    target_access: Mapping[str, str] | None = None,
) -> Load:
    """Build an overwrite load from ORC, Avro, JSON Lines or CSV to Snappy Parquet, preserving types and nesting."""
    source_cls = JsonRecords if source_format == "json" else FileSource
    return Load(
        f"{source_format}_to_parquet",
        source_cls(source, source_format, access=source_access or {}),
        FileTarget(
            target,
            "parquet",
            mode="overwrite",
            compression="snappy",
            access=target_access or {},
        ),
    )


def csv_copy(source: str, target: str) -> Load:
    """Build a load that copies a CSV source with a header, as strings, to a new headerless CSV folder."""
    return Load("csv_copy", FileSource(source, "csv"), FileTarget(target, "csv"))


def consolidate_csv(
    sources: Sequence[FileSource],
    target: str,
    target_schema: StructType | str,
    audit_uri: str | None = None,
) -> Load:
    """Build a load that combines CSV folders in different dialects and overwrites one Parquet target.

    Each source specifies its header and quote escaping options; line endings are detected automatically. Headers
    must name the columns of ``target_schema``, and headerless files are mapped by position. Values are read as
    strings and then cast. An invalid cast fails the load, as a malformed record does, and leaves the target intact.
    """
    schema = (
        StructType.fromDDL(target_schema)
        if isinstance(target_schema, str)
        else target_schema
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )

    def cast_to_schema(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                field.name: _strict_cast(field)
                for field in schema
                if field.dataType != StringType()
            }
        )

    return Load(
        "csv_consolidation",
        CombinedSource([replace(source, schema=string_schema) for source in sources]),
        FileTarget(target, "parquet", mode="overwrite"),
        transforms=(cast_to_schema,),
        audit=AuditLog(audit_uri) if audit_uri else None,
    )


def _strict_cast(field: StructField) -> Column:
    """Cast a column to the field's type, raising on invalid values regardless of the session's ANSI mode."""
    raw_value = column(field.name)
    cast_error = F.raise_error(
        f"A value of {field.name} is not of the type {field.dataType.simpleString()}"
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(raw_value.try_cast(field.dataType), cast_error),
    )


def flatten_companies(records: DataFrame) -> DataFrame:
    """Flatten company records to one contact row per person. A company with no people still produces one row."""
    exploded_df = records.select(
        "*", F.posexplode_outer("people").alias("index", "person")
    )
    flattened_df = exploded_df.select(
        "record_id",
        (F.col("index") + 1).alias("person_no"),
        "person.first_name",
        "person.last_name",
        "company_name",
        "office.address",
        "office.city",
        "office.zip",
        F.array_join("tags", "|").alias("tags"),
    )
    return with_full_name(flattened_df)


def flatten_nested_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the company records, since CSV cannot store arrays or structs, then write them and read them back."""
    target = FileTarget(
        join_uri(output_folder(spark, output, "flatten"), "target"),
        "csv",
        mode="overwrite",
        header=True,
    )
    source = FileSource(table_uri(data_dir, "company_records"))
    return run_and_read_first_target(
        spark,
        Load("flatten_companies", source, target, transforms=(flatten_companies,)),
    )


def export_csv_lossless(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export long, multiline documents as CSV and read them back unchanged.

    Null is written as an empty field and an empty string as a pair of quotes, so the two stay distinct.
    """
    documents_df = read_table(spark, data_dir, "documents")
    target = FileTarget(
        join_uri(output_folder(spark, output, "export"), "target"),
        "csv",
        mode="overwrite",
        header=True,
    )
    target.write(documents_df)
    return target.as_source(documents_df.schema, keep_empty_text=True).read(spark)
