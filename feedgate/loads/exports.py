"""Export stored tables as-is for consumers that need another format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.loads.table_loads import table_source
from feedgate.plans.load import Load, run_and_read_first_target
from feedgate.sources.files import FileTarget
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import output_folder


def export_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    file_format: str,
    output: str | None = None,
    **target_options,
) -> DataFrame:
    """Overwrite ``output/<table>`` with a copy of the table and read it back."""
    target = FileTarget(
        join_uri(output_folder(spark, output, "export"), table),
        file_format,
        mode="overwrite",
        **target_options,
    )
    return run_and_read_first_target(
        spark, Load(f"export_{table}", table_source(data_dir, table), target)
    )


def export_contacts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the contact table as headerless CSV. Empty strings are read back as null."""
    return export_table(spark, data_dir, "contacts", "csv", output)


def export_lines_avro(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the delivered lines as Avro for row-oriented consumers."""
    return export_table(spark, data_dir, "contact_rows", "avro", output)


def export_audit_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the audit log as Snappy-compressed Parquet."""
    return export_table(
        spark, data_dir, "audit_records", "parquet", output, compression="snappy"
    )
