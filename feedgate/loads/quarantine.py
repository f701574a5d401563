"""Quarantine invalid lines with their failure reasons instead of failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import STANDARD_RULES, failure_conditions, with_full_name
from feedgate.functions.text import concat_matching_names
from feedgate.operators.rules import is_clean
from feedgate.plans.audit import AuditLog, AuditTrail
from feedgate.sources.files import FileTarget
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import output_folder
from feedgate.sources.tables import LINE_KEY, read_table


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the delivered lines, route each to ``target`` or ``quarantine``, and return its destination.

    Quarantined lines retain their original values and list every rule they failed.
    """
    folder = output_folder(spark, output, "quarantine")
    target, quarantine = (
        FileTarget(join_uri(folder, name), mode="overwrite")
        for name in ("target", "quarantine")
    )
    lines_df = read_table(spark, data_dir, "contact_rows")
    valid_df = with_full_name(lines_df.filter(is_clean(STANDARD_RULES)).distinct())
    invalid_df = (
        lines_df.filter(~is_clean(STANDARD_RULES))
        .distinct()
        .withColumn("reasons", concat_matching_names(failure_conditions()))
    )

    with AuditTrail(
        spark, "load_with_quarantine", AuditLog(join_uri(folder, "audit"))
    ) as audit_trail:
        n_rows = lines_df.count()
        audit_trail.record(
            "profile",
            f"Source read: {n_rows} rows, with repeats",
            num_rows=n_rows,
            num_cols=len(lines_df.columns),
        )
        n_invalid = quarantine.write(invalid_df)
        audit_trail.record(
            "quarantine", f"Quarantine written: {n_invalid} lines", num_rows=n_invalid
        )
        n_valid = target.write(valid_df)
        audit_trail.record(
            "write", f"Target written: {n_valid} lines", num_rows=n_valid
        )

    loaded_df = target.read(spark, valid_df.schema).withColumn(
        "target", F.lit("loaded")
    )
    quarantined_df = quarantine.read(spark, invalid_df.schema).withColumn(
        "target", F.lit("quarantined")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        *LINE_KEY, "target", "reasons", "FULLNAME"
    )
