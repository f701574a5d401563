"""Recovery drills: simulate a failure using the real tables in an isolated folder and report the resulting state.

Run these to validate a new cluster or storage system before scheduling unattended loads.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import STANDARD_RULES
from feedgate.errors import LoadStopped
from feedgate.loads.contact_loads import standard_load
from feedgate.loads.incremental import IncrementalLoad
from feedgate.loads.table_loads import table_source
from feedgate.operators.gate import drop_stopped_groups
from feedgate.plans.audit import AuditLog
from feedgate.plans.load import Load, roll_back, run_load
from feedgate.sources.files import FileTarget
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import new_folder, output_folder, store
from feedgate.sources.tables import CONTACT_FIELDS, LINE_KEY, SCHEMAS, read_table
from feedgate.sources.versions import VersionedFolder

_RUN_REPORT_SCHEMA = pa.schema(
    [
        ("run_no", pa.int32()),
        ("outcome", pa.string()),
        ("source_rows", pa.int64()),
        ("target_rows", pa.int64()),
        ("name_chars", pa.int64()),
    ]
)


def restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run four loads against one target and report its metrics after each.

    The first run loads the contact table. The second attempts all delivered lines and is stopped by an invalid
    delivery. The last two reload the lines without the invalid deliveries and must produce identical results.
    """
    folder = output_folder(spark, output, "restart-drill")
    repaired_target = FileTarget(join_uri(folder, "repaired"), mode="overwrite")
    repaired_target.write(
        drop_stopped_groups(
            read_table(spark, data_dir, "contact_rows"), STANDARD_RULES, ["delivery_id"]
        )
    )
    repaired_source = repaired_target.as_source(SCHEMAS["contact_rows"])
    sources = [
        table_source(data_dir, "contacts"),
        table_source(data_dir, "contact_rows"),
        repaired_source,
        repaired_source,
    ]

    target = FileTarget(join_uri(folder, "target"), mode="overwrite")
    audit_log = AuditLog(join_uri(folder, "audit"))
    report = []
    for run_no, source in enumerate(sources, start=1):
        outcome = _attempt_load(
            spark, standard_load(f"restart_drill_{run_no}", source, target, audit_log)
        )
        report.append({"run_no": run_no, **outcome, **_measure_target(spark, target)})
    return spark.createDataFrame(pa.Table.from_pylist(report, _RUN_REPORT_SCHEMA))


def _attempt_load(spark: SparkSession, load: Load) -> dict:
    try:
        return {"outcome": "loaded", "source_rows": run_load(spark, load).rows_read}
    except LoadStopped as error:
        return {"outcome": "stopped", "source_rows": error.verdict.n_rows}


def _measure_target(spark: SparkSession, target: FileTarget) -> dict:
    if not target.exists(spark):
        return {"target_rows": 0, "name_chars": 0}
    metrics = [
        F.count("*").alias("target_rows"),
        F.zeroifnull(F.sum(F.length("FULLNAME"))).alias("name_chars"),
    ]
    return target.read(spark, "FULLNAME string").agg(*metrics).first().asDict()


class Interrupted(BaseException):
    """Simulates a Spark driver crash. Does not subclass ``Exception``, so it bypasses cleanup handlers."""


class _FailingFolder(VersionedFolder):
    def _move_in(self, name: str) -> None:
        raise Interrupted(
            "Interrupted after the old version was moved out, and before the new one was moved in"
        )


class _FailingTarget(FileTarget):
    def folder(self, spark: SparkSession) -> VersionedFolder:
        return _FailingFolder(spark, self.uri, self.store_settings())


def roll_back_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll back an interrupted overwrite and a completed one, and return snapshots of the target after steps 2-4.

    Step 1 loads the contact table. Step 2 starts overwriting it with the delivered lines, crashes mid-commit, and
    is rolled back. Step 3 reruns that load successfully, and step 4 rolls it back. Steps 2 and 4 must therefore show
    exactly the contacts, and step 3 exactly the lines. Every load and rollback is recorded in the audit log.
    """
    folder = output_folder(spark, output, "rollback-drill")
    target = FileTarget(join_uri(folder, "target"), mode="overwrite")
    audit_log = AuditLog(join_uri(folder, "audit"))
    contacts_load = Load(
        "contacts", table_source(data_dir, "contacts"), target, audit=audit_log
    )
    lines_load = Load(
        "contact_rows", table_source(data_dir, "contact_rows"), target, audit=audit_log
    )
    snapshot_schema = (
        read_table(spark, data_dir, "contact_rows")
        .select(*LINE_KEY, "contact_id", *CONTACT_FIELDS)
        .schema
    )

    def snapshot_target(step_no: int) -> DataFrame:
        """Materialize the target's rows now, because the next step moves its files."""
        target_df = (
            spark.read.parquet(target.uri)
            .to(snapshot_schema)
            .select(F.lit(step_no).alias("step_no"), "*")
        )
        return store(target_df, new_folder(spark, "rollback-step"))

    run_load(spark, contacts_load)
    with suppress(Interrupted):
        run_load(
            spark,
            replace(lines_load, target=_FailingTarget(target.uri, mode="overwrite")),
        )
    roll_back(spark, lines_load)
    recovered_df = snapshot_target(2)
    result = run_load(spark, lines_load)
    overwritten_df = snapshot_target(3)
    roll_back(spark, lines_load, result.run_id)
    return recovered_df.union(overwritten_df).union(snapshot_target(4))


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_until: str = "2024-02-24",
    second_until: str = "2024-03-05",
) -> DataFrame:
    """Run three incremental loads, retrying the second after a simulated crash before its checkpoint is saved.

    Apart from ``run_no``, the target must match the result of a single full load.
    """
    lines_df = read_table(spark, data_dir, "contact_rows")
    load = IncrementalLoad(spark, output_folder(spark, output, "incremental-drill"))
    load.run(lines_df, 1, datetime.fromisoformat(first_until))
    load.write_increment(lines_df, 2, datetime.fromisoformat(second_until))
    load.run(lines_df, 2, datetime.fromisoformat(second_until))
    load.run(lines_df, 3)
    return load.read().select(*LINE_KEY, "contact_id", "run_no", "FULLNAME")
