"""Command-line interface.

Exits with 0 on success, 2 if a load was refused and 3 if a rule stopped it. Exit codes 2 and 3 mean the target is
unchanged. Any other failure exits with 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedgate.catalog import JOBS, get_job_summary
from feedgate.errors import (
    InvalidLoad,
    LoadStopped,
    MalformedSource,
    NoEarlierVersion,
    TargetExists,
)
from feedgate.loads import contact_loads, conversions
from feedgate.plans.description import read_description
from feedgate.plans.load import Load, roll_back, run_load
from feedgate.session import get_session
from feedgate.sources.files import FileTarget
from feedgate.sources.filesystem import join_uri
from feedgate.sources.tables import read_table
from feedgate.sources.versions import VersionedFolder
from feedgate.streaming.contact_streams import (
    ContactUpserts,
    DeliveryGate,
    ValidatedLoad,
    ViolationWindows,
)
from feedgate.streaming.landing import LandingZone
from feedgate.streaming.run_monitor import RunMonitor

REFUSED, STOPPED = 2, 3

_CONTACT_LOADS = {
    "csv_to_parquet": contact_loads.csv_to_parquet,
    "csv_to_avro": contact_loads.csv_to_avro,
    "csv_to_csv": contact_loads.csv_to_csv,
    "csv_to_new_folder": contact_loads.csv_to_new_folder,
    "parquet_to_csv": contact_loads.parquet_to_csv,
    "stop_skip": contact_loads.stop_skip,
}
_STREAMS = {
    "validated_load": ValidatedLoad,
    "violation_windows": ViolationWindows,
    "upsert_contacts": ContactUpserts,
    "delivery_gate": DeliveryGate,
    "run_monitor": RunMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(f"{name:28}{get_job_summary(job)}" for name, job in JOBS.items())
        )
        return 0
    try:
        options.action(get_session(options.master), options)
    except (
        InvalidLoad,
        TargetExists,
        NoEarlierVersion,
        LoadStopped,
        MalformedSource,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return STOPPED if isinstance(error, LoadStopped | MalformedSource) else REFUSED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedgate", description="Validated loads and data-quality jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default spark-submit decides",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    load = subparsers.add_parser("load", help="run the load that a JSON file describes")
    load.add_argument("description")
    load.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fills in ${NAME}",
    )
    load.add_argument(
        "--run",
        help="the run's id; a database table with a ledger takes each run only once",
    )
    load.set_defaults(action=_run_configured_load)

    rollback = subparsers.add_parser(
        "roll-back",
        help="give the targets of a described load their previous version back",
    )
    rollback.add_argument("description")
    rollback.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fills in ${NAME}",
    )
    rollback.add_argument(
        "--run", help="undo only this run, so that the command can be repeated safely"
    )
    rollback.set_defaults(action=_roll_back)

    versions = subparsers.add_parser(
        "versions", help="list the versions of a target folder, newest first"
    )
    versions.add_argument("target")
    versions.set_defaults(action=_list_versions)

    contacts = subparsers.add_parser(
        "contacts", help="run one of the standard contact loads"
    )
    contacts.add_argument("load", choices=_CONTACT_LOADS)
    contacts.add_argument("source")
    contacts.add_argument("target")
    contacts.add_argument("--audit", help="the folder of the audit log")
    contacts.set_defaults(action=_load_contacts)

    convert = subparsers.add_parser(
        "convert", help="replace a Parquet target with a copy of the source"
    )
    convert.add_argument("format", choices=("csv", "json", "orc", "avro"))
    convert.add_argument("source")
    convert.add_argument("target")
    convert.set_defaults(action=_convert)

    subparsers.add_parser("jobs", help="list the jobs that run on a folder of tables")
    run = subparsers.add_parser("run", help="run one of those jobs")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="where the job writes, with its result in 'result'; else the result is shown",
    )
    run.set_defaults(action=_run_job)

    stream = subparsers.add_parser("stream", help="follow a landing folder")
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument("landing")
    stream.add_argument(
        "output", help="holds the checkpoint and the results; reuse it to resume"
    )
    stream.add_argument(
        "--data-dir",
        help="the folder with the deliveries table, which delivery_gate needs",
    )
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    stream.set_defaults(action=_run_stream)
    return parser


def _read_load_config(spark: SparkSession, options: argparse.Namespace) -> Load:
    variables = {
        name: value
        for name, _, value in (setting.partition("=") for setting in options.set)
    }
    return read_description(spark, options.description, variables)


def _run_configured_load(spark: SparkSession, options: argparse.Namespace) -> None:
    _run_and_report(spark, _read_load_config(spark, options), options.run)


def _roll_back(spark: SparkSession, options: argparse.Namespace) -> None:
    load = _read_load_config(spark, options)
    print(
        f"{load.name}: {roll_back(spark, load, options.run)} of {len(load.targets)} targets rolled back"
    )


def _list_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    for version in VersionedFolder(spark, options.target).versions():
        print(
            version.name,
            (
                f"written at {version.stored_at} by run {version.run_id}"
                if version.stored_at
                else "first"
            ),
        )


def _load_contacts(spark: SparkSession, options: argparse.Namespace) -> None:
    _run_and_report(
        spark,
        _CONTACT_LOADS[options.load](options.source, options.target, options.audit),
    )


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    _run_and_report(
        spark, conversions.to_parquet(options.source, options.format, options.target)
    )


def _run_and_report(spark: SparkSession, load: Load, run_id: str | None = None) -> None:
    result = run_load(spark, load, run_id)
    details = f", {result.groups_stopped} groups stopped" if load.judge_by else ""
    details += (
        f", {result.records_rejected} malformed records set aside"
        if load.rejects
        else ""
    )
    print(
        f"{load.name}: {result.rows_read} rows read, {result.rows_written} written{details} (run {result.run_id})"
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(
        spark,
        options.data_dir,
        **({"output": options.output} if accepts_output else {}),
    )
    if options.output is None:
        result.show()
        return
    target = FileTarget(join_uri(options.output, "result"), mode="overwrite")
    print(f"{options.job}: {target.write(result)} rows in {target.uri}")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    static_tables = []
    if _STREAMS[options.stream] is DeliveryGate:
        if options.data_dir is None:
            raise InvalidLoad("delivery_gate needs --data-dir")
        static_tables.append(read_table(spark, options.data_dir, "deliveries"))
    stream = _STREAMS[options.stream](spark, options.output, *static_tables)
    stream.start(
        LandingZone(options.landing, interval=options.interval)
    ).awaitTermination()
