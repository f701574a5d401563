"""Audit logging: one record per load stage, stored as CSV in a directory separate from the target."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.errors import DateTimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import InvalidLoad
from feedgate.functions.times import INDIA_TIMEZONE, local_time
from feedgate.sources.files import FileTarget
from feedgate.sources.filesystem import join_uri

INFO, ERROR = "INFO", "ERROR"

_RECORD_SCHEMA = pa.schema(
    [
        ("run_id", pa.string()),
        ("job", pa.string()),
        ("seq", pa.int32()),
        ("logged_at", pa.string()),
        ("log_level", pa.string()),
        ("stage", pa.string()),
        ("scope", pa.string()),
        ("num_rows", pa.int64()),
        ("num_cols", pa.int32()),
        ("failed_column", pa.string()),
        ("log_message", pa.string()),
    ]
)
AUDIT_SCHEMA = (
    "run_id string, job string, seq int, logged_at timestamp_ntz, local_time string, log_level string, "
    "stage string, scope string, num_rows bigint, num_cols int, failed_column string, log_message string, "
    "day date, run string"
)
_STORED_COLUMNS = [*_RECORD_SCHEMA.names[:4], "local_time", *_RECORD_SCHEMA.names[4:]]
# Run ids are used in directory names, so they must be path-safe.
_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]{1,128}")


@dataclass(frozen=True)
class AuditLog:
    """Storage for audit records. ``logged_at`` is UTC; ``local_time`` is the same time in ``zone``, to the second.

    Records are partitioned by UTC day and run. Jobs that append to the same directory share Spark's temporary
    files, so the first to commit would delete those of the others. A retry with the same run id appends to
    the records of earlier attempts.
    """

    uri: str
    zone: str = INDIA_TIMEZONE
    access: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the audit records of all runs. Filter on ``day`` for partition pruning."""
        return self._files().read(spark, AUDIT_SCHEMA).drop("run")

    def check_zone(self, spark: SparkSession) -> None:
        """Fail fast on a time zone Spark does not recognize, which would otherwise fail only at the end of a run."""
        if self.zone != INDIA_TIMEZONE:
            try:
                spark.range(1, numPartitions=1).select(
                    local_time(F.localtimestamp(), self.zone)
                ).first()
            except DateTimeException as error:
                raise InvalidLoad(f"Unknown time zone {self.zone!r}") from error

    def add_run(self, run_id: str, records: DataFrame) -> None:
        logged_at = F.col("logged_at").cast("timestamp_ntz")
        timestamped = records.withColumns(
            {"logged_at": logged_at, "local_time": local_time(logged_at, self.zone)}
        )
        self._files(f"day={datetime.now(UTC).date()}", f"run={run_id}").write(
            timestamped.select(*_STORED_COLUMNS)
        )

    def _files(self, *partition_dirs: str) -> FileTarget:
        return FileTarget(
            join_uri(self.uri, *partition_dirs),
            "csv",
            mode="append",
            header=True,
            access=self.access,
        )


def new_run_id() -> str:
    return uuid.uuid4().hex


class AuditTrail:
    """Context manager that buffers a run's audit records and publishes them on exit, even if the run fails."""

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        log: AuditLog | None,
        secrets: Iterable[str] = (),
        run_id: str | None = None,
    ):
        self.run_id = run_id or new_run_id()
        if not _RUN_ID_PATTERN.fullmatch(self.run_id):
            raise InvalidLoad(
                "A run id has at most 128 letters, digits, dots, dashes and underscores"
            )
        self._spark = spark
        self._job = job
        self._log = log
        self._secrets = sorted(
            filter(None, [*secrets, *(log.access.values() if log else ())]),
            key=len,
            reverse=True,
        )
        self._records: list[dict] = []
        self._details: list[DataFrame] = []

    def __enter__(self) -> AuditTrail:
        self.record("start", "Run started")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.record("complete", "Run finished")
        elif self._records[-1]["stage"] != "error":
            self.record_error(str(error) or error_type.__name__)
        try:
            self._publish()
        except Exception as audit_error:
            if error is None:
                raise
            error.add_note(
                f"The audit log could not be published: {self._scrubbed(str(audit_error))}"
            )

    def record(self, stage: str, message: str, log_level: str = INFO, **fields) -> None:
        """Log a stage. ``fields`` may include ``scope``, ``num_rows``, ``num_cols`` and ``failed_column``."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        metadata = {
            "run_id": self.run_id,
            "job": self._job,
            "seq": len(self._records) + 1,
            "logged_at": now,
        }
        self._records.append(
            {
                **metadata,
                "log_level": log_level,
                "stage": stage,
                "log_message": self._scrubbed(message),
                **fields,
            }
        )

    def record_error(self, cause: str, **fields) -> None:
        self.record("error", f"Run failed: {cause}", ERROR, **fields)

    def attach_errors(self, errors: DataFrame) -> None:
        """Attach errors to the latest stage, one per ``scope``. There may be too many to collect to the driver."""
        stage_columns = {
            name: F.lit(self._records[-1][name])
            for name in ("run_id", "job", "seq", "logged_at", "stage")
        }
        self._details.append(
            errors.withColumns({**stage_columns, "log_level": F.lit(ERROR)})
        )

    def _scrubbed(self, message: str) -> str:
        for secret in self._secrets:
            message = message.replace(secret, "***")
        return message

    def _publish(self) -> None:
        if self._log is None:
            return
        records = self._spark.createDataFrame(
            pa.Table.from_pylist(self._records, _RECORD_SCHEMA)
        ).coalesce(1)
        for details in self._details:
            records = records.unionByName(details, allowMissingColumns=True)
        self._log.add_run(self.run_id, records)
