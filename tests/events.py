"""Read execution metrics and query plans from a Spark session's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }


class EventLogReader:
    """Read the Spark events logged after this reader was created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        (self._file,) = Path(
            spark.conf.get("spark.eventLog.dir").removeprefix("file://")
        ).glob("local-*")
        self._flush()
        self._start = self._file.stat().st_size

    def shuffled_rows(self) -> int:
        task_metrics = [
            event.get("Task Metrics") for event in self._of_kind("SparkListenerTaskEnd")
        ]
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
            if metrics
        )

    def read_rows(self) -> int:
        task_metrics = [
            event.get("Task Metrics") for event in self._of_kind("SparkListenerTaskEnd")
        ]
        return sum(
            metrics["Input Metrics"]["Records Read"]
            for metrics in task_metrics
            if metrics
        )

    def widest_stage(self) -> int:
        """Return the maximum task count across completed stages."""
        return max(
            event["Stage Info"]["Number of Tasks"]
            for event in self._of_kind("SparkListenerStageCompleted")
        )

    def plans(self) -> list[str]:
        """Return the physical plans of all started queries, including intermediate results and AQE updates."""
        event_types = ("SQLExecutionStart", "SQLAdaptiveExecutionUpdate")
        return [
            event["physicalPlanDescription"] for event in self._of_kind(*event_types)
        ]

    def _of_kind(self, *event_types: str) -> Iterator[dict]:
        self._flush()
        with self._file.open("rb") as log:
            log.seek(self._start)
            for line in log:
                if line.endswith(b"\n") and any(
                    event_type.encode() in line[:120] for event_type in event_types
                ):
                    yield json.loads(line)

    def _flush(self) -> None:
        """Run a trivial job, since Spark flushes the event log when a job ends."""
        self._spark.range(1, numPartitions=1).collect()
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
