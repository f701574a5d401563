"""SparkSession helpers and accessors for the settings that control partitioning and parallelism."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_SLICE_ROWS_SETTING = "spark.feedgate.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

_BYTE_SIZE = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = (
        SparkSession.builder.appName("feedgate")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every column would triple the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the active JVM session, so that thread-local config lookups use its settings."""
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous.isDefined():
            session_class.setActiveSession(previous.get())
        else:
            session_class.clearActiveSession()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(configured) if configured.isdigit() else 1,
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative when automatic broadcasting is disabled."""
    return _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return _get_bytes_setting(spark, "spark.sql.files.maxPartitionBytes")


def get_open_cost_bytes(spark: SparkSession) -> int:
    """Return the estimated cost of opening a file, in bytes."""
    return _get_bytes_setting(spark, "spark.sql.files.openCostInBytes")


def _get_bytes_setting(spark: SparkSession, setting: str) -> int:
    number, unit = _BYTE_SIZE.fullmatch(
        spark.conf.get(setting).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
