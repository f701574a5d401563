"""Record-level audit log jobs: format records, group errors and measure stage durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import INDIA_OFFSET, local_time, seconds_between
from feedgate.operators.running import with_running_aggregates, total
from feedgate.sources.tables import read_table

# Log delivery is at-least-once: records with the same RECORD_KEY are exact duplicates.
RECORD_KEY = ("run_id", "seq")


def audit_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format audit records as published log lines, converting their timestamps from UTC to IST."""
    records = read_table(spark, data_dir, "audit_records").select(
        *RECORD_KEY, "logged_at", "log_level", "log_message"
    )
    localized = records.distinct().withColumn(
        "local_time", local_time(F.col("logged_at"), INDIA_OFFSET)
    )
    line = F.concat(
        "local_time", F.lit(" IST, "), "log_level", F.lit(", "), "log_message"
    )
    return localized.select(*RECORD_KEY, "local_time", line.alias("log_line"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by the first line of their message, with quoted names and numbers masked."""
    first_line = F.substring_index("log_message", "\n", 1)
    signature = F.regexp_replace(
        F.regexp_replace(first_line, "'[^']*'", "*"), "[0-9]+", "N"
    )
    errors = read_table(spark, data_dir, "audit_records").filter(
        F.col("log_level") == "ERROR"
    )
    return (
        errors.select(*RECORD_KEY, "feed_id", "logged_at", signature.alias("signature"))
        .distinct()
        .groupBy("signature")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics per stage, including exact percentiles.

    Each duration is measured from the run's previous record. All steps fall into a few stages, so to avoid
    skew, equal durations are pre-aggregated and then ranked with a distributed running total.
    """
    counts = (
        _stage_durations(read_table(spark, data_dir, "audit_records"))
        .groupBy("stage", "seconds")
        .count()
    )
    n, seconds = F.col("count"), F.col("seconds")
    ranked = with_running_aggregates(
        counts,
        ["stage"],
        ["seconds"],
        before={"faster": total(n)},
        after={"slower": total(n)},
    )

    def percentile(percent: int) -> Column:
        cumulative = F.col("faster") + n
        return F.min(
            F.when(
                100 * cumulative >= percent * (cumulative + F.col("slower")), seconds
            )
        ).cast("double")

    return ranked.groupBy("stage").agg(
        F.sum(n).alias("n_steps"),
        (F.sum(seconds * n.cast("decimal(18,0)")).cast("double") / F.sum(n)).alias(
            "mean_seconds"
        ),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def _stage_durations(records: DataFrame) -> DataFrame:
    """Return ``(stage, seconds)`` for each pair of consecutive records in a run.

    Negative durations, caused by the clock moving backwards, are dropped.
    """
    seq = F.col("seq").cast("bigint")
    stage = F.substring_index("log_message", ":", 1)
    ends = records.select(
        "run_id",
        seq.alias("step"),
        stage.alias("stage"),
        F.col("logged_at").alias("ended_at"),
    )
    starts = records.select(
        "run_id", (seq + 1).alias("step"), F.col("logged_at").alias("started_at")
    )
    steps = ends.dropDuplicates().join(starts.dropDuplicates(), ["run_id", "step"])
    durations = steps.select(
        "stage",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"),
    )
    return durations.filter(F.col("seconds") >= 0)
