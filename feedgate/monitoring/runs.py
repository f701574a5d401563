"""Run-level audit log jobs: outcomes, failure streaks, overlaps and missed runs.

A run is the set of records with the same feed id and run id. The log can be heavily skewed towards one feed,
so jobs that process a feed's runs in order use running aggregates that split large feeds across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.functions.times import seconds_between
from feedgate.operators.running import running_max, with_running_aggregates, total
from feedgate.sources.tables import read_table

RUN_KEY = ("feed_id", "run_id")
RUN_ORDER = ("started_at", "run_id")
FAILED = "failed"
FINISHED = "finished"
INCOMPLETE = "incomplete"

_ROWS_READ_PATTERN = r"\ARows read: ([0-9]{1,18})\z"


def run_aggregates() -> list[Column]:
    """Return aggregates for a run's ``started_at``, ``ended_at`` and ``outcome``, all unaffected by duplicates."""
    outcome = (
        F.when(F.bool_or(F.col("log_level") == "ERROR"), FAILED)
        .when(F.bool_or(F.col("log_message") == "Run finished"), FINISHED)
        .otherwise(INCOMPLETE)
    )
    return [
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
        outcome.alias("outcome"),
    ]


def runs(records: DataFrame) -> DataFrame:
    """Aggregate audit records into one row per run. Spark prunes any columns the caller does not use."""
    message, seq = F.col("log_message"), F.col("seq")
    rows_read = F.when(
        message.startswith("Rows read: "),
        F.regexp_extract(message, _ROWS_READ_PATTERN, 1).try_cast("bigint"),
    )
    is_error = F.col("log_level") == "ERROR"
    aggregated = records.groupBy(*RUN_KEY).agg(
        *run_aggregates(),
        F.count_distinct(seq).alias("n_records"),
        F.min_by(rows_read, F.when(rows_read.isNotNull(), seq)).alias("rows_read"),
        F.min_by(F.when(is_error, message), F.when(is_error, seq)).alias("error"),
    )
    return aggregated.withColumn(
        "seconds",
        seconds_between(F.col("started_at"), F.col("ended_at")).cast("double"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its outcome, duration, input row count and first error."""
    return runs(read_table(spark, data_dir, "audit_records")).select(
        *RUN_KEY,
        "started_at",
        "ended_at",
        "seconds",
        "n_records",
        "outcome",
        "rows_read",
        "error",
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive failed or incomplete runs and the time its feed recovered.

    Runs are grouped by the last successful run before them, so each group holds one streak and the
    successful run that ends it.
    """
    is_success = F.col("outcome") == FINISHED
    sort_key = F.struct(*RUN_ORDER)
    feed_runs = runs(read_table(spark, data_dir, "audit_records")).select(
        "feed_id", *RUN_ORDER, "ended_at", "outcome"
    )
    labelled = with_running_aggregates(
        feed_runs,
        ["feed_id"],
        RUN_ORDER,
        before={"last_good": running_max(F.when(is_success, sort_key))},
    )
    streaks = labelled.groupBy("feed_id", "last_good").agg(
        F.min(F.when(~is_success, sort_key)).alias("first"),
        F.max(F.when(~is_success, sort_key)).alias("last"),
        F.count_if(~is_success).alias("n_runs"),
        F.max(F.when(is_success, F.col("ended_at"))).alias("recovered_at"),
    )
    return streaks.filter(F.col("n_runs") > 0).select(
        "feed_id",
        F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        "n_runs",
        F.col("first.started_at").alias("began_at"),
        "recovered_at",
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while another run of the same feed was active and could overwrite its target.

    A sweep line over start and end events counts the active runs, which avoids a self-join.
    """
    intervals = runs(read_table(spark, data_dir, "audit_records")).select(
        *RUN_KEY, "started_at", "ended_at"
    )
    # On ties, ends sort before starts so back-to-back runs do not overlap. Zero-duration runs never count as active.
    delta = (F.col("ended_at") > F.col("started_at")).cast("int")
    start = F.struct(
        F.col("started_at").alias("at"),
        F.lit(True).alias("is_start"),
        delta.alias("change"),
    )
    end = F.struct(
        F.col("ended_at").alias("at"),
        F.lit(False).alias("is_start"),
        (-delta).alias("change"),
    )
    events = intervals.select(*RUN_KEY, "ended_at", F.inline(F.array(start, end)))
    aggregates = {
        "n_active": total(F.col("change")),
        "busy_until": running_max(F.col("ended_at")),
    }
    activity = with_running_aggregates(
        events, ["feed_id"], ["at", "is_start", "run_id"], before=aggregates
    )
    return activity.filter(F.col("is_start") & (F.col("n_active") > 0)).select(
        *RUN_KEY, F.col("at").alias("started_at"), "n_active", "busy_until"
    )


def missed_daily_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-15",
    last_day: str = "2024-03-13",
) -> DataFrame:
    """Find the days in a date range on which a scheduled feed had no successful run, with its target's staleness."""
    start_date = F.lit(first_day).cast("date")
    end_date = F.lit(last_day).cast("date")
    day = F.col("day")
    scheduled = read_table(spark, data_dir, "feed_specs").filter(
        F.col("schedule").isNotNull()
    )
    expected_runs = scheduled.select(
        "feed_id",
        F.explode(F.sequence(start_date, end_date)).alias("day"),
        F.lit(True).alias("is_due"),
    )
    actual_runs = runs(read_table(spark, data_dir, "audit_records")).select(
        "feed_id", F.col("started_at").cast("date").alias("day"), "outcome"
    )
    # Collapse all days before the range into one row, limiting each feed to one row per day in the range plus one.
    daily_stats = (
        actual_runs.filter(day <= end_date)
        .unionByName(expected_runs, allowMissingColumns=True)
        .groupBy("feed_id", F.greatest(day, start_date - 1).alias("slot"))
        .agg(
            F.bool_or("is_due").alias("is_due"),
            F.count("outcome").alias("n_runs"),
            F.max(F.when(F.col("outcome") == FINISHED, day)).alias("good_day"),
        )
    )
    last_success_day = F.max("good_day").over(
        Window.partitionBy("feed_id").orderBy("slot")
    )
    staleness = daily_stats.withColumn(
        "days_stale", F.date_diff("slot", last_success_day)
    )
    missed = staleness.filter(F.col("is_due") & F.col("good_day").isNull())
    return missed.select("feed_id", F.col("slot").alias("day"), "n_runs", "days_stale")
