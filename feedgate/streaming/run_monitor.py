"""Stream the audit log and maintain the current health status of each feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.monitoring.runs import (
    FAILED,
    FINISHED,
    RUN_KEY,
    RUN_ORDER,
    run_aggregates,
)
from feedgate.operators.joins import lookup_join
from feedgate.sources.filesystem import join_uri
from feedgate.sources.keyed_table import KeyedTable
from feedgate.sources.scratch import snapshot
from feedgate.streaming.landing import LandingZone, start_update_stream, upsert_batch

_FEED_WEEK_KEY = ["feed_id", "week"]
# Large enough to make bucket collisions between weeks rare. Empty buckets add no overhead.
_WEEK_BUCKETS = 1024
_RUNS_SCHEMA = "feed_id bigint, run_id bigint, week int, started_at timestamp_ntz, ended_at timestamp_ntz, outcome string"
_SUMMARY_SCHEMA = "n_runs bigint, last_run_id bigint, last_outcome string, last_success_at timestamp_ntz, failures_since bigint"
_HEALTH_SCHEMA = f"feed_id bigint, {_SUMMARY_SCHEMA}, weeks array<struct<week int, {_SUMMARY_SCHEMA}>>"


def compute_weekly_health(runs_df: DataFrame) -> DataFrame:
    """Compute the run count, latest outcome, last success and subsequent failure count per feed and week.

    A run also has rows for later weeks in which it logged records, but is only counted in the week it started.
    """
    is_start_week = F.col("week") == _epoch_week("started_at")
    sort_key = F.struct(*RUN_ORDER)
    is_finished = is_start_week & (F.col("outcome") == FINISHED)
    # Alias the keys: a checkpoint preserves expression IDs, which would make the join with runs_df ambiguous.
    weekly_stats = snapshot(
        runs_df.groupBy(*[F.col(name).alias(name) for name in _FEED_WEEK_KEY]).agg(
            F.count_if(is_start_week).alias("n_runs"),
            F.max(F.when(is_start_week, F.struct(*RUN_ORDER, "outcome"))).alias("last"),
            F.max(F.when(is_finished, F.col("ended_at"))).alias("last_success_at"),
            F.max(F.when(is_finished, sort_key)).alias("last_finished"),
        )
    )
    failed_df = lookup_join(
        runs_df.filter(is_start_week & (F.col("outcome") == FAILED)),
        weekly_stats,
        _FEED_WEEK_KEY,
    )
    is_after_last_success = F.col("last_finished").isNull() | (
        sort_key > F.col("last_finished")
    )
    failure_counts_df = (
        failed_df.filter(is_after_last_success).groupBy(_FEED_WEEK_KEY).count()
    )
    return weekly_stats.rows.join(failure_counts_df, _FEED_WEEK_KEY, "left").select(
        *_FEED_WEEK_KEY,
        "n_runs",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.outcome").alias("last_outcome"),
        "last_success_at",
        F.zeroifnull("count").alias("failures_since"),
    )


def merge_health(changed_weeks_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Merge changed weekly summaries into the ``weeks`` in ``stored_df`` and recompute each affected feed's health."""
    summary = F.struct(*changed_weeks_df.columns[1:])
    updates_df = changed_weeks_df.groupBy("feed_id").agg(
        F.collect_list(summary).alias("changed")
    )
    unchanged_weeks_sql = "filter(coalesce(weeks, array()), old -> NOT array_contains(changed.week, old.week))"
    merged_df = updates_df.join(
        stored_df.select("feed_id", "weeks"), "feed_id", "left"
    ).selectExpr(
        "feed_id",
        f"sort_array(filter(concat(changed, {unchanged_weeks_sql}), own -> own.n_runs > 0)) AS weeks",
    )
    return merged_df.selectExpr(
        "*",
        "aggregate(weeks, 0L, (n, own) -> n + own.n_runs) AS n_runs",
        "element_at(weeks, -1).last_run_id AS last_run_id",
        "element_at(weeks, -1).last_outcome AS last_outcome",
        "array_max(weeks.last_success_at) AS last_success_at",
        "aggregate(weeks, 0L, (n, w) -> if(isnull(w.last_success_at), n, 0) + w.failures_since) AS failures_since",
    )


@dataclass(frozen=True)
class RunMonitor:
    """Streaming feed health monitor. State is one small row per run, so a high-volume feed is spread over all tasks.

    A late record can change the outcome or start time of any earlier run, so runs are bucketed by week and each
    feed's health row stores weekly summaries. A micro-batch reads runs for the affected weeks only, re-aggregates
    them, and merges the results with the remaining summaries.
    """

    spark: SparkSession
    folder: str

    @property
    def runs(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_uri(self.folder, "runs"),
            _RUNS_SCHEMA,
            [*RUN_KEY, "week"],
            ["week"],
            _WEEK_BUCKETS,
        )

    @property
    def health(self) -> KeyedTable:
        return KeyedTable(
            self.spark, join_uri(self.folder, "health"), _HEALTH_SCHEMA, ["feed_id"]
        )

    def start(self, landing: LandingZone) -> StreamingQuery:
        # The bitmask covers every week in which a run has records, which includes any previously computed start week.
        week_mask = F.bit_or(_week_bitmask(_epoch_week("logged_at"))).alias("weeks")
        runs_df = (
            landing.read(self.spark, "audit_records")
            .groupBy(*RUN_KEY)
            .agg(*run_aggregates(), week_mask)
        )
        return start_update_stream(runs_df, self._store_health, landing, self.folder)

    def read(self) -> DataFrame:
        return self.health.read().drop("weeks")

    def _store_health(self, batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.withColumn(
            "week",
            F.explode(F.sequence(_epoch_week("started_at"), _epoch_week("ended_at"))),
        )
        run_weeks_df = exploded_df.filter(
            F.col("weeks").bitwiseAND(_week_bitmask(F.col("week"))) != 0
        )
        changes = upsert_batch(self.runs, run_weeks_df, batch_id)
        changed_keys = changes.narrowed(changes.rows.select(*_FEED_WEEK_KEY).distinct())
        weekly_df = compute_weekly_health(
            lookup_join(
                self.runs.read_around(changes),
                changed_keys,
                _FEED_WEEK_KEY,
                "left_semi",
            )
        )
        self.health.upsert(
            merge_health(weekly_df, self.health.read(near=changes.rows)), batch_id
        )


def _epoch_week(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / 7).cast("int")


def _week_bitmask(week: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(week, 64))
