"""A table of delivered lines, partitioned by day, that supports backfilling any date range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import STANDARD_RULES, STRICT_RULES
from feedgate.functions.times import utc_literal
from feedgate.operators.rules import Rule, is_clean
from feedgate.sources import filesystem
from feedgate.sources.files import FileTarget
from feedgate.sources.scratch import output_folder
from feedgate.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class DailyPartitions:
    """A table of valid, deduplicated lines, partitioned by the UTC date of ``received_at``."""

    folder: str

    def build(self, lines_df: DataFrame, rules: Sequence[Rule]) -> None:
        """Overwrite the entire table."""
        self._write(_clean_lines_with_day(lines_df, rules), "static")

    def rebuild(
        self,
        lines_df: DataFrame,
        rules: Sequence[Rule],
        first_day: date,
        last_day: date,
    ) -> None:
        """Overwrite only the partitions from ``first_day`` to ``last_day``, inclusive."""
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]
        start = utc_literal(str(first_day))
        end = utc_literal(str(last_day + timedelta(1)))
        in_range_df = lines_df.filter(
            (F.col("received_at") >= start) & (F.col("received_at") < end)
        )
        written_days = self._write(_clean_lines_with_day(in_range_df, rules), "dynamic")

        # Dynamic overwrite skips partitions with no new rows, so clear them explicitly to remove stale data.
        for day in set(days) - written_days:
            stale_partition = FileTarget(
                filesystem.join_uri(self.folder, f"day={day}"), mode="overwrite"
            )
            if stale_partition.exists(lines_df.sparkSession):
                stale_partition.write(lines_df.limit(0))

    def read(self, spark: SparkSession) -> DataFrame:
        return FileTarget(self.folder).read(
            spark, f"{SCHEMAS['contact_rows']}, day date"
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> set[date]:
        """Write ``df`` and return the dates of the partitions written.

        Rebalancing coalesces a day's small deliveries and splits large partitions to keep files well sized.
        """
        options = {"partitionOverwriteMode": overwrite_mode}
        target = FileTarget(
            self.folder, mode="overwrite", partition_by=("day",), options=options
        )
        observation = Observation()
        day_string = F.col("day").cast("string")
        target.write(
            df.hint("rebalance", "day").observe(
                observation, F.collect_set(day_string).alias("days")
            )
        )
        return set(map(date.fromisoformat, observation.get["days"]))


def _clean_lines_with_day(lines_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return (
        lines_df.filter(is_clean(rules))
        .distinct()
        .withColumn("day", F.col("received_at").cast("date"))
    )


def backfill_day_folders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: str = "2024-02-26",
    last_day: str = "2024-03-03",
) -> DataFrame:
    """Build the daily partitions, backfill a date range with the strict rules, and return counts per day and feed."""
    lines_df = read_table(spark, data_dir, "contact_rows")
    table = DailyPartitions(
        filesystem.join_uri(output_folder(spark, output, "day-folders"), "target")
    )
    table.build(lines_df, STANDARD_RULES)
    table.rebuild(
        lines_df,
        STRICT_RULES,
        date.fromisoformat(first_day),
        date.fromisoformat(last_day),
    )
    return (
        table.read(spark)
        .groupBy("day", "feed_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("delivery_id").alias("n_deliveries"),
            F.count_distinct("contact_id").alias("n_contacts"),
        )
    )
