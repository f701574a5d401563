"""Parse raw audit log files into a typed table.

The files are not valid CSV: messages contain unquoted commas and line breaks, some files are
space-delimited, and the header may share a line with the first record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import INDIA_OFFSET, to_utc
from feedgate.operators.running import running_max, with_running_aggregates
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import output_folder, store
from feedgate.sources.tables import read_table

HEADER = "TimeStamp, Log_level, Log_Message"

# Matches the timestamp, time zone label and log level. The delimiter must be the same on both sides of the level.
_RECORD_START_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{3}(, | )(INFO|ERROR)\1"
_TIME_LENGTH = len("2024-02-16 22:58:36")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse ``lines (log_id, line_no, line)`` into one row per log record.

    Timestamps are interpreted as IST regardless of their time zone label and converted to UTC.
    """
    line = F.col("line")
    text = F.when(
        line.startswith(HEADER), F.substr(line, F.lit(len(HEADER) + 1))
    ).otherwise(line)
    flagged = (
        lines.withColumn("line", text)
        .filter(line != "")
        .withColumn("opens", line.rlike(_RECORD_START_PATTERN))
    )

    local_timestamp = F.when(
        ~line.startswith("0000"),
        F.substring(line, 1, _TIME_LENGTH).try_cast("timestamp_ntz"),
    )
    records = flagged.filter("opens").select(
        "log_id",
        "line_no",
        to_utc(local_timestamp, INDIA_OFFSET).alias("logged_at"),
        F.regexp_extract(line, _RECORD_START_PATTERN, 2).alias("log_level"),
        F.regexp_replace(line, _RECORD_START_PATTERN, "").alias("log_message"),
    )
    joined = records.join(
        _collect_continuation_lines(flagged), ["log_id", "line_no"], "left"
    )
    return joined.withColumn(
        "log_message", F.concat_ws("\n", "log_message", "continuation")
    ).drop("continuation")


def _collect_continuation_lines(flagged_lines: DataFrame) -> DataFrame:
    """Concatenate the continuation lines of each multiline message, keyed by the record's first line number."""
    is_start = F.col("opens")
    line_no = F.col("line_no")
    projected = flagged_lines.select(
        "log_id", line_no, is_start, F.when(~is_start, F.col("line")).alias("line")
    )
    assigned = with_running_aggregates(
        projected,
        ["log_id"],
        ["line_no"],
        before={"opened_at": running_max(F.when(is_start, line_no))},
    )
    continuations = assigned.filter(~is_start & F.col("opened_at").isNotNull())
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, "line")))["line"], "\n"
    )
    return continuations.groupBy("log_id", F.col("opened_at").alias("line_no")).agg(
        text.alias("continuation")
    )


def parse_audit_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw log files and write the records to a single typed table."""
    records = parse_log_lines(read_table(spark, data_dir, "audit_lines"))
    return store(
        records, join_uri(output_folder(spark, output, "audit-logs"), "records")
    )
