"""Tests that rows are written and counted exactly once when failed tasks are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate import FileSource, FileTarget, Load, NotEmpty, run_load
from feedgate.operators.joins import lookup_join
from feedgate.sources.scratch import snapshot
from tests.tables import collect_sorted_rows

N_ROWS = 3000


def failing_once(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it yields its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_load_writes_and_counts_rows_exactly_once(spark, tmp_path, file_format):
    spark.range(N_ROWS, numPartitions=3).write.parquet(str(tmp_path / "in"))
    target = FileTarget(str(tmp_path / "out"), file_format)
    result = run_load(
        spark,
        Load(
            "ids",
            FileSource(str(tmp_path / "in")),
            target,
            [NotEmpty("id")],
            [failing_once],
        ),
    )
    assert (result.rows_read, result.rows_written) == (N_ROWS, N_ROWS)
    assert collect_sorted_rows(target.read(spark, result.schema)) == [
        (n,) for n in range(N_ROWS)
    ]


def test_snapshot_counts_rows_once_and_reads_from_reliable_checkpoint(spark):
    result = snapshot(
        failing_once(spark.range(N_ROWS, numPartitions=3)), total=F.sum("id")
    )
    assert (result.n_rows, result.metrics["total"]) == (N_ROWS, sum(range(N_ROWS)))
    lineage = result.rows._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage and "Python" not in lineage


def test_salted_join_is_correct_after_task_retries(large_data_spark):
    df = large_data_spark.range(N_ROWS, numPartitions=3).withColumn(
        "key", F.least(F.col("id"), F.lit(5))
    )
    joined_df = lookup_join(
        failing_once(df), large_data_spark.range(6).toDF("key"), ["key"]
    )
    assert collect_sorted_rows(joined_df, "id") == [(n,) for n in range(N_ROWS)]
