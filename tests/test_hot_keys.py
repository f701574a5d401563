"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgate.errors import FeedgateError
from feedgate.operators.joins import lookup_join
from feedgate.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
    total,
)
from feedgate.session import get_broadcast_threshold, session_settings
from feedgate.sources.scratch import shared_folder, snapshot
from tests.tables import collect_sorted_rows

N_ROWS = 24_000
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def skewed_df(spark):
    """Return a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 1001 != 0, F.col("id") % 999
    )
    return spark.range(N_ROWS, numPartitions=8).select(key.alias("key"), "id")


def get_largest_partition_fraction(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(either_spark, how):
    df = skewed_df(either_spark)
    lookup_df = either_spark.range(0, 999, 3).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("with_sizes", [False, True])
def test_salted_join_distributes_identical_rows_across_partitions(
    large_data_spark, with_sizes
):
    df = skewed_df(large_data_spark).select("key")
    lookup_df = large_data_spark.range(999).toDF("key")
    key_counts_df = (
        df.groupBy("key").agg(F.count("*").alias("n_rows")) if with_sizes else None
    )
    with session_settings(large_data_spark, NO_COALESCE_SETTINGS):
        assert get_largest_partition_fraction(df.join(lookup_df, "key")) > 0.5
        assert (
            get_largest_partition_fraction(
                lookup_join(df, lookup_df, ["key"], sizes=key_counts_df)
            )
            < 1 / 3
        )


def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys):
    lookup_snapshot = snapshot(
        spark.range(100).select(
            F.col("id").alias("key"), F.repeat(F.lit("x"), 1000).alias("text")
        )
    )
    assert lookup_snapshot.n_rows == 100 and lookup_snapshot.n_bytes > 100_000
    for threshold, is_salted in (("200k", False), ("50KB", True)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            lookup_join(skewed_df(spark), lookup_snapshot, ["key"]).explain()
        assert ("_salt" in capsys.readouterr().out) is is_salted
    assert get_broadcast_threshold(spark) == 10 * 1024 * 1024


def test_running_aggregates_match_python_reference(either_spark):
    rng = Random(0)
    rows = [
        (rng.choice([0, 0, rng.randrange(9)]), rng.choice([None, 1, 2]), n)
        for n in range(400)
    ]
    rows = [(*row, rng.choice([None, rng.randint(-9, 9)])) for row in rows]
    df = either_spark.createDataFrame(
        pa.table(dict(zip(["key", "at", "id", "value"], zip(*rows))))
    )
    value = F.col("value")
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["at", "id"],
        {"sum": total(value), "max": running_max(value)},
        {"min": running_min(value)},
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0], row[1] or 0, row[2])),
        key=lambda row: row[0],
    ):
        group_rows = list(group)
        for i, row in enumerate(group_rows):
            preceding, following = (
                [v for *_, v in frame if v is not None]
                for frame in (group_rows[:i], group_rows[i + 1 :])
            )
            expected.append(
                (
                    row[2],
                    sum(preceding),
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    assert collect_sorted_rows(result_df, "id", "sum", "max", "min") == sorted(expected)


def test_running_aggregates_distribute_hot_key_across_partitions(large_data_spark):
    with session_settings(large_data_spark, NO_COALESCE_SETTINGS):
        running_counts_df = with_running_aggregates(
            skewed_df(large_data_spark),
            ["key"],
            ["id"],
            before={"earlier": total(F.lit(1))},
        )
        assert (
            get_largest_partition_fraction(
                running_counts_df.filter(F.col("earlier") >= 0)
            )
            < 1 / 3
        )
    window_count = F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    assert collect_sorted_rows(running_counts_df) == collect_sorted_rows(
        skewed_df(large_data_spark).withColumn("earlier", window_count)
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    with pytest.raises(FeedgateError, match="spark.checkpoint.dir"):
        shared_folder(spark)
