"""Dependency analysis for feeds that read each other's output.

The graph has folders as nodes and feeds as edges. A folder with many writers and readers is then a single
node, whereas a graph of feeds would need an edge for every writer-reader pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.feeds.specs import read_folders
from feedgate.monitoring.runs import FAILED, RUN_ORDER, runs
from feedgate.operators.graphs import longest_paths, multi_source_shortest_paths
from feedgate.operators.groups import newest
from feedgate.operators.joins import lookup_join
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import read_table


def feed_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feeds to execution waves in topological order; feeds in the same wave can run in parallel.

    A feed in or downstream of a dependency cycle is ``blocked`` and has no wave.
    """
    feeds = snapshot(read_folders(read_table(spark, data_dir, "feed_specs"))).rows
    writers = feeds.filter(F.col("target").isNotNull())
    # No real folder has an empty name, so it is a safe sentinel for "no upstream feed".
    no_source = F.struct(F.lit("").alias("bucket"), F.lit("").alias("path"))
    edges = writers.select(
        F.coalesce("source", no_source).alias("parent"), F.col("target").alias("node")
    )
    writer_counts = edges.groupBy("node").agg(F.count("*").alias("n_upstream"))
    folders = writer_counts.join(longest_paths(edges), "node").withColumnRenamed(
        "node", "source"
    )

    wave = (
        F.when(F.col("n_upstream").isNull(), 1)
        .otherwise(F.col("length") + 1)
        .cast("int")
    )
    return lookup_join(feeds, folders, ["source"], "left").select(
        "feed_id",
        F.zeroifnull("n_upstream").alias("n_upstream"),
        wave.alias("wave"),
        wave.isNull().alias("blocked"),
    )


def stale_downstream_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds whose latest run failed and their downstream feeds, with the nearest failed feed and hop count."""
    all_runs = runs(read_table(spark, data_dir, "audit_records")).select(
        "feed_id", *RUN_ORDER, "outcome"
    )
    latest_runs = newest(all_runs, ["feed_id"], RUN_ORDER).select(
        "feed_id", (F.col("outcome") == FAILED).alias("failing")
    )
    folders = read_folders(read_table(spark, data_dir, "feed_specs"))
    feeds = snapshot(folders.join(latest_runs, "feed_id", "left")).rows

    writers = feeds.filter(F.col("target").isNotNull()).withColumnRenamed(
        "target", "node"
    )
    edges = writers.filter(F.col("source").isNotNull()).select(
        F.col("source").alias("parent"), "node"
    )
    start_nodes = writers.filter("failing").select(
        "node", F.col("feed_id").alias("origin")
    )
    stale_folders = multi_source_shortest_paths(edges, start_nodes).withColumnRenamed(
        "node", "source"
    )

    is_failing = F.col("failing")
    affected = lookup_join(feeds, stale_folders, ["source"], "left").filter(
        is_failing | F.col("origin").isNotNull()
    )
    return affected.select(
        "feed_id",
        F.when(is_failing, 0).otherwise(F.col("length") + 1).cast("int").alias("hops"),
        F.when(is_failing, F.col("feed_id"))
        .otherwise(F.col("origin"))
        .alias("cause_feed_id"),
    )
