"""Shared streaming utilities: the landing zone source, checkpointed query startup and micro-batch upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgate.operators.joins import lookup_join
from feedgate.session import session_settings
from feedgate.sources.filesystem import join_uri
from feedgate.sources.keyed_table import KeyedTable
from feedgate.sources.scratch import Snapshot, snapshot
from feedgate.sources.tables import SCHEMAS

# These streams accept arbitrarily late data, so their state is unbounded and must be stored off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A folder that is scanned recursively for incoming Parquet files.

    A stream processes the available files and stops, or keeps running if given a trigger ``interval`` such as
    ``'1 minute'``. ``files_per_batch`` limits the micro-batch size, and therefore the work any single key can cause.
    """

    uri: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the declared schema of ``table``."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files modified more than a week before the newest file.
        return (
            reader.option("maxFileAge", "36500d")
            .option("recursiveFileLookup", "true")
            .parquet(self.uri)
        )


def start(
    spark: SparkSession, writer: DataStreamWriter, landing: LandingZone, folder: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in ``folder``."""
    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _STATE_STORE_DEFAULTS.items()
    }
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", join_uri(folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )


def start_update_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    landing: LandingZone,
    folder: str,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, passing each micro-batch's changed rows to ``process_batch``."""
    return start(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        landing,
        folder,
    )


def upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> Snapshot:
    """Upsert a micro-batch idempotently. A replayed batch is still evaluated so that Spark commits its state."""
    return table.upsert(batch_df, batch_id) or snapshot(batch_df)


def aggregate_changed_groups(
    table: KeyedTable, changes: Snapshot, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` over all rows of ``table`` for each ``bucket_by`` group that has a changed row.

    Only the affected buckets are read, in a single pass. Aggregating before the join removes the need for skew
    detection. If the changed keys are few enough to broadcast, Spark filters out the other groups before aggregating.
    """
    changed_keys = changes.narrowed(changes.rows.select(*table.bucket_by).distinct())
    aggregated_df = table.read_around(changes).groupBy(*table.bucket_by).agg(*agg_exprs)
    empty_sizes_df = changed_keys.rows.limit(0).withColumn("n_rows", F.lit(0))
    return lookup_join(
        aggregated_df, changed_keys, table.bucket_by, "left_semi", sizes=empty_sizes_df
    )
