"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedgate.errors import FeedgateError
from feedgate.functions.names import quoted
from feedgate.sources.filesystem import join_uri

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_BYTES_PER_FIELD = 16


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on one machine may leave it unset, and then gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise FeedgateError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="feedgate-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused URI under the shared directory."""
    return join_uri(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch path."""
    return str(output) if output else new_folder(spark, label)


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics collected while computing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict = field(default_factory=dict)

    def narrowed(self, rows: DataFrame) -> Snapshot:
        """Return a snapshot for a filter or projection of the stored rows, reusing the sizes as upper bounds."""
        return Snapshot(rows, self.n_rows, self.n_bytes)


def snapshot(rows: DataFrame | Snapshot, **metrics: Column) -> Snapshot:
    """Checkpoint ``rows``, computing their size and the aggregates in ``metrics`` in the same pass."""
    if isinstance(rows, Snapshot):
        return rows
    return materialize_with_metrics(rows, metrics, checkpoint)


def snapshot_to_parquet(folder: str, rows: DataFrame, **metrics: Column) -> Snapshot:
    """Snapshot ``rows`` as Parquet in ``folder``. Slower to commit than a checkpoint, but allows column pruning."""
    return materialize_with_metrics(
        rows, metrics, lambda observed_df: store(observed_df, folder)
    )


def measure_without_storing(rows: DataFrame) -> Snapshot:
    """Compute the size of ``rows`` without persisting them. They must depend only on materialized data."""

    def write_noop(observed_df: DataFrame) -> DataFrame:
        observed_df.write.format("noop").mode("overwrite").save()
        return rows

    return materialize_with_metrics(rows, {}, write_noop)


def materialize_with_metrics(
    rows: DataFrame,
    metrics: dict[str, Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    """Run ``materialize`` on ``rows`` as a single action, collecting their size and ``metrics`` in the same pass."""
    observation = Observation()
    size_exprs = [
        F.expr("count(1) AS _rows"),
        F.expr(f"coalesce(sum({_row_size_sql(rows.schema)}), 0) AS _bytes"),
    ]
    result_df = materialize(
        rows.observe(
            observation,
            *size_exprs,
            *[metric.alias(name) for name, metric in metrics.items()],
        )
    )
    observed_metrics = dict(observation.get)
    return Snapshot(
        result_df,
        observed_metrics.pop("_rows"),
        observed_metrics.pop("_bytes"),
        observed_metrics,
    )


def _row_size_sql(schema: StructType) -> str:
    """Build a SQL expression estimating a row's in-memory size, which compressed file sizes would understate."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    size_exprs += [
        f"coalesce(octet_length(cast({quoted(column.name)} AS string)), 0)"
        for column in schema
        if not isinstance(column.dataType, _FIXED_WIDTH_TYPES)
    ]
    return " + ".join(size_exprs)
