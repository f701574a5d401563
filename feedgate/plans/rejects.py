"""Quarantine malformed CSV records so a load can continue. Raw records are stored for the producer to fix.

Feeds with billions of records always contain some malformed ones, so failing on the first would fail every run.
A high error rate suggests that the source does not match the expected format, so a threshold applies.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.errors import InvalidLoad
from feedgate.sources.files import FileTarget, is_missing
from feedgate.sources.filesystem import join_uri

_REJECTS_SCHEMA = "file string, problem string, record string"


@dataclass(frozen=True)
class RejectCounts:
    """Total and rejected record counts. ``n_fatal`` counts rejects whose errors may also affect other records."""

    n_records: int
    n_rejected: int
    n_fatal: int


@dataclass(frozen=True)
class Rejects:
    """Quarantine location and error thresholds for malformed records, stored as Parquet partitioned by run.

    The load fails if the malformed fraction exceeds ``max_share`` or the count exceeds ``max_records``. It always
    fails on an error that is not confined to one record: a header mismatch, an unterminated quote at end of
    file, or an oversized record. Rejected records are written even if the load fails.
    """

    uri: str
    max_share: float = 0.01
    max_records: int | None = None
    access: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if is_missing(self.uri):
            raise InvalidLoad("Rejected records need a location")
        if type(self.max_share) not in (int, float) or not 0 <= self.max_share <= 1:
            raise InvalidLoad("max_share must be a number from 0 to 1")
        if self.max_records is not None and (
            type(self.max_records) is not int or self.max_records < 0
        ):
            raise InvalidLoad("max_records must be a whole number that is not negative")

    def store(self, parse_results: DataFrame, run_id: str) -> RejectCounts:
        """Write the malformed records in ``parse_results`` and count all records in the same pass."""
        observation = Observation()
        is_rejected = F.col("problem").isNotNull()
        observed = parse_results.observe(
            observation,
            F.zeroifnull(F.sum("n_records")).alias("n_records"),
            F.count_if(is_rejected).alias("n_rejected"),
            F.count_if("is_fatal").alias("n_fatal"),
        )
        self._files(f"run_id={run_id}").write(
            observed.filter(is_rejected).select("file", "problem", "record"), run_id
        )
        return RejectCounts(**observation.get)

    def bears(self, counts: RejectCounts) -> bool:
        is_within_limit = (
            self.max_records is None or counts.n_rejected <= self.max_records
        )
        return (
            not counts.n_fatal
            and is_within_limit
            and counts.n_rejected / max(counts.n_records, 1) <= self.max_share
        )

    def read(self, spark: SparkSession, run_id: str | None = None) -> DataFrame:
        """Read rejected records as ``(file, problem, record, run_id)`` for one run, or for all runs by default."""
        if run_id is None:
            return self._files().read(spark, f"{_REJECTS_SCHEMA}, run_id string")
        return (
            self._files(f"run_id={run_id}")
            .read(spark, _REJECTS_SCHEMA)
            .withColumn("run_id", F.lit(run_id))
        )

    def _files(self, *partition_dirs: str) -> FileTarget:
        return FileTarget(
            join_uri(self.uri, *partition_dirs), mode="overwrite", access=self.access
        )
