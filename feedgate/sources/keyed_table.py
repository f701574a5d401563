"""A merge-on-read Parquet table whose upsert cost scales with the batch size rather than the table size.

Rows are bucketed by key. An upsert adds one part to each affected bucket, and buckets with too many parts are
compacted. A manifest lists the committed parts, so failed or retried attempts are invisible to readers. Parts and
manifests rotate through a few fixed slots. Superseded data is soon overwritten, so file counts and listings do not
grow over time. Consume the result of a read before later upserts reuse its slots.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.groups import newest
from feedgate.session import session_settings, get_shuffle_partitions
from feedgate.sources import filesystem
from feedgate.sources.scratch import Snapshot, materialize_with_metrics

_BUCKET = "key_bucket"
_SLOT = "slot"
_VERSION = "_version"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class _Manifest:
    """Committed table state. For each bucket, ``slots`` lists the base slot followed by the delta slots."""

    commit: int
    version: int
    slots: list[list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with unique, non-null ``keys``. Upserts have increasing version numbers.

    Rows are bucketed by ``bucket_by`` (all keys by default) to co-locate rows that are read together.
    ``n_buckets`` is fixed by the first upsert and defaults to the number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    n_buckets: int | None = None
    fold_every: int = 16

    def upsert(self, df: DataFrame, version: int | None = None) -> Snapshot | None:
        """Upsert ``df``, which must be unique by key, and return a snapshot of the written rows.

        If ``version`` has already been applied, do nothing and return None.
        """
        old_manifest = self._manifest()
        version = old_manifest.version + 1 if version is None else version
        if version <= old_manifest.version:
            return None
        typed_df = df.to(self._parts({}).drop(_VERSION).schema).withColumn(
            _VERSION, F.lit(version).cast("bigint")
        )
        snapshot, new_slots = self._write(typed_df, old_manifest)
        slots = [
            [*used, new_slots[bucket]] if bucket in new_slots else used
            for bucket, used in enumerate(old_manifest.slots)
        ]
        new_manifest = self._commit(_Manifest(old_manifest.commit + 1, version, slots))

        if buckets_to_compact := [
            bucket for bucket in new_slots if len(slots[bucket]) > self.fold_every
        ]:
            _, compacted_slots = self._write(
                self._current(new_manifest, buckets_to_compact), new_manifest
            )
            slots = [
                [compacted_slots[bucket]] if bucket in compacted_slots else used
                for bucket, used in enumerate(slots)
            ]
            self._commit(
                replace(new_manifest, commit=new_manifest.commit + 1, slots=slots)
            )
        return replace(
            snapshot,
            rows=self._parts(
                {bucket: [slot] for bucket, slot in new_slots.items()}
            ).drop(_VERSION),
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit. If ``near`` is given, read only the buckets its keys hash to."""
        manifest = self._manifest()
        buckets = range(len(manifest.slots))
        if near is not None:
            buckets = [
                row[0]
                for row in near.select(self._bucket(manifest)).distinct().collect()
            ]
        return self._current(manifest, buckets).drop(_VERSION)

    def read_around(self, upserted: Snapshot) -> DataFrame:
        """Read the buckets containing the given rows. For an ``upsert`` result, finding them needs no Spark job."""
        if "buckets" not in upserted.metrics:
            return self.read(near=upserted.rows)
        return self._current(self._manifest(), upserted.metrics["buckets"]).drop(
            _VERSION
        )

    def _current(self, manifest: _Manifest, buckets: Iterable[int]) -> DataFrame:
        slots_by_bucket = {bucket: manifest.slots[bucket] for bucket in buckets}
        base_df = self._parts(
            {bucket: slots[:1] for bucket, slots in slots_by_bucket.items()}
        )
        max_parts = max(map(len, slots_by_bucket.values()), default=0)
        if max_parts <= 1:
            return base_df
        # Unchanged base rows are never aggregated, and are not shuffled when the deltas are small.
        deltas_df = self._parts(
            {bucket: slots[1:] for bucket, slots in slots_by_bucket.items()}
        )
        latest_df = (
            deltas_df if max_parts == 2 else newest(deltas_df, self.keys, [_VERSION])
        )
        return (
            base_df.join(latest_df, list(self.keys), "left_anti")
            .select(*base_df.columns)
            .unionByName(latest_df)
        )

    def _bucket(self, manifest: _Manifest) -> Column:
        return F.pmod(
            F.xxhash64(*(self.bucket_by or self.keys)), len(manifest.slots)
        ).cast("int")

    def _parts(self, slots_by_bucket: Mapping[int, Sequence[int]]) -> DataFrame:
        paths = [
            filesystem.join_uri(
                self.folder, "parts", f"{_BUCKET}={bucket}", f"{_SLOT}={slot}"
            )
            for bucket, slots in slots_by_bucket.items()
            for slot in slots
        ]
        # Cap listing parallelism: by default Spark starts one task per directory, and most parts are a single file.
        with session_settings(
            self.spark,
            {
                _LISTING_PARALLELISM_SETTING: str(
                    self.spark.sparkContext.defaultParallelism
                )
            },
        ):
            return self.spark.read.schema(f"{self.schema}, {_VERSION} bigint").parquet(
                *paths
            )

    def _write(
        self, df: DataFrame, manifest: _Manifest
    ) -> tuple[Snapshot, dict[int, int]]:
        """Write each bucket's rows to its first free slot, splitting large buckets across multiple files.

        Return the snapshot and the slot written for each bucket.
        """
        free_slots = [
            next(slot for slot in count() if slot not in used)
            for used in manifest.slots
        ]
        slot_col = F.get(
            F.split(F.lit(",".join(map(str, free_slots))), ",").cast("array<int>"),
            F.col(_BUCKET),
        )
        bucketed_df = df.withColumn(_BUCKET, self._bucket(manifest))

        def write_partitions(observed_df: DataFrame) -> DataFrame:
            writer = observed_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(_BUCKET, _SLOT).parquet(
                filesystem.join_uri(self.folder, "parts")
            )
            return observed_df

        # Spark disables adaptive query execution for streaming micro-batches and then ignores the rebalance hint,
        # which would make every task write a file to every bucket.
        with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            rebalanced_df = bucketed_df.hint("rebalance", _BUCKET).withColumn(
                _SLOT, slot_col
            )
            snapshot = materialize_with_metrics(
                rebalanced_df, {"buckets": F.collect_set(_BUCKET)}, write_partitions
            )
        return snapshot, {
            bucket: free_slots[bucket] for bucket in snapshot.metrics["buckets"]
        }

    def _commit(self, manifest: _Manifest) -> _Manifest:
        filesystem.write_bytes(
            self.spark,
            self._manifest_file(manifest.commit),
            json.dumps(asdict(manifest)).encode(),
        )
        return manifest

    def _manifest(self) -> _Manifest:
        """Load the newer of the two manifests, ignoring any that was truncated by a crash."""
        manifests = [
            _Manifest(
                -1, -1, [[]] * (self.n_buckets or get_shuffle_partitions(self.spark))
            )
        ]
        for path in map(self._manifest_file, range(2)):
            if filesystem.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    manifests.append(
                        _Manifest(**json.loads(filesystem.read_text(self.spark, path)))
                    )
        return max(manifests, key=lambda manifest: manifest.commit)

    def _manifest_file(self, commit: int) -> str:
        return filesystem.join_uri(self.folder, f"manifest-{commit % 2}.json")
