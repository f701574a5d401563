"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.operators.bloom import build_bloom_filter
from feedgate.session import get_broadcast_threshold, get_shuffle_partitions
from feedgate.sources.scratch import Snapshot, snapshot

_SALT = "_feedgate_salt"
_MAX_HOT_KEYS = 1000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    The lookup table is first materialized to measure its size. If it fits within the session's broadcast
    threshold, it is broadcast to avoid shuffling ``df``. Otherwise, this falls back to ``salted_join``.
    """
    lookup_snapshot = snapshot(lookup)
    if lookup_snapshot.n_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_snapshot.rows), list(keys), how)
    return salted_join(df, lookup_snapshot.rows, keys, how, sizes)


def sparse_lookup_join(
    df: DataFrame,
    lookup: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` optimized for few matching rows. Join keys must have the same types on both sides.

    If the lookup table is too large to broadcast, ``df`` is pre-filtered with a Bloom filter of the lookup keys so
    that only possible matches are shuffled. Join types that keep unmatched rows then scan ``df`` a second time.
    """
    lookup_snapshot = snapshot(lookup)
    if lookup_snapshot.n_bytes <= get_broadcast_threshold(df.sparkSession):
        return lookup_join(df, lookup_snapshot, keys, how)
    key_cols = [column(name) for name in keys]
    might_match = build_bloom_filter(
        lookup_snapshot.rows, key_cols, lookup_snapshot.n_rows
    ).might_contain(*key_cols)
    joined = salted_join(df.filter(might_match), lookup_snapshot.rows, keys, how, sizes)
    if how in ("left", "left_anti"):
        return joined.unionByName(df.filter(~might_match), allowMissingColumns=True)
    return joined


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` to distribute them across all tasks.

    Only the lookup rows for hot keys are replicated. The salt is derived from the input partition id, so it
    also distributes duplicate rows and is stable across task retries. Detecting hot keys requires a scan of the
    keys in ``df``, unless ``sizes`` provides ``n_rows`` per key.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*[column(key).cast(df.schema[key].dataType) for key in keys])
    is_hot = key_hash.isin(
        _find_hot_key_hashes(df, sizes, key_hash, min(2 * n_partitions, _MAX_HOT_KEYS))
    )
    salted = df.withColumn(
        _SALT, F.when(is_hot, F.spark_partition_id() % n_partitions).otherwise(0)
    )
    replicated = lookup.withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_partitions - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def _find_hot_key_hashes(
    df: DataFrame, sizes: DataFrame | None, key_hash: Column, max_keys: int
) -> list[int]:
    """Return up to ``max_keys`` key hashes, covering every key with more than ``1 / max_keys`` of the rows."""
    if sizes is not None:
        return [
            row[0]
            for row in sizes.orderBy(F.desc("n_rows"))
            .limit(max_keys)
            .select(key_hash)
            .collect()
        ]
    return (
        df.select(key_hash.alias("hash"))
        .stat.freqItems(["hash"], 1 / max_keys)
        .first()[0]
    )
