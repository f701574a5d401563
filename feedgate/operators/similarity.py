"""Similarity self-join that finds all strings within edit distance 2 without a cross join.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so the rest appears
unchanged in the longer string: a prefix, a suffix, and a middle shifted by at most one position. Each choice of
two excluded segments yields a blocking key, and only strings that share a key are compared. This is the pigeonhole
filter of Li, Deng, Wang and Feng ("Pass-Join", 2011), with more and shorter segments in large groups so
that their keys cover more of the string and stay selective.

Strings that differ only in the two excluded segments can still produce a hot key. Hot keys are split using deletion
variants of the excluded text: two strings within two edits become equal when at most two characters are deleted
from each. Any remaining hot keys are salted to spread their comparisons across tasks.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.joins import lookup_join
from feedgate.session import get_shuffle_partitions
from feedgate.sources.scratch import Snapshot, snapshot

MAX_EDIT_DISTANCE = 2

_FEWEST_PIECES, _MOST_PIECES = 3, 8
# Add one segment each time the group size grows by this factor.
_GROWTH_PER_PIECE = 8
_COPIES_PER_BLOCK = 1000
_TEXTS_PER_KEY = 128
# Prefix length of the excluded text used for deletion variants. The value does not affect recall.
_DELETION_SPAN = 10


def find_similar_pairs(items: DataFrame) -> DataFrame:
    """Return ``(left_id, right_id, group, distance)`` for pairs in the same group within edit distance 2.

    ``items`` has the columns ``(id, group, text)``. Texts are deduplicated before the search.
    """
    distinct_texts = snapshot(
        items.groupBy("group", "text").agg(F.count("*").alias("copies")),
        most=F.max("copies"),
    )
    exact_matches = distinct_texts.rows.filter(F.col("copies") > 1).select(
        "group", "text", F.col("text").alias("other"), F.lit(0).alias("distance")
    )
    return _expand_item_pairs(
        _find_similar_texts(distinct_texts.rows).unionByName(exact_matches),
        _blocks(items, distinct_texts),
    )


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    is_ordered = F.struct(F.length("text"), "text") < F.struct(
        F.length("other"), F.col("other").alias("text")
    )
    distance = F.levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("distance")
    return (
        _generate_candidate_pairs(texts)
        .filter(is_ordered)
        .select("group", "text", "other", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return the ``(text, other)`` pairs in each group that share a blocking key."""
    segmented = _with_segment_count(texts)
    index = _keys(segmented, _segmentation_plans(probing=False))
    probes = _keys(segmented, _segmentation_plans(probing=True))
    join_keys = ["key", "group"]
    if (hot_keys := _find_hot_keys(index)).n_rows:
        index = _split_hot_keys(index, hot_keys)
        probes = _split_hot_keys(probes, hot_keys)
        if (hot_keys := _find_hot_keys(index)).n_rows:
            join_keys = [*join_keys, "tile"]
            n_partitions = get_shuffle_partitions(texts.sparkSession)
            n_salts = F.coalesce("n_tiles", F.lit(1))
            index = lookup_join(index, hot_keys, ["key"], "left").withColumn(
                "tile", F.pmod(F.xxhash64("text"), n_salts)
            )
            all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            probes = lookup_join(probes, hot_keys, ["key"], "left").withColumn(
                "tile", all_salts
            )
            index = index.repartition(n_partitions, *join_keys)
            probes = probes.repartition(n_partitions, *join_keys)
    return index.select(*join_keys, "text").join(
        probes.select(*join_keys, F.col("text").alias("other")), join_keys
    )


def _find_hot_keys(keys: DataFrame) -> Snapshot:
    """Find skewed keys, skipping groups with the minimum segment count, which are too small to cause skew."""
    counts = keys.filter(F.col("pieces") > _FEWEST_PIECES).groupBy("key").count()
    hot_keys = counts.filter(F.col("count") > _TEXTS_PER_KEY)
    return snapshot(
        hot_keys.select("key", F.ceil(F.col("count") / _TEXTS_PER_KEY).alias("n_tiles"))
    )


def _split_hot_keys(keys: DataFrame, hot_keys: Snapshot) -> DataFrame:
    """Replace each hot key with one key per deletion variant of the excluded text.

    Deleting past the end of the text is a no-op, so position pairs also cover zero and one deletions.
    """
    excluded = F.left("left_out", F.lit(_DELETION_SPAN))
    position_pairs = F.from_json(
        F.lit(json.dumps(list(combinations(range(_DELETION_SPAN + 2), 2)))),
        "array<array<int>>",
    )

    def hash_deletion_variant(positions: Column) -> Column:
        first, second = positions[0], positions[1]
        variant = F.concat(
            F.left(excluded, first),
            F.substr(excluded, first + 2, second - first - 1),
            F.substr(excluded, second + 2),
        )
        return F.xxhash64("key", variant)

    variant_keys = F.array_distinct(F.transform(position_pairs, hash_deletion_variant))
    refined_keys = F.when(F.col("n_tiles").isNull(), F.array("key")).otherwise(
        variant_keys
    )
    return lookup_join(keys, hot_keys, ["key"], "left").select(
        "group", "text", "pieces", F.explode(refined_keys).alias("key")
    )


def _with_segment_count(texts: DataFrame) -> DataFrame:
    n_segments = F.least(
        F.ceil(F.log(float(_GROWTH_PER_PIECE), F.count("*"))), F.lit(_MOST_PIECES)
    ).cast("int")
    large_groups = (
        texts.groupBy("group")
        .agg(n_segments.alias("pieces"))
        .filter(F.col("pieces") > _FEWEST_PIECES)
    )
    return lookup_join(texts, large_groups, ["group"], "left").fillna(
        _FEWEST_PIECES, ["pieces"]
    )


def _segmentation_plans(probing: bool) -> Column:
    """Return all ways to exclude two segments, indexed by segment count.

    Probe plans also cover every length difference (``growth``) and middle offset (``shift``) that two edits allow.
    """
    length_deltas = range(MAX_EDIT_DISTANCE + 1) if probing else [0]
    plans = [
        [
            {"first": first, "second": second, "growth": length_delta, "shift": shift}
            for first, second in combinations(range(n_segments), 2)
            for length_delta in length_deltas
            for shift in (
                range(length_delta - 1, 2) if probing and second > first + 1 else [0]
            )
        ]
        for n_segments in range(_MOST_PIECES + 1)
    ]
    return F.from_json(
        F.lit(json.dumps(plans)),
        "array<array<struct<first: int, second: int, growth: int, shift: int>>>",
    )


def _keys(texts: DataFrame, plans: Column) -> DataFrame:
    segmentations = texts.select(
        "group",
        "text",
        "pieces",
        F.length("text").alias("length"),
        F.inline(F.get(plans, "pieces")),
    )
    text = F.col("text")
    first = F.col("first")
    second = F.col("second")
    length = F.col("length") - F.col("growth")

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * length.cast("bigint") / F.col("pieces")).cast("int")

    middle_start = get_offset(first + 1)
    prefix = F.left(text, get_offset(first))
    middle = F.substr(
        text, middle_start + F.col("shift") + 1, get_offset(second) - middle_start
    )
    suffix = F.right(text, length - get_offset(second + 1))
    key = F.xxhash64("group", length, first, second, prefix, middle, suffix)
    middle_end = get_offset(second) + F.col("shift")
    excluded = F.concat(
        F.substr(
            text,
            get_offset(first) + 1,
            middle_start + F.col("shift") - get_offset(first),
        ),
        F.substr(
            text, middle_end + 1, get_offset(second + 1) + F.col("growth") - middle_end
        ),
    )
    return segmentations.filter(length >= 0).select(
        "group", "text", "pieces", key.alias("key"), excluded.alias("left_out")
    )


def _blocks(items: DataFrame, distinct_texts: Snapshot) -> DataFrame:
    """Collect the item ids for each text into blocks of up to roughly ``_COPIES_PER_BLOCK`` ids."""
    block_id = F.lit(0)
    if (distinct_texts.metrics["most"] or 0) > _COPIES_PER_BLOCK:
        items = lookup_join(
            items,
            distinct_texts.rows.filter(F.col("copies") > _COPIES_PER_BLOCK),
            ["group", "text"],
            "left",
        )
        block_id = F.zeroifnull(
            F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / _COPIES_PER_BLOCK))
        )
    return items.groupBy("group", "text", block_id.alias("block")).agg(
        F.collect_list("id").alias("ids")
    )


def _expand_item_pairs(text_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expand text pairs into item id pairs, repartitioning by block pair to spread frequent texts across tasks."""
    other_blocks = blocks.toDF("group", "other", "other_block", "other_ids")
    block_pairs = text_pairs.join(blocks, ["group", "text"]).join(
        other_blocks, ["group", "other"]
    )
    repartitioned = block_pairs.repartition(
        get_shuffle_partitions(blocks.sparkSession),
        "group",
        "text",
        "block",
        "other_block",
    )
    pairs = repartitioned.select(
        "group", "distance", "other_ids", F.explode("ids").alias("id")
    ).select("group", "distance", "id", F.explode("other_ids").alias("other_id"))
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("id") < F.col("other_id"))
    ).select(
        F.least("id", "other_id").alias("left_id"),
        F.greatest("id", "other_id").alias("right_id"),
        "group",
        "distance",
    )
