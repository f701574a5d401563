"""Group near-duplicate documents using MinHash LSH with tensored banding.

Each document gets two small collections of half keys, and every (left, right) combination is the key for one hash
table. This lets 96 minhashes serve 256 tables of six hashes each, instead of 1,536 (Andoni and Indyk, 2006;
Christiani, "Fast locality-sensitive hashing frameworks", 2019). The probability that a pair collides in no table
is 1 in 50,000 at similarity 0.8, and 1 in 2 million at 0.85.

Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared only with the bucket's most central member.
3. Buckets that still span multiple components are resolved exactly by prefix filtering: two sets can only be similar
   if they share one of their rarest shingles. This prunes pairs that only share a common passage.

Every edge is verified against the full shingle sets, and only candidate texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedgate.functions.names import column
from feedgate.llm.runtime import (
    make_batch_udf,
    map_batches,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from feedgate.llm.shingles import minhash_keys, intersection_size, shingle_set
from feedgate.operators.graphs import connected_components
from feedgate.operators.joins import lookup_join, salted_join, sparse_lookup_join
from feedgate.session import get_shuffle_partitions
from feedgate.sources.scratch import Snapshot, checkpoint, snapshot

_TILE_ROWS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Sets of ``shingle_words``-word shingles match at a Jaccard similarity of at least ``threshold``.

    The left and right collections each have ``half_keys`` keys of ``hashes_per_half`` minhashes. A lower threshold
    needs more half keys or fewer hashes per key.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 16
    hashes_per_half: int = 3

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold)).as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row, dropping all other columns.

    ``component_id`` is the smallest integer ID in the connected component, and only that document is ``kept``. Text
    that is null or has no words has no shingles and matches nothing. Rows with a null ID are never matched either;
    they are kept with a null component. IDs identify documents, so duplicate rows get the same result. Texts are
    never truncated.
    """
    texts = docs.select(
        column(doc_id).cast("bigint").alias("id"),
        text_or_empty(text).cast("binary").alias("text"),
    )
    sketches = checkpoint(_with_sketches(texts, config).drop("text"))
    eligible = sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    digest_groups = eligible.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n_rows")
    )
    exact_duplicates = snapshot(digest_groups.filter("n_rows > 1"))
    nodes = sparse_lookup_join(
        sketches, exact_duplicates, ["digest"], "left", sizes=exact_duplicates.rows
    )
    nodes = nodes.withColumn(
        "node", F.when(F.col("id").isNotNull(), F.coalesce("original", "id"))
    )

    representatives = nodes.filter(
        (F.col("node") == F.col("id")) & (F.col("n_shingles") > 0)
    )
    components = _find_components(representatives.select("id", "halves"), texts, config)
    grouped = lookup_join(
        checkpoint(nodes.select("id", "n_shingles", "node")),
        components,
        ["node"],
        "left",
    )
    component = F.coalesce("component", "node")
    is_canonical = F.equal_null(component, F.col("id")).alias("kept")
    return grouped.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each group, preserving all columns. Repeated rows are deduplicated too."""
    key = unique_column_name(docs, "id")
    groups = near_duplicate_groups(docs, config, doc_id, text).dropna(subset="doc_id")
    id_stats = groups.groupBy(F.col("doc_id").alias(key)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicates = snapshot(
        id_stats.filter(~F.col("kept") | (F.col("n") > 1)),
        n_repeated=F.count_if("kept"),
    )

    keyed_docs = docs.withColumn(key, column(doc_id).cast("bigint"))
    deduplicated = sparse_lookup_join(
        keyed_docs, duplicates.narrowed(duplicates.rows.select(key)), [key], "left_anti"
    )
    if duplicates.metrics["n_repeated"]:
        repeated = sparse_lookup_join(
            keyed_docs, duplicates.rows.filter("kept").select(key), [key], "left_semi"
        )
        deduplicated = deduplicated.unionByName(repeated.dropDuplicates([key, text]))
    return deduplicated.select(*map(column, docs.columns))


def _with_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch(values: pa.Array) -> Iterator[tuple]:
        for text in values.to_pylist():
            shingles = shingle_set(text, config.shingle_words)
            keys = (
                minhash_keys(shingles, 2 * config.half_keys, config.hashes_per_half)
                if len(shingles)
                else []
            )
            yield len(shingles), xxh3_128_digest(shingles.tobytes()), keys

    return with_computed_columns(
        texts,
        "n_shingles bigint, digest binary, halves array<bigint>",
        sketch,
        F.col("text"),
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> Snapshot:
    """Return ``(node, component)`` for documents with at least one verified match."""
    members = _bucket_members(representatives, config.half_keys)
    candidates = snapshot(members.select("id").distinct())
    texts = checkpoint(sparse_lookup_join(texts, candidates, ["id"], "left_semi"))

    centre_pairs = members.filter(F.col("id") != F.col("centre")).select(
        F.col("id").alias("a"), F.col("centre").alias("b")
    )
    edges = _verify_pairs(centre_pairs, texts, config)
    components = snapshot(connected_components(edges.rows).drop("size"))

    unresolved = snapshot(_find_unresolved_members(members, components))
    if not unresolved.n_rows:
        return components
    remaining_pairs = _find_candidate_pairs(
        _prefix_shingles(texts.join(unresolved.rows, "id"), config)
    )
    new_edges = _verify_pairs(remaining_pairs, texts, config)
    if not new_edges.n_rows:
        return components
    existing_edges = components.rows.select(
        F.col("node").alias("a"), F.col("component").alias("b")
    )
    return snapshot(
        connected_components(existing_edges.unionByName(new_edges.rows)).drop("size")
    )


def _bucket_members(representatives: DataFrame, half_keys: int) -> DataFrame:
    """Return ``(bucket, id, centre, n_rows)`` for LSH buckets with more than one document.

    A key can only collide if both of its halves do, so other keys are never generated. The centre is the member
    with the most frequent half keys, which among edited copies is the one closest to their source.
    """
    halves = checkpoint(representatives).select(
        "id", F.posexplode("halves").alias("place", "half")
    )
    shared_halves = checkpoint(
        halves.groupBy("half").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    is_left = F.col("place") < half_keys
    doc_halves = (
        salted_join(halves, shared_halves, ["half"], sizes=shared_halves)
        .groupBy("id")
        .agg(
            F.collect_set(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_set(F.when(~is_left, F.col("half"))).alias("rights"),
            F.sum("n_rows").alias("reach"),
        )
    )
    keys = (
        checkpoint(doc_halves)
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
    )
    keys = keys.select(F.xxhash64("left", "right").alias("bucket"), "id", "reach")
    centre = F.min_by("id", F.struct(-F.col("reach"), "id")).alias("centre")
    members_hash = F.bit_xor(F.xxhash64("id")).alias("members")
    buckets = keys.groupBy("bucket").agg(
        centre, F.count("*").alias("n_rows"), members_hash
    )
    # Near-duplicates produce the same bucket in many hash tables, so deduplicate buckets by membership.
    distinct = (
        buckets.filter("n_rows > 1")
        .groupBy("centre", "n_rows", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    unique_buckets = checkpoint(distinct.drop("members"))
    return checkpoint(
        salted_join(
            keys.drop("reach"), unique_buckets, ["bucket"], sizes=unique_buckets
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> Snapshot:
    """Return the distinct pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold.

    Either join key may be heavily skewed, since one document can appear in many pairs.
    """
    numerator, denominator = config.ratio

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        get_shingles = lru_cache(maxsize=8)(
            lambda text: shingle_set(text, config.shingle_words)
        )
        for batch in batches:
            mask = []
            for left, right in zip(
                *[
                    map(get_shingles, batch[name].to_pylist())
                    for name in ("a_text", "b_text")
                ]
            ):
                n_shared = intersection_size(left, right)
                mask.append(
                    n_shared > 0
                    and denominator * n_shared
                    >= numerator * (len(left) + len(right) - n_shared)
                )
            yield {side: batch[side].filter(mask) for side in ("a", "b")}

    # Pairs are small until their texts are joined in, so Spark must not coalesce these partitions based on size.
    distinct_pairs = checkpoint(
        pairs.distinct().repartition(
            get_shuffle_partitions(texts.sparkSession), "a", "b"
        )
    )
    joined = distinct_pairs
    for side in ("a", "b"):
        key_counts = distinct_pairs.groupBy(side).agg(F.count("*").alias("n_rows"))
        joined = salted_join(
            joined, texts.toDF(side, f"{side}_text"), [side], sizes=key_counts
        )
    return snapshot(map_batches(joined, "a bigint, b bigint", verify_batches))


def _find_unresolved_members(members: DataFrame, components: Snapshot) -> DataFrame:
    """Return ``(id, component)`` for members of buckets that still contain an unchecked cross-component pair.

    One such bucket is enough, and a member of a large component appears in many buckets. Each document's largest
    bucket is therefore checked first, and the rest only if that bucket contains a single component.
    """
    nodes = members.filter("n_rows > 2").select(
        "bucket", F.col("id").alias("node"), "n_rows"
    )
    labelled = lookup_join(nodes, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    memberships = checkpoint(labelled)
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    bucket_stats = memberships.groupBy("bucket").agg(
        is_mixed, F.count("*").alias("n_rows")
    )
    mixed_buckets = checkpoint(bucket_stats.filter("mixed"))

    def filter_to_mixed(df: DataFrame) -> DataFrame:
        return salted_join(
            df, mixed_buckets, ["bucket"], "left_semi", sizes=mixed_buckets
        ).select("node", "component")

    largest_buckets = memberships.groupBy("node", "component").agg(
        F.max_by("bucket", "n_rows").alias("bucket")
    )
    matched = snapshot(filter_to_mixed(largest_buckets))
    unmatched = lookup_join(
        memberships.drop("n_rows"),
        matched.narrowed(matched.rows.select("node")),
        ["node"],
        "left_anti",
    )
    return matched.rows.unionByName(
        filter_to_mixed(unmatched).distinct()
    ).withColumnRenamed("node", "id")


def _prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's prefix shingles for prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    Shingles are ordered rarest first, and the prefix holds those that could be the first shared with a similar text.
    If a set has ``rest`` shingles from the first shared one onwards (inclusive), the overlap is at most ``rest``.
    This gives an upper bound, ``largest``, on the size of the other set.
    """
    numerator, denominator = config.ratio

    def compute_shingles(values: pa.Array) -> list[np.ndarray]:
        return [
            shingle_set(text, config.shingle_words).view(np.int64)
            for text in values.to_pylist()
        ]

    shingle_array = make_batch_udf(
        texts.sparkSession, "array<bigint>", compute_shingles
    )("text").alias("set")
    shingle_sets = checkpoint(texts.select("id", "component", shingle_array))
    shingles = shingle_sets.select(
        "id",
        "component",
        F.size("set").alias("size"),
        F.explode("set").alias("shingle"),
    )
    # A shingle confined to one component cannot add an edge, so it is treated as rarest and needs no rank.
    counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_rows"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    shared = checkpoint(counts.filter("low < high").select("shingle", "n_rows"))
    n_remaining = F.row_number().over(
        Window.partitionBy("id", "size").orderBy(F.desc("n_rows"), F.desc("shingle"))
    )
    ranked = salted_join(shingles, shared, ["shingle"], sizes=shared).withColumn(
        "rest", n_remaining.cast("bigint")
    )
    prefixes = ranked.filter(
        denominator * F.col("rest") >= numerator * F.col("size").cast("bigint")
    )
    max_match_size = F.expr(f"rest * {numerator + denominator} div {numerator} - size")
    return checkpoint(
        prefixes.select(
            "shingle", "id", "component", "size", max_match_size.alias("largest")
        )
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return cross-component pairs ``(a, b)`` that share a prefix shingle and pass the size filter."""
    per_component = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("smallest"),
        F.max("largest").alias("widest"),
    )
    shingle_stats = per_component.groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.sum("n").alias("n_rows"),
        F.min("smallest").alias("smallest"),
        F.max("widest").alias("widest"),
        F.count("*").alias("n_components"),
    )
    candidate_shingles = checkpoint(
        shingle_stats.filter("n_components > 1 AND smallest <= widest")
    )
    postings = salted_join(
        prefixes, candidate_shingles, ["shingle"], sizes=candidate_shingles
    )
    eligible = postings.filter("smallest <= largest AND size <= widest")
    eligible = checkpoint(
        eligible.withColumn("n_tiles", F.expr(f"n_rows div {_TILE_ROWS} + 1"))
    )

    # Skip pairs within a posting list's largest component, and salt long lists into tiles to limit skew.
    salted = eligible.withColumn("tile", F.pmod(F.xxhash64("id"), "n_tiles")).alias("x")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    replicated = eligible.filter("component <> main").withColumn("tile", all_tiles)
    condition = "x.size <= y.largest AND y.size <= x.largest AND (x.component = x.main OR x.component < y.component)"
    pairs = salted.join(
        replicated.alias("y"),
        F.expr(f"x.shingle = y.shingle AND x.tile = y.tile AND {condition}"),
    )
    return pairs.select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    )
