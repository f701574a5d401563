"""Match URLs against allow and block rules using Bloom filter cascades and only built-in Spark SQL functions.

The first level of a cascade holds the rule keys. The second holds the corpus keys that are false positives of the
first, the third holds the rule keys that are false positives of the second, and so on until none remain (Larisch et
al., "CRLite", 2017). Membership is then exact for every key in the corpus. Rows are therefore evaluated within their
partitions, without a join, and only a few bytes per rule are sent to the tasks.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.runtime import unique_column_name
from feedgate.llm.spans import let
from feedgate.operators.bloom import (
    MAX_BYTES,
    BloomFilter,
    build_bloom_filter,
    estimate_filter_bytes,
)
from feedgate.operators.joins import lookup_join, sparse_lookup_join
from feedgate.sources.scratch import Snapshot, snapshot

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MAX_LEVEL_ERROR_RATE = 0.05
# Only used to size the first level; the cascade is exact for any number of keys.
_EXPECTED_KEYS_PER_URL = 4
# Rule path lengths are stored modulo this value in a fixed-size lookup table.
_LENGTH_SLOTS = 256


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for the keys it was built against. Other keys may be misclassified."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column, words: Sequence[Column] | None = None) -> Column:
        """Test membership: true if ``key`` passes an odd number of levels before it is rejected or the cascade ends."""
        is_member = F.lit(False)
        for i, level in reversed(list(enumerate(self.levels))):
            is_member = level.might_contain(key, words=words and words[i]) & ~is_member
        return is_member

    def with_members(self, df: DataFrame, output_col: str, keys: Column) -> DataFrame:
        """Append ``output_col``, holding the elements of the array ``keys`` that are members.

        The filter bits are passed to the lambda through a column. That column is referenced once, and a generator
        separates it from the preceding columns, so the optimizer inlines it and it is never materialized per row.
        """
        bits_col = unique_column_name(df, "bits")
        level_indices = range(len(self.levels))
        level_bits = F.struct(
            *[level.bits.scalar().alias(str(i)) for i, level in enumerate(self.levels)]
        )

        def filter_members(words: Column) -> Column:
            return F.filter(
                output_col,
                lambda key: self.contains(key, [words[str(i)] for i in level_indices]),
            )

        keyed_df = df.withColumn(output_col, F.explode(F.array(keys)))
        return (
            keyed_df.withColumn(bits_col, level_bits)
            .withColumn(output_col, let(F.col(bits_col), filter_members))
            .drop(bits_col)
        )


def build_cascade(
    members: Snapshot, universe: DataFrame, n_keys: int, max_bytes: int = MAX_BYTES
) -> BloomCascade | None:
    """Build a cascade for ``members`` in a ``universe`` of about ``n_keys``; return None if it exceeds ``max_bytes``.

    Both inputs need a ``key`` column. The universe is scanned once, and only keys passing the first level are shuffled.
    """
    key, levels = F.col("key"), []
    build_keys = members
    probe_df = universe
    n_probe_keys = n_keys
    while build_keys.n_rows:
        error_rate = min(
            build_keys.n_rows / max(n_probe_keys, 1), _MAX_LEVEL_ERROR_RATE
        )
        level_bytes = estimate_filter_bytes(build_keys.n_rows, error_rate)
        max_bytes -= level_bytes
        if max_bytes < 0:
            return None
        levels.append(
            build_bloom_filter(
                build_keys.rows,
                [key],
                build_keys.n_rows,
                error_rate,
                seed=len(levels),
                max_bytes=level_bytes,
            )
        )
        positives_df = probe_df.filter(levels[-1].might_contain(key))
        if build_keys is members:
            positives_df = positives_df.distinct().join(
                members.rows, "key", "left_anti"
            )
        build_keys, probe_df, n_probe_keys = (
            snapshot(positives_df),
            build_keys.rows,
            build_keys.n_rows,
        )
    return BloomCascade(tuple(levels))


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` rules. Prefer reading long lists from a file."""
    names = ("verdict", "host", "path")
    rows = [
        F.struct(
            *[
                F.lit(value).cast("string").alias(name)
                for name, value in zip(names, rule)
            ]
        )
        for rule in rules
    ]
    rule_array = F.array(*rows).cast(
        "array<struct<verdict:string,host:string,path:string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Append the URL's ``host`` and ``path``, the best matching ``rule``, and the ``verdict``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest matching rule takes precedence, with ties broken by the longer host; ``block`` overrides ``allow`` for
    the same rule. Rules with a null field or an unknown verdict are ignored. If no rule matches, ``rule`` is null and
    the verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path. Duplicates are kept.

    One cascade finds which of a URL's host suffixes have rules, a second finds the matching path prefixes under those
    hosts, and a third checks whether the best rule blocks. The plan therefore does not grow with the variety of the
    rules. If a cascade would exceed ``max_bytes``, this falls back to an equivalent join with the rules.
    """
    rule_snapshot = snapshot(
        _rule_keys(rules),
        most_labels=F.max(F.size(F.split("host", r"\."))),
        longest_path=F.max("n_chars"),
        lengths=F.collect_set(F.col("n_chars") % _LENGTH_SLOTS),
    )
    parts = [
        F.regexp_extract(F.coalesce(column(url), F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    ]
    parsed_df = pages.withColumns({"host": _ascii_lower(parts[0]), "path": parts[1]})
    if not rule_snapshot.n_rows:
        return parsed_df.withColumns(
            {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
        )

    rule_col = unique_column_name(pages, "best")
    blocked_col = unique_column_name(pages, "blocks")
    matched_df = _match_by_cascades(
        parsed_df, rule_snapshot, rule_col, blocked_col, max_bytes
    ) or _match_by_join(parsed_df, rule_snapshot, rule_col, blocked_col)
    verdict = (
        F.when(F.col(rule_col).isNull(), default)
        .when(F.col(blocked_col), "block")
        .otherwise("allow")
    )
    reordered_df = matched_df.select(
        *map(column, parsed_df.columns), rule_col, blocked_col
    )
    return reordered_df.withColumns({"rule": F.col(rule_col), "verdict": verdict}).drop(
        rule_col, blocked_col
    )


def _match_by_cascades(
    urls: DataFrame, rules: Snapshot, rule_col: str, blocked_col: str, max_bytes: int
) -> DataFrame | None:
    hosts = snapshot(rules.rows.selectExpr("host AS key").distinct())
    keys = rules.narrowed(rules.rows.select("key"))
    n_keys = urls.count() * _EXPECTED_KEYS_PER_URL
    for members, candidates in [
        (hosts, _host_suffixes(rules)),
        (keys, _keys(F.col(rule_col), rules)),
    ]:
        universe = urls.select(F.explode_outer(candidates).alias("key")).dropna()
        if (cascade := build_cascade(members, universe, n_keys, max_bytes)) is None:
            return None
        urls = cascade.with_members(urls, rule_col, candidates)
    block_cascade = build_cascade(
        snapshot(rules.rows.filter("blocks").select("key")),
        keys.rows,
        keys.n_rows,
        max_bytes,
    )
    matched_df = urls.withColumn(
        rule_col, F.array_max(F.transform(rule_col, _specificity_key))["key"]
    )
    return block_cascade and matched_df.withColumn(
        blocked_col, block_cascade.contains(F.col(rule_col))
    )


def _match_by_join(
    urls: DataFrame, rules: Snapshot, rule_col: str, blocked_col: str
) -> DataFrame:
    candidates = urls.select(
        "host", "path", F.explode(_keys(_host_suffixes(rules), rules)).alias("key")
    )
    matches = sparse_lookup_join(
        candidates, rules.narrowed(rules.rows.select("key", "blocks")), ["key"]
    )
    best_rule = F.max_by(
        F.struct(F.col("key").alias(rule_col), F.col("blocks").alias(blocked_col)),
        _specificity_key(F.col("key")),
    )
    best_matches = (
        matches.groupBy("host", "path")
        .agg(best_rule.alias("winner"))
        .select("host", "path", "winner.*")
    )
    return lookup_join(urls, best_matches, ["host", "path"], "left")


def _host_suffixes(rules: Snapshot) -> Column:
    """Return the URL's host and parent domains, limited to the maximum label count of any rule."""
    n_labels = F.least(
        F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(rules.metrics["most_labels"])
    )
    label_counts = F.sequence(F.lit(1), n_labels)
    return F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )


def _keys(hosts: Column, rules: Snapshot) -> Column:
    """Build candidate keys by combining each of ``hosts`` with each path prefix whose length could match a rule."""
    slots = set(rules.metrics["lengths"])
    slot_mask = F.lit(bytes(slot in slots for slot in range(_LENGTH_SLOTS)))
    all_lengths = F.sequence(
        F.lit(0), F.least(F.length("path"), F.lit(rules.metrics["longest_path"]))
    )
    lengths = F.filter(
        all_lengths,
        lambda n: F.substr(slot_mask, n % _LENGTH_SLOTS + 1, F.lit(1)) == b"\1",
    )
    return F.flatten(
        F.transform(
            hosts,
            lambda host: F.transform(
                lengths, lambda n: F.concat(host, F.left("path", n))
            ),
        )
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by concatenated host and path, a key that is unambiguous for any rule a URL can match."""
    host = _ascii_lower(F.col("host"))
    path = F.col("path")
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    key = F.concat(host, path).alias("key")
    n_chars = F.length(path).alias("n_chars")
    grouped_rules = rules.filter(is_valid).groupBy(key, host.alias("host"), n_chars)
    return grouped_rules.agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))


def _specificity_key(key: Column) -> Column:
    """Return a struct that sorts rule keys by total length, then by host length."""
    return F.struct(
        F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key")
    )
