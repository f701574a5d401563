"""Detect and redact PII by bootstrapping context patterns, using only Spark SQL functions.

Emails, IP addresses, card numbers and phone numbers are detected by format and serve as seeds. The tokens around each
candidate define its context patterns, such as ``me at {}``. Patterns and instances form a bipartite graph that is
scored iteratively: a pattern by the confidence of the distinct instances it matches, and an instance by the patterns
that match it. Trusted patterns then detect unstructured identifiers, such as account numbers and handles, which in
turn yield more patterns (Agichtein and Gravano, "Snowball", 2000).

Edges are deduplicated, so duplicate texts do not inflate scores. The graph is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.functions.text import extract_digits, is_full_match
from feedgate.llm.runtime import text_or_empty, unique_column_name
from feedgate.llm.spans import Match, let, map_matches, replace_spans
from feedgate.operators.joins import lookup_join, salted_join, sparse_lookup_join
from feedgate.sources.scratch import Snapshot, checkpoint, snapshot

CONTEXT = "context"

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int>>"
_WORD, _JOINER = r"[\p{L}\p{N}_]", "[.%+/-]"
_NUMBER_GROUPS = rf"\+?+\(?+[0-9]++(?:[ ()./-]{{1,2}}+[0-9]++(?!{_WORD}|@))++"
_MARKED_TOKEN = (
    rf"(?:\p{{L}}++{_JOINER}?+)*+(?=[0-9@_])@?+{_WORD}++(?:(?:@|{_JOINER}){_WORD}++)*+"
)
_CONTEXT_TOKEN = rf"{_WORD}++|\S"
_CONTEXT_CHARS = 64
# Discount discovered instances relative to seeds, so confidence decays with each hop from a seed.
_CONFIDENCE_FACTOR = 0.9
_CONVERGENCE_TOLERANCE = 0.01


class _PiiFormat(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _passes_luhn(number: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.length(number).between(12, 19) & (
        F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows without changing the results.
_PII_FORMATS = {
    "email": _PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": _PiiFormat(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda ip: is_full_match(ip, rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    ),
    "card": _PiiFormat(
        r"[0-9](?:[ -]?+[0-9]){11,}+",
        lambda card: let(extract_digits(card), _passes_luhn),
    ),
    "phone": _PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: F.length(extract_digits(phone)).between(9, 15),
    ),
}
STRUCTURED_KINDS = tuple(_PII_FORMATS)
KINDS = (*STRUCTURED_KINDS, CONTEXT)


@dataclass(frozen=True)
class CandidateConfig:
    """Rules for candidate identifiers: matches of ``pattern`` with at least ``min_length`` characters.

    The default matches groups of digits, or a token containing a digit, ``@`` or ``_``. ``hint`` is a cheaper regex
    used as a prefilter: texts that do not match it are skipped.
    """

    pattern: str = (
        rf"(?<!{_WORD}|@)(?<!{_WORD}{_JOINER})(?:{_NUMBER_GROUPS}|{_MARKED_TOKEN})"
    )
    hint: str = "[0-9@_]"
    min_length: int = 6


@dataclass(frozen=True)
class ContextModel:
    """``clues`` holds one ``(clue, is_pattern, score)`` row per trusted pattern and per unstructured instance."""

    clues: Snapshot
    candidates: CandidateConfig


def bootstrap_patterns(
    docs: DataFrame,
    text: str = "text",
    seeds: DataFrame | None = None,
    candidate_config: CandidateConfig = CandidateConfig(),
    min_support: int = 3,
    min_score: float = 0.5,
    n_rounds: int = 5,
) -> ContextModel:
    """Learn the context patterns that indicate PII from the full corpus.

    ``seeds`` may supply additional known identifiers in its first column. A pattern's score is the total confidence of
    its instances divided by (instance count + 1). A pattern is trusted if it scores at least ``min_score`` and matches
    at least ``min_support`` distinct known instances. An instance's confidence is the discounted noisy-OR of its
    trusted patterns' scores. Iteration stops on convergence or after ``n_rounds``. No pattern is trusted if the corpus
    is empty or contains no seeds.
    """
    mentions = _extract_mentions(
        docs.select(text_or_empty(text).alias("text")), candidate_config
    )
    edges = mentions.select(
        "instance", F.explode_outer("patterns").alias("pattern")
    ).distinct()
    edges = checkpoint(edges).dropna()
    pattern_counts = checkpoint(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") >= min_support)
    )
    graph = checkpoint(
        salted_join(edges, pattern_counts, ["pattern"], sizes=pattern_counts)
    )
    instance_counts = checkpoint(
        graph.groupBy("instance").agg(F.count("*").alias("n_rows"))
    )

    user_seeds = edges.limit(0) if seeds is None else seeds
    user_seeds = user_seeds.select(
        column(user_seeds.columns[0]).cast("string").alias("instance")
    ).dropna()
    all_seeds = (
        instance_counts.filter(_has_known_format(F.col("instance")))
        .select("instance")
        .union(user_seeds)
    )
    known = all_seeds = checkpoint(
        all_seeds.distinct().withColumn("confidence", F.lit(1.0))
    )
    n_trusted, prev_total = 0, 0.0
    for _ in range(max(n_rounds, 1)):
        by_pattern = lookup_join(
            graph, known, ["instance"], sizes=instance_counts
        ).groupBy("pattern", "n_rows")
        scored = by_pattern.agg(
            F.count("*").alias("support"),
            F.expr("round(sum(confidence) / (n_rows + 1), 9) AS score"),
        )
        trusted = scored.filter(
            (F.col("support") >= min_support) & (F.col("score") >= min_score)
        )
        patterns = snapshot(
            trusted.select("pattern", "score"), total=F.zeroifnull(F.sum("score"))
        )

        by_instance = lookup_join(
            graph, patterns, ["pattern"], sizes=pattern_counts
        ).groupBy("instance")
        discovered = by_instance.agg(
            (_CONFIDENCE_FACTOR * (1 - F.product(1 - F.col("score")))).alias(
                "confidence"
            )
        )
        known = (
            discovered.union(all_seeds)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        if (
            patterns.n_rows == n_trusted
            and patterns.metrics["total"] - prev_total
            <= _CONVERGENCE_TOLERANCE * n_trusted
        ):
            break
        n_trusted = patterns.n_rows
        prev_total = patterns.metrics["total"]

    unstructured = known.filter(~_has_known_format(F.col("instance"))).selectExpr(
        "instance", "false", "confidence"
    )
    clues = patterns.rows.selectExpr(
        "pattern AS clue", "true AS is_pattern", "score"
    ).union(unstructured)
    return ContextModel(snapshot(clues), candidate_config)


def find_personal_data(
    docs: DataFrame, model: ContextModel, text: str = "text"
) -> DataFrame:
    """Add ``personal_data``: ``(kind, start, end)`` spans in code points, sorted by start and then ``KINDS`` order.

    Each structured format is matched independently, so spans of different kinds may overlap. An unstructured candidate
    gets the kind ``context`` if it matches a trusted pattern or was learned as an identifier anywhere in the training
    corpus. Texts are not truncated, and null or empty texts have no spans. Duplicate rows are preserved and get the
    same spans, an existing ``personal_data`` column is overwritten, and empty input produces empty output.
    """
    key_col = unique_column_name(docs, "text_key")
    discovered_col = unique_column_name(docs, "discovered")
    texts = docs.select(text_or_empty(text).alias("text"))
    mentions = _extract_mentions(
        texts.withColumn("key", _text_join_key(F.col("text"), model)), model.candidates
    )
    clues = F.explode(F.array_append("patterns", F.col("instance"))).alias("clue")
    unstructured = checkpoint(
        mentions.filter(~_has_known_format(F.col("instance")))
        .select("key", "span", clues)
        .distinct()
    )
    matches = lookup_join(unstructured, model.clues, ["clue"], "left_semi")
    spans_by_text = matches.groupBy(F.col("key").alias(key_col)).agg(
        F.collect_set("span").alias(discovered_col)
    )

    structured = docs.withColumns(
        {
            key_col: _text_join_key(text_or_empty(text), model),
            "personal_data": let(text_or_empty(text), _find_structured_spans),
        }
    )
    joined = sparse_lookup_join(structured, spans_by_text, [key_col], "left")
    spans = F.sort_array(
        F.concat(
            "personal_data", F.coalesce(discovered_col, F.array().cast(_SPANS_SCHEMA))
        )
    )
    labeled_spans = F.transform(
        spans,
        lambda span: F.struct(F.lit(list(KINDS))[span.rank], span.start, span.end),
    )
    result = joined.withColumn(
        "personal_data",
        labeled_spans.cast("array<struct<kind:string,start:int,end:int>>"),
    )
    return result.select(*map(column, structured.drop(key_col).columns))


def redact_personal_data(
    docs: DataFrame, model: ContextModel, text: str = "text"
) -> DataFrame:
    """Replace PII spans with placeholders such as ``[EMAIL]``, merging overlaps. All other data is unchanged."""
    detected = find_personal_data(
        docs.select(column(text).alias("text"), F.struct("*").alias("row")), model
    )
    masked = replace_spans(
        text_or_empty("text"),
        F.col("personal_data"),
        lambda span: F.format_string("[%S]", span["kind"]),
    )
    redacted = F.when(F.size("personal_data") > 0, masked).otherwise(F.col("text"))
    return detected.select(
        *[
            (redacted if name == text else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _text_join_key(text: Column, model: ContextModel) -> Column:
    """Hash the text into a join key. Spans depend only on the text, so rows do not need unique IDs."""
    return F.when(text.rlike(model.candidates.hint), F.unhex(F.sha2(text, 256)))


def _span(match: Match, kind: str) -> Column:
    return F.struct(
        match.start.alias("start"),
        F.lit(KINDS.index(kind)).alias("rank"),
        match.end.alias("end"),
    )


def _find_structured_spans(text: Column) -> Column:
    def find_spans(kind: str) -> Column:
        pattern, is_valid = _PII_FORMATS[kind]
        return map_matches(
            text,
            pattern,
            lambda match: F.when(is_valid(match.value), _span(match, kind)),
        )

    spans = F.filter(
        F.concat(*map(find_spans, _PII_FORMATS)), lambda span: span.isNotNull()
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array()).cast(_SPANS_SCHEMA)


def _has_known_format(value: Column) -> Column:
    return reduce(
        or_,
        [
            is_full_match(value, pattern) & is_valid(value)
            for pattern, is_valid in _PII_FORMATS.values()
        ],
    )


def _extract_mentions(texts: DataFrame, candidate_config: CandidateConfig) -> DataFrame:
    """Explode ``text`` into one ``(instance, span, patterns)`` row per candidate, dropping the ``text`` column."""

    def build_mention(match: Match) -> Column:
        span = _span(match, CONTEXT)
        patterns = _context_patterns(match)
        fields = [
            match.value.alias("instance"),
            span.alias("span"),
            patterns.alias("patterns"),
        ]
        return F.when(
            F.length(match.value) >= candidate_config.min_length, F.struct(*fields)
        )

    text = F.col("text")
    mentions = F.filter(
        map_matches(text, candidate_config.pattern, build_mention),
        lambda mention: mention.isNotNull(),
    )
    return texts.select(
        "*", F.inline(F.when(text.rlike(candidate_config.hint), mentions))
    ).drop("text")


def _context_patterns(match: Match) -> Column:
    """Build patterns from the two tokens before a candidate and the two around it. Drop patterns with no letters."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_TOKEN), 0)

    def build_patterns(preceding_tokens: Column) -> Column:
        second_last, last = (
            F.try_element_at(preceding_tokens, F.lit(i)) for i in (-2, -1)
        )
        following = F.get(tokenize(F.left(match.after, F.lit(_CONTEXT_CHARS))), 0)
        patterns = F.array(
            F.concat(second_last, F.lit(" "), last, F.lit(" {}")),
            F.concat(last, F.lit(" {} "), following),
        )
        return F.filter(patterns, lambda pattern: pattern.rlike(r"\p{L}"))

    return let(
        tokenize(F.substring(match.before, -_CONTEXT_CHARS, _CONTEXT_CHARS)),
        build_patterns,
    )
