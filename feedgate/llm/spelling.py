"""Group spelling variants using an edit-distance join on asymmetric q-chunks.

For a pair of words, the shorter (or equal-length) one is split in half into two disjoint chunks. The other produces
all its positional q-grams of those lengths. A single edit affects at most one chunk, so the other chunk matches a
q-gram at the same position or shifted by one. Chunks are joined to those q-grams and the candidate pairs are verified
(Qin, Wang, Lu, Xiao and Lin, "Efficient exact edit similarity query processing with the asymmetric signature scheme",
2011).

A common chunk such as ``tion`` produces an oversized bucket, which is never expanded into all pairs. With the chunk
removed, the remainders must still be one edit apart, so they are chunked again until the bucket is small or all its
words are neighbours. The cost therefore scales with the number of words and matching pairs.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.names import column
from feedgate.llm.runtime import text_or_empty, unique_column_name
from feedgate.operators.joins import lookup_join, salted_join
from feedgate.sources.scratch import checkpoint, snapshot

_LETTER = r"[A-Za-zÀ-ÿ]"
# Self-join a bucket once it yields few pairs per word, is not a hot key, and its remainders are cheap to compare.
_PAIRS_PER_WORD = 32
_LARGEST_BUCKET = 20_000
_LONGEST_COMPARED = 128


def explode_words(
    docs: DataFrame, text: str = "text", min_length: int = 1
) -> DataFrame:
    """Explode each text into one row per ``word``: a sequence of Latin-1 letters, with A-Z lowercased.

    Words shorter than ``min_length`` are skipped. Texts are not truncated, and null or empty texts produce no rows.
    """
    token_col = unique_column_name(docs, "run")
    tokens = docs.withColumn(
        token_col,
        F.explode(
            F.regexp_extract_all(
                text_or_empty(text), F.lit(f"{_LETTER}{{{min_length},}}"), 0
            )
        ),
    )
    lowercased = F.translate(token_col, string.ascii_uppercase, string.ascii_lowercase)
    return tokens.withColumn(
        "word",
        F.when(F.col(token_col).rlike("[A-Z]"), lowercased).otherwise(F.col(token_col)),
    ).drop(token_col)


def group_variants(
    occurrences: DataFrame,
    word: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_frequency_ratio: int = 2,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word that meets ``min_length`` and ``min_count``.

    Each input row is one occurrence, so duplicates are counted. Null words and all other columns are ignored.
    ``n_near`` is the number of neighbours: words at a Levenshtein distance of exactly one code point. The most frequent
    neighbour, with ties broken by code-point order, becomes the preferred ``form`` if it is at least
    ``min_frequency_ratio`` times as frequent as the word. ``root`` is found by following ``form`` transitively. Words
    are never truncated for comparison, and empty input produces empty output.
    """
    if min_frequency_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its word, or forms could lead in a circle"
        )
    word_counts = occurrences.groupBy(column(word).alias("word")).agg(
        F.count("*").alias("n")
    )
    words = checkpoint(
        word_counts.filter(
            (F.col("n") >= min_count) & (F.length("word") >= max(min_length, 1))
        )
    )

    pairs = find_single_edit_pairs(words)
    edges = [
        F.struct(F.col(f"{src}.word"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    neighbours = pairs.select(F.inline(F.array(*edges)))
    most_frequent = F.min(
        F.struct((-F.col("other.n")).alias("rank"), "other.word", "other.n")
    ).alias("likeliest")
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    form = F.when(
        F.col("likeliest.n") >= min_frequency_ratio * F.col("n"), F.col("likeliest")
    )
    word_forms = checkpoint(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    return _with_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of rows at edit distance one, once, as structs ``a`` and ``b``. ``word`` must be unique.

    Each word is emitted twice. With ``extra = 0`` it produces chunks, which also serve as its q-grams for words of
    equal length. With ``extra = 1`` it produces q-grams to match the chunks of words one character shorter.
    """
    exploded = words.select(
        F.struct("*").alias("row"), F.explode(F.lit([0, 1])).alias("extra")
    )
    length = F.length("row.word") - F.col("extra")
    entries = exploded.withColumns({"first": F.lit(0), "n_open": length}).filter(
        "n_open > 0"
    )
    pair_dfs = []
    while True:
        signatures = _signatures(entries)
        n_chunks = F.count_if(F.col("extra") == 0)
        max_remainder_length = F.max("n_open")
        is_large = (n_chunks > _PAIRS_PER_WORD) | (F.count("*") > _LARGEST_BUCKET)
        needs_split = is_large & (max_remainder_length > 1) | (
            max_remainder_length > _LONGEST_COMPARED
        )
        bucket_stats = signatures.groupBy("bucket").agg(
            F.count("*").alias("n_rows"),
            n_chunks.alias("n_chunks"),
            needs_split.alias("is_crowded"),
        )
        candidate_buckets = bucket_stats.filter("n_rows > 1 AND n_chunks > 0").drop(
            "n_chunks"
        )
        buckets = snapshot(candidate_buckets, n_crowded=F.count_if("is_crowded"))
        members = checkpoint(
            salted_join(signatures, buckets.rows, ["bucket"], sizes=buckets.rows).drop(
                "n_rows"
            )
        )
        pair_dfs.append(_verified(members.filter("NOT is_crowded")))
        if not buckets.metrics["n_crowded"]:
            return reduce(DataFrame.union, pair_dfs)
        entries = members.filter("is_crowded")


def _signatures(entries: DataFrame) -> DataFrame:
    """Emit a signature for each half of a word's unmatched remainder, leaving the other half as the new remainder.

    The remainder starts at offset ``first`` and has length ``n_open + extra``. Only one of the q-grams within one
    position of a chunk is needed: the first chunk is unshifted unless the second is also intact, and the second is
    shifted by ``extra``. ``bucket`` is a hash of everything matched so far.
    """
    halves = "array(named_struct('chunk', 0, 'q', half), named_struct('chunk', half, 'q', n_open - half))"
    chunks = entries.withColumn("half", F.expr("int(n_open div 2)")).selectExpr(
        "*", f"inline({halves})"
    )
    qgrams = chunks.filter("q < n_open").withColumn(
        "position", F.expr("explode(sequence(0, n_open + extra - q))")
    )
    remainders = qgrams.filter("position - chunk = if(chunk = 0, 0, extra)").selectExpr(
        "row", "extra", "first + if(chunk = 0, q, 0) AS first", "n_open - q AS n_open"
    )
    signature_sql = (
        "left(row.word, first), n_open, substr(row.word, first + n_open + extra + 1)"
    )
    return remainders.withColumn("bucket", F.expr(f"xxhash64({signature_sql})"))


def _verified(members: DataFrame) -> DataFrame:
    """Return the pairs at edit distance one within each bucket.

    A pair may share several buckets. To avoid duplicates, it is kept only where the remainder holds its first mismatch.
    """
    chunks = members.filter("extra = 0").select(
        "bucket", "first", "n_open", F.col("row").alias("a")
    )
    qgrams = members.select(
        "bucket", "first", "n_open", "extra", F.col("row").alias("b")
    )
    a = F.col("a.word")
    b = F.col("b.word")
    end = F.col("first") + F.col("n_open")

    def get_remainder(word: Column, extra: Column | int) -> Column:
        return F.substr(word, F.col("first") + 1, F.col("n_open") + extra)

    candidates = chunks.join(qgrams, ["bucket", "first", "n_open"]).filter(
        (F.col("extra") == 1) | (a < b)
    )
    matches = candidates.filter(
        F.levenshtein(get_remainder(a, 0), get_remainder(b, F.col("extra"))) == 1
    )
    # Compare the actual prefix and suffix to guard against bucket hash collisions.
    same_prefix = F.left(a, F.col("first")) == F.left(b, F.col("first"))
    same_suffix = F.substr(a, end + 1) == F.substr(b, end + F.col("extra") + 1)
    has_first_mismatch = (F.left(a, end) != F.left(b, end)) | (end == F.length(a))
    return matches.filter(same_prefix & same_suffix & has_first_mismatch).select(
        "a", "b"
    )


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping. Word counts at least double with each hop, so few iterations are needed."""
    edges = word_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    roots = snapshot(edges.withColumn("has_moved", F.lit(True)), n_moved=F.count("*"))
    while roots.metrics["n_moved"]:
        next_hops = roots.narrowed(
            roots.rows.select(
                F.col("word").alias("via"), F.col("root").alias("further")
            )
        )
        joined = lookup_join(
            roots.rows.filter("has_moved").withColumnRenamed("root", "via"),
            next_hops,
            ["via"],
            "left",
        )
        updated = joined.selectExpr(
            "word", "coalesce(further, via) AS root", "further IS NOT NULL AS has_moved"
        )
        roots = snapshot(
            updated.union(roots.rows.filter("NOT has_moved")),
            n_moved=F.count_if("has_moved"),
        )
    resolved = word_forms.join(
        roots.rows.select(F.col("word").alias("word"), "root"), "word", "left"
    )
    return resolved.withColumn("root", F.coalesce("root", "word"))
