"""Jobs that run each operator on a full table with production settings, given a SparkSession and a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.decontamination import find_overlap
from feedgate.llm.language import identify_languages, train_language_model
from feedgate.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from feedgate.llm.packing import pack_pieces
from feedgate.llm.personal_data import (
    STRUCTURED_KINDS,
    bootstrap_patterns,
    find_personal_data,
)
from feedgate.llm.secrets import find_secrets, labelled_samples, train_secret_model
from feedgate.llm.sharding import assign_shards
from feedgate.llm.tokens import token_pieces
from feedgate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from feedgate.llm.url_filter import apply_url_rules, build_rule_table
from feedgate.llm.vector_codes import encode_vectors, train_codebooks
from feedgate.llm.warc import read_records, write_archives
from feedgate.operators.joins import lookup_join
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import checkpoint, output_folder
from feedgate.sources.tables import read_table

N_SHARDS = 8
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, clustered by language, source and size."""
    size = F.zeroifnull(F.octet_length("text")).cast("bigint") + 1
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    doc_stats = checkpoint(
        docs.select(
            "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    sharded = assign_shards(
        doc_stats, ["lang", "source", "size"], N_SHARDS, tie_breakers=["doc_id"]
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read all records back through the index."""
    output_dir = output_folder(spark, output, "warc")
    records = read_records(
        write_archives(read_table(spark, data_dir, "pages"), output_dir), output_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_docs(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces using the vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_path = join_uri(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, word_by_word=True
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 4,096-token sequences, with a checksum of each piece's token IDs."""
    pieces = tokenize_docs(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets detected in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = find_secrets(docs, train_secret_model(labelled_samples(docs)))
    return detections.select(
        "doc_id", *_span_report(F.col("secrets"), ("assign", "access", "hex"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure contamination by counting each document's words covered by 10-grams from the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlap(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out 20% of the labels."""
    return train_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).drop("url")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to four-byte codes, reporting per-vector and per-label error and a codebook checksum."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(
        vectors, n_parts=4, n_entries=256, n_rounds=4, scale=1024
    )
    # Wrapping the label in a struct makes the join key null-safe, so unlabelled rows form one group.
    label_key = F.struct("label").alias("of")
    encoded = checkpoint(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", label_key)
    )
    label_errors = encoded.groupBy("of").agg(F.try_sum("error").alias("label_error"))
    checksum = sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return lookup_join(encoded, label_errors, ["of"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(checksum).alias("codebooks_sha256"),
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data (PII) detected in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = find_personal_data(docs, bootstrap_patterns(docs))
    return detections.select(
        "doc_id", *_span_report(F.col("personal_data"), STRUCTURED_KINDS)
    )


def _span_report(spans: Column, structured_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: a span count per structured kind, a checksum of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def serialize(subset: Column) -> Column:
        return F.array_join(
            F.transform(
                subset, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in structured_kinds
    ]
    return [
        *counts,
        F.sha2(serialize(filter_spans(*structured_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null ID belong to no fold."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds, F.lit(fold)
    )
