"""Turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last preserve
the input schema. Null and empty texts pass through to the last stage, where they are encoded as a single token.

Every stage processes texts without truncation and returns an empty result for empty input. Extra columns are passed
through unchanged, regardless of their names, until packing drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.llm.decontamination import drop_contaminated
from feedgate.llm.jobs import SEQUENCE_TOKENS, tokenize_docs, fit_toxicity_model
from feedgate.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from feedgate.llm.packing import pack_pieces
from feedgate.llm.secrets import labelled_samples, redact_secrets, train_secret_model
from feedgate.llm.toxicity import drop_toxic
from feedgate.sources.filesystem import join_uri
from feedgate.sources.scratch import new_folder, store
from feedgate.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents.

    Null and empty texts are kept, very long texts are scored by match density, and a score of exactly 0.5 is toxic.
    Duplicate rows are kept or dropped together. Falls back to the built-in lexicon if there are no labels or rows.
    """
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the smallest id per cluster.

    Rows with a null text, no words or no id never match and are kept. Exact duplicates collapse to one row. The
    threshold is inclusive, and long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    The overlap may occur anywhere in a long text. Null and empty texts are kept, and duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars`` for the redacted documents.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged, regardless of length.
    """
    return redact_secrets(
        docs, train_secret_model(labelled_samples(docs)), length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence.

    Longer documents are split into several chunks. Duplicate rows each get their own positions, and chunks of equal
    length are placed in a deterministic order.
    """
    return pack_pieces(tokenize_docs(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), join_uri(output_dir, name))
    return docs
