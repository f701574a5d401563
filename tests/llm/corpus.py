"""Small synthetic corpora for the tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "123 456",
    "x",
    "é́ 𝒜\u00a0中文\r\n\r\n# <|endoftext|>",
    "very long text\n" * 30_000,
]


def random_words(
    rng: Random, n_words: int, letters: str = "abcdefghkmnoprstuvwz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)]


def random_text(
    rng: Random, n_words: int, letters: str = "abcdefghkmnoprstuvwz"
) -> str:
    return " ".join(random_words(rng, n_words, letters))


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def column_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet, leaving any that are not supplied empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
