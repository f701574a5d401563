"""Read CSV files of any size with a single grammar, in bounded memory and without shuffling their rows.

Spark's built-in reader requires a fixed line ending, reads a file with multiline fields in a single task, and silently
repairs malformed records. Here Spark reads the files as blocks of lines (``text_blocks``), resolves the records that
span block boundaries (``csv_borders``), and each task parses and validates its own records (``csv_grammar``).
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.functions.names import quoted
from feedgate.session import active_session
from feedgate.sources.csv_borders import Lines
from feedgate.sources.csv_grammar import (
    PARSE_ERROR_TYPE,
    FINDING_TYPE,
    BlockParser,
    Dialect,
)
from feedgate.sources.csv_witnesses import COMMON_VALUE_PATTERNS, TYPE_SAMPLE, witnesses
from feedgate.sources.text_blocks import PATH, TextBlocks

# Spark CSV options that control the format of typed values.
_FORMAT_OPTIONS = {
    "dateformat",
    "timestampformat",
    "timestampntzformat",
    "timezone",
    "locale",
    "nanvalue",
    "positiveinf",
    "negativeinf",
}
_HEAD_BYTES = (2**12, 2**18, 2**26)


def read_first_record(text: TextBlocks, dialect: Dialect) -> bytes:
    """Return the first record of the first file that has one, or empty bytes if none does."""
    for read_head in text.heads():
        for n_bytes in _HEAD_BYTES:
            sample = read_head(n_bytes)
            is_eof = len(sample) < n_bytes
            lines = sample.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
            if match := re.match(dialect.record.encode(), lines + b"\n" * is_eof):
                return match[0]
            if is_eof:
                break
        if lines:
            # The record is unterminated, which the full read will report.
            return lines.splitlines()[0]
    return b""


def table(
    lines: Lines,
    schema: StructType,
    partition_columns: list[str],
    options: Mapping[str, str],
    drop_malformed: bool = False,
) -> DataFrame:
    """Parse the files into a DataFrame. Values that cannot be cast to their column type become null.

    A malformed record fails the query. With ``drop_malformed``, it is dropped instead if the error is recoverable.
    """
    records = lines.cut(
        lines.layout.fields,
        BlockParser.sifted_rows if drop_malformed else BlockParser.rows,
    )
    df = lines.rows.select(records, *map(quoted, partition_columns)).toDF(
        *schema.names, *partition_columns
    )
    format_options = _get_format_options(options)
    casts = {
        field.name: _cast_field(field, format_options)
        for field in schema
        if field.dataType != StringType()
    }
    return df.withColumns(casts) if casts else df


def find_malformed_records(lines: Lines) -> DataFrame:
    """Return ``(file, problem, record)`` for each record that ``table`` would fail on."""
    return lines.rows.select(
        F.col(PATH).alias("file"), lines.cut(PARSE_ERROR_TYPE, BlockParser.faults)
    )


def findings(lines: Lines) -> DataFrame:
    """Return malformed records with ``is_fatal`` and ``n_records``, plus null-``problem`` rows counting valid ones."""
    return lines.rows.select(
        F.col(PATH).alias("file"), lines.cut(FINDING_TYPE, BlockParser.findings)
    )


def infer_types(lines: Lines, options: Mapping[str, str]) -> StructType:
    """Return the schema Spark infers from all records. Each task first reduces its values to representative samples."""
    spark = lines.rows.sparkSession
    names = lines.layout.names
    # Spark takes the column count from the first row, and skips every row that equals it.
    header_df = spark.range(1, numPartitions=1).select(
        F.lit(",".join(f"c{i}" for i in range(len(names))))
    )
    # With custom formats, the common patterns no longer determine a value's type.
    sample_records = partial(
        witnesses,
        spellings=() if _get_format_options(options) else COMMON_VALUE_PATTERNS,
    )
    sample_df = header_df.union(
        lines.rows.select(lines.cut(TYPE_SAMPLE, sample_records))
    )
    # Use a JVM Dataset: the Python API can only pass the reader an RDD, which would pickle every record.
    java_dataset = getattr(sample_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    csv_options = {
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "header": True,
        "inferSchema": True,
    }
    reader = spark.read.options(**options).options(**csv_options)._jreader
    with active_session(spark):
        schema = DataFrame(reader.csv(java_dataset), spark).schema
    return StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(names, schema, strict=True)
        ]
    )


def _get_format_options(options: Mapping[str, str]) -> dict[str, str]:
    return {
        name: value
        for name, value in options.items()
        if name.lower() in _FORMAT_OPTIONS
    }


def _cast_field(field: StructField, format_options: Mapping[str, str]) -> Column:
    """Convert a column to its type. A cast is fastest; ``from_csv`` handles formats and values like ``1,000.5``."""
    name = quoted(field.name)
    data_type = field.dataType.simpleString()
    record = F.expr(f"""'"' || replace({name}, '"', '""') || '"'""")
    parsed = F.from_csv(
        record, f"value {data_type}", {**format_options, "escape": '"'}
    )["value"]
    return (
        parsed
        if format_options
        else F.coalesce(F.expr(f"try_cast({name} AS {data_type})"), parsed)
    )
