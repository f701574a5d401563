"""Jobs for JSON Lines files with undeclared, drifting schemas."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedgate.functions.json_text import (
    allow_duplicate_keys,
    field_types,
    parse_object,
    replace_numbers,
)
from feedgate.functions.names import column
from feedgate.operators.joins import lookup_join
from feedgate.sources.files import FileSource
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import read_table
from feedgate.sources.text_blocks import LINE, TextBlocks

CORRUPT_RECORD = "_corrupt_record"

# Spark's JSON reader allows these by default, but they are not valid JSON.
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parsing is expensive enough that even small files benefit from being split across tasks.
_MIN_BLOCK_BYTES = 2**19

# Prefix patterns for numbers that may lose precision as a double, which preserves 15 digits and prints up to 17.
_SIGNIFICANT_DIGIT = r"[0.]*+(?:[0-9]\.?+)"
_OVER_15_DIGITS = f"{_SIGNIFICANT_DIGIT}{{16}}"
_EXCEEDS_DOUBLE_PRECISION = f"[0-9]{{16}}|{_SIGNIFICANT_DIGIT}{{18}}"
# Numbers that fit neither a double's precision nor a decimal, and numbers outside the range of a double.
_EXCEEDS_NUMERIC_TYPES = (
    rf"(?={_EXCEEDS_DOUBLE_PRECISION})(?:0?+\.?+(?:[0-9]\.?+){{39}}|[0-9.]++[eE])"
    "|[0-9.]++[eE][+-]?+0*+(?:[3-9]|[0-9]{2})[0-9]{2}"
)
_PRECISION_MARKERS = (
    (_EXCEEDS_DOUBLE_PRECISION, '""'),
    (_OVER_15_DIGITS, "true"),
    ("", "null"),
)
_LONG_NUMBER_PREFILTER = "[0-9](?:[0-9.]{15}|[eE][+-]?[0-9]{3})"

# Fields of the flattened contact view, as a mapping from record path to data type.
_CONTACT_VIEW = {
    "ref": "string",
    "first_name": "string",
    "last_name": "string",
    "company_name": "string",
    "location.address": "string",
    "location.city": "string",
    "location.zip": "string",
    "phones": "array<string>",
    "score": "double",
    "opt_in": "boolean",
}


@dataclass(frozen=True, kw_only=True)
class JsonRecords(FileSource):
    """A lossless JSON Lines source.

    The schema is inferred from all valid records and preserves nesting. Values with conflicting types, and objects
    that are always empty, are stored as JSON strings. Keys that differ only in case would collide in a table, so they
    get a numeric suffix: ``tags`` and ``Tags_2``. A line that is not exactly one valid object is stored intact in
    ``_corrupt_record``, whereas Spark's own reader would parse it partially or split it into several rows. Blank
    lines are skipped.

    A numeric field gets the first type that fits all its values: bigint, double, decimal, then string. When no single
    decimal type fits them all, a fractional value of up to 17 digits is treated as a serialized double. A typical
    line is parsed once to infer the schema and once to read it.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        allow_duplicate_keys(spark)
        settings = {**self._value_options(), **self.store_settings()}
        blocks = TextBlocks(
            spark,
            self.uri,
            settings,
            block_bytes=self.split_above,
            smallest_block=_MIN_BLOCK_BYTES,
        )
        line = F.col("value")
        line_sep = self._option("linesep", default="\n")
        strip_sep_expr = f"string(substr({LINE}, 1, length({LINE}) - {len(line_sep.encode())})) AS value"
        lines = (
            blocks.lines(line_sep)
            .selectExpr(strip_sep_expr)
            .filter(line.rlike(r"(?U)\S"))
        )
        if self.schema is None:
            schema = _infer_schema(lines)
            lines = lines.withColumn("exact", _quote_lossy_numbers(line))
            parsed = parse_object(F.col("exact"))
            record = (
                F.col("parsed")
                .try_cast(schema)
                .cast(_disambiguate_field_names(schema, CORRUPT_RECORD))
            )
        else:
            parsed = parse_object(line)
            record = F.from_json(
                line,
                self.schema,
                {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": uuid.uuid4().hex},
            )
        # Parse inside a generator so that downstream filters and projections do not re-evaluate the expression.
        parsed_df = lines.select(line, F.explode(F.array(parsed)).alias("parsed"))
        fields = F.inline(F.array(F.when(F.col("parsed").isNotNull(), record)))
        corrupt = F.when(F.col("parsed").isNull(), line).alias(CORRUPT_RECORD)
        return (
            parsed_df.select(fields, corrupt)
            if self.schema or schema.names
            else parsed_df.select(corrupt)
        )


def _quote_lossy_numbers(line: Column) -> Column:
    """Quote the numbers in ``line`` that would lose precision when parsed."""
    return F.when(
        line.rlike(_LONG_NUMBER_PREFILTER),
        replace_numbers(line, _EXCEEDS_NUMERIC_TYPES, '"$2"'),
    ).otherwise(line)


def _infer_schema(lines: DataFrame) -> StructType:
    """Infer the schema, reparsing candidate lines with precision markers to find fields that hold long numbers."""
    line = marked = F.col("value")
    for prefix_pattern, marker in _PRECISION_MARKERS:
        marked = replace_numbers(marked, prefix_pattern, marker)
    versions = F.when(
        line.rlike(_LONG_NUMBER_PREFILTER), F.array(_quote_lossy_numbers(line), marked)
    ).otherwise(F.array(line))
    texts = lines.select(F.posexplode(versions).alias("version", "text"))
    ddls = dict(
        texts.groupBy("version")
        .agg(F.schema_of_variant_agg(parse_object(F.col("text"))))
        .collect()
    )
    schema, marker_schema = (
        _parse_data_type(ddls[version]) if version in ddls else None
        for version in range(2)
    )
    return (
        _resolve_storage_type(schema, marker_schema)
        if isinstance(schema, StructType) and schema.names
        else StructType()
    )


def _parse_data_type(ddl: str) -> DataType:
    return DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", ddl)
    )


def _resolve_storage_type(dtype: DataType, marker_type: DataType | None) -> DataType:
    """Return the storage type for ``dtype``. ``marker_type`` is the type inferred with precision markers."""
    if isinstance(dtype, StructType) and dtype.names:
        marker_types = {
            field.name: field.dataType for field in getattr(marker_type, "fields", ())
        }
        storage_types = [
            _resolve_storage_type(field.dataType, marker_types.get(field.name))
            for field in dtype
        ]
        return StructType(list(map(StructField, dtype.names, storage_types)))
    if isinstance(dtype, ArrayType):
        return ArrayType(
            _resolve_storage_type(
                dtype.elementType, getattr(marker_type, "elementType", None)
            )
        )
    if isinstance(dtype, DecimalType):
        return DoubleType() if marker_type in (None, NullType()) else dtype
    is_lossy = isinstance(dtype, DoubleType) and marker_type not in (
        None,
        NullType(),
        BooleanType(),
    )
    return (
        StringType()
        if is_lossy or isinstance(dtype, StructType | VariantType | NullType)
        else dtype
    )


def _disambiguate_field_names(dtype: DataType, *reserved: str) -> DataType:
    """Add numeric suffixes to resolve case-insensitive name collisions, keeping the lowercase name unless reserved."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_disambiguate_field_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    existing = {name.lower() for name in dtype.names}
    used = set(reserved)
    renames = {}
    for name in sorted(dtype.names, reverse=True):
        candidates = (
            candidate
            for n in count(2)
            if (candidate := f"{name}_{n}").lower() not in existing | used
        )
        renames[name] = next(candidates) if name.lower() in used else name
        used.add(renames[name].lower())
    return StructType(
        [
            StructField(renames[field.name], _disambiguate_field_names(field.dataType))
            for field in dtype
        ]
    )


def flatten_contacts(records: DataFrame) -> DataFrame:
    """Flatten converted contact records to a fixed schema, regardless of which fields the source files contained."""
    fields = [
        _extract_field(records.schema, path, target_type).alias(path.rpartition(".")[2])
        for path, target_type in _CONTACT_VIEW.items()
    ]
    return records.select(*fields, F.col(CORRUPT_RECORD).alias("corrupt_record"))


def _extract_field(schema: StructType, path: str, target_type: str) -> Column:
    """Extract ``path`` as ``target_type``, parsing fields that were stored as JSON strings due to type conflicts."""
    name, _, subfield = path.partition(".")
    if name not in schema.names:
        return F.lit(None).cast(target_type)
    stored_type = schema[name].dataType
    value = column(name)
    if not subfield:
        is_serialized_array = (
            target_type.startswith("array") and stored_type.typeName() == "string"
        )
        return (
            F.from_json(value, target_type)
            if is_serialized_array
            else value.try_cast(target_type)
        )
    if isinstance(stored_type, StructType):
        return (
            value[subfield] if subfield in stored_type.names else F.lit(None)
        ).try_cast(target_type)
    return F.from_json(value.cast("string"), f"{subfield} {target_type}")[subfield]


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields in the raw JSON files, their types and any type conflicts.

    Most records share their structure with many others, so records are counted per structure and fields are
    extracted from only one example of each.
    """
    allow_duplicate_keys(spark)
    line = F.col("line")
    structure_hash = F.md5(F.schema_of_variant(parse_object(line))).alias("structure")
    structure_counts = (
        read_table(spark, data_dir, "json_lines")
        .groupBy("file_id", structure_hash)
        .agg(F.count("*").alias("n"), F.min(line).alias("line"))
    )
    structures = snapshot(structure_counts).rows.filter(F.col("structure").isNotNull())
    examples = structures.groupBy("structure").agg(F.min(line).alias("line"))
    schemas = examples.select("structure", field_types(line).alias("fields"))

    fields = lookup_join(structures.drop("line"), schemas, ["structure"]).select(
        "file_id", "n", F.inline("fields")
    )
    by_field = fields.groupBy("path", "json_type")
    field_stats = by_field.agg(
        F.sum("n").alias("n_records"), F.count_distinct("file_id").alias("n_files")
    )
    # A path has at most one row per JSON type.
    n_types = F.count_if(F.col("json_type") != "null").over(Window.partitionBy("path"))
    return field_stats.withColumn("clash", n_types > 1)
