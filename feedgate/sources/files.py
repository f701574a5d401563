"""File sources and targets for CSV, JSON, Parquet, ORC and Avro on any Hadoop-compatible file system.

Each endpoint has its own ``access`` settings (keys, endpoints, mounts). They are passed as options to each read
or write and never set on the session, so a single load can span two accounts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.errors import InvalidLoad
from feedgate.session import session_settings
from feedgate.sources import csv_records, filesystem
from feedgate.sources.csv_borders import Lines, read_lines
from feedgate.sources.csv_grammar import MAX_RECORD_BYTES, Dialect, Layout
from feedgate.sources.text_blocks import TextBlocks
from feedgate.sources.versions import VersionedFolder

# Spark ships its Avro format without registering the short name.
_AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = {
    "csv": "csv",
    "json": "json",
    "parquet": "parquet",
    "orc": "orc",
    "avro": _AVRO,
    "org.apache.spark.sql.avro": _AVRO,
}
MODES = ("overwrite", "errorifexists", "append")

# Spark's defaults for text formats trim spaces, escape with backslashes and drop microseconds.
_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "csv": {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        **_MICROSECOND_FORMATS,
    },
    "json": {"ignoreNullFields": "false", **_MICROSECOND_FORMATS},
}
# Options supported only by Spark's built-in CSV reader.
_SPARK_PARSER_OPTIONS = {
    "comment",
    "mode",
    "emptyvalue",
    "ignoreleadingwhitespace",
    "ignoretrailingwhitespace",
}
_LINE_ENDINGS = ("\n", "\r\n", "\r")
_DIALECT_OPTIONS = ("quote", "escape", "sep", "encoding", "lineSep")
# Timestamps without a time zone must not be interpreted in the session time zone.
_TIMESTAMP_NTZ_SETTINGS = {"spark.sql.timestampType": "TIMESTAMP_NTZ"}
_S3_SCHEMES = ("s3", "s3n")
_S3_CONNECTOR = "org.apache.hadoop.fs.s3a.S3AFileSystem"
_SECRET_OPTION = re.compile(
    "secret|passw|pwd|token|key|credential|user|signature", re.IGNORECASE
)


def get_secret_values(options: Mapping[str, object]) -> list[str]:
    """Return the values of any ``options`` whose names suggest credentials."""
    return [
        str(value) for name, value in options.items() if _SECRET_OPTION.search(name)
    ]


def is_missing(setting: object) -> bool:
    """Return whether a setting is missing. Templating tools render missing values as the string ``None``."""
    return not isinstance(setting, str) or setting in ("", "None")


def s3_access(
    access_key: str, secret_key: str, region: str | None = None
) -> dict[str, str]:
    """Build the ``access`` settings for an S3 account."""
    settings = {"fs.s3a.access.key": access_key, "fs.s3a.secret.key": secret_key}
    return {**settings, "fs.s3a.endpoint.region": region} if region else settings


class CsvParseResult(NamedTuple):
    """The valid ``rows`` of a CSV source, plus ``findings`` with its malformed records and total record counts."""

    rows: DataFrame
    findings: DataFrame


@dataclass(frozen=True)
class _FileEndpoint:
    uri: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    access: Mapping[str, str] = field(default_factory=dict, kw_only=True, repr=False)

    def __post_init__(self) -> None:
        if is_missing(self.uri):
            raise InvalidLoad("A file endpoint needs a location")
        if self.format not in FORMATS:
            raise InvalidLoad(
                f"Unknown format {self.format!r}; use one of {', '.join(FORMATS)}"
            )

    @property
    def secrets(self) -> list[str]:
        """Values that must be redacted from logs."""
        return [*self.access.values(), *get_secret_values(self.options)]

    def describe(self) -> str:
        return f"{self.format} at {self.uri}"

    def store_settings(self) -> dict[str, str]:
        """Return this endpoint's Hadoop settings. All S3 schemes use the S3A connector, which reads the keys."""
        scheme = filesystem.get_scheme(self.uri)
        connector_settings = (
            {f"fs.{scheme}.impl": _S3_CONNECTOR} if scheme in _S3_SCHEMES else {}
        )
        # Hadoop caches one file system per bucket, which would leak credentials between source and target.
        cache_settings = (
            {f"fs.{scheme}.impl.disable.cache": "true"}
            if self.access and scheme
            else {}
        )
        return {**connector_settings, **cache_settings, **self.access}


@dataclass(frozen=True, kw_only=True)
class FileSource(_FileEndpoint):
    """A file-based source. ``uri`` may be a file, a directory or a glob.

    CSV columns are named from the header and read as strings unless ``schema`` or ``infer_types`` is set.
    All files must have the same header. Empty fields are read as null; set ``keep_empty_text`` to preserve
    quoted empty strings.

    The read fails if a record violates the grammar in ``csv_grammar`` or exceeds ``max_record_bytes``. Set
    ``escape`` to a backslash for files written with Spark's defaults. If ``multiline`` is false, each line is one
    record. ``split_above`` affects only the execution plan: larger files are read in blocks of that size, with the
    default taken from the session. Multi-character delimiters, a wide ``encoding`` such as UTF-16, and ``options``
    such as ``comment`` fall back to Spark's built-in reader in FAILFAST mode.

    The built-in reader is also used for ``own_output``, meaning files written by a ``FileTarget``. These are
    well-formed, use LF line endings and each come from a single task, so it reads them correctly and twice as fast.
    """

    schema: StructType | str | None = None
    header: bool = True
    delimiter: str = ","
    quote: str = '"'
    escape: str | None = None
    multiline: bool = True
    infer_types: bool = False
    keep_empty_text: bool = False
    split_above: int | None = None
    max_record_bytes: int = MAX_RECORD_BYTES
    own_output: bool = False

    can_change_while_read = False

    @property
    def parts(self) -> tuple[FileSource, ...]:
        return (self,)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.own_output or not self._is_known_csv():
            return self._load(spark)
        return self._table(spark, *self._lines(spark))

    def sift(self, spark: SparkSession) -> CsvParseResult:
        """Read the source, skipping records with isolated parse errors and excluding them from type inference."""
        if not self._is_known_csv():
            raise InvalidLoad(
                f"No records can be set aside from {self.describe()}, which Spark's own reader reads"
            )
        lines, schema, partition_columns = self._lines(spark)
        valid_df = self._table(spark, lines, schema, partition_columns, sifted=True)
        findings_df = csv_records.findings(lines)
        return CsvParseResult(
            valid_df, findings_df if schema.names else findings_df.limit(0)
        )

    def malformed_records(self, spark: SparkSession) -> DataFrame:
        """Return ``(file, problem, record)`` for each CSV record that would fail a read, to report or quarantine."""
        if not self._is_known_csv():
            return spark.createDataFrame(
                [], "file string, problem string, record string"
            )
        return csv_records.find_malformed_records(self._lines(spark)[0])

    def _option(self, *names: str, default: str) -> str:
        return next(
            (value for name, value in self.options.items() if name.lower() in names),
            default,
        )

    def _dialect(self) -> Dialect:
        quote = self._option("quote", default=self.quote)
        escape = self._option("escape", default=self.escape or quote)
        delimiter = self._option("sep", "delimiter", default=self.delimiter)
        encoding = self._option("encoding", "charset", default="utf-8").lower()
        return Dialect(
            delimiter, quote, escape, self.multiline, self.max_record_bytes, encoding
        )

    def _is_known_csv(self) -> bool:
        needs_spark_parser = bool(
            _SPARK_PARSER_OPTIONS & set(map(str.lower, self.options))
        )
        is_supported = (
            self._option("linesep", default="\n") in _LINE_ENDINGS
            and self._dialect().is_supported
        )
        return self.format == "csv" and is_supported and not needs_spark_parser

    def _value_options(self) -> dict[str, str]:
        return {
            name: value
            for name, value in self.options.items()
            if name.lower() != "linesep"
        }

    def _lines(self, spark: SparkSession) -> tuple[Lines, StructType, list[str]]:
        """Return the input lines, the data schema and the partition column names."""
        full_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        options = {**self._value_options(), **self.store_settings()}
        dialect = self._dialect()
        blocks = TextBlocks(spark, self.uri, options, full_schema, self.split_above)
        if full_schema is None:
            first_record = csv_records.read_first_record(blocks, dialect)
            parsed_names = dialect.column_names(first_record) if first_record else []
            column_names = (
                parsed_names
                if self.header
                else [f"_c{i}" for i in range(len(parsed_names))]
            )
            full_schema = StructType(
                [StructField(name, StringType()) for name in column_names]
            )
        data_schema = StructType(
            [field for field in full_schema if field.name not in blocks.folder_columns]
        )
        null_value = self._option("nullvalue", default="")
        layout = Layout(
            dialect,
            tuple(data_schema.names),
            self.header,
            null_value,
            self.keep_empty_text,
        )
        return read_lines(blocks, layout), data_schema, blocks.folder_columns

    def _table(
        self,
        spark: SparkSession,
        lines: Lines,
        schema: StructType,
        partition_columns: list[str],
        sifted: bool = False,
    ) -> DataFrame:
        if not schema.names:
            return self._load(spark)
        if self.infer_types and self.schema is None:
            with session_settings(spark, _TIMESTAMP_NTZ_SETTINGS):
                schema = csv_records.infer_types(lines, self._value_options())
        return csv_records.table(lines, schema, partition_columns, self.options, sifted)

    def _load(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(FORMATS[self.format])
        reader = reader.options(
            **{**self._csv_options(), **self.options, **self.store_settings()}
        )
        if self.schema is not None:
            return reader.schema(self.schema).load(self.uri)
        with session_settings(
            spark, _TIMESTAMP_NTZ_SETTINGS if self.infer_types else {}
        ):
            return reader.load(self.uri)

    def _csv_options(self) -> dict[str, object]:
        if self.format != "csv":
            return {}
        dialect = self._dialect()
        layout = {
            "header": self.header,
            "multiLine": self.multiline,
            "inferSchema": self.infer_types,
        }
        # If unset, charToEscapeQuoteEscaping defaults to NUL, so NUL characters next to a quote would be dropped.
        quoting = {
            "quote": dialect.quote,
            "escape": dialect.escape,
            "charToEscapeQuoteEscaping": dialect.escape,
        }
        options = {
            **layout,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "sep": dialect.delimiter,
            **quoting,
        }
        # With a nullValue sentinel that never occurs in the data, only unquoted empty fields are read as null.
        return (
            {**options, "nullValue": uuid.uuid4().hex}
            if self.keep_empty_text
            else options
        )


@dataclass(frozen=True)
class CombinedSource:
    """A union of file sources by column name. Each source has its own format, dialect and credentials."""

    parts: Sequence[FileSource]

    can_change_while_read = False

    def __post_init__(self) -> None:
        if not self.parts or not all(
            isinstance(source, FileSource) for source in self.parts
        ):
            raise InvalidLoad(
                "A combined source needs at least one part, and all of them must be files"
            )

    @property
    def secrets(self) -> list[str]:
        return [secret for source in self.parts for secret in source.secrets]

    def describe(self) -> str:
        return " and ".join(source.describe() for source in self.parts)

    def read(self, spark: SparkSession) -> DataFrame:
        return _union_by_name([source.read(spark) for source in self.parts])

    def sift(self, spark: SparkSession) -> CsvParseResult:
        return CsvParseResult(
            *map(_union_by_name, zip(*[source.sift(spark) for source in self.parts]))
        )

    def malformed_records(self, spark: SparkSession) -> DataFrame:
        return reduce(
            DataFrame.union, [source.malformed_records(spark) for source in self.parts]
        )


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    try:
        return reduce(DataFrame.unionByName, tables)
    except AnalysisException as error:
        raise InvalidLoad(
            f"The sources do not have the same columns: {error.getMessage()}"
        ) from error


@dataclass(frozen=True, kw_only=True)
class FileTarget(_FileEndpoint):
    """An output directory. By default it must not already exist, and CSV is written without a header."""

    mode: str = "errorifexists"
    header: bool = False
    delimiter: str = ","
    compression: str | None = None
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.mode not in MODES:
            raise InvalidLoad(
                f"Unknown mode {self.mode!r}; use one of {', '.join(MODES)}"
            )

    def folder(self, spark: SparkSession) -> VersionedFolder:
        """Return the target directory with its version history."""
        return VersionedFolder(spark, self.uri, self.store_settings())

    def exists(self, spark: SparkSession) -> bool:
        return self.folder(spark).exists()

    def write(self, df: DataFrame, run_id: str | None = None) -> int:
        """Write ``df`` and return the row count. Retried tasks are committed only once.

        A full overwrite stages the new data next to the target, swaps it in and retains the previous version.
        A dynamic partition overwrite replaces only the partitions present in ``df`` and is staged by Spark. Like an
        append, it modifies the current version in place. A new target counts as existing only once fully written.
        """
        folder = self.folder(df.sparkSession)
        folder.recover()
        is_full_overwrite = (
            self.mode == "overwrite"
            and self.options.get("partitionOverwriteMode") != "dynamic"
        )
        if (is_full_overwrite and not folder.has_past()) or (
            self.mode == "errorifexists" and not folder.exists()
        ):
            with folder.creation():
                return replace(self, mode="append")._save(df)
        if not is_full_overwrite:
            return self._save(df)
        with folder.replacement(run_id) as staging_uri:
            n_rows = replace(self, uri=staging_uri, mode="append")._save(df)
        self._forget_cached(df.sparkSession)
        return n_rows

    def roll_back(self, spark: SparkSession, run_id: str | None = None) -> bool:
        """Roll back the latest overwrite, or the one made by ``run_id``, and return whether the target changed."""
        has_changed = self.folder(spark).roll_back(run_id)
        self._forget_cached(spark)
        return has_changed

    def _forget_cached(self, spark: SparkSession) -> None:
        """Invalidate cached data, as Spark's overwrite does. Only works if the session settings can access the path."""
        if not self.store_settings():
            spark.catalog.refreshByPath(self.uri)

    def _save(self, df: DataFrame) -> int:
        options = {
            **_WRITE_OPTIONS.get(self.format, {}),
            "partitionOverwriteMode": "static",
        }
        if self.format == "csv":
            options.update(header=self.header, sep=self.delimiter)
        if self.compression:
            options["compression"] = self.compression
        observation = Observation()
        writer = (
            df.observe(observation, F.count("*").alias("rows"))
            .write.format(FORMATS[self.format])
            .mode(self.mode)
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.options(**{**options, **self.options, **self.store_settings()}).save(
            self.uri
        )
        return observation.get["rows"]

    def as_source(
        self, schema: StructType | str | None = None, **overrides
    ) -> FileSource:
        """Return a source that reads the written files. Headerless CSV requires ``schema`` for its column names."""
        write_options = {**_WRITE_OPTIONS.get(self.format, {}), **self.options}
        source = FileSource(
            self.uri,
            self.format,
            options={
                name: value
                for name, value in write_options.items()
                if name in _DIALECT_OPTIONS
            },
            access=self.access,
            schema=schema,
            header=self.header,
            delimiter=self.delimiter,
            own_output=write_options.get("lineSep") == "\n",
        )
        return replace(source, **overrides)

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current version of the target, even if an interrupted swap left it at another path."""
        return replace(
            self.as_source(schema), uri=self.folder(spark).whole_folder()
        ).read(spark)
