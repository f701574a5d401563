"""Helpers for running Python on executors: package distribution, Arrow batch sizing and UDF result columns."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from feedgate.functions.names import column
from feedgate.sources.filesystem import join_uri, write_bytes
from feedgate.sources.scratch import shared_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipping_lock = threading.Lock()
_shipped_to: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already shipped.
        if sc.applicationId not in _shipped_to and _PACKAGE_DIR.is_dir():
            archive_uri = join_uri(
                shared_folder(spark), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
            )
            write_bytes(spark, archive_uri, _zip_package())
            sc.addPyFile(archive_uri)
            _shipped_to.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def text_or_empty(name: str) -> Column:
    """Return column ``name`` as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def make_batch_udf(
    spark: SparkSession, return_type: str, batch_fn: Callable[..., pa.Array | Iterable]
) -> Callable:
    """Create an Arrow UDF with the DDL ``return_type``. ``batch_fn`` maps Arrow arrays to one value per row."""
    prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = pa.array(batch_fn(*columns), arrow_type)
        _release_memory()
        return results

    # Mark as nondeterministic so Spark does not push down filters on the result and evaluate the UDF twice.
    return F.arrow_udf(evaluate, spark_type).asNondeterministic()


def with_computed_columns(
    df: DataFrame, schema_ddl: str, batch_fn: Callable[..., Iterable], *inputs: Column
) -> DataFrame:
    """Add the columns defined by ``schema_ddl``. ``batch_fn`` returns one tuple of values per row."""
    result_col = unique_column_name(df, "result")
    computed = df.withColumn(
        result_col, make_batch_udf(df.sparkSession, schema_ddl, batch_fn)(*inputs)
    )
    field_names = computed.schema[result_col].dataType.names
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in field_names}
    ).drop(result_col)


def filter_by_text(
    df: DataFrame,
    text: str,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter on columns that ``annotate`` derives from ``text``. Input columns are preserved even if names collide."""
    annotated = annotate(
        df.select(column(text).alias("text"), F.struct("*").alias("row"))
    )
    return annotated.where(condition).select("row.*")


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches. It must yield column dicts matching ``schema_ddl``."""
    prepare_session(df.sparkSession)
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            _release_memory()

    return df.mapInArrow(evaluate, schema)


def _release_memory() -> None:
    """Release unused Arrow memory, since workers are reused across tasks and would retain their peak allocation.

    Arrow's default allocator retains some memory even after a release, so switch the worker to the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def deterministic_random(*key: Column) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from ``key``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("chance"), *key), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by the hash of ``key``, so the result is reproducible."""
    fraction = 1.2 * max_rows / max(df.count(), 1)
    return (
        df.where(deterministic_random(key) < fraction)
        .distinct()
        .orderBy(deterministic_random(key))
        .limit(max_rows)
    )
