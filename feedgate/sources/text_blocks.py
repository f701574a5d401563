"""Read text files as lines, with block (input split) boundaries that are stable across scans."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.functions.names import quoted
from feedgate.session import get_open_cost_bytes, get_max_partition_bytes
from feedgate.sources import filesystem

LINE, FILE, START, SIZE, PATH = (
    f"_feedgate_{name}" for name in ("line", "file", "start", "size", "path")
)

_FILE_ID = "xxhash64(_metadata.file_path)"
_MIN_BLOCK_BYTES = 8 * 2**20
_COMPRESSED = "[.](gz|gzip|deflate|lz4|snappy|zst|zstd|bz2)$"
_INFLATION = 8


def file_size_filter(n_bytes: int) -> Column:
    """Build a filter for files whose uncompressed size may exceed ``n_bytes``. Spark prunes all other files."""
    return F.expr(
        f"_metadata.file_size * if(_metadata.file_name RLIKE '{_COMPRESSED}', {_INFLATION}, 1) > {n_bytes}"
    )


def file_id_filter(file_ids: Collection[int]) -> Column:
    """Build a file-pruning filter that matches the given ``FILE`` values."""
    return F.expr(
        f"{_FILE_ID} IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        if file_ids
        else "false"
    )


class TextBlocks:
    """Reader for the text files at ``uri``. Files larger than ``block_bytes`` are split into blocks of that size.

    Spark recomputes the split size for each action based on the available executors, so scans use a cloned session
    in which the size is fixed. It defaults to the input bytes per core at construction time, clamped between
    ``smallest_block`` and the maximum input partition size.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        options: Mapping[str, str],
        declared_schema: StructType | None = None,
        block_bytes: int | None = None,
        smallest_block: int = _MIN_BLOCK_BYTES,
    ):
        self.spark = spark
        self._uri = uri
        self._options = options
        self._session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        self._schema, self._scans = None, {}
        inferred_schema = self._scan("\n").schema
        self.folder_columns = inferred_schema.names[1:]
        if partition_fields := [
            field
            for field in declared_schema or ()
            if field.name in self.folder_columns
        ]:
            self._schema = StructType([inferred_schema[0], *partition_fields])
            self._scans = {}

        self._uris = self._scan("\n")._jdf.inputFiles()
        self.n_files = len(self._uris)
        self._n_bytes = int(
            str(self._scan("\n")._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        self.block_bytes = block_bytes or min(
            max(self._even_share(), smallest_block), get_max_partition_bytes(spark)
        )
        self._session.conf.set(
            "spark.sql.files.maxPartitionBytes", str(self.block_bytes)
        )
        self._session.conf.set("spark.sql.files.minPartitionNum", "1")

    def lines(
        self,
        line_sep: str,
        file_filter: Column | None = None,
        max_line_bytes: int | None = None,
    ) -> DataFrame:
        """Return one row per line, in order within each block. ``LINE`` holds its bytes, including ``line_sep``.

        ``FILE`` and ``START`` identify the block, followed by the file's ``SIZE``, ``PATH`` and partition columns.
        ``file_filter`` selects the files to read. Lines of ``max_line_bytes`` or more are skipped without buffering.
        """
        text_df = self._scan(line_sep, max_line_bytes)
        lines_df = (
            text_df if file_filter is None else text_df.filter(file_filter)
        ).selectExpr(
            f"concat(binary(value), X'{line_sep.encode().hex()}') AS {LINE}",
            f"{_FILE_ID} AS {FILE}",
            f"_metadata.file_block_start AS {START}",
            f"_metadata.file_size AS {SIZE}",
            f"_metadata.file_path AS {PATH}",
            *map(quoted, self.folder_columns),
        )
        # Rebind to the caller's session: a union uses its left side's session, and the optimizer drops that empty side.
        return self.spark.sql("SELECT * EXCEPT (id) FROM range(0) LIMIT 0").unionByName(
            lines_df, allowMissingColumns=True
        )

    def has_larger_than(self, n_bytes: int) -> bool:
        """Return whether any file matches ``file_size_filter``. Uses the total size or query plan, so no job runs."""
        if self._n_bytes <= n_bytes and not any(
            re.search(_COMPRESSED, uri) for uri in self._uris
        ):
            return False
        return (
            self._scan("\n")
            .filter(file_size_filter(n_bytes))
            ._jdf.queryExecution()
            .toRdd()
            .getNumPartitions()
            > 0
        )

    def sizes(self, file_filter: Column) -> DataFrame:
        """Return ``FILE`` and ``SIZE`` for the files matching ``file_filter`` without opening them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .options(**self._options)
            .load(self._uri)
        )
        return files_df.filter(file_filter).selectExpr(
            f"{_FILE_ID} AS {FILE}", f"_metadata.file_size AS {SIZE}"
        )

    def heads(self) -> Iterator[Callable[[int], bytes]]:
        """Return one callable per file that reads the first n bytes of its text."""
        return (
            partial(filesystem.read_head, self.spark, uri, access=self._options)
            for uri in self._uris
        )

    def _scan(self, line_sep: str, max_line_bytes: int | None = None) -> DataFrame:
        if (line_sep, max_line_bytes) not in self._scans:
            limit_options = (
                {"mapreduce.input.linerecordreader.line.maxlength": max_line_bytes}
                if max_line_bytes
                else {}
            )
            reader = self._session.read.options(
                **self._options, **limit_options, lineSep=line_sep
            )
            self._scans[line_sep, max_line_bytes] = reader.load(
                self._uri, "text", self._schema
            )
        return self._scans[line_sep, max_line_bytes]

    def _even_share(self) -> int:
        total_bytes = self._n_bytes + self.n_files * get_open_cost_bytes(self.spark)
        return total_bytes // self.spark.sparkContext.defaultParallelism
