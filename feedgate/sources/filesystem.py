"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read, with the same configuration.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-zA-Z][a-zA-Z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)",
    re.DOTALL,
)
_GLOB_ALTERNATIVES = re.compile(r"\{([^{}]*)\}")
_PATH_CLASS = "org.apache.hadoop.fs.Path"
_SCHEME_ALIASES = {"s3": "s3a", "s3n": "s3a"}


def get_scheme(uri: str) -> str | None:
    """Return the lowercase scheme of ``uri``, or None if it has none."""
    match = _URI.fullmatch(uri)
    return match["scheme"].lower() if match else None


def join_uri(base_uri: str, *segments: str) -> str:
    """Append path segments to ``base_uri``."""
    return "/".join([base_uri.rstrip("/"), *segments])


def open_path(spark: SparkSession, uri: str, access: Mapping[str, str] | None = None):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``."""
    path = getattr(spark._jvm, _PATH_CLASS)(uri)
    return path.getFileSystem(_hadoop_configuration(spark, access)), path


def _hadoop_configuration(spark: SparkSession, access: Mapping[str, str] | None):
    configuration = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in (access or {}).items():
        configuration.set(name, str(value))
    return configuration


class Store:
    """A reusable handle to the file system for ``uri``. A ``uri`` without a scheme is fully qualified."""

    def __init__(
        self, spark: SparkSession, uri: str, access: Mapping[str, str] | None = None
    ):
        self._path = getattr(spark._jvm, _PATH_CLASS)
        self._system, path = open_path(spark, uri, access)
        self.uri = self._system.makeQualified(path).toString()

    def parent_and_name(self) -> tuple[str | None, str]:
        """Return the parent directory of ``uri`` (None for a root) and its base name."""
        path = self._path(self.uri)
        return None if path.isRoot() else path.getParent().toString(), path.getName()

    def allows_sibling(self) -> bool:
        """Return whether a directory can be created next to ``uri``. Mount points or permissions may prevent it."""
        parent, _ = self.parent_and_name()
        try:
            probe = parent and self._path(parent, f".probe-{uuid.uuid4().hex}")
            return (
                bool(parent)
                and self._system.mkdirs(probe)
                and self._system.delete(probe, False)
            )
        except Py4JJavaError:
            return False

    def is_forbidden(self, uri: str) -> bool:
        """Return whether an existence check on ``uri`` is denied, e.g. when permissions are scoped to a prefix."""
        try:
            self.exists(uri)
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in (
                "AccessDeniedException",
                "AccessControlException",
            ):
                return True
            raise
        return False

    def exists(self, uri: str) -> bool:
        return self._system.exists(self._path(uri))

    def is_folder(self, uri: str) -> bool:
        return self._system.getFileStatus(self._path(uri)).isDirectory()

    def size(self, uri: str) -> int:
        """Return the total size in bytes of all files at or under ``uri``."""
        return (
            self._system.getContentSummary(self._path(uri)).getLength()
            if self.exists(uri)
            else 0
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def n_entries(self, folder: str) -> int:
        return len(self._system.listStatus(self._path(folder)))

    def last_number(self, folder: str) -> int:
        """Return the highest sequential entry number (1, 2, 3, ...) in ``folder``, or 0 if there is none.

        Uses exponential search to avoid listing the directory.
        """
        low, high = 0, 1
        while self.exists(join_uri(folder, str(high))):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.exists(join_uri(folder, str(mid))) else (low, mid)
            )
        return low

    def make_folder(self, uri: str) -> None:
        if not self.exists(uri) and not self._system.mkdirs(self._path(uri)):
            raise OSError(f"Could not make the folder {uri}")

    @contextmanager
    def new_folder(self, uri: str) -> Iterator[str]:
        """Create a directory and any missing parents, and clean them up if the ``with`` block raises."""
        new_dirs, path = [], self._path(uri)
        while not self._system.exists(path):
            new_dirs.append(path)
            path = path.getParent()
        if not new_dirs:
            raise FileExistsError(uri)
        self.make_folder(uri)
        try:
            yield uri
        except Exception:
            self._system.delete(new_dirs[0], True)
            for parent in new_dirs[1:]:
                if not len(self._system.listStatus(parent)):
                    self._system.delete(parent, False)
            raise

    @contextmanager
    def marker(self, uri: str) -> Iterator[None]:
        """Create a marker file, failing if it exists, and delete it only if the ``with`` block succeeds."""
        path, token = self._path(uri), uuid.uuid4().hex
        with closing(self._system.create(path, False)) as stream:
            stream.write(bytearray(token.encode()))
        yield
        if not self.exists(uri) or self.read_text(uri) != token:
            raise OSError(f"Another run has taken over the marker {uri}")
        if not self._system.delete(path, False):
            raise OSError(f"Could not remove the marker {uri}")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, uri: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(uri))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, uri: str, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self._system.create(self._path(uri), True)) as stream:
            stream.write(bytearray(content))


def exists(
    spark: SparkSession, uri: str, access: Mapping[str, str] | None = None
) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    return Store(spark, uri, access).exists(uri)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    return Store(spark, folder).names(folder)


def last_number(spark: SparkSession, folder: str) -> int:
    """Return the highest sequential entry number (1, 2, 3, ...) in ``folder``, or 0 if there is none."""
    return Store(spark, folder).last_number(folder)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    Store(spark, source).rename(source, target)


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small UTF-8 file, such as a job spec."""
    return Store(spark, uri).read_text(uri)


def read_head(
    spark: SparkSession, input_file: str, n_bytes: int, access: Mapping[str, str]
) -> bytes:
    """Read the first ``n_bytes`` of a file from ``DataFrame.inputFiles``, decompressing it as Spark would."""
    path = getattr(spark._jvm, _PATH_CLASS)(
        getattr(spark._jvm, "java.net.URI")(input_file)
    )
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    with closing(
        codec_streams.createInputStream(_hadoop_configuration(spark, access), path)
    ) as stream:
        return bytes(stream.readNBytes(n_bytes))


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    Store(spark, uri).write_bytes(uri, content)


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file."""
    write_bytes(spark, uri, b"")


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` with a scheme, resolving bare paths against the session's default file system."""
    if get_scheme(uri):
        return uri
    fs, path = open_path(spark, uri)
    return fs.makeQualified(path).toString()


def _normalize_location(spark: SparkSession, uri: str) -> list[str]:
    """Return the canonical scheme, authority and path segments of ``uri``, so equivalent URIs compare equal."""
    match = _URI.fullmatch(qualify_uri(spark, uri))
    scheme = match["scheme"].lower()
    path = (
        os.path.realpath(match["path"])
        if scheme == "file"
        else os.path.normpath(match["path"] or "/")
    )
    return [
        _SCHEME_ALIASES.get(scheme, scheme),
        match["authority"] or "",
        *filter(None, path.split("/")),
    ]


def overlaps(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether ``folder`` equals, contains or is inside any location the path or glob ``pattern`` can match."""
    if match := _GLOB_ALTERNATIVES.search(pattern):
        prefix = pattern[: match.start()]
        suffix = pattern[match.end() :]
        return any(
            overlaps(spark, folder, prefix + alternative + suffix)
            for alternative in match[1].split(",")
        )
    segment_pairs = zip(
        _normalize_location(spark, folder), _normalize_location(spark, pattern)
    )
    return all(
        segment == glob or fnmatchcase(segment, glob) for segment, glob in segment_pairs
    )
