"""Give Python tasks access to a directory using the session's Hadoop configuration.

Spark cannot read or write byte ranges of a file, and Python workers cannot call Hadoop. The driver therefore resolves
mounts to the underlying filesystem and passes its credentials and endpoints to the matching Arrow connector. These
are sent to the executors with the task, just like Spark's own Hadoop configuration.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from feedgate.sources.filesystem import join_uri, open_path, qualify_uri, get_scheme

_URI_PATTERN = re.compile(r"[^:]+:(?://([^/]*))?(.*)", re.DOTALL)
# Maps Arrow option names to Hadoop S3A config key suffixes.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


@dataclass(frozen=True)
class TaskFolder:
    """A directory ``path`` on the Arrow filesystem named by ``connector``."""

    connector: str
    path: str
    settings: Mapping[str, object] = field(default_factory=dict, repr=False)

    def connect(self) -> fs.FileSystem:
        options = {
            name: value for name, value in self.settings.items() if value is not None
        }
        return getattr(fs, self.connector)(**options)


def resolve_task_folder(spark: SparkSession, uri: str) -> TaskFolder:
    """Resolve ``uri``, which need not exist yet, to a ``TaskFolder`` that executors can open.

    Local paths, S3, Azure and GCS use native Arrow connectors. S3 and Azure fall back to the executor's machine
    identity if the session has no credentials; GCS always uses it. Other filesystems go through Hadoop's ``libhdfs``.
    """
    uri = _resolve_mounts(spark, qualify_uri(spark, uri))
    scheme, (authority, path) = get_scheme(uri), _URI_PATTERN.fullmatch(uri).groups("")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(*names: str) -> str | None:
        return next(filter(None, map(hadoop_conf.getTrimmed, names)), None)

    if scheme == "file":
        return TaskFolder("LocalFileSystem", path)
    if scheme in ("s3", "s3a", "s3n"):
        return TaskFolder(
            "S3FileSystem", authority + path, _s3_settings(authority, get_setting)
        )
    if scheme in ("wasb", "wasbs", "abfs", "abfss"):
        container, _, host = authority.partition("@")
        return TaskFolder(
            "AzureFileSystem",
            container + path,
            _azure_settings(container, host, get_setting),
        )
    if scheme == "gs":
        return TaskFolder("GcsFileSystem", authority + path)
    address = urlsplit(f"//{authority}")
    extra_conf = dict(hadoop_conf.getValByRegex(r"^(?:fs|dfs|hadoop\.security)\."))
    host = f"{scheme}://{authority.removesuffix(f':{address.port}')}"
    return TaskFolder(
        "HadoopFileSystem",
        path,
        {"host": host, "port": address.port or 0, "extra_conf": extra_conf},
    )


def _resolve_mounts(spark: SparkSession, uri: str) -> str:
    """Resolve ViewFS mounts. Hadoop only resolves existing paths, so missing segments are appended afterwards."""
    if get_scheme(uri) != "viewfs":
        return uri
    (hadoop_fs, path), missing_segments = open_path(spark, uri), []
    while not hadoop_fs.exists(path):
        path, missing_segments = path.getParent(), [path.getName(), *missing_segments]
    return join_uri(hadoop_fs.resolvePath(path).toString(), *missing_segments)


def _s3_settings(
    bucket: str, get_setting: Callable[..., str | None]
) -> dict[str, str | None]:
    def get_bucket_setting(name: str) -> str | None:
        return get_setting(f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")

    scheme = (
        "http" if get_bucket_setting("connection.ssl.enabled") == "false" else "https"
    )
    return {
        "scheme": scheme,
        **{
            arrow_key: get_bucket_setting(s3a_key)
            for arrow_key, s3a_key in _S3_SETTINGS.items()
        },
    }


def _azure_settings(
    container: str, host: str, get_setting: Callable[..., str | None]
) -> dict[str, str | None]:
    account_key = get_setting(f"fs.azure.account.key.{host}", "fs.azure.account.key")
    token = get_setting(
        f"fs.azure.sas.{container}.{host}",
        f"fs.azure.sas.fixed.token.{host}",
        "fs.azure.sas.fixed.token",
    )
    sas_token = f"?{token.removeprefix('?')}" if token and not account_key else None
    return {
        "account_name": host.partition(".")[0],
        "account_key": account_key,
        "sas_token": sas_token,
    }
