"""Parse JSON load descriptions, so a new feed can be added with a config file and no code.

::

    {
      "name": "contacts",
      "source": {"connector": "s3", "details": {
        "filetype": "csv", "bucket": "landing.example", "path": "contacts/", "filename": "*.csv",
        "access_key": "${SOURCE_KEY}", "secret_key": "${SOURCE_SECRET}"}},
      "rules": [
        {"kind": "not_empty", "column": "first_name", "policy": "stop"},
        {"kind": "forbid", "column": "city", "pattern": "#"}],
      "transforms": [
        {"kind": "cast", "type": "string", "columns": ["city"]},
        {"kind": "concat", "name": "FULLNAME", "columns": ["first_name", "last_name"]}],
      "destination": {"connector": "file", "mode": "overwrite", "details": {
        "filetype": "parquet", "path": "hdfs:///curated/contacts"}},
      "rejects": {"connector": "file", "details": {"path": "hdfs:///rejects/contacts", "max_share": 0.001}},
      "audit": {"connector": "file", "details": {"path": "hdfs:///audit/contacts"}}
    }

Supported connectors are ``s3``, ``file`` (any Hadoop path) and ``jdbc``. In endpoints, ``${NAME}`` is resolved from
the caller's variables or the environment, which keeps secrets out of the file. A destination's
``pathpattern`` names a subdirectory of its path. Multiple destinations all receive the same rows, and multiple file
sources are read as one table. Unknown settings are rejected to catch typos.
"""

from __future__ import annotations

import json
import os
import re
from collections import ChainMap
from collections.abc import Collection, Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from feedgate.errors import InvalidLoad
from feedgate.operators.rules import SKIP, STOP, Forbid, NotEmpty, Rule
from feedgate.operators.transforms import Cast, Concat, Transform
from feedgate.plans.audit import AuditLog
from feedgate.plans.load import Load, LoadResult, Source, Target, run_load
from feedgate.plans.rejects import Rejects
from feedgate.sources import filesystem
from feedgate.sources.databases import Database, DatabaseSource, DatabaseTarget
from feedgate.sources.files import (
    CombinedSource,
    FileSource,
    FileTarget,
    is_missing,
    s3_access,
)

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")
_WILDCARD = re.compile(r"[*?\[{]")
# This path pattern matches the part files Spark writes directly under the path, so it adds no subdirectory.
_PART_FILES = "part-*"

_SECTIONS = (
    "name",
    "pipeline_name",
    "source",
    "destination",
    "rules",
    "transforms",
    "audit",
    "rejects",
    "judge_by",
    "order_by",
)
_LOCATION_SETTINGS = {
    "file": ("path", "access"),
    "s3": ("bucket", "path", "access", "access_key", "secret_key", "region"),
}
_DATABASE_SETTINGS = ("user", "password", "driver", "connections", "options")
_TABLE_SETTINGS = ("keep_definition", "ledger")
_CSV_SETTINGS = (
    "header",
    "delimiter",
    "quote",
    "escape",
    "multiline",
    "infer_types",
    "keep_empty_text",
    "split_above",
    "max_record_bytes",
)
_SOURCE_SETTINGS = ("options", "schema", *_CSV_SETTINGS)
_TARGET_SETTINGS = ("options", "header", "delimiter", "compression", "partition_by")
_REJECT_LIMITS = ("max_share", "max_records")


def run_description(
    spark: SparkSession, path: str | Path, variables: Mapping[str, str] | None = None
) -> LoadResult:
    """Run the load defined in a JSON file."""
    return run_load(spark, read_description(spark, path, variables))


def read_description(
    spark: SparkSession, path: str | Path, variables: Mapping[str, str] | None = None
) -> Load:
    """Read a ``Load`` from a JSON file on the local filesystem or any storage Spark can access."""
    path = str(path)
    uri = path if filesystem.get_scheme(path) else f"file:{os.path.abspath(path)}"
    if not filesystem.exists(spark, uri):
        raise InvalidLoad(f"{path} does not exist")
    try:
        description = json.loads(filesystem.read_text(spark, uri))
    except json.JSONDecodeError as error:
        raise InvalidLoad(f"{path} is not valid JSON: {error}") from error
    return parse_description(description, variables)


def parse_description(
    description: Mapping, variables: Mapping[str, str] | None = None
) -> Load:
    """Build a ``Load`` from parsed JSON, raising ``InvalidLoad`` on the first validation error."""
    _reject_unknown_settings(_require_object(description, "The description"), _SECTIONS)
    substitutions = ChainMap(dict(variables or {}), os.environ)
    audit = description.get("audit")
    rejects = description.get("rejects")
    primary_target, *extra_targets = [
        _target(_substitute_variables(entry, substitutions))
        for entry in _normalize_destinations(description.get("destination"))
    ]
    return Load(
        name=description.get("name") or description.get("pipeline_name") or "load",
        source=_parse_sources(description.get("source"), substitutions),
        target=primary_target,
        rules=tuple(_parse_rule(entry) for entry in _get_list(description, "rules")),
        transforms=tuple(
            _parse_transform(entry) for entry in _get_list(description, "transforms")
        ),
        audit=(
            None
            if audit is None
            else _parse_audit_log(_substitute_variables(audit, substitutions))
        ),
        judge_by=tuple(_get_list(description, "judge_by")),
        order_by=tuple(_get_list(description, "order_by")),
        also_to=tuple(extra_targets),
        rejects=(
            None
            if rejects is None
            else _parse_rejects(_substitute_variables(rejects, substitutions))
        ),
    )


def _normalize_destinations(destination: object) -> list:
    if destination == []:
        raise InvalidLoad("A load needs a destination")
    return destination if isinstance(destination, list) else [destination]


def _parse_sources(source: object, variables: Mapping[str, str]) -> Source:
    if isinstance(source, list):
        return CombinedSource(
            tuple(
                _parse_source(_substitute_variables(entry, variables))
                for entry in source
            )
        )
    return _parse_source(_substitute_variables(source, variables))


def _parse_source(endpoint: object) -> Source:
    connector, details = _parse_endpoint(endpoint, "The source")
    if connector == "jdbc":
        return DatabaseSource(
            _parse_database(details, "split_by"),
            details.get("table"),
            split_by=details.get("split_by"),
        )
    uri, access = _parse_location(
        connector, details, "filetype", "filename", *_SOURCE_SETTINGS
    )
    if "filename" in details:
        uri = filesystem.join_uri(uri, _text(details, "filename"))
    return FileSource(
        uri,
        _text(details, "filetype").lower(),
        access=access,
        **_pick_settings(details, _SOURCE_SETTINGS),
    )


def _target(endpoint: object) -> Target:
    connector, details = _parse_endpoint(endpoint, "The destination", "mode")
    mode = "errorifexists" if endpoint.get("mode") is None else endpoint["mode"]
    if connector == "jdbc":
        settings = _pick_settings(details, _TABLE_SETTINGS)
        return DatabaseTarget(
            _parse_database(details, *_TABLE_SETTINGS),
            details.get("table"),
            mode=mode,
            **settings,
        )
    uri, access = _parse_location(
        connector, details, "filetype", "pathpattern", *_TARGET_SETTINGS
    )
    if details.get("pathpattern") not in (None, _PART_FILES):
        uri = filesystem.join_uri(uri, _folder_name(_text(details, "pathpattern")))
    settings = _pick_settings(details, _TARGET_SETTINGS)
    return FileTarget(
        uri, _text(details, "filetype").lower(), mode=mode, access=access, **settings
    )


def _folder_name(pattern: str) -> str:
    if _WILDCARD.search(pattern):
        raise InvalidLoad(
            f"The path pattern {pattern!r} is neither a folder name nor {_PART_FILES}"
        )
    return pattern


def _parse_audit_log(endpoint: object) -> AuditLog:
    connector, details = _parse_endpoint(endpoint, "The audit log")
    uri, access = _parse_location(connector, details, "zone")
    return AuditLog(uri, access=access, **_pick_settings(details, ("zone",)))


def _parse_rejects(endpoint: object) -> Rejects:
    connector, details = _parse_endpoint(endpoint, "The folder of rejects")
    uri, access = _parse_location(connector, details, *_REJECT_LIMITS)
    return Rejects(uri, access=access, **_pick_settings(details, _REJECT_LIMITS))


def _parse_endpoint(
    endpoint: object, label: str, *extra_settings: str
) -> tuple[str, Mapping]:
    _reject_unknown_settings(
        _require_object(endpoint, label), ("connector", "details", *extra_settings)
    )
    return _text(endpoint, "connector").lower(), _require_object(
        endpoint.get("details"), f"{label}'s details"
    )


def _parse_location(
    connector: str, details: Mapping, *extra_settings: str
) -> tuple[str, dict[str, str]]:
    if connector not in _LOCATION_SETTINGS:
        raise InvalidLoad(f"Unknown connector {connector!r} for files; use s3 or file")
    _reject_unknown_settings(details, (*_LOCATION_SETTINGS[connector], *extra_settings))
    access = dict(_require_object(details.get("access", {}), "access"))
    if connector == "file":
        return _text(details, "path"), access
    if "access_key" in details or "secret_key" in details:
        access |= s3_access(
            _text(details, "access_key"),
            _text(details, "secret_key"),
            details.get("region"),
        )
    return (
        f"s3a://{_text(details, 'bucket')}/{_text(details, 'path').lstrip('/')}",
        access,
    )


def _parse_database(details: Mapping, *extra_settings: str) -> Database:
    _reject_unknown_settings(
        details, ("url", "table", *_DATABASE_SETTINGS, *extra_settings)
    )
    return Database(details.get("url"), **_pick_settings(details, _DATABASE_SETTINGS))


def _parse_rule(entry: object) -> Rule:
    kind = _require_object(entry, "A rule").get("kind")
    if kind == "not_empty":
        _reject_unknown_settings(entry, ("kind", "column", "policy", "cap"))
        return NotEmpty(
            _text(entry, "column"), entry.get("policy", SKIP), entry.get("cap")
        )
    if kind == "forbid":
        _reject_unknown_settings(entry, ("kind", "column", "policy", "pattern"))
        if entry.get("policy", STOP) != STOP:
            raise InvalidLoad(f"A forbid rule always has the policy {STOP}")
        return Forbid(_text(entry, "column"), entry.get("pattern"))
    raise InvalidLoad(f"Unknown rule kind {kind!r}; use not_empty or forbid")


def _parse_transform(entry: object) -> Transform:
    kind = _require_object(entry, "A transform").get("kind")
    if kind not in ("cast", "concat"):
        raise InvalidLoad(f"Unknown transform kind {kind!r}; use cast or concat")
    _reject_unknown_settings(
        entry, ("kind", "columns", "type" if kind == "cast" else "name")
    )
    columns = tuple(_get_list(entry, "columns"))
    if not columns:
        raise InvalidLoad(f"A {kind} transform needs columns")
    return (
        Cast(columns, entry.get("type", "string"))
        if kind == "cast"
        else Concat(_text(entry, "name"), columns)
    )


def _reject_unknown_settings(entry: Mapping, allowed: Collection[str]) -> None:
    if unknown := sorted(set(entry) - set(allowed)):
        raise InvalidLoad(
            f"Unknown settings {', '.join(unknown)}; use {', '.join(allowed)}"
        )


def _substitute_variables(value: object, variables: Mapping[str, str]) -> object:
    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in variables:
            raise InvalidLoad(f"No value for {placeholder[0]}")
        return str(variables[placeholder[1]])

    if isinstance(value, Mapping):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    return (
        _PLACEHOLDER.sub(resolve_placeholder, value)
        if isinstance(value, str)
        else value
    )


def _pick_settings(details: Mapping, names: tuple[str, ...]) -> dict:
    return {name: details[name] for name in names if details.get(name) is not None}


def _require_object(value: object, label: str) -> Mapping:
    if not isinstance(value, Mapping):
        raise InvalidLoad(f"{label} must be a JSON object")
    return value


def _get_list(entry: Mapping, name: str) -> list:
    value = entry.get(name, [])
    if not isinstance(value, list):
        raise InvalidLoad(f"{name} must be a list")
    return value


def _text(entry: Mapping, name: str) -> str:
    if is_missing(entry.get(name)):
        raise InvalidLoad(f"The setting {name} is missing")
    return entry[name]
