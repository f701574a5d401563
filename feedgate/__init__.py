"""Validated loads and format conversion on Spark, with supporting reports and streaming jobs."""

from feedgate.errors import (
    DestinationsFailed,
    FeedgateError,
    IncompleteWrite,
    InvalidLoad,
    LoadStopped,
    MalformedSource,
    NoEarlierVersion,
    TargetExists,
)
from feedgate.operators.rules import Forbid, NotEmpty
from feedgate.operators.transforms import Cast, Concat
from feedgate.plans.audit import AuditLog
from feedgate.plans.description import (
    parse_description,
    read_description,
    run_description,
)
from feedgate.plans.load import Load, LoadResult, roll_back, run_load
from feedgate.plans.rejects import Rejects
from feedgate.session import get_session
from feedgate.sources.databases import Database, DatabaseSource, DatabaseTarget
from feedgate.sources.files import CombinedSource, FileSource, FileTarget, s3_access

__all__ = [
    "AuditLog",
    "Cast",
    "CombinedSource",
    "Concat",
    "Database",
    "DatabaseSource",
    "DatabaseTarget",
    "DestinationsFailed",
    "FeedgateError",
    "FileSource",
    "FileTarget",
    "Forbid",
    "IncompleteWrite",
    "InvalidLoad",
    "Load",
    "LoadResult",
    "LoadStopped",
    "MalformedSource",
    "NoEarlierVersion",
    "NotEmpty",
    "Rejects",
    "TargetExists",
    "get_session",
    "parse_description",
    "read_description",
    "roll_back",
    "run_description",
    "run_load",
    "s3_access",
]
