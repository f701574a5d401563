"""Quoting for column names taken from file headers, which may contain dots, spaces or backticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column whose literal name is ``name``."""
    return F.col(quoted(name))
