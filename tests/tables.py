"""Write small test tables without Spark."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedgate.session import MIN_SLICE_ROWS_SETTING
from feedgate.sources.tables import CONTACT_FIELDS, TYPED_FIELDS

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "4",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_CONTACT = {"contact_id": _ID, **dict.fromkeys(CONTACT_FIELDS, _TEXT)}
_COLUMNS = {
    "contacts": _CONTACT,
    "contact_rows": {
        "delivery_id": _ID,
        "line_no": _INT,
        "feed_id": _ID,
        "received_at": _TIME,
        **_CONTACT,
        **dict.fromkeys(TYPED_FIELDS, _TEXT),
        "changed_at": _TIME,
    },
    "deliveries": {
        "delivery_id": _ID,
        "feed_id": _ID,
        "file_name": _TEXT,
        "landed_at": _TIME,
        "declared_rows": _ID,
    },
    "feed_specs": {"feed_id": _ID, "rule_set": _TEXT, "schedule": _TEXT, "spec": _TEXT},
    "check_rules": {
        "rule_id": _ID,
        **dict.fromkeys(
            ("rule_set", "kind", "column_name", "pattern", "policy"), _TEXT
        ),
    },
    "csv_lines": {"file_id": _ID, "line_no": _INT, "line": _TEXT},
    "json_lines": {"file_id": _ID, "line_no": _INT, "line": _TEXT},
    "audit_lines": {"log_id": _ID, "line_no": _INT, "line": _TEXT},
    "audit_records": {
        "run_id": _ID,
        "seq": _INT,
        "feed_id": _ID,
        "logged_at": _TIME,
        "log_level": _TEXT,
        "log_message": _TEXT,
    },
    "pair_reviews": {
        "pair_id": _ID,
        "left_id": _ID,
        "right_id": _ID,
        "fold": _TEXT,
        "same_person": pa.bool_(),
    },
    "company_records": {
        "record_id": _ID,
        "company_name": _TEXT,
        "employees": _INT,
        "revenue": pa.decimal128(14, 2),
        "rating": pa.float64(),
        "active": pa.bool_(),
        "founded": pa.date32(),
        "updated_at": _TIME,
        "tags": pa.list_(_TEXT),
        "office": pa.struct(dict.fromkeys(("address", "city", "zip"), _TEXT)),
        "people": pa.list_(
            pa.struct(dict.fromkeys(("first_name", "last_name"), _TEXT))
        ),
    },
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "lineitem": {
        **dict.fromkeys(("l_orderkey", "l_partkey", "l_suppkey"), _ID),
        "l_linenumber": _INT,
        **dict.fromkeys(
            ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), pa.float64()
        ),
        **dict.fromkeys(("l_returnflag", "l_linestatus"), _TEXT),
        "l_shipdate": _TIME,
    },
}


def write_tables(directory: Path, **rows_by_table: list[dict]) -> str:
    """Write every table to ``directory`` as Parquet. Omitted tables are empty and omitted columns are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name in _COLUMNS:
        write_table(
            directory / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(directory)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_COLUMNS[table_name])), path)


def make_line(delivery_id: int, line_no: int, **overrides) -> dict:
    """Build a delivery row by applying ``overrides`` to defaults that pass every validation rule."""
    defaults = {
        "feed_id": 1,
        "received_at": datetime(2024, 2, 20),
        "first_name": "Ada",
        "last_name": "Stone",
    }
    return {"delivery_id": delivery_id, "line_no": line_no, **defaults, **overrides}


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
