"""Compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register each Parquet table in ``data_dir`` as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def diff_against_sql(
    actual_df: DataFrame, sql: str, data_dir: str | Path
) -> str | None:
    """Describe any schema or row mismatch with the SQL result, counting duplicates. Return None if they match."""
    with connect(data_dir) as connection:
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        connection.register("actual", actual_df.toArrow())
        expected_schema, actual_schema = (
            [column[:2] for column in connection.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("expected", "actual")
        )
        if actual_schema != expected_schema:
            return f"columns {actual_schema}, expected {expected_schema}"
        # Round doubles because summation order affects their last digits.
        columns = ", ".join(
            f'round("{name}", 7)' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in expected_schema
        )
        missing, extra = (
            connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} ORDER BY ALL"
            ).fetchall()
            for left, right in (("expected", "actual"), ("actual", "expected"))
        )
    if missing or extra:
        return f"{len(missing)} rows missing, such as {missing[:3]}; {len(extra)} extra, such as {extra[:3]}"
    return None


@contextmanager
def checked_side_by_side(
    names: Iterable[str], check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` for each name concurrently. Spark is mostly idle on small tables, so this is much faster."""
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
