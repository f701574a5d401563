"""A driver-side JDBC connection for statements that Spark's reader and writer cannot execute.

It is used for table renames and small queries, never for bulk data, and shares the tasks' connection settings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_NAME_PART = re.compile(r'"[^"]*"|`[^`]*`|\[[^\]]*\]|[^.]+')
# SQLSTATE codes that databases return when a table does not exist.
_TABLE_NOT_FOUND_STATES = (
    "42X05",
    "42Y07",
    "42P01",
    "42S02",
    "42S04",
    "42704",
    "42000",
    "S0002",
)


class TableColumn(NamedTuple):
    """Column metadata. ``type_code`` is a ``java.sql.Types`` constant."""

    name: str
    type_code: int
    is_nullable: bool


def split_qualified_name(table: str) -> list[str]:
    """Split a qualified name into its catalog, schema and table parts, where present, preserving quotes."""
    return _NAME_PART.findall(table)


def unquote_identifier(name: str) -> str:
    return name.strip('"`[]')


class Connection:
    """A JDBC connection that closes on context manager exit. ``settings`` are Spark JDBC reader options."""

    def __init__(self, spark: SparkSession, settings: Mapping[str, object]):
        jvm, url = spark._jvm, settings["url"]
        self.vendor = url.split(":")[1]
        self._dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
        scala_settings = jvm.PythonUtils.toScalaMap(
            {name: str(value) for name, value in settings.items()}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_settings)
        self._connection = self._dialect.createConnectionFactory(options).apply(-1)

    def __enter__(self) -> Connection:
        return self

    def __exit__(self, *_) -> None:
        self._connection.close()

    def identifier(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def literal(self, value: object) -> str:
        """Format a value returned by ``rows`` as a SQL literal in this database's dialect."""
        return str(self._dialect.compileValue(value))

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def rows(self, sql: str) -> list[tuple]:
        """Run a query and fetch all rows. Intended only for small result sets."""
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(sql)
            indexes = range(1, result.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result.getObject, indexes)) for _ in iter(result.next, False)
            ]

    def count(self, table: str) -> int:
        count_function = "COUNT_BIG" if self.vendor == "sqlserver" else "COUNT"
        return int(self.rows(f"SELECT {count_function}(*) FROM {table}")[0][0])

    def columns(self, table: str) -> list[TableColumn]:
        with closing(self._connection.createStatement()) as statement:
            meta = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            indexes = range(1, meta.getColumnCount() + 1)
            return [
                TableColumn(
                    meta.getColumnLabel(i),
                    meta.getColumnType(i),
                    meta.isNullable(i) > 0,
                )
                for i in indexes
            ]

    def primary_key(self, table: str) -> list[str]:
        """Return the primary key columns in key order, or an empty list if ``table`` has none or is a subquery."""
        meta = self._connection.getMetaData()
        fold_case = str.upper if meta.storesUpperCaseIdentifiers() else str
        fold_case = str.lower if meta.storesLowerCaseIdentifiers() else fold_case
        names = [
            (
                fold_case(part)
                if part == unquote_identifier(part)
                else unquote_identifier(part)
            )
            for part in split_qualified_name(table)
        ]
        if "(" in table or len(names) > 3:
            return []
        with closing(meta.getPrimaryKeys(*[None] * (3 - len(names)), *names)) as result:
            key_parts = [
                (result.getInt("KEY_SEQ"), result.getString("COLUMN_NAME"))
                for _ in iter(result.next, False)
            ]
        return list(dict.fromkeys(name for _, name in sorted(key_parts)))

    def has_table(self, table: str) -> bool:
        try:
            self.rows(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_STATES:
                return False
            raise
        return True

    def drop(self, table: str) -> None:
        if self.has_table(table):
            self.execute(f"DROP TABLE {table}")

    def rename(self, *renames: tuple[str, str], then: Sequence[str] = ()) -> None:
        """Rename tables within their schema and run the ``then`` statements, atomically where supported."""
        if self.vendor in ("mysql", "mariadb"):
            statements = [
                "RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)
            ]
        else:
            statements = [
                self._rename_statement(old, split_qualified_name(new)[-1])
                for old, new in renames
            ]
        self.execute_together([*statements, *then])

    def execute_together(self, statements: Sequence[str]) -> None:
        with self.transaction():
            for statement in statements:
                self.execute(statement)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a transaction, committing on success and rolling back on error."""
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)

    def _rename_statement(self, old: str, new: str) -> str:
        if self.vendor == "sqlserver":
            return f"EXEC sp_rename '{old}', '{unquote_identifier(new)}'"
        if self.vendor in ("derby", "db2"):
            return f"RENAME TABLE {old} TO {new}"
        return f"ALTER TABLE {old} RENAME TO {new}"
