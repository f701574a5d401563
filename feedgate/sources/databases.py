"""JDBC sources and targets for database tables, each with its own credentials."""

from __future__ import annotations

import re
import uuid
import warnings
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from feedgate.errors import IncompleteWrite, InvalidLoad, NoEarlierVersion, TargetExists
from feedgate.sources.connections import (
    Connection,
    split_qualified_name,
    unquote_identifier,
)
from feedgate.sources.files import MODES, is_missing, get_secret_values
from feedgate.sources.ledger import LedgerEntry, Ledger
from feedgate.sources.scratch import Snapshot, snapshot
from feedgate.sources.table_splits import build_range_predicates

_FETCH_SIZE = "10000"
_MAX_WRITE_ATTEMPTS = 3
# Databases truncate longer identifiers, which could cause name collisions.
_MAX_STEM_LENGTH = 30


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks use the database concurrently."""

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if is_missing(self.url) or not self.url.startswith("jdbc:"):
            raise InvalidLoad("A database endpoint needs a JDBC url")

    def settings(self, **overrides: object) -> dict[str, object]:
        """Return the options for Spark's JDBC reader and writer."""
        configured = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.driver,
        }
        defaults = {"fetchsize": _FETCH_SIZE, "batchsize": _FETCH_SIZE}
        return {
            **defaults,
            **{name: value for name, value in configured.items() if value},
            **self.options,
            **overrides,
        }


@dataclass(frozen=True)
class _Table:
    database: Database
    table: str
    split_by: str | Sequence[str] | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        if is_missing(self.table):
            raise InvalidLoad("A database endpoint needs a table")

    @property
    def secrets(self) -> list[str]:
        """Values to redact from logs. Includes the URL, which may contain credentials."""
        database = self.database
        return [
            *filter(None, (database.url, database.user, database.password)),
            *get_secret_values(database.options),
        ]

    def describe(self) -> str:
        return f"database table {self.table}"

    def is_same_table(self, other: _Table) -> bool:
        return self._identity() == other._identity()

    def _identity(self) -> tuple[str, str]:
        base_url = self.database.url.split("?")[0]
        if base_url.startswith("jdbc:derby"):
            base_url = base_url.split(";")[0]
        return base_url, self.table.replace('"', "").lower()

    def connect(self, spark: SparkSession) -> Connection:
        return Connection(spark, self.database.settings(dbtable=self.table))

    def _read(self, spark: SparkSession) -> DataFrame:
        split_by = (
            [self.split_by]
            if isinstance(self.split_by, str)
            else list(self.split_by or ())
        )
        with self.connect(spark) as connection:
            predicates = build_range_predicates(
                connection, self.table, split_by, self.database.connections
            )
        settings = {
            name: str(value) for name, value in self.database.settings().items()
        }
        return spark.read.jdbc(
            settings.pop("url"),
            self.table,
            predicates=predicates or None,
            properties=settings,
        )


@dataclass(frozen=True)
class DatabaseSource(_Table):
    """A source that reads a full table using the schema declared by the database.

    The table is read in parallel, in range partitions of equal row counts. ``split_by`` names one or more sortable
    partition columns of any type; it defaults to the primary key, or else the columns most likely to be distinct.
    """

    can_change_while_read = True

    @property
    def parts(self) -> tuple[DatabaseSource, ...]:
        return (self,)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark)


@dataclass(frozen=True)
class DatabaseTarget(_Table):
    """A target table. By default it must not already exist.

    Tasks write to a staging table in the same schema, which is published in one transaction once complete. An
    overwrite renames it into place and keeps the old table for ``roll_back``. With ``keep_definition`` or Spark's
    ``truncate`` option, the rows are copied into the emptied table instead, preserving its keys, indexes, grants and
    views; no backup is kept in that case.

    ``ledger`` names a table that records each run. Retries with the same run ID are then idempotent, and a run can
    be rolled back by its ID. All loads of a table must use the same ledger and table name.
    """

    mode: str = field(default="errorifexists", kw_only=True)
    keep_definition: bool = field(default=False, kw_only=True)
    ledger: str | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.mode not in MODES:
            raise InvalidLoad(
                f"Unknown mode {self.mode!r}; use one of {', '.join(MODES)}"
            )
        if self.ledger is not None and self.is_same_table(
            _Table(self.database, self.ledger)
        ):
            raise InvalidLoad("The ledger must be a table of its own")

    @property
    def previous_table(self) -> str:
        """Name of the backup table that holds the replaced version until the next overwrite."""
        name = split_qualified_name(self.table)[-1]
        normalized_name = name.lower() if name == unquote_identifier(name) else name
        return self._table_beside(
            f"previous_{zlib.crc32(normalized_name.encode()):08x}"
        )

    def exists(self, spark: SparkSession) -> bool:
        with self.connect(spark) as connection:
            return connection.has_table(self.table)

    def write(self, data: DataFrame | Snapshot, run_id: str | None = None) -> int:
        """Write ``data`` and return the row count. Either every row is written exactly once or the table is unchanged.

        Tasks commit independently, so losing an executor just after its commit duplicates that task's rows in the
        staging table. A row count check detects this, and the staging table is rewritten. Its name includes a prefix
        of ``run_id``, so that a table orphaned by a killed driver can be traced. If ``run_id`` is already in the
        ledger, nothing is written and the earlier attempt's row count is returned.
        """
        df = data.rows if isinstance(data, Snapshot) else data
        spark = df.sparkSession
        self._refuse_nested_columns(df.schema)
        if self.ledger:
            with self.connect(spark) as connection:
                if existing_entry := self._entry_of(connection, run_id):
                    return existing_entry.n_rows
        materialized = snapshot(data)
        staging_table = self._table_beside(
            f"staging_{(run_id or '')[:8]}{uuid.uuid4().hex[:8]}"
        )
        is_renamed = False
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._send(materialized.rows, staging_table)
                with self.connect(spark) as connection:
                    if connection.count(staging_table) == materialized.n_rows:
                        is_renamed = self._publish(
                            connection, staging_table, materialized, run_id
                        )
                        return materialized.n_rows
            raise IncompleteWrite(
                f"{self.describe()} could not be given exactly the {materialized.n_rows} rows sent to it"
            )
        finally:
            if not is_renamed:
                self._discard(spark, staging_table)

    def roll_back(self, spark: SparkSession, run_id: str | None = None) -> bool:
        """Restore the table that the latest overwrite replaced, and return whether the target changed.

        The rows from that overwrite are dropped. With a ledger, the rollback is rejected if later runs have appended
        rows, and ``run_id`` can identify the overwrite to make the call idempotent.
        """
        if run_id is not None and not self.ledger:
            raise InvalidLoad(
                f"{self.describe()} has no ledger of its runs; roll it back without a run id"
            )
        discarded_table = self._table_beside(f"undone_{uuid.uuid4().hex[:8]}")
        with self.connect(spark) as connection:
            ledger_statements = (
                [self._ledger(connection).undoing(run_id)] if self.ledger else []
            )
            if None in ledger_statements:
                return False
            if not connection.has_table(self.previous_table):
                raise NoEarlierVersion(
                    f"No earlier version of {self.describe()} is stored"
                )
            renames = (
                [(self.table, discarded_table)]
                if connection.has_table(self.table)
                else []
            )
            connection.rename(
                *renames, (self.previous_table, self.table), then=ledger_statements
            )
        self._discard(spark, discarded_table)
        return True

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the current contents of the target. ``schema`` is ignored because the database provides it."""
        return self._read(spark)

    def _ledger(self, connection: Connection) -> Ledger:
        return Ledger(connection, self.ledger, self._identity()[1])

    def _entry_of(
        self, connection: Connection, run_id: str | None
    ) -> LedgerEntry | None:
        return (
            self._ledger(connection).latest(run_id) if self.ledger and run_id else None
        )

    def _publish(
        self,
        connection: Connection,
        staging_table: str,
        staged: Snapshot,
        run_id: str | None,
    ) -> bool:
        """Publish the staged rows, and return whether the staging table was renamed to the target."""
        truncate = str(self.database.options.get("truncate")).lower() == "true"
        is_new = not connection.has_table(self.table)
        should_swap = (
            not is_new
            and self.mode == "overwrite"
            and not (self.keep_definition or truncate)
        )
        ledger_statements = (
            [
                self._ledger(connection).noting(
                    run_id or staging_table, staged.n_rows, should_swap
                )
            ]
            if self.ledger
            else []
        )
        # The entry's sequence number is assigned first, so another attempt of this run is seen here or conflicts on it.
        if self._entry_of(connection, run_id):
            return False
        if is_new:
            connection.rename((staging_table, self.table), then=ledger_statements)
        elif self.mode == "errorifexists":
            raise TargetExists(f"The target exists: {self.describe()}")
        elif should_swap:
            self._swap_in(connection, staging_table, ledger_statements)
        else:
            self._copy_in(
                connection, staging_table, staged.rows.columns, ledger_statements
            )
        return is_new or should_swap

    def _swap_in(
        self,
        connection: Connection,
        staging_table: str,
        ledger_statements: Sequence[str],
    ) -> None:
        connection.drop(self.previous_table)
        try:
            connection.rename(
                (self.table, self.previous_table),
                (staging_table, self.table),
                then=ledger_statements,
            )
        except Exception:
            # Some databases auto-commit each rename.
            if not connection.has_table(self.table):
                connection.rename((self.previous_table, self.table))
            raise

    def _copy_in(
        self,
        connection: Connection,
        staging_table: str,
        columns: list[str],
        ledger_statements: Sequence[str],
    ) -> None:
        target_columns = {
            column.name.lower(): column.name
            for column in connection.columns(self.table)
        }
        if unknown_columns := [
            name for name in columns if name.lower() not in target_columns
        ]:
            raise InvalidLoad(
                f"{self.describe()} has no column {', '.join(unknown_columns)}"
            )
        insert_columns = ", ".join(
            connection.identifier(target_columns[name.lower()]) for name in columns
        )
        select_columns = ", ".join(map(connection.identifier, columns))
        if self.mode == "overwrite":
            connection.drop(self.previous_table)
        delete_statements = (
            [f"DELETE FROM {self.table}"] if self.mode == "overwrite" else []
        )
        insert_statement = f"INSERT INTO {self.table} ({insert_columns}) SELECT {select_columns} FROM {staging_table}"
        connection.execute_together(
            [*delete_statements, insert_statement, *ledger_statements]
        )

    def _discard(self, spark: SparkSession, table: str) -> None:
        """Drop a working table. Only warn on failure, or the caller would retry the write and append duplicate rows."""
        try:
            with self.connect(spark) as connection:
                connection.drop(table)
        except Exception:
            warnings.warn(
                f"The working table {table} could not be dropped", stacklevel=3
            )

    def _table_beside(self, suffix: str) -> str:
        *schema, name = split_qualified_name(self.table)
        sanitized_name = re.sub(
            r"\W|^(?=[\d_])",
            "t",
            f"{unquote_identifier(name)[:_MAX_STEM_LENGTH]}_{suffix}",
            flags=re.ASCII,
        )
        return ".".join([*schema, sanitized_name])

    def _refuse_nested_columns(self, schema: StructType) -> None:
        supports_arrays = self.database.url.startswith("jdbc:postgresql")
        unsupported_types = (
            (StructType, MapType)
            if supports_arrays
            else (StructType, MapType, ArrayType)
        )
        if nested_columns := [
            column.name
            for column in schema
            if isinstance(column.dataType, unsupported_types)
        ]:
            raise InvalidLoad(
                f"{self.describe()} cannot hold the nested columns {', '.join(nested_columns)}"
            )

    def _send(self, df: DataFrame, staging_table: str) -> None:
        options = self.database.settings(
            dbtable=staging_table, numPartitions=self.database.connections
        )
        df.write.format("jdbc").options(**options).mode("overwrite").save()
