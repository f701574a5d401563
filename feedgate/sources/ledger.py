"""A small audit table in the target database that records which runs have written to each target table.

Each entry is committed in the same transaction as the rows it describes. A retry after a crash can therefore check
whether the run committed, and a rollback can identify the run it reverts. Entry numbers are part of the primary
key, so only one of two concurrent publishes succeeds. On databases that auto-commit renames, such as MySQL and
Oracle, these guarantees hold only for rows copied into an existing table.
"""

from __future__ import annotations

from typing import NamedTuple

from feedgate.errors import NoEarlierVersion
from feedgate.sources.connections import Connection

_COLUMNS = (
    "target_table VARCHAR(255) NOT NULL, entry_no INTEGER NOT NULL, run_id VARCHAR(128) NOT NULL, "
    "n_rows DECIMAL(19) NOT NULL, kept_previous SMALLINT NOT NULL, is_undone SMALLINT NOT NULL, "
    "PRIMARY KEY (target_table, entry_no)"
)


class LedgerEntry(NamedTuple):
    """A write that has not been rolled back. ``kept_previous`` is true if the replaced table was retained."""

    entry_no: int
    n_rows: int
    kept_previous: bool


class Ledger:
    """The write history of ``target``. The ledger ``table`` is created if missing and can be shared by many targets."""

    def __init__(self, connection: Connection, table: str, target: str):
        self._connection = connection
        self._table = table
        self._target = connection.literal(target)
        self._own = f"FROM {table} WHERE target_table = {self._target}"
        if not connection.has_table(table):
            connection.execute(f"CREATE TABLE {table} ({_COLUMNS})")

    def latest(self, run_id: str | None = None) -> LedgerEntry | None:
        """Return the latest write that has not been rolled back, optionally filtered by ``run_id``."""
        run_filter = (
            ""
            if run_id is None
            else f" AND run_id = {self._connection.literal(run_id)}"
        )
        subquery = f"SELECT MAX(entry_no) {self._own} AND is_undone = 0{run_filter}"
        rows = self._connection.rows(
            f"SELECT entry_no, n_rows, kept_previous {self._own} AND entry_no = ({subquery})"
        )
        return next(
            (
                LedgerEntry(int(entry_no), int(n_rows), bool(has_backup))
                for entry_no, n_rows, has_backup in rows
            ),
            None,
        )

    def noting(self, run_id: str, n_rows: int, has_backup: bool) -> str:
        """Build the INSERT statement that records a write, to run in the transaction that publishes it."""
        [(max_entry_no,)] = self._connection.rows(f"SELECT MAX(entry_no) {self._own}")
        values = [
            self._target,
            int(max_entry_no or 0) + 1,
            self._connection.literal(run_id),
            n_rows,
            int(has_backup),
            0,
        ]
        return f"INSERT INTO {self._table} VALUES ({', '.join(map(str, values))})"

    def undoing(self, run_id: str | None) -> str | None:
        """Build the UPDATE statement that marks the latest write as rolled back.

        Return None if ``run_id`` is given and has no active write.
        """
        entry = self.latest(run_id)
        if entry is None and run_id is not None:
            return None
        if entry != self.latest():
            raise NoEarlierVersion(
                f"Later runs have changed what run {run_id} wrote; roll those back first"
            )
        if entry is None or not entry.kept_previous:
            raise NoEarlierVersion(
                f"The latest write to {self._target} has kept no earlier table"
            )
        entry_filter = f"target_table = {self._target} AND entry_no = {entry.entry_no}"
        return f"UPDATE {self._table} SET is_undone = 1 WHERE {entry_filter}"
