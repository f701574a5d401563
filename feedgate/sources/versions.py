"""Crash-safe folder replacement and rollback that always keeps a complete version in storage.

Versions are stored in ``.<name>.versions``, a hidden sibling of the target. A new version is staged there first. The
current version is then moved out of the target and the new one moved in, which takes two renames regardless of file
count. A write-ahead journal records each step, so the next run can complete or roll back an interrupted swap. This
also works on object stores, where a rename is a non-atomic, file-by-file copy.

The initial version has no existing data to protect and is written in place, avoiding the copy on object stores. A
marker file remains until the write completes, so partial output is never read as a table and never blocks a retry.

Versions are never deleted; set a lifecycle rule on the ``tables`` subfolder. Only one run may modify a target at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from feedgate.errors import IncompleteWrite, NoEarlierVersion
from feedgate.sources.filesystem import Store, join_uri

_HISTORY = ".versions"
_JOURNAL = "journal"
_TABLES = "tables"
_UNFINISHED_MARKER = "_UNFINISHED"


@dataclass(frozen=True)
class Version:
    """Metadata for one version of the target.

    ``replaces`` is the journal sequence number of the previous version, and ``replaced_bytes`` its size when replaced.
    """

    name: str
    run_id: str | None = None
    stored_at: str | None = None
    replaces: int | None = None
    replaced_bytes: int | None = None


@dataclass(frozen=True)
class _JournalEntry:
    """Swap state: ``current`` is the committed version, and any files in the target belong to version ``in_place``."""

    current: Version
    in_place: str
    is_settled: bool
    follows_failure: bool = False


class VersionedFolder:
    """The folder at ``uri`` and its version history.

    If a sibling folder cannot be created, e.g. at the root of a store, the history is kept inside the target and
    versions are moved entry by entry.
    """

    def __init__(
        self, spark: SparkSession, uri: str, access: Mapping[str, str] | None = None
    ):
        self._store = Store(spark, uri, access)
        self._uri, self._inside = self._store.uri, join_uri(self._store.uri, _HISTORY)
        self._marker = join_uri(self._uri, _UNFINISHED_MARKER)
        parent, name = self._store.parent_and_name()
        sibling_uri = parent and join_uri(parent, f".{name}{_HISTORY}")
        is_nested = (
            not sibling_uri
            or self._store.exists(self._inside)
            or self._store.is_forbidden(sibling_uri)
        )
        self._history = self._inside if is_nested else sibling_uri

    def exists(self) -> bool:
        """Return whether a current version exists, in either the target or the history folder."""
        store = self._store
        if store.exists(self._marker):
            return False
        if store.exists(self._inside) and not self._last_entry():
            return store.n_entries(self._uri) > 1
        return store.exists(self._uri) or store.exists(self.whole_folder())

    def has_past(self) -> bool:
        """Return whether any version exists or has ever existed."""
        return self.exists() or self._last_entry() is not None

    def creation(self) -> AbstractContextManager[None]:
        """Return a context manager that commits the initial write only on success. The target must not exist."""
        return self._store.marker(self._marker)

    @contextmanager
    def replacement(self, run_id: str | None = None) -> Iterator[str]:
        """Yield a staging folder that replaces the target if the block succeeds and is removed if it fails."""
        new_version = Version(
            uuid.uuid4().hex, run_id, datetime.now(UTC).isoformat(timespec="seconds")
        )
        self._place_history()
        with self._store.new_folder(self._folder(new_version.name)) as staging_uri:
            yield staging_uri
        self.recover()
        seq_no, entry = self._last_entry() or self._adopt()
        n_bytes = self._store.size(self._uri) - self._store.size(self._inside)
        try:
            self._swap(
                replace(entry, is_settled=False),
                replace(new_version, replaces=seq_no, replaced_bytes=n_bytes),
            )
        except Exception as error:
            try:
                self.recover()
                self._note(replace(self._last_entry()[1], follows_failure=True))
            except Exception as recovery_error:
                error.add_note(
                    f"The previous version is stored, but may not be back in place yet: {recovery_error}"
                )
            raise

    def recover(self) -> bool:
        """Roll back an interrupted swap or initial write, and return whether there was one."""
        _, entry = self._last_entry() or (0, None)
        if entry is None or entry.is_settled:
            return self._clear_unfinished()
        self._swap(entry, entry.current)
        return True

    def roll_back(self, run_id: str | None = None) -> bool:
        """Roll back the latest swap, complete or not, and return whether the target changed.

        A swap that failed and was recovered immediately still counts as the latest, so rolling it back is a no-op.
        With ``run_id``, only a replacement by that run is rolled back, and repeated calls do not go further back.
        """
        has_recovered = self.recover()
        _, entry = self._last_entry() or (0, None)
        if has_recovered and entry is None:
            return True
        current, *earlier = self.versions() or [None]
        if run_id is not None and run_id in [version.run_id for version in earlier]:
            raise NoEarlierVersion(
                f"Later runs have replaced what run {run_id} wrote; roll those back first"
            )
        if entry and (
            has_recovered or entry.follows_failure
            if run_id is None
            else run_id != current.run_id
        ):
            self._note(replace(entry, follows_failure=False))
            return has_recovered
        backup_uri = self._folder(earlier[0].name) if earlier else None
        if (
            not backup_uri
            or not self._store.exists(backup_uri)
            or self._store.size(backup_uri) != current.replaced_bytes
        ):
            raise NoEarlierVersion(f"No whole earlier version of {self._uri} is stored")
        # Commit the earlier version first, so recovery completes an interrupted rollback instead of reverting it.
        self._swap(_JournalEntry(earlier[0], current.name, False), earlier[0])
        return True

    def versions(self) -> list[Version]:
        """List the current version and those reachable by rollback, newest first."""
        _, entry = self._last_entry() or (0, None)
        versions = [entry.current] if entry else []
        while versions and versions[-1].replaces:
            versions.append(self._entry(versions[-1].replaces).current)
        return versions

    def whole_folder(self) -> str:
        """Return the URI of the current version: the target, unless a swap was interrupted. No files are moved."""
        if self._store.exists(self._marker):
            raise IncompleteWrite(f"The first write of {self._uri} has not finished")
        _, entry = self._last_entry() or (0, None)
        if entry is None or entry.is_settled:
            return self._uri
        backup_uri = self._folder(entry.current.name)
        if entry.in_place != entry.current.name or not self._store.exists(self._uri):
            return backup_uri
        if self._store.exists(backup_uri):
            raise IncompleteWrite(
                f"{self._uri} was left half moved; roll it back or load it again"
            )
        return self._uri

    def _place_history(self) -> None:
        if not self._store.exists(self._history) and not self._store.allows_sibling():
            self._history = self._inside

    def _clear_unfinished(self) -> bool:
        """Archive the output of an incomplete initial write. The marker is moved last, so this is safe to interrupt."""
        store = self._store
        if not store.exists(self._marker):
            return False
        self._place_history()
        store.make_folder(archive_uri := self._folder(f"unfinished-{uuid.uuid4().hex}"))
        for name in sorted(
            set(store.names(self._uri)) - {_HISTORY, _UNFINISHED_MARKER}
        ):
            store.rename(join_uri(self._uri, name), join_uri(archive_uri, name))
        self._set_aside(self._marker if self._history == self._inside else self._uri)
        return True

    def _swap(self, entry: _JournalEntry, version: Version) -> None:
        """Swap ``version`` into the target. Every step is idempotent."""
        if entry.in_place != version.name:
            self._note(entry)
            self._move_out(entry.in_place)
            self._note(replace(entry, in_place=version.name))
        self._move_in(version.name)
        self._note(_JournalEntry(version, version.name, True))

    def _move_out(self, version_name: str) -> None:
        self._move(self._uri, self._folder(version_name))

    def _move_in(self, version_name: str) -> None:
        self._move(self._folder(version_name), self._uri)

    def _move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, merging with any partial output from an interrupted rename."""
        store = self._store
        if not store.exists(source):
            return
        if not store.exists(target) and join_uri(source, _HISTORY) != self._history:
            store.rename(source, target)
        elif store.is_folder(source):
            store.make_folder(target)
            # Move marker files such as _SUCCESS last.
            for name in sorted(
                set(store.names(source)) - {_HISTORY},
                key=lambda name: (name.startswith("_"), name),
            ):
                self._move(join_uri(source, name), join_uri(target, name))
            if source != self._uri or self._history != self._inside:
                self._set_aside(source)
        else:
            self._set_aside(source)

    def _set_aside(self, leftover_uri: str) -> None:
        """Archive an emptied folder, or a file that an interrupted rename had already copied."""
        self._store.rename(leftover_uri, self._folder(f"leftover-{uuid.uuid4().hex}"))

    def _adopt(self) -> tuple[int, _JournalEntry]:
        """Initialize the journal with the target's existing contents as the first version."""
        initial_version = Version(uuid.uuid4().hex)
        return 1, self._note(_JournalEntry(initial_version, initial_version.name, True))

    def _folder(self, name: str) -> str:
        return join_uri(self._history, _TABLES, name)

    def _last_entry(self) -> tuple[int, _JournalEntry] | None:
        seq_no = self._store.last_number(join_uri(self._history, _JOURNAL))
        return (seq_no, self._entry(seq_no)) if seq_no else None

    def _entry(self, seq_no: int) -> _JournalEntry:
        fields = json.loads(
            self._store.read_text(join_uri(self._history, _JOURNAL, str(seq_no)))
        )
        return _JournalEntry(Version(**fields.pop("current")), **fields)

    def _note(self, entry: _JournalEntry) -> _JournalEntry:
        """Append ``entry`` to the journal, assigning its sequence number only once it is fully written."""
        journal_uri = join_uri(self._history, _JOURNAL)
        temp_uri = join_uri(journal_uri, f"draft-{uuid.uuid4().hex}")
        self._store.write_bytes(temp_uri, json.dumps(asdict(entry)).encode())
        self._store.rename(
            temp_uri,
            join_uri(journal_uri, str(self._store.last_number(journal_uri) + 1)),
        )
        return entry
