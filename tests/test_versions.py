"""A failure at any step of a folder replacement or rollback must leave a complete version intact."""

from __future__ import annotations

import json
import shutil
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest

from feedgate import (
    AuditLog,
    FileSource,
    FileTarget,
    IncompleteWrite,
    Load,
    NoEarlierVersion,
    roll_back,
    run_load,
)
from feedgate.cli import REFUSED, main
from feedgate.errors import MalformedSource, TargetExists
from feedgate.loads.drills import Interrupted, roll_back_load
from feedgate.sources.filesystem import Store
from feedgate.sources.versions import VersionedFolder
from tests.tables import collect_sorted_rows

FILES = ("_SUCCESS", "day=1/a", "day=2/b")


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def write_version_files(folder: Path, version: str) -> None:
    for name in FILES:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(version)


def read_complete_version(folder: Path) -> str:
    """Assert that the folder's visible files form exactly one complete version, and return that version."""
    files = {
        str(file.relative_to(folder)): file
        for file in folder.rglob("*")
        if file.is_file()
    }
    visible_contents = {
        name: file.read_text()
        for name, file in files.items()
        if not name.startswith(".")
    }
    assert sorted(visible_contents) == sorted(FILES)
    (version,) = set(visible_contents.values())
    return version


def replace_with_version(spark, target: Path, version: str) -> None:
    with VersionedFolder(spark, str(target)).replacement(run_id=version) as staging_uri:
        write_version_files(local(staging_uri), version)


def inject_rename_failure(
    patcher, failing_step: int, error: type[BaseException], is_atomic: bool
) -> None:
    """Fail one rename step. Non-atomic renames mimic an object store by copying and deleting one file at a time."""
    original_rename = Store.rename
    step_counter = count()

    def maybe_fail() -> None:
        if next(step_counter) == failing_step:
            raise error("broke off")

    def failing_rename(store: Store, source: str, target: str) -> None:
        maybe_fail()
        if is_atomic or local(source).is_file():
            return original_rename(store, source, target)
        for file in sorted(file for file in local(source).rglob("*") if file.is_file()):
            target_file = local(target) / file.relative_to(local(source))
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, target_file)
            maybe_fail()
            file.unlink()
        shutil.rmtree(local(source))

    patcher.setattr(Store, "rename", failing_rename)


@pytest.mark.parametrize("error", [OSError, Interrupted])
@pytest.mark.parametrize("store", ["atomic", "object_store", "no_room_beside"])
def test_replacement_failure_at_any_step_preserves_old_version(
    spark, tmp_path, monkeypatch, error, store
):
    monkeypatch.setattr(Store, "allows_sibling", lambda _: store != "no_room_beside")
    for failing_step in count():
        write_version_files(target := tmp_path / str(failing_step) / "out", "old")
        with monkeypatch.context() as patcher, suppress(error):
            inject_rename_failure(patcher, failing_step, error, store != "object_store")
            replace_with_version(spark, target, "new")
            break
        folder = VersionedFolder(spark, str(target))
        if error is Interrupted:
            with suppress(*[IncompleteWrite] * (store != "atomic")):
                assert read_complete_version(local(folder.whole_folder())) == "old"
        else:
            assert read_complete_version(target) == "old"

        replace_with_version(spark, target, "next")
        assert read_complete_version(target) == "next"
        folder.roll_back()
        assert read_complete_version(target) == "old"
    assert failing_step >= 6 and read_complete_version(target) == "new"


@pytest.mark.parametrize("is_atomic", [True, False])
def test_rollback_interrupted_at_any_step_can_be_retried(
    spark, tmp_path, monkeypatch, is_atomic
):
    for failing_step in count():
        write_version_files(target := tmp_path / str(failing_step) / "out", "first")
        for version in ("second", "third"):
            replace_with_version(spark, target, version)
        with monkeypatch.context() as patcher, suppress(Interrupted):
            inject_rename_failure(patcher, failing_step, Interrupted, is_atomic)
            VersionedFolder(spark, str(target)).roll_back()
            break
        VersionedFolder(spark, str(target)).roll_back()
        assert read_complete_version(target) == "second"
    assert failing_step >= 5 and read_complete_version(target) == "second"


def test_versions_roll_back_newest_first_and_once_per_run(spark, tmp_path):
    write_version_files(target := tmp_path / "out", "first")
    folder = VersionedFolder(spark, str(target))
    with pytest.raises(NoEarlierVersion):
        folder.roll_back()
    for version in ("second", "third"):
        replace_with_version(spark, target, version)
    assert [version.run_id for version in folder.versions()] == [
        "third",
        "second",
        None,
    ]
    with pytest.raises(NoEarlierVersion, match="Later runs"):
        folder.roll_back("second")
    assert [folder.roll_back("third") for _ in range(2)] == [
        True,
        False,
    ] and read_complete_version(target) == "second"
    folder.roll_back()
    with pytest.raises(NoEarlierVersion):
        folder.roll_back()
    assert read_complete_version(target) == "first"


def test_rollback_of_already_reverted_swap_keeps_last_good_version(
    spark, tmp_path, monkeypatch
):
    write_version_files(target := tmp_path / "out", "first")
    replace_with_version(spark, target, "second")
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        inject_rename_failure(patcher, 3, OSError, is_atomic=True)
        replace_with_version(spark, target, "third")
    folder = VersionedFolder(spark, str(target))
    assert [(folder.roll_back(), read_complete_version(target)) for _ in range(2)] == [
        (False, "second"),
        (True, "first"),
    ]


@pytest.mark.parametrize("expired", ["", "day=1"])
def test_rollback_rejects_fully_or_partially_expired_version(spark, tmp_path, expired):
    write_version_files(target := tmp_path / "out", "old")
    replace_with_version(spark, target, "new")
    folder = VersionedFolder(spark, str(target))
    shutil.rmtree(
        tmp_path / ".out.versions" / "tables" / folder.versions()[1].name / expired
    )
    with pytest.raises(NoEarlierVersion):
        folder.roll_back()
    assert read_complete_version(target) == "new"


def test_rename_count_is_independent_of_file_count(spark, tmp_path, monkeypatch):
    target = FileTarget(str(tmp_path / "out"), mode="overwrite")
    renamed_uris = []
    original_rename = Store.rename
    monkeypatch.setattr(
        Store,
        "rename",
        lambda store, src, dst: renamed_uris.append(src)
        or original_rename(store, src, dst),
    )
    assert [target.write(spark.range(n, numPartitions=20)) for n in (50, 60)] == [
        50,
        60,
    ]
    assert len([uri for uri in renamed_uris if "journal" not in uri]) == 2
    assert spark.read.parquet(target.uri).count() == 60


def test_overwrite_and_rollback_invalidate_cached_reads(spark, tmp_path):
    target = FileTarget(str(tmp_path / "out"), mode="overwrite")
    assert target.write(spark.range(3)) == target.read(spark).cache().count()
    assert target.write(spark.range(5)) == target.read(spark).count()
    target.roll_back(spark)
    assert target.read(spark).count() == 3


def test_versions_are_stored_inside_mount_point_target(spark, tmp_path):
    hadoop_conf = {"fs.viewfs.mounttable.only.link./store": tmp_path.as_uri()}
    target = FileTarget("viewfs://only/store", mode="overwrite", access=hadoop_conf)
    assert [target.write(spark.range(n)) for n in (3, 0)] == [3, 0]
    assert target.read(spark).count() == 0
    target.roll_back(spark)
    assert target.read(spark).count() == 3


def test_rollback_drill_logs_failed_load_and_both_rollbacks(
    spark, awkward_dir, tmp_path
):
    roll_back_load(spark, awkward_dir, str(tmp_path))
    audit_df = (
        AuditLog(str(tmp_path / "audit"))
        .read(spark)
        .filter("stage IN ('write', 'error', 'roll_back')")
    )
    stages = [stage for _, stage in collect_sorted_rows(audit_df, "logged_at", "stage")]
    assert stages == ["write", "error", "roll_back", "write", "roll_back"]


def test_rollback_does_not_read_source(spark, tmp_path, capsys):
    source = tmp_path / "in.csv"
    target = FileTarget(str(tmp_path / "out"), mode="overwrite")
    load = Load("copy", FileSource(str(source), "csv"), target)
    for value in "123":
        source.write_text(f"a\n{value}\n")
        run = run_load(spark, load)
    source.unlink()
    assert (
        main(["versions", target.uri]) == 0
        and run.run_id in capsys.readouterr().out.splitlines()[0]
    )
    roll_back(spark, load, run.run_id)
    assert collect_sorted_rows(target.read(spark)) == [("2",)]

    endpoints = {"source": ("csv", str(source)), "destination": ("parquet", target.uri)}
    details = {
        role: {"filetype": file_format, "path": path}
        for role, (file_format, path) in endpoints.items()
    }
    config_path = tmp_path / "job.json"
    config_path.write_text(
        json.dumps(
            {role: {"connector": "file", "details": details[role]} for role in details}
        )
    )
    assert [main(["roll-back", str(config_path)]) for _ in range(2)] == [0, REFUSED]
    assert collect_sorted_rows(target.read(spark)) == [("1",)]


def test_failed_initial_load_does_not_block_retry(spark, tmp_path):
    source = tmp_path / "in.csv"
    target = FileTarget(str(tmp_path / "out"))
    load = Load("copy", FileSource(str(source), "csv"), target)
    source.write_text("a\n1,too many\n")
    with pytest.raises(MalformedSource):
        run_load(spark, load)
    with pytest.raises(IncompleteWrite):
        target.read(spark, "a string")
    source.write_text("a\n1\n")
    run_load(spark, load)
    with pytest.raises(TargetExists):
        run_load(spark, load)
    assert collect_sorted_rows(target.read(spark)) == [("1",)]


@pytest.mark.parametrize("store", ["atomic", "object_store", "no_room_beside"])
def test_incomplete_initial_write_is_never_treated_as_a_version(
    spark, tmp_path, monkeypatch, store
):
    monkeypatch.setattr(Store, "allows_sibling", lambda _: store != "no_room_beside")
    for failing_step in count():
        target = tmp_path / str(failing_step) / "out"
        with suppress(Interrupted), VersionedFolder(spark, str(target)).creation():
            write_version_files(target / "partly", "unfinished")
            raise Interrupted
        with monkeypatch.context() as patcher, suppress(Interrupted):
            inject_rename_failure(
                patcher, failing_step, Interrupted, store != "object_store"
            )
            assert VersionedFolder(spark, str(target)).roll_back()
            break
        assert not VersionedFolder(spark, str(target)).exists()
    folder = VersionedFolder(spark, str(target))
    assert failing_step >= 2 and not folder.exists()
    with folder.creation():
        write_version_files(target, "whole")
    assert folder.exists() and read_complete_version(target) == "whole"


def test_versions_are_stored_inside_target_when_sibling_access_is_denied(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Store, "is_forbidden", lambda *_: True)
    write_version_files(target := tmp_path / "out", "old")
    replace_with_version(spark, target, "new")
    assert read_complete_version(target) == "new"
    VersionedFolder(spark, str(target)).roll_back()
    assert read_complete_version(target) == "old" and list(tmp_path.iterdir()) == [
        target
    ]


def test_initial_write_fails_when_superseded_by_concurrent_run(spark, tmp_path):
    target = FileTarget(str(tmp_path / "out"))
    with pytest.raises(OSError, match="Another run"), target.folder(spark).creation():
        target.write(spark.range(3))
    assert target.read(spark).count() == 3
