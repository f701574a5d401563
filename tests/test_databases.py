"""Tests for database-to-database loads, using the embedded Derby engine bundled with Spark."""

from __future__ import annotations

import uuid
from contextlib import nullcontext
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedgate import (
    AuditLog,
    Database,
    DatabaseSource,
    DatabaseTarget,
    IncompleteWrite,
    InvalidLoad,
    Load,
    NoEarlierVersion,
    NotEmpty,
    TargetExists,
    roll_back,
    run_load,
)
from feedgate.loads.drills import Interrupted
from feedgate.sources import scratch
from feedgate.sources.connections import Connection
from feedgate.sources.table_splits import build_range_predicates
from feedgate.sources.tables import read_table
from tests.tables import collect_sorted_rows

NAMED_CONTACTS_SQL = "SELECT *, first_name || last_name AS FULLNAME FROM contacts WHERE FULLNAME IS NOT NULL"


@pytest.fixture
def new_database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # These are dummy test credentials.
    return lambda user: Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        user,
        f"made-up-{user}",
        connections=3,
    )


@pytest.mark.parametrize(("n_targets", "n_copies"), [(1, 1), (2, 2)])
def test_database_target_skips_checkpoint_for_materialized_rows(
    spark, new_database, monkeypatch, n_targets, n_copies
):
    source = new_database("sender")
    DatabaseTarget(source, "numbers").write(
        spark.sql("SELECT nullif(id, 5) AS id FROM range(30)")
    )
    first_target, *other_targets = [
        DatabaseTarget(new_database("receiver"), "numbers") for _ in range(n_targets)
    ]
    checkpointed_dfs = []
    original_checkpoint = scratch.checkpoint
    monkeypatch.setattr(
        scratch,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    load = Load(
        "copy",
        DatabaseSource(source, "numbers"),
        first_target,
        [NotEmpty("id")],
        also_to=other_targets,
    )
    assert run_load(spark, load).rows_written == 29
    assert [target.read(spark).count() for target in load.targets] == [29] * n_targets
    assert len(checkpointed_dfs) == n_copies


def test_failed_transform_preserves_existing_table(spark, new_database):
    source = new_database("sender")
    target = DatabaseTarget(new_database("receiver"), "numbers", mode="overwrite")
    DatabaseTarget(source, "numbers").write(spark.range(5))
    target.write(spark.range(3))
    failing_transforms = [lambda df: df.selectExpr("1 div (id - 4) AS id")]
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run_load(
            spark,
            Load(
                "copy",
                DatabaseSource(source, "numbers"),
                target,
                [NotEmpty("id")],
                failing_transforms,
            ),
        )
    assert collect_sorted_rows(target.read(spark)) == [(0,), (1,), (2,)]


def test_source_and_target_authenticate_with_separate_credentials(spark, new_database):
    def enable_auth(database: Database) -> Database:
        """Create a user and shut down the database, since Derby only enables authentication on the next start."""
        manager = spark._jvm.java.sql.DriverManager
        connection = manager.getConnection(
            database.url, database.user, database.password
        )
        credentials = f"'{database.user}', '{database.password}'"
        connection.createStatement().execute(
            f"CALL SYSCS_UTIL.SYSCS_CREATE_USER({credentials})"
        )
        with pytest.raises(Py4JJavaError, match="shutdown"):
            manager.getConnection(
                database.url.replace("create", "shutdown"),
                database.user,
                database.password,
            )
        return database

    source = enable_auth(new_database("sender"))
    target = enable_auth(new_database("receiver"))
    DatabaseTarget(source, "numbers").write(spark.range(3))

    def copy_table(source: Database, target: Database) -> int:
        load = Load(
            "copy",
            DatabaseSource(source, "numbers"),
            DatabaseTarget(target, "numbers", mode="overwrite"),
        )
        return run_load(spark, load).rows_written

    assert copy_table(source, target) == 3
    for pair in [
        (replace(source, password=target.password), target),
        (source, replace(target, password="made-up")),
    ]:
        with pytest.raises((Py4JJavaError, PySparkException)):
            copy_table(*pair)


def test_partitioned_read_uses_multiple_connections_and_includes_null_keys(
    spark, new_database
):
    database = new_database("reader")
    DatabaseTarget(database, "numbers").write(
        spark.sql("SELECT nullif(id, 5) AS id FROM range(30)")
    )
    df = DatabaseSource(database, "numbers", split_by="id").read(spark)
    assert (
        df.rdd.getNumPartitions()
        == DatabaseSource(database, "numbers").read(spark).rdd.getNumPartitions()
        == 3
    )
    assert collect_sorted_rows(df) == [(None,), *[(n,) for n in range(30) if n != 5]]


SKEWED_TABLES = {
    "outlier": ("if(id = 7, 9000000000000000000, id) AS id", None),
    "flag_first": ("int(id % 50 = 0) AS flag, id", None),
    "hot_value": ("if(id % 3 = 0, id, 5) AS feed, id", ["feed", "id"]),
    "mostly_null": ("if(id % 9 = 0, id, NULL) AS feed, string(id) AS name", None),
    "text": ("concat('O', chr(39), 'Hara ', md5(string(id)), chr(92)) AS name", "name"),
    "time": ("timestamp_micros(id * id * id * 1001) AS at", None),
    "day_and_amount": (
        "date_from_unix_date(int(id div 400)) AS day, cast(id / 7 AS decimal(9, 3)) AS amount",
        None,
    ),
}


@pytest.mark.parametrize("table", SKEWED_TABLES)
def test_range_partitions_are_balanced_for_skewed_keys(spark, new_database, table):
    (columns, split_by), database = SKEWED_TABLES[table], new_database("reader")
    input_df = spark.sql(
        f"SELECT {columns} FROM (SELECT id * 37 % 600 AS id FROM range(600))"
    )
    DatabaseTarget(database, "skewed").write(input_df)
    actual_df = DatabaseSource(database, "skewed", split_by=split_by).read(spark)
    partition_sizes = [
        n for _, n in actual_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 3 and max(partition_sizes) - min(partition_sizes) <= 2
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(input_df)


def test_partitioning_prefers_primary_key_and_rejects_unordered_column(
    spark, new_database
):
    source = DatabaseSource(new_database("reader"), "app.people")
    with source.connect(spark) as connection:
        connection.execute(
            "CREATE TABLE app.people (age INT, active BOOLEAN, code VARCHAR(9) NOT NULL PRIMARY KEY)"
        )
        connection.execute(
            "INSERT INTO app.people VALUES (1, true, 'a'), (2, true, 'b'), (3, false, 'c')"
        )
        assert (
            build_range_predicates(connection, "app.people", [], 3)[0]
            == """("CODE" < 'b')"""
        )
    assert source.read(spark).count() == 3
    with pytest.raises(InvalidLoad, match="no ordered column active"):
        replace(source, split_by="active").read(spark)


def table_names(spark, target: DatabaseTarget) -> list[str]:
    with target.connect(spark) as connection:
        return sorted(
            name
            for (name,) in connection.rows(
                "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
            )
        )


@pytest.mark.parametrize("mode", ["overwrite", "append"])
@pytest.mark.parametrize("doubled_writes", [1, 3])
def test_retries_write_when_task_retry_duplicates_rows(
    spark, new_database, monkeypatch, doubled_writes, mode
):
    target = DatabaseTarget(new_database("writer"), "numbers", mode=mode)
    target.write(spark.range(9, 10))
    original_send = DatabaseTarget._send
    faulty_attempts = iter(range(doubled_writes))

    def send_with_retried_task(target, df, table):
        original_send(
            target,
            df if next(faulty_attempts, None) is None else df.union(df.limit(1)),
            table,
        )

    monkeypatch.setattr(DatabaseTarget, "_send", send_with_retried_task)
    if doubled_writes == 1:
        assert target.write(spark.range(4)) == 4
        assert collect_sorted_rows(target.read(spark)) == [(0,), (1,), (2,), (3,)] + [
            (9,)
        ] * (mode == "append")
    else:
        with pytest.raises(IncompleteWrite):
            target.write(spark.range(4))
        assert collect_sorted_rows(target.read(spark)) == [(9,)] and table_names(
            spark, target
        ) == ["NUMBERS"]


def test_failed_insert_preserves_existing_table(spark, new_database):
    source = new_database("sender")
    target = DatabaseTarget(new_database("receiver"), "numbers", mode="overwrite")
    DatabaseTarget(source, "numbers").write(spark.range(50))
    target.write(spark.range(2))
    nan_transforms = [lambda df: df.selectExpr("if(id = 49, double('NaN'), id) AS id")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        run_load(
            spark,
            Load(
                "copy",
                DatabaseSource(source, "numbers"),
                target,
                transforms=nan_transforms,
            ),
        )
    assert collect_sorted_rows(target.read(spark)) == [(0,), (1,)] and table_names(
        spark, target
    ) == ["NUMBERS"]


@pytest.mark.parametrize("has_transactions", [True, False])
@pytest.mark.parametrize(
    "failing",
    ["DROP TABLE numbers_prev", "RENAME TABLE numbers TO", "RENAME TABLE numbers_stag"],
)
def test_failure_at_any_swap_step_leaves_table_intact(
    spark, new_database, monkeypatch, failing, has_transactions
):
    target = DatabaseTarget(new_database("writer"), "numbers", mode="overwrite")
    original_execute = Connection.execute
    assert [target.write(spark.range(n)) for n in (1, 2)] == [1, 2]

    def execute_or_fail(connection, sql):
        if sql.startswith(failing):
            raise OSError("connection lost")
        original_execute(connection, sql)

    with monkeypatch.context() as patched:
        patched.setattr(Connection, "execute", execute_or_fail)
        if not has_transactions:
            patched.setattr(Connection, "transaction", nullcontext)
        with pytest.raises(OSError):
            target.write(spark.range(3))
    assert target.read(spark).count() == 2
    assert target.write(spark.range(4)) == target.read(spark).count() == 4
    assert table_names(spark, target) == ["NUMBERS", target.previous_table.upper()]


def test_write_with_keep_definition_is_atomic(spark, new_database):
    target = DatabaseTarget(
        new_database("writer"), "numbers", mode="overwrite", keep_definition=True
    )
    with target.connect(spark) as connection:
        connection.execute(
            "CREATE TABLE numbers (id BIGINT NOT NULL PRIMARY KEY, kind VARCHAR(9) DEFAULT 'new')"
        )
    assert [target.write(spark.range(n)) for n in (3, 2)] == [3, 2]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        target.write(spark.range(9).selectExpr("id % 8 AS id"))
    assert collect_sorted_rows(target.read(spark)) == [(0, "new"), (1, "new")]
    replace(target, mode="append").write(
        spark.sql("VALUES ('own', 2), (NULL, 3) AS added (kind, id)")
    )
    assert collect_sorted_rows(target.read(spark))[2:] == [(2, "own"), (3, None)]


def test_overwrite_rollback_restores_previous_schema_and_rows(spark, new_database):
    source = new_database("sender")
    target = DatabaseTarget(
        new_database("receiver"), 'app."My table"', mode="overwrite"
    )
    DatabaseTarget(source, "numbers").write(spark.range(5))
    target.write(spark.sql("SELECT 'old' AS name"))
    load = Load("copy", DatabaseSource(source, "numbers"), target)
    with pytest.raises(TargetExists):
        run_load(spark, replace(load, target=replace(target, mode="errorifexists")))
    assert run_load(spark, load).rows_written == 5
    roll_back(spark, load)
    with pytest.raises(NoEarlierVersion):
        roll_back(spark, load)
    assert collect_sorted_rows(target.read(spark), "name") == [
        ("old",)
    ] and table_names(spark, target) == ["My table"]


@pytest.mark.parametrize("nested", ["array(id)", "struct(id)", "map(id, id)"])
def test_rejects_nested_columns_before_dropping_existing_table(
    spark, new_database, nested
):
    target = DatabaseTarget(new_database("writer"), "numbers", mode="overwrite")
    target.write(spark.range(3))
    with pytest.raises(InvalidLoad, match="nested"):
        target.write(spark.range(5).selectExpr(f"{nested} AS ids"))
    assert target.read(spark).count() == 3


def test_truncate_option_preserves_table_definition(spark, new_database):
    target = DatabaseTarget(
        replace(new_database("writer"), options={"truncate": "true"}),
        "numbers",
        mode="overwrite",
    )
    with target.connect(spark) as connection:
        connection.execute(
            "CREATE TABLE numbers (id BIGINT, kind VARCHAR(9) DEFAULT 'new')"
        )
    assert [target.write(spark.range(n)) for n in (3, 1)] == [3, 1]
    assert collect_sorted_rows(target.read(spark)) == [(0, "new")] and table_names(
        spark, target
    ) == ["NUMBERS"]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
@pytest.mark.parametrize("has_committed", [False, True])
def test_retry_after_crash_is_idempotent(
    spark, new_database, monkeypatch, mode, has_committed
):
    target = DatabaseTarget(new_database("writer"), "t", mode=mode, ledger="runs")
    original_execute_together = Connection.execute_together
    target.write(spark.range(9, 10), "first")

    def execute_and_crash(connection, statements):
        original_execute_together(
            connection, statements if has_committed else [*statements, "no statement"]
        )
        raise Interrupted

    with monkeypatch.context() as patched, pytest.raises(
        Interrupted if has_committed else Py4JJavaError
    ):
        patched.setattr(Connection, "execute_together", execute_and_crash)
        target.write(spark.range(2), "second")
    assert [target.write(spark.range(2), "second") for _ in range(2)] == [2, 2]
    assert collect_sorted_rows(target.read(spark)) == [(0,), (1,)] + [(9,)] * (
        mode == "append"
    )
    if mode == "overwrite":
        assert target.roll_back(spark, "second") and collect_sorted_rows(
            target.read(spark)
        ) == [(9,)]


def test_write_adds_no_rows_when_concurrent_attempt_commits_first(
    spark, new_database, monkeypatch
):
    target = DatabaseTarget(new_database("writer"), "t", mode="append", ledger="runs")
    send = DatabaseTarget._send

    def send_with_concurrent_write(_, df, staging_table):
        send(target, df, staging_table)
        monkeypatch.undo()
        target.write(df, "nightly")

    monkeypatch.setattr(DatabaseTarget, "_send", send_with_concurrent_write)
    assert target.write(spark.range(3), "nightly") == target.read(spark).count() == 3
    assert table_names(spark, target) == ["RUNS", "T"]


def test_ledger_rolls_back_only_specified_run_and_preserves_later_runs(
    spark, new_database
):
    target = DatabaseTarget(
        new_database("writer"), "t", mode="overwrite", ledger="runs"
    )
    assert [target.write(spark.range(n), f"run-{n}") for n in (1, 2, 3)] == [1, 2, 3]
    with pytest.raises(NoEarlierVersion, match="Later runs"):
        target.roll_back(spark, "run-2")
    assert [
        target.roll_back(spark, run_id) for run_id in ("unknown", "run-3", "run-3")
    ] == [False, True, False]
    assert target.read(spark).count() == 2
    assert target.write(spark.range(4), "run-3") == 4
    replace(target, mode="append").write(spark.range(1))
    with pytest.raises(NoEarlierVersion, match="kept no earlier"):
        target.roll_back(spark)
    assert target.read(spark).count() == 5


def test_rerun_skips_committed_targets_and_is_logged_again(
    spark, new_database, tmp_path
):
    source = DatabaseSource(new_database("sender"), "t")
    log = AuditLog(str(tmp_path))
    DatabaseTarget(source.database, "t").write(spark.range(5))
    target = DatabaseTarget(new_database("receiver"), "a", mode="append", ledger="runs")
    load = Load("copy", source, target, audit=log, also_to=[replace(target, table="b")])
    for attempt in (replace(load, also_to=()), load):
        assert run_load(spark, attempt, "2024-03-01").rows_written == 5
    assert [target.read(spark).count() for target in load.targets] == [5, 5]
    assert (
        collect_sorted_rows(log.read(spark).filter("stage = 'complete'"), "run_id")
        == [("2024-03-01",)] * 2
    )
    with pytest.raises(InvalidLoad, match="run id"):
        run_load(spark, load, "../elsewhere")
