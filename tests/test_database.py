"""Tests for in-place updates against embedded SQLite databases."""

import sqlite3
from collections import Counter

import pytest
from pyspark.errors import PythonException

from ackledger.jobs.backfill import Backfill
from ackledger.plans.reconciliation import ack_reconcile_database
from ackledger.schemas import MACHINES, RAW_ACKS, SYNC_LOG
from ackledger.session import session_settings
from ackledger.settings import JobSettings
from ackledger.sources.topic import Topic
from ackledger.storage.database import Database, DatabaseTable, _for_each_task
from ackledger.storage.targets import Location, Targets
from ackledger.streaming.reconcile import Reconciler
from ackledger.streaming.runtime import StreamRun
from tests.support import (
    assert_same_rows,
    collect_multiset,
    frame,
    log_row,
    ack_record,
    run_sql_statement,
    collect_tuples,
    write_table,
)

LOG = [
    log_row("a", kind=4, value=1),
    log_row("a "),
    log_row("A"),
    log_row("b"),
    log_row(None),
]
ACKS = [ack_record(0, 0, "a"), ack_record(1, 1, "b"), ack_record(2, 2, "x" * 40_000)]


@pytest.fixture
def locations(tmp_path):
    """Return database locations limited to one connection each, so a small update runs in a single transaction."""
    databases = [
        Database(f"sqlite://{tmp_path}/{name}.db", max_connections=1)
        for name in ("log", "machines")
    ]
    return [Location(database=database, table="target") for database in databases]


@pytest.fixture
def targets(spark, locations):
    return Targets(spark, *locations).load(
        frame(spark, LOG, SYNC_LOG), frame(spark, [(7, 0, None)], MACHINES)
    )


def read_target_state(targets: Targets) -> tuple[set, int]:
    acked_df = targets.log.read().where("status = 1").select("sync_id")
    return {
        sync_id for (sync_id,) in collect_tuples(acked_df)
    }, targets.machines.read().first().is_lock


def test_failed_writes_roll_back_and_rerun_succeeds(spark, targets, tmp_path):
    def run_backfill():
        Backfill(spark, str(tmp_path)).apply_in_place(
            frame(spark, ACKS, RAW_ACKS), targets
        )

    failing_trigger_sql = "CREATE TRIGGER refuse BEFORE UPDATE ON target WHEN {} BEGIN SELECT RAISE(FAIL, 'refused'); END"
    targets.log.execute(failing_trigger_sql.format("new.sync_id = 'b'"))
    targets.machines.execute(failing_trigger_sql.format("new.is_lock = 1"))
    with pytest.raises(PythonException, match="refused"):
        run_backfill()
    assert read_target_state(targets) == (set(), 0)

    targets.log.execute("DROP TRIGGER refuse")
    with pytest.raises(PythonException, match="refused"):
        run_backfill()
    assert read_target_state(targets) == ({"a", "b"}, 0)

    targets.machines.execute("DROP TRIGGER refuse")
    run_backfill()
    assert read_target_state(targets) == ({"a", "b"}, 1)
    assert {row[:6] for row in collect_tuples(targets.log.read())} == {
        row[:6] for row in LOG
    }


def test_stream_looks_up_requests_in_database(spark, targets, locations, tmp_path):
    source = Topic(path=write_table(tmp_path / "acks.parquet", ACKS, RAW_ACKS))
    run = StreamRun(str(tmp_path / "run"), until_caught_up=True, partitions=2)
    Reconciler(spark, JobSettings(source, *locations, run)).start().awaitTermination()
    assert read_target_state(targets) == ({"a", "b"}, 1)


SHUFFLED_IDS = [f"id{i * 7 % 30:02}" for i in range(30)]
SHUFFLED_ID_ACKS = [
    ack_record(offset, 60, sync_id)
    for offset, sync_id in enumerate(sorted(SHUFFLED_IDS))
]


@pytest.fixture
def watched(spark, locations):
    """Return targets whose log IDs are not in creation order, with a trigger that records each updated rowid."""
    log_rows = sorted(
        log_row(sync_id, created) for created, sync_id in enumerate(SHUFFLED_IDS)
    )
    targets = Targets(spark, *locations).load(
        frame(spark, log_rows, SYNC_LOG), frame(spark, [], MACHINES)
    )
    targets.log.execute("CREATE TABLE touched (place, sync_id)")
    targets.log.execute(
        "CREATE TRIGGER note AFTER UPDATE ON target BEGIN UPDATE touched SET place = new.rowid, sync_id = new.sync_id "
        "WHERE rowid = (SELECT MIN(rowid) FROM touched WHERE place IS NULL); END"
    )
    targets.log.execute("INSERT INTO touched SELECT NULL, NULL FROM target")
    return targets


def read_touched_rows(log_location: Location) -> list[tuple]:
    with log_location.database.connection() as connection:
        return connection.execute("SELECT * FROM touched ORDER BY rowid").fetchall()


def test_stream_updates_log_in_storage_order(spark, watched, locations, feed):
    feed.send(
        Reconciler(spark, JobSettings(feed.topic, *locations, feed.run)),
        *SHUFFLED_ID_ACKS,
    )
    assert read_touched_rows(locations[0]) == list(enumerate(SHUFFLED_IDS, 1))


def test_backfill_updates_log_in_storage_order(spark, watched, locations, tmp_path):
    Backfill(spark, str(tmp_path)).apply_in_place(
        frame(spark, SHUFFLED_ID_ACKS, RAW_ACKS), watched
    )
    assert read_touched_rows(locations[0]) == list(enumerate(SHUFFLED_IDS, 1))


def test_retried_load_task_does_not_duplicate_rows(spark, locations, monkeypatch):
    def run_each_task_twice(df, consume):
        def consume_twice(batches):
            buffered_batches = list(batches)
            consume(iter(buffered_batches))
            consume(iter(buffered_batches))

        _for_each_task(df, consume_twice)

    monkeypatch.setattr(
        "ackledger.storage.database._for_each_task", run_each_task_twice
    )
    rows = [
        *LOG,
        *LOG,
        log_row("c", None, machine=None),
        *[log_row("d", machine=2**63 - n) for n in range(1, 300)],
    ]
    log_table = Targets(spark, *locations).log
    log_table.create(frame(spark, rows, SYNC_LOG))
    assert collect_multiset(log_table.read()) == Counter(rows)


def test_ids_match_exactly_and_connection_allows_only_select_and_update(
    spark, locations
):
    log_table = Targets(spark, *locations).log
    log_table.execute(
        "CREATE TABLE target (Sync_Id TEXT COLLATE NOCASE, Status INTEGER)"
    )
    log_table.execute("INSERT INTO target VALUES ('a', 0), ('A', 0)")
    log_table.update(frame(spark, [("a", 1)], "sync_id string, status int"))
    with locations[0].database.connection() as connection:
        assert connection.execute("SELECT * FROM target").fetchall() == [
            ("a", 1),
            ("A", 0),
        ]
        for statement in (
            "CREATE TEMP TABLE work (x)",
            "DELETE FROM target",
            "INSERT INTO target VALUES ('b', 0)",
        ):
            with pytest.raises(sqlite3.DatabaseError, match="not authorized"):
                connection.execute(statement)


def test_query_reruns_on_configured_databases_after_failed_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_after_log_update(targets, log_changes, _):
        targets.log.update(log_changes)
        raise OSError("machines are unreachable")

    urls = {
        f"spark.ackledger.{name}.url": f"sqlite://{tmp_path}/{name}.db"
        for name in ("sync_log", "machines")
    }
    with session_settings(spark, urls):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="unreachable"
        ):
            patch.setattr(Targets, "apply", fail_after_log_update)
            ack_reconcile_database(spark, awkward_dir)
        assert_same_rows(
            ack_reconcile_database(spark, awkward_dir),
            run_sql_statement("ack_reconcile_backfill", awkward_dir),
        )


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        (
            "postgresql://localhost/db",
            'UPDATE dw.log SET "Duration" = %s WHERE "sync_id" = %s AND CAST("sync_id" AS TEXT) = CAST(%s AS TEXT)',
        ),
        (
            "jdbc:mysql://localhost/db",
            "UPDATE dw.log SET `Duration` = %s WHERE `sync_id` = %s AND CAST(`sync_id` AS BINARY) = CAST(%s AS BINARY)",
        ),
    ],
)
def test_update_statement_matches_sql_dialect(spark, url, expected):
    table = DatabaseTable(spark, Database(url), "dw.log", SYNC_LOG, "sync_id", "cdt")
    table.columns = {"sync_id": "sync_id", "duration": "Duration"}
    assert table.update_statement(["duration"]) == expected
