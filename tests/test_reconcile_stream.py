"""Test the streaming reconciliation job, restarting it between steps so that each step also covers recovery."""

import time
from dataclasses import replace
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ackledger.schemas import COMMITTED_OFFSETS, MACHINES, SYNC_LOG
from ackledger.settings import JobSettings, Resume, Rules
from ackledger.storage.targets import Location
from ackledger.streaming.reconcile import Reconciler
from ackledger.streaming.windows import WALL_CLOCK, Windowing
from tests.support import (
    START_MS,
    at,
    frame,
    log_row,
    ack_record,
    collect_tuples,
    write_table,
)


@pytest.fixture
def reconciler(spark, feed):
    def create_reconciler(log_rows, run=feed.run, **overrides) -> Reconciler:
        locations = Location(run.path("log")), Location(run.path("machines"))
        job = Reconciler(spark, JobSettings(feed.topic, *locations, run, **overrides))
        job.targets.load(
            frame(spark, log_rows, SYNC_LOG), frame(spark, [(7, 9, "site")], MACHINES)
        )
        return job

    return create_reconciler


def get_acknowledged_sync_ids(job: Reconciler) -> set[str]:
    return {row.sync_id for row in job.targets.log.read().where("status = 1").collect()}


def get_lock_flag(job: Reconciler) -> int:
    return job.targets.machines.read().first().is_lock


def get_sorted_events(job: Reconciler) -> list[tuple]:
    rows = collect_tuples(job.outcomes.read().select("event_ms", "req_id", "kind"))
    return sorted(
        ((event_ms - START_MS) // 1000, req_id, kind) for event_ms, req_id, kind in rows
    )


def test_failure_between_log_and_machine_updates_loses_no_data(
    reconciler, feed, monkeypatch
):
    def fail_update(_):
        raise OSError("machines are unreachable")

    job = reconciler([log_row("a", kind=4, value=1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patch.setattr(job.targets.machines, "update", fail_update)
        feed.send(job, ack_record(0, 0, "a"), ack_record(1, 1, None))
    assert (
        get_acknowledged_sync_ids(job),
        get_lock_flag(job),
        job.positions.exists(),
    ) == ({"a"}, 9, False)

    feed.send(job, ack_record(2, 60, "a"))
    assert get_lock_flag(job) == 1
    assert get_sorted_events(job) == [(0, "a", "ack")]
    assert collect_tuples(job.quarantine.read()) == [
        (*ack_record(1, 1, None), "missing_req_id")
    ]
    assert collect_tuples(job.positions.read()) == [(0, 3)]


@pytest.mark.parametrize(("reapply", "expected"), [(True, {"early"}), (False, set())])
def test_reapply_on_expiry_matches_ack_received_before_its_log_row(
    spark, reconciler, feed, reapply, expected
):
    job = reconciler([], rules=Rules(reapply_on_expiry=reapply))
    feed.send(job, ack_record(0, 0, "early"))
    job.targets.log.insert(
        frame(spark, [log_row("early", created=30, ended=35)], SYNC_LOG)
    )
    feed.send(job, ack_record(1, 120, "other"))
    assert get_acknowledged_sync_ids(job) == expected


def test_buffers_acks_for_allowed_lateness_and_still_processes_later_arrivals(
    reconciler, feed
):
    job = reconciler(
        [log_row("a"), log_row("b")], windows=Windowing(lateness_ms=300_000)
    )
    feed.send(job, ack_record(0, 100, "a"), ack_record(1, 130, "a"))
    feed.send(job, ack_record(2, 0, "a"), ack_record(3, 1_000, None))
    feed.send(job, ack_record(4, 5, "b"))
    assert get_sorted_events(job) == [
        (0, "a", "ack"),
        (5, "b", "ack"),
        (120, "a", "expired"),
        (125, "b", "expired"),
        (130, "a", "ack"),
        (250, "a", "expired"),
    ]


def test_stale_lock_in_later_batch_does_not_overwrite_newer_state(reconciler, feed):
    job = reconciler(
        [log_row("lock", kind=4, value=1), log_row("unlock", kind=4, value=0)]
    )
    feed.send(job, ack_record(0, 1_000, "unlock"))
    feed.send(job, ack_record(1, 0, "lock"))
    assert (get_acknowledged_sync_ids(job), get_lock_flag(job)) == (
        {"lock", "unlock"},
        0,
    )


@pytest.mark.parametrize("batch_size", [1, 2])
def test_wall_clock_lock_state_is_independent_of_partition_order(
    reconciler, feed, batch_size
):
    log_rows = [log_row("lock", kind=4, value=1), log_row("unlock", kind=4, value=0)]
    job = reconciler(log_rows, windows=Windowing(clock=WALL_CLOCK))
    for records in batched(
        [ack_record(0, 0, "lock", partition=1), ack_record(0, 1_000, "unlock")],
        batch_size,
    ):
        feed.send(job, *records)
    assert get_lock_flag(job) == 0


def test_resumes_from_consumer_group_committed_offsets(reconciler, feed, tmp_path):
    group_offsets = [("main", 0, 9), ("main", 0, 1), ("main", 1, 5), ("other", 2, 1)]
    commits = [
        (i, *group_offset, at(0)) for i, group_offset in enumerate(group_offsets)
    ]
    resume = Resume(
        write_table(tmp_path / "commits.parquet", commits, COMMITTED_OFFSETS), "main"
    )
    job = reconciler(map(log_row, "abcd"), resume=resume)
    feed.send(
        job,
        ack_record(0, 0, "a"),
        ack_record(1, 0, "b"),
        ack_record(0, 0, "c", partition=1),
        ack_record(0, 0, "d", partition=2),
    )
    assert get_acknowledged_sync_ids(job) == {"b", "c", "d"}


def test_wall_clock_windows_expire_without_further_records(reconciler, feed):
    unbounded_run = replace(feed.run, until_caught_up=False, trigger_seconds=1)
    job = reconciler(
        [log_row("a")],
        run=unbounded_run,
        windows=Windowing(window_ms=1_500, clock=WALL_CLOCK),
    )
    feed.add(ack_record(0, 0, "a"), ack_record(1, 86_400, "a"))
    query = job.start()
    try:
        deadline = time.monotonic() + 180
        while time.monotonic() < deadline and not query.awaitTermination(0.5):
            if len(list(Path(unbounded_run.path("outcomes")).glob("batch_id=*"))) == 2:
                break
    finally:
        query.stop()
    outcomes_df = job.outcomes.read().selectExpr(
        "kind", "event_ms - accepted_ms", "msg_offset", "outcome"
    )
    assert sorted(collect_tuples(outcomes_df)) == [
        ("ack", 0, 0, "acked"),
        ("expired", 1_500, 0, "acked"),
    ]
