"""Test that the auxiliary streaming jobs produce the same tables regardless of how input is split across runs."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ackledger.schemas import SYNC_LOG
from ackledger.sources.topic import stream_parquet
from ackledger.streaming.archive import TopicArchive
from ackledger.streaming.classify import AckClassifier
from ackledger.streaming.devices import DeviceRegistry, SilenceMonitor
from ackledger.streaming.timeouts import TimeoutMonitor
from ackledger.streaming.traffic import RateMonitor, StormMonitor
from tests.support import (
    assert_same_rows,
    at,
    collect_multiset,
    log_row,
    ack_record,
    run_sql_statement,
    collect_tuples,
    write_table,
)


@pytest.fixture
def halves(awkward_dir):
    """Split the edge-case records into two batches, with the second mostly older than the first."""
    records = collect_tuples(pq.read_table(f"{awkward_dir}/raw_acks.parquet"))
    rng = random.Random(6)
    records.sort(key=lambda row: row[-1].day in (9, 10) or rng.random() < 0.3)
    return records[: len(records) // 3], records[len(records) // 3 :]


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (RateMonitor, "ack_rate_stream"),
        (StormMonitor, "retry_storm_stream"),
        (SilenceMonitor, "device_silence_stream"),
        (DeviceRegistry, "device_registry_stream"),
    ],
)
def test_late_records_and_batch_replay_do_not_affect_results(
    feed, halves, awkward_dir, monitor, statement
):
    job = monitor(feed.stream(), feed.run)
    feed.send(job, *halves[0], then_crash=True)
    feed.send(job, *halves[1])
    assert_same_rows(job.table.read(), run_sql_statement(statement, awkward_dir))


def test_archive_stores_each_record_exactly_once(feed, halves):
    job = TopicArchive(feed.stream(), feed.run)
    feed.send(job, *halves[0], then_crash=True)
    new_partition_ack = ack_record(0, 0, "a", partition=77)
    feed.send(job, *halves[1], *halves[0][:50], new_partition_ack)
    assert collect_multiset(job.read().drop("arrival_date")) == dict.fromkeys(
        [*halves[0], *halves[1], new_partition_ack], 1
    )
    assert Path(feed.run.path("archive"), "arrival_date=2025-03-08").is_dir()


def test_restart_within_dedup_window_does_not_accept_duplicates(feed):
    job = AckClassifier(feed.stream(), feed.run)
    feed.send(job, ack_record(0, 0, "a"), then_crash=True)
    feed.send(
        job,
        ack_record(0, 0, "a"),
        ack_record(1, 119, "a"),
        ack_record(2, 120, "a"),
        ack_record(3, 240, None),
    )
    assert sorted(
        collect_tuples(
            job.table.read().select("event_ts", "kind", "accepted_ts", "msg_offset")
        )
    ) == [
        (at(0), "ack", at(0), 0),
        (at(0), "duplicate", at(0), 0),
        (at(119), "duplicate", at(0), 1),
        (at(120), "ack", at(120), 2),
        (at(120), "expired", at(0), 0),
        (at(240), "expired", at(120), 2),
    ]
    assert job.windows.waiting.latest().where("req_id IS NOT NULL").isEmpty()


def test_requests_stay_pending_across_restart_when_ack_stream_lags(
    spark, feed, tmp_path
):
    log_rows = [
        log_row("a", created=200),
        log_row("b", created=200),
        log_row("c", created=200),
        log_row("z", created=9_000),
    ]
    write_table(tmp_path / "log" / "0.parquet", log_rows, SYNC_LOG)
    job = TimeoutMonitor(
        stream_parquet(spark, str(tmp_path / "log"), SYNC_LOG), feed.stream(), feed.run
    )
    feed.send(
        job,
        ack_record(0, 79.999, "a"),
        ack_record(1, 80, "c"),
        ack_record(2, 250, None),
    )
    feed.send(job, ack_record(3, 319.999, "a"), ack_record(4, 320, "b"))
    assert sorted(collect_tuples(job.table.read())) == [
        ("a", at(200), at(319.999), False),
        ("b", at(200), None, True),
        ("c", at(200), at(80), False),
    ]


def test_silence_alerts_update_only_for_devices_with_new_records_or_timeouts(
    spark, feed
):
    def send_and_get_updated_devices(*records: tuple) -> set[str]:
        feed.send(job, *records)
        latest_changes_path = max(
            Path(feed.run.path("silence_alerts"), "changes").glob("version=*")
        )
        return {
            device
            for (device,) in collect_tuples(
                spark.read.parquet(str(latest_changes_path)).select("source_id")
            )
        }

    job = SilenceMonitor(feed.stream(), feed.run, silence_ms=100_000)
    arrivals = [(0, "late"), (150, "late"), (0, "gone"), (140, "due")]
    feed.send(
        job,
        *[
            ack_record(offset, time, "a", source_id=device)
            for offset, (time, device) in enumerate(arrivals)
        ],
    )
    assert send_and_get_updated_devices(ack_record(4, 75, "a", source_id="late")) == {
        "late"
    }
    assert send_and_get_updated_devices(ack_record(5, 240, None)) == {"due"}
    assert sorted(collect_tuples(job.table.read())) == [
        ("due", at(140), at(240), None),
        ("gone", at(0), at(100), None),
    ]
