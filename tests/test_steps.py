"""Test that time-sliced stream processing gives consistent results across step sizes, restarts and time ranges."""

import math
import threading
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import sleep
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ackledger.operators import dedup
from ackledger.plans import catalog
from ackledger.schemas import MACHINES, RAW_ACKS, SYNC_LOG
from ackledger.session import session_settings
from ackledger.settings import JobSettings
from ackledger.sources.datasets import Dataset
from ackledger.sources.topic import Topic
from ackledger.storage.folders import Folder
from ackledger.storage.tables import KeyedTable
from ackledger.storage.targets import Location
from ackledger.streaming.classify import AckClassifier
from ackledger.streaming.lookup import RequestLookup
from ackledger.streaming.reconcile import Reconciler
from ackledger.streaming.steps import STEP_ROWS_SETTING, Slices, start_in_steps
from ackledger.streaming.timeouts import TimeoutMonitor
from ackledger.streaming.traffic import BurstMonitor
from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    at,
    collect_multiset,
    frame,
    log_row,
    ack_record,
    run_sql_statement,
    collect_tuples,
    write_table,
)


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("ack_reconcile_resume", Reconciler),
        ("ack_reconcile_growing_log", Reconciler),
        ("ack_database_sink_stream", Reconciler),
        ("ack_dedup_stream", AckClassifier),
        ("ack_bursts_stream", BurstMonitor),
        ("request_timeout_stream", TimeoutMonitor),
    ],
)
def test_replay_resumes_from_failed_step(
    spark, awkward_dir, tmp_path, monkeypatch, name, job
):
    original_write, step_numbers = job._write, []

    def write_and_fail_once(self, step):
        step_numbers.append(step.number)
        original_write(self, step)
        if len(step_numbers) == 2:
            raise RuntimeError("stop on purpose")

    monkeypatch.setattr(job, "_write", write_and_fail_once)
    with session_settings(spark, {STEP_ROWS_SETTING: "370"}):
        with pytest.raises(StreamingQueryException, match="stop on purpose"):
            catalog()[name](spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            catalog()[name](spark, awkward_dir, str(tmp_path)),
            run_sql_statement(name, awkward_dir),
        )
    assert step_numbers[:4] == [1, 2, 2, 3]


def test_out_of_order_files_across_steps_match_batch_result_with_one_log_lookup(
    spark, data_root, feed, monkeypatch
):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    original_rows_for = KeyedTable.rows_for
    lookups = []
    monkeypatch.setattr(
        KeyedTable,
        "rows_for",
        lambda *args: lookups.append(1) or original_rows_for(*args),
    )
    records = sorted(
        collect_tuples(pq.read_table(dataset.path("raw_acks"))),
        key=lambda row: row[2:4],
    )
    records_per_file = math.ceil(len(records) / 8)
    for start in range(0, len(records), records_per_file):
        feed.add(*records[start : start + records_per_file])

    source = Topic(path=feed.topic.path, options={"maxFilesPerTrigger": "1"})
    job = Reconciler(
        spark,
        JobSettings(
            source,
            Location(feed.run.path("log")),
            Location(feed.run.path("flags")),
            feed.run,
        ),
    )
    job.targets.load(dataset.sync_log, dataset.machines)
    with session_settings(spark, {STEP_ROWS_SETTING: str(3 * records_per_file)}):
        job.start().awaitTermination()
    assert_same_rows(
        job.targets.read(), run_sql_statement("ack_reconcile_backfill", dataset.folder)
    )
    assert dict(collect_tuples(job.positions.read())) == {
        partition: offset + 1 for _, _, partition, offset, _ in records
    }
    assert len(lookups) == 1


def start_offset_stream_in_steps(feed, write, min_steps: int):
    stream_df = feed.stream().selectExpr(
        "unix_millis(arrival_ts) AS arrival_ms", "msg_offset"
    )

    def write_offsets(step):
        write((step.number, *sorted(row.msg_offset for row in step.rows.collect())))

    return start_in_steps(feed.run, stream_df, write_offsets, min_steps=min_steps)


def test_each_slice_is_committed_and_stopped_backlog_resumes_from_checkpoint(
    spark, feed
):
    processed_steps = []
    second_step_started = threading.Event()

    def write(step):
        processed_steps.append(step)
        if len(processed_steps) == 2:
            second_step_started.set()
            sleep(2)

    feed.add(*[ack_record(offset, -offset, "a") for offset in range(6)])
    query = start_offset_stream_in_steps(feed, write, 3)
    assert second_step_started.wait(120)
    query.stop()
    assert (len(processed_steps), spark.streams.active, query.exception()) == (
        2,
        [],
        None,
    )

    start_offset_stream_in_steps(feed, write, 3).awaitTermination()
    assert [processed_steps[0], *set(processed_steps[1:-1]), processed_steps[-1]] == [
        (1, 4, 5),
        (2, 2, 3),
        (3, 0, 1),
    ]
    commits = Path(feed.run.path("steps")).glob("*/checkpoint/commits/[0-9]*")
    assert sorted(commit.name for commit in commits) == ["0", "1", "2"]


def test_completed_backlog_is_not_reprocessed_on_batch_replay(feed):
    processed_steps = []
    job = SimpleNamespace(
        start=lambda: start_offset_stream_in_steps(feed, processed_steps.append, 2)
    )
    feed.send(job, ack_record(0, 0, "a"), ack_record(1, 1, "a"), then_crash=True)
    job.start().awaitTermination()
    assert processed_steps == [(1, 0), (2, 1)]


def test_single_step_batch_is_not_sliced_after_restart(feed):
    processed_steps = []

    def write_and_fail(step):
        processed_steps.append(step)
        raise RuntimeError("stop on purpose")

    feed.add(ack_record(0, 0, "a"), ack_record(1, 1, "a"))
    with pytest.raises(StreamingQueryException, match="stop on purpose"):
        start_offset_stream_in_steps(feed, write_and_fail, 1).awaitTermination()
    start_offset_stream_in_steps(feed, processed_steps.append, 2).awaitTermination()
    assert processed_steps == [(0, 0, 1)] * 2


def test_handles_pre_epoch_and_far_future_timestamps(spark, tmp_path):
    timestamps = [datetime(year, 6, 1, tzinfo=UTC) for year in (1969, 2300, 9999)]
    seconds = [(ts - START).total_seconds() for ts in timestamps]
    write_table(
        tmp_path / "raw_acks.parquet",
        [ack_record(*offset_and_time, "a") for offset_and_time in enumerate(seconds)],
        RAW_ACKS,
    )
    write_table(
        tmp_path / "sync_log.parquet",
        [log_row("a", created) for created in seconds],
        SYNC_LOG,
    )

    def run_query(name: str, *columns: str) -> Counter:
        return collect_multiset(catalog()[name](spark, str(tmp_path)).select(*columns))

    expected_events = [("ack", ts) for ts in timestamps] + [
        ("expired", ts + timedelta(minutes=2)) for ts in timestamps
    ]
    assert run_query("ack_dedup_stream", "kind", "event_ts") == Counter(expected_events)
    assert run_query("ack_bursts_stream", "req_id", "first_ts") == Counter(
        ("a", ts) for ts in timestamps
    )
    assert run_query("request_timeout_stream", "created_ts", "ack_ts") == Counter(
        zip(timestamps, timestamps)
    )


def test_hot_key_with_distinct_timestamps_is_not_shuffled_by_id(
    feed, hot_routes, monkeypatch
):
    original_in_order = dedup._in_order
    shuffled_by_id = Counter()
    monkeypatch.setattr(
        dedup,
        "_in_order",
        lambda acks: shuffled_by_id.update(collect_multiset(acks.select("req_id")))
        or original_in_order(acks),
    )
    seconds = range(0, 3000, 10)
    job = AckClassifier(feed.stream(), feed.run)
    feed.send(
        job,
        *[ack_record(time, time, "hot") for time in seconds],
        *[ack_record(n, n, f"id{n}", 1) for n in range(700)],
    )
    accepted_df = (
        job.table.read().where("req_id = 'hot' AND kind = 'ack'").select("event_ts")
    )
    assert sorted(collect_tuples(accepted_df)) == [
        (at(time),) for time in brute_force.window_starts(seconds, 120)
    ]
    assert (shuffled_by_id.total(), shuffled_by_id["hot",]) == (700, 0)


def test_wall_clock_query_expires_windows_during_run_and_on_completion(
    spark, awkward_dir, tmp_path
):
    with session_settings(spark, {STEP_ROWS_SETTING: "600"}):
        result_df = catalog()["ack_reconcile_wall_clock"](
            spark, awkward_dir, str(tmp_path), window_ms=1
        )
    assert collect_multiset(result_df.where("target = 'sync_log'")) <= collect_multiset(
        run_sql_statement("ack_reconcile_backfill", awkward_dir)
    )
    outcomes_df = spark.read.parquet(str(tmp_path / "outcomes"))
    ack_counts, expiry_counts = (
        collect_multiset(outcomes_df.where(outcomes_df.kind == kind).select("req_id"))
        for kind in ("ack", "expired")
    )
    assert ack_counts == expiry_counts
    assert ack_counts["gateway",] == 2


def test_backlog_is_written_as_one_zstd_file_per_input_task_and_slice(feed):
    codecs = []

    def record_codecs(step):
        files = Path(step.backlog.folder.path).glob(
            f"until_ms={step.last_ms}/*.parquet"
        )
        codecs.append(
            [
                pq.read_metadata(path).row_group(0).column(0).compression
                for path in files
            ]
        )

    for partition in range(2):
        feed.add(*[ack_record(offset, offset, "a", partition) for offset in range(4)])
    stream_df = feed.stream().selectExpr("unix_millis(arrival_ts) AS arrival_ms")
    start_in_steps(feed.run, stream_df, record_codecs, min_steps=2).awaitTermination()
    assert codecs == [["ZSTD", "ZSTD"]] * 2


def test_large_slice_count_writes_one_file_per_slice(spark, tmp_path):
    df = spark.range(280, numPartitions=4).selectExpr("id", "id % 70 AS until_ms")
    slices = Slices.store(df, Folder(spark, str(tmp_path)), "slices", 70)
    assert len(list(tmp_path.glob("slices/*/*.parquet"))) == 70
    assert sorted(collect_tuples(slices.read([3]))) == [(3,), (73,), (143,), (213,)]


def test_step_looks_up_only_requests_for_its_acks_and_carried_over_windows(
    spark, feed, monkeypatch
):
    original_requests_for = RequestLookup.requests_for
    sync_ids_per_step = []

    def record_requests(*args):
        requests_df = original_requests_for(*args)
        sync_ids_per_step.append(
            "".join(sorted(row.sync_id for row in requests_df.collect()))
        )
        return requests_df

    job = Reconciler(
        spark,
        JobSettings(
            feed.topic,
            Location(feed.run.path("log")),
            Location(feed.run.path("flags")),
            feed.run,
        ),
    )
    job.targets.load(
        frame(spark, map(log_row, "abcde"), SYNC_LOG),
        frame(spark, [(7, 0, None)], MACHINES),
    )
    feed.send(job, ack_record(0, 0, "a"))
    monkeypatch.setattr(RequestLookup, "requests_for", record_requests)
    with session_settings(spark, {STEP_ROWS_SETTING: "2"}):
        feed.send(
            job,
            *[
                ack_record(offset, 1000 * offset, req_id)
                for offset, req_id in enumerate("bcde", 1)
            ],
        )
    assert sync_ids_per_step == ["abc", "cde"]
    assert collect_multiset(job.outcomes.read().select("outcome")) == {("acked",): 9}
