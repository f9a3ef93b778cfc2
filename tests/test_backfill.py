import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ackledger.jobs.backfill import Backfill
from ackledger.jobs.repair import repair_quarantine
from ackledger.operators.decode import rejected_records, validate
from ackledger.plans.acks import quarantine_repair, sync_log_ack_update
from ackledger.schemas import MACHINES, RAW_ACKS, SYNC_LOG
from ackledger.storage.targets import open_log_table
from tests.support import (
    at,
    collect_multiset,
    frame,
    log_row,
    ack_record,
    run_sql_statement,
    collect_tuples,
    write_table,
)


def test_backfill_writes_all_tables_and_is_idempotent(spark, tmp_path):
    log_rows = [
        log_row("plain", kind=4),
        log_row("lock", kind=9, value=1, status=1),
        log_row("null_value", kind=9, value=None, machine=8),
        log_row("unknown_machine", kind=9, value=1, machine=55),
        log_row("open_ended", ended=None, kind=9, value=3),
        log_row("twice"),
        log_row("twice", created=1, ended=9, kind=9, value=3),
    ]
    req_ids = [
        "plain",
        "lock",
        "null_value",
        "unknown_machine",
        "open_ended",
        "twice",
        "orphan",
        None,
        "plain",
    ]
    acks_path = write_table(
        tmp_path / "acks.parquet",
        [ack_record(i, i, req_id) for i, req_id in enumerate(req_ids)],
        RAW_ACKS,
    )
    extended_schema = StructType(list(SYNC_LOG)).add("note", "string")
    log_path = write_table(
        tmp_path / "log.parquet", [(*row, "kept") for row in log_rows], extended_schema
    )
    machines_path = write_table(
        tmp_path / "machines.parquet", [(7, 9, "a"), (8, 9, "b")], MACHINES
    )

    job = Backfill(spark, str(tmp_path / "output"), window_ms=8_000, lock_type=9)
    job.rebuild(acks_path, log_path, machines_path)
    expected_log = {
        (
            (*row, "kept")
            if row[0] == "open_ended"
            else (*row[:6], 1, "00:00:05", "kept")
        ): 1
        for row in log_rows
    }
    assert collect_multiset(job.table("sync_log").read()) == expected_log
    assert collect_multiset(
        job.table("outcomes").read().select("req_id", "outcome")
    ) == {
        ("plain", "acked"): 2,
        ("lock", "acked_lock"): 1,
        ("null_value", "acked_lock"): 1,
        ("unknown_machine", "acked_lock"): 1,
        ("open_ended", "null_timestamp"): 1,
        ("twice", "acked"): 1,
        ("orphan", "no_log_row"): 1,
    }

    job.rebuild(
        acks_path,
        job.table("sync_log").snapshot_path(),
        job.table("machines").snapshot_path(),
    )
    assert collect_multiset(job.table("sync_log").read()) == expected_log
    assert sorted(collect_tuples(job.table("machines").read())) == [
        (7, 1, "a"),
        (8, 0, "b"),
    ]
    assert collect_tuples(job.table("quarantine").read()) == [
        (*ack_record(7, 7, None), "missing_req_id")
    ]


def test_backfill_fails_before_writing_on_missing_column(spark, tmp_path):
    acks_path = write_table(tmp_path / "acks.parquet", [], RAW_ACKS)
    machines_path = write_table(tmp_path / "machines.parquet", [], MACHINES)
    log_path = write_table(
        tmp_path / "log.parquet",
        [],
        StructType([field for field in SYNC_LOG if field.name != "udt"]),
    )
    with pytest.raises(ValueError, match="lacks the columns udt"):
        Backfill(spark, str(tmp_path / "output")).rebuild(
            acks_path, log_path, machines_path
        )
    assert not (tmp_path / "output").exists()


def test_repair_recovers_only_complete_ids(spark, tmp_path):
    # The corrupt payloads are synthetic test data.
    cases = [
        (b'{"data":{"req_id":"a"}}', "misplaced_id", "a", "acked"),
        (b'{"prev":{"req_id":"gone"},"REQ_ID":"b"}', "misplaced_id", "b", "acked"),
        (b'{"prev":{"req_id":"f"},"req_id":"b","source_', "cut_off", "b", "acked"),
        (b'{"req_id":{"id":"c"}}', "wrong_type", "c", "acked"),
        (b"{'reqId':'d'}", "bad_syntax", "d", "acked_without_lock"),
        (b'{"req_id":"\\u00e9","source_', "cut_off", "\u00e9", "acked"),
        (b'{"req_id":12,"source_id":"\xff"}', "bad_encoding", "12", "acked"),
        (b'ACK "e" OK', "not_an_object", "e", "acked"),
        (b'{req_id:"stranger"}', "bad_syntax", "stranger", "no_log_row"),
        (b'{"req_id":"f', "cut_off", None, "unrecoverable"),
        (b'{"req_id":34', "cut_off", None, "unrecoverable"),
        (None, "empty", None, "unrecoverable"),
    ]
    raw_df = frame(
        spark,
        [(None, case[0], 0, offset, at(0)) for offset, case in enumerate(cases)] * 2,
        RAW_ACKS,
    )
    sync_ids = ["a", "b", "c", "d", "\u00e9", "12", "e", "f", "34"]
    log_rows = [
        log_row(sync_id, kind=4 if sync_id == "d" else 1) for sync_id in sync_ids
    ]
    log_table = open_log_table(spark, str(tmp_path)).replace(
        frame(spark, log_rows, SYNC_LOG)
    )
    report_df = repair_quarantine(
        rejected_records(validate(raw_df)), log_table
    ).orderBy("msg_offset")
    assert collect_tuples(report_df.select("defect", "req_id", "outcome")) == [
        case[1:] for case in cases
    ]
    assert sorted(
        collect_tuples(log_table.read().where(col("status") == 0).select("sync_id"))
    ) == [("34",), ("f",)]


def test_repair_query_updates_exactly_the_requests_reported_as_acked(
    spark, awkward_dir, tmp_path
):
    report_df = quarantine_repair(spark, awkward_dir, str(tmp_path)).where(
        col("outcome").startswith("acked")
    )
    changed_ids = collect_multiset(
        spark.read.parquet(f"{tmp_path}/sync_log/changes").select("sync_id")
    )
    assert (
        changed_ids
        and changed_ids.keys() == collect_multiset(report_df.select("req_id")).keys()
    )


def test_update_query_writes_merged_log(spark, awkward_dir, tmp_path):
    sync_log_ack_update(spark, awkward_dir, str(tmp_path))
    snapshot_df = spark.read.parquet(
        open_log_table(spark, f"{tmp_path}/sync_log").snapshot_path()
    )
    assert collect_multiset(snapshot_df) == collect_multiset(
        run_sql_statement("updated_log", awkward_dir).drop_columns(
            ["status", "duration"]
        )
    )
