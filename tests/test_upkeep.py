"""Test the output tables of the request log validation and retention jobs."""

import pytest
from pyspark.sql.types import StructType

from ackledger.cli import main
from ackledger.jobs.retention import LogRetention
from ackledger.schemas import MACHINES, RAW_ACKS, SYNC_LOG
from tests.support import (
    at,
    collect_multiset,
    log_row,
    ack_record,
    collect_tuples,
    write_table,
)

DAY_SECONDS = 86_400
SYNC_LOG_WITH_NOTE = StructType(list(SYNC_LOG)).add("note", "string")


def test_each_log_row_is_written_once_as_valid_or_quarantined(spark, tmp_path, capsys):
    valid_row = (*log_row(""), "kept")
    invalid_row = (*log_row(None, ended=-1, machine=8), "kept too")
    log_path = write_table(
        tmp_path / "log.parquet",
        [valid_row, valid_row, invalid_row],
        SYNC_LOG_WITH_NOTE,
    )
    machines_path = write_table(tmp_path / "machines.parquet", [(7, 0, None)], MACHINES)
    main(
        [
            "check-log",
            "--log",
            log_path,
            "--machines",
            machines_path,
            "--output",
            str(tmp_path / "checked"),
        ]
    )
    outputs = (line.split(": ") for line in capsys.readouterr().out.splitlines())
    assert {
        name: sorted(collect_tuples(spark.read.parquet(path))) for name, path in outputs
    } == {
        "sound": [valid_row, valid_row],
        "quarantine": [(*invalid_row, ["no_id", "reversed_time", "unknown_machine"])],
        "fault_counts": [("no_id", 1), ("reversed_time", 1), ("unknown_machine", 1)],
    }


def test_retention_does_not_lose_or_duplicate_rows_across_failures_and_reruns(
    spark, tmp_path, monkeypatch
):
    log_rows = [
        (*log_row(sync_id), "kept")
        for sync_id in ("old", "old", "recent", "unanswered")
    ]
    log_path = write_table(tmp_path / "log.parquet", log_rows, SYNC_LOG_WITH_NOTE)
    write_table(
        tmp_path / "acks" / "0.parquet",
        [ack_record(0, 1, "old"), ack_record(1, 9 * DAY_SECONDS, "recent")],
        RAW_ACKS,
    )
    acks_path = str(tmp_path / "acks")
    output_path = str(tmp_path / "output")
    job = LogRetention(spark, output_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.live, "replace", lambda _: 1 / 0)
        job.run(acks_path, log_path)
    job.run(acks_path, log_path)
    assert collect_multiset(job.live.read().select("sync_id")) == {
        ("recent",): 1,
        ("unanswered",): 1,
    }

    write_table(
        tmp_path / "acks" / "1.parquet",
        [ack_record(2, 12 * DAY_SECONDS, None)],
        RAW_ACKS,
    )
    main(
        [
            "retire",
            "--acks",
            acks_path,
            "--log",
            job.live.snapshot_path(),
            "--output",
            output_path,
            "--keep-days",
            "2",
        ]
    )
    assert collect_tuples(job.live.read()) == log_rows[-1:]
    assert collect_multiset(
        job.history().select("sync_id", "status", "note", "history_date")
    ) == {
        ("old", 1, "kept", at(5).date()): 2,
        ("recent", 1, "kept", at(9 * DAY_SECONDS).date()): 1,
    }
