from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from ackledger.operators.skew import SMALL_INPUT_BYTES_SETTING
from ackledger.schemas import SYNC_LOG
from ackledger.session import session_settings
from ackledger.storage.scratch import scratch_folder, scratch_root, scratch_scope
from ackledger.storage.tables import BatchLog, KeyedTable, SnapshotTable
from ackledger.storage.targets import open_log_table
from tests.support import collect_multiset, frame, log_row, collect_tuples

KEY_VALUE_SCHEMA = "key string, value long"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path)).replace(spark.range(2))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("on purpose"))
            )
        )
    assert table.read().count() == 2
    assert table.replace(spark.range(3)).read().count() == 3


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    for rows in ([("a", 1), ("b", 1)], [("a", 2), ("c", 2)], [("a", None)]):
        table.upsert(frame(spark, rows, KEY_VALUE_SCHEMA))
    assert dict(collect_tuples(table.read())) == {"a": None, "b": 1, "c": 2}
    table.upsert(frame(spark, [("b", 4)], KEY_VALUE_SCHEMA))
    assert sorted(collect_tuples(spark.read.parquet(table.snapshot_path()))) == [
        ("a", None),
        ("b", 4),
        ("c", 2),
    ]


def test_updates_do_not_affect_later_inserts_and_labelled_inserts_are_idempotent(
    spark, tmp_path
):
    def acknowledge(sync_id: str) -> None:
        log_table.update(
            frame(
                spark,
                [(sync_id, 1, "00:00:05")],
                "sync_id string, status int, duration string",
            )
        )

    log_table = open_log_table(spark, str(tmp_path)).replace(
        frame(spark, [log_row("a")], SYNC_LOG)
    )
    acknowledge("a")
    for _ in range(2):
        log_table.insert(
            frame(spark, [log_row("a"), log_row("b")], SYNC_LOG), label="first"
        )
    acknowledge("b")
    assert sorted(collect_tuples(log_table.read().select("sync_id", "status"))) == [
        ("a", 0),
        ("a", 1),
        ("b", 1),
    ]


def test_read_after_update_and_insert_does_not_materialize_full_log(spark, tmp_path):
    log_table = open_log_table(spark, str(tmp_path / "log")).replace(
        frame(spark, [log_row("a"), log_row(None)], SYNC_LOG)
    )
    log_table.update(
        frame(
            spark, [("a", 1, "00:00:05")], "sync_id string, status int, duration string"
        )
    )
    log_table.insert(
        frame(spark, [log_row("a"), log_row("a"), *[log_row("b")] * 50], SYNC_LOG)
    )
    with patch(
        "ackledger.storage.scratch.scratch_root", return_value=str(tmp_path / "scratch")
    ):
        row_counts = collect_multiset(log_table.read().select("sync_id", "status"))
    assert row_counts == {("a", 1): 1, ("a", 0): 2, ("b", 0): 50, (None, 0): 1}
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("scratch/**/*.parquet")
        )
        == 1
    )


def test_small_key_lookup_on_large_snapshot_uses_predicate_pushdown(
    spark, tmp_path, capsys
):
    with session_settings(spark, {SMALL_INPUT_BYTES_SETTING: "5000"}):
        table = KeyedTable(spark, str(tmp_path), ["id"]).replace(spark.range(50_000))
        matched_df = table.rows_for(spark.range(7, 9), [])
    matched_df.explain("formatted")
    assert "EqualTo(id,7)" in capsys.readouterr().out
    assert sorted(collect_tuples(matched_df)) == [(7,), (8,)]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for _ in range(12):
        table.replace(spark.range(1, numPartitions=1))
    retained_versions = {
        int(path.name.removeprefix("version="))
        for path in (tmp_path / "snapshot").iterdir()
    }
    assert retained_versions == {1, *range(4, 14)}


def test_write_batch_is_idempotent(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        batch_log.write_batch(spark.range(2), batch_id)
    assert batch_log.read().count() == 4


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "inside")
    assert scoped_dir.startswith(scratch_root(spark))
    assert Path(urlparse(unscoped_dir).path).exists()
    assert not Path(urlparse(scoped_dir).path).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///a"}
    )
    assert scratch_root(configured_session) == "hdfs:///a"
