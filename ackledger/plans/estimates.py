"""Approximate queries, which trade a small, bounded error for a cheaper plan."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.operators.decode import valid_records
from ackledger.plans.common import ReconciliationInputs, resolve_output_folder
from ackledger.reports import sketches
from ackledger.storage.tables import SnapshotTable


def distinct_requests_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct requests acked per day, for monitoring the resend ratio."""
    return sketches.daily_distinct_requests(
        ReconciliationInputs(spark, data_dir).acks()
    )


def active_devices_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and seven-day active devices per site from stored daily sketches, mergeable over any range."""
    daily_sketches = sketches.device_sketches(
        ReconciliationInputs(spark, data_dir).acks("structure_id", "source_id")
    )
    sketch_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/device_sketches"
    ).replace(daily_sketches)
    return sketches.active_devices(sketch_table.read())


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail ack latency per request type, for tuning timeouts."""
    return sketches.latency_quantiles(ReconciliationInputs(spark, data_dir).facts())


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter request ids, devices and licenses: all above 0.2% of traffic and none below 0.1%."""
    acks = ReconciliationInputs(spark, data_dir).acks("source_id", "license_id")
    return sketches.heavy_hitters(acks, ["req_id", "source_id", "license_id"])


def orphan_screen_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find acked ids that are definitely missing from the log, using a stored Bloom filter instead of a log lookup."""
    inputs = ReconciliationInputs(spark, data_dir)
    bloom_filter = sketches.KnownIds(
        spark, f"{resolve_output_folder(spark, output)}/known_ids"
    ).build(inputs.sync_log)
    return bloom_filter.certain_orphans(
        valid_records(inputs.payloads).select("req_id", "arrival_ts")
    )


def request_trace_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all acks for a deterministic 5% sample of request ids, for audits and replays."""
    return sketches.trace_sample(
        valid_records(ReconciliationInputs(spark, data_dir).payloads)
    )
