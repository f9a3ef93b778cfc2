"""Queries on the health of the topic."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.operators.decode import validate
from ackledger.plans.common import ReconciliationInputs
from ackledger.reports import commits, topic


def ack_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records by day and outcome: rejected, suppressed, unmatched, skipped or applied."""
    inputs = ReconciliationInputs(spark, data_dir)
    return topic.daily_funnel(validate(inputs.payloads), inputs.requests())


def dedup_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accepted ack counts for deduplication windows from ten seconds to six hours."""
    return topic.window_sweep(
        ReconciliationInputs(spark, data_dir).acks().select("req_id", "arrival_ms")
    )


def open_window_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly peak number of request ids with an open deduplication window, for capacity planning."""
    return topic.open_window_peaks(ReconciliationInputs(spark, data_dir).accepted())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that are missing from the ingested records."""
    return topic.offset_gaps(ReconciliationInputs(spark, data_dir).raw_acks)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition: the backlog it would read if it restarted now."""
    inputs = ReconciliationInputs(spark, data_dir)
    return topic.consumer_lag(inputs.raw_acks, inputs.committed_offsets)


def record_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily commit delays per consumer group, and how many records an offset rewind exposed to redelivery."""
    inputs = ReconciliationInputs(spark, data_dir)
    return commits.commit_delays(inputs.raw_acks, inputs.committed_offsets)


def late_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile record lateness relative to earlier offsets in the same partition, to help choose a watermark delay."""
    return topic.lateness_profile(ReconciliationInputs(spark, data_dir).raw_acks)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: payload fields and types, when each was first seen, and which the decoder ignores."""
    return topic.profile_payload_fields(ReconciliationInputs(spark, data_dir).payloads)
