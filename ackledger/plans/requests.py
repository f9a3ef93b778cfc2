"""Queries on request acknowledgement rates and latency."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.functions.instants import as_timestamp
from ackledger.operators.positions import arrival_span, latest_arrival
from ackledger.plans.common import ReconciliationInputs
from ackledger.reports import requests


def request_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request fact table with each request's first ack time, latency and ack count."""
    request_cols = ["sync_id", "machine_id", "trigger_type", as_timestamp("created")]
    return (
        ReconciliationInputs(spark, data_dir)
        .facts()
        .select(*request_cols, "acks", as_timestamp("first_ack"), "latency_ms")
    )


def overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests still unacknowledged as of the latest record, as candidates for resending."""
    inputs = ReconciliationInputs(spark, data_dir)
    return requests.overdue_requests(
        inputs.facts(), inputs.sync_log, latest_arrival(inputs.raw_acks)
    )


def request_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up response counts, exact latency percentiles and mean duration by day and request type, with totals."""
    return requests.service_rollup(ReconciliationInputs(spark, data_dir).facts())


def request_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of requests and machines waiting for an ack."""
    inputs = ReconciliationInputs(spark, data_dir)
    return requests.hourly_backlog(inputs.facts(), arrival_span(inputs.raw_acks))


def machine_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's ack rate, typical latency, last ack and longest streak of unacknowledged requests."""
    inputs = ReconciliationInputs(spark, data_dir)
    return requests.machine_health(inputs.facts(), inputs.machines)


def request_reissue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unacknowledged requests that were reissued under new ids, and count the attempts."""
    return requests.reissue_chains(ReconciliationInputs(spark, data_dir).facts())


def structure_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an entire site acknowledged none of its requests."""
    inputs = ReconciliationInputs(spark, data_dir)
    return requests.site_outages(inputs.facts(), inputs.machines)


def sync_log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request ids with multiple log rows, and flag whether the choice of row changes what is written."""
    return requests.log_conflicts(ReconciliationInputs(spark, data_dir).sync_log)


def early_ack_rescues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether acks that arrived before their log row were recovered by a window expiry or a later ack."""
    inputs = ReconciliationInputs(spark, data_dir)
    return requests.early_ack_rescues(inputs.accepted(), inputs.requests())
