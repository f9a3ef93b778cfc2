"""Queries on machine lock state over time."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.operators.positions import arrival_span
from ackledger.plans.common import ReconciliationInputs
from ackledger.reports import locks


def lock_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acknowledged lock requests as ordered writes per machine, flagging writes to unknown machines."""
    inputs = ReconciliationInputs(spark, data_dir)
    return locks.lock_writes(inputs.locks(), inputs.machines)


def lock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's lock flag history as validity intervals."""
    inputs = ReconciliationInputs(spark, data_dir)
    return locks.lock_periods(inputs.locks(), inputs.machines)


def stale_lock_restores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expiry events that overwrote a newer lock value with a stale one, and how long the stale value lasted."""
    inputs = ReconciliationInputs(spark, data_dir)
    return locks.stale_restores(inputs.locks(), inputs.machines)


def lock_intent_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machines whose final lock flag does not match their latest lock request, with the reason."""
    inputs = ReconciliationInputs(spark, data_dir)
    return locks.intent_mismatches(
        inputs.accepted(), inputs.requests(), inputs.machines
    )


def requests_while_locked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-lock requests that were sent to a machine while it was locked."""
    inputs = ReconciliationInputs(spark, data_dir)
    return locks.requests_while_locked(
        inputs.locks(), inputs.machines, inputs.requests()
    )


def locked_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's locked time per day over the date range of the records."""
    return locks.locked_time_daily(
        lock_history(spark, data_dir),
        arrival_span(ReconciliationInputs(spark, data_dir).raw_acks),
    )
