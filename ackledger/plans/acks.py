"""Standalone queries for each reconciliation step, for audits and downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ackledger.functions.instants import as_timestamp
from ackledger.jobs.backfill import quarantine_rejects
from ackledger.jobs.repair import repair_quarantine
from ackledger.operators import decode, dedup, requests, updates
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.requests import REQUEST_COLUMNS
from ackledger.plans.common import ReconciliationInputs, resolve_output_folder
from ackledger.schemas import ACKNOWLEDGED
from ackledger.storage.scratch import stage
from ackledger.storage.tables import SnapshotTable
from ackledger.storage.targets import open_log_table, open_machines_table


def acknowledged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acknowledged sync requests and their durations after applying all acks."""
    inputs = ReconciliationInputs(spark, data_dir)
    updated_log = updates.apply_log_changes(
        inputs.sync_log, updates.log_changes_from_acks(inputs.acks(), inputs.sync_log)
    )
    return updated_log.where(col("status") == ACKNOWLEDGED).select(
        "sync_id", "machine_id", "status", "duration"
    )


def ack_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each record's request id or reject reason, and write rejected records to a quarantine table."""
    quarantine_table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/quarantine"
    )
    return quarantine_rejects(
        ReconciliationInputs(spark, data_dir).raw_acks, quarantine_table
    ).select(*POSITION_COLUMNS, "req_id", "reject_reason")


def ack_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid acks into typed columns, regardless of the device's field naming convention."""
    return decode.decode_acks(ReconciliationInputs(spark, data_dir).payloads)


def ack_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ack's position, timestamp and key from the broker metadata rather than the payload."""
    return decode.decode_ack_envelopes(ReconciliationInputs(spark, data_dir).payloads)


def ack_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate acks, keeping the first per request id and the first after each window expires."""
    return (
        ReconciliationInputs(spark, data_dir)
        .accepted()
        .select("req_id", as_timestamp("accepted"), *POSITION_COLUMNS)
    )


def ack_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate ack with the start of the window that suppressed it."""
    duplicates_df = dedup.duplicate_acks(ReconciliationInputs(spark, data_dir).acks())
    return duplicates_df.select(
        "req_id",
        *POSITION_COLUMNS,
        as_timestamp("seen"),
        as_timestamp("accepted"),
        "delay_ms",
    )


def ack_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplication window with its expiry time, duplicate count and last-seen time."""
    return dedup.ack_windows(ReconciliationInputs(spark, data_dir).acks()).select(
        "req_id",
        as_timestamp("accepted"),
        *POSITION_COLUMNS,
        as_timestamp("expired"),
        as_timestamp("last_seen"),
        "duplicates",
    )


def sync_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup columns of every log row, filling null integers with zero."""
    return requests.fill_null_integers(
        ReconciliationInputs(spark, data_dir).sync_log
    ).select("sync_id", *REQUEST_COLUMNS)


def sync_log_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to one request per id, as used for lookups."""
    return ReconciliationInputs(spark, data_dir).requests()


def request_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's duration from creation to completion, in seconds and as HH:MM:SS."""
    durations_df = requests.with_duration(
        ReconciliationInputs(spark, data_dir).sync_log
    )
    return durations_df.select("sync_id", "cdt", "udt", "duration_seconds", "duration")


def ack_log_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted ack to its request."""
    inputs = ReconciliationInputs(spark, data_dir)
    matched_df = requests.join_requests(inputs.accepted("source_id"), inputs.requests())
    return matched_df.select(
        "req_id", as_timestamp("accepted"), "source_id", *REQUEST_COLUMNS
    )


def ack_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted acks that have no matching request in the log."""
    inputs = ReconciliationInputs(spark, data_dir)
    orphans_df = requests.orphan_acks(inputs.accepted("source_id"), inputs.sync_log)
    return orphans_df.select(
        "req_id", as_timestamp("accepted"), *POSITION_COLUMNS, "source_id"
    )


def ack_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of how each accepted ack and expiry affects the log and machines tables."""
    inputs = ReconciliationInputs(spark, data_dir)
    events_df = dedup.to_ack_events(
        requests.with_outcome(inputs.accepted(), inputs.requests())
    )
    return events_df.select(
        "req_id",
        "kind",
        as_timestamp("event"),
        *POSITION_COLUMNS,
        "outcome",
        "duration",
    )


def lock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted acks for lock requests, with the target machine and requested lock value."""
    locks_df = ReconciliationInputs(spark, data_dir).locks()
    return locks_df.select(
        "req_id",
        as_timestamp("accepted"),
        "machine_id",
        col("trigger_ref").alias("lock_value"),
    )


def sync_log_ack_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the acks into a stored copy of the log and return the changed rows with their old and new values."""
    inputs = ReconciliationInputs(spark, data_dir)
    changes = stage(updates.log_changes_from_acks(inputs.acks(), inputs.sync_log))
    updated_log = updates.apply_log_changes(inputs.sync_log, changes)
    open_log_table(spark, f"{resolve_output_folder(spark, output)}/sync_log").replace(
        updated_log
    )
    return updates.log_differences(inputs.sync_log, changes)


def machine_lock_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest acked locks into a stored copy of the machines table and report which request set each flag."""
    inputs = ReconciliationInputs(spark, data_dir)
    changes = stage(
        updates.last_lock_writes(
            dedup.to_ack_events(inputs.locks(), with_expiries=False)
        )
    )
    machines_table = open_machines_table(
        spark, f"{resolve_output_folder(spark, output)}/machines"
    ).replace(inputs.machines)
    machines_table.update(changes.select("machine_id", "is_lock"))
    return (
        inputs.machines.select("machine_id", col("is_lock").alias("old_lock"))
        .join(machines_table.read(), "machine_id")
        .join(changes.drop("is_lock"), "machine_id", "left")
        .select("machine_id", "old_lock", "is_lock", "req_id", as_timestamp("accepted"))
    )


def quarantine_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover request ids from rejected payloads and acknowledge their requests in a stored copy of the log."""
    inputs = ReconciliationInputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    quarantine_table = SnapshotTable(spark, f"{output_dir}/quarantine")
    quarantine_table.replace(decode.rejected_records(decode.validate(inputs.payloads)))
    return repair_quarantine(
        quarantine_table.read(),
        open_log_table(spark, f"{output_dir}/sync_log").replace(inputs.sync_log),
    )
