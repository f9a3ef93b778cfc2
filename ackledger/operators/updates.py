"""Ack-driven updates to the sync log and machines tables. Both are idempotent and only modify existing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    timestamp_millis,
    when,
)

from ackledger.operators.dedup import event_order
from ackledger.operators.requests import (
    ACKED,
    ACKED_LOCK,
    has_both_timestamps,
    deduplicate_requests,
    with_duration,
)
from ackledger.operators.skew import skew_aware_join
from ackledger.schemas import ACKNOWLEDGED
from ackledger.storage.scratch import mark_stored, is_stored


def log_changes(
    outcomes: DataFrame, as_of_event: bool = False, with_creation: bool = False
) -> DataFrame:
    """Return one change per acknowledged ``sync_id``, with its new ``status`` and ``duration``.

    ``as_of_event`` adds a ``created_before`` cutoff, so the change skips rows created after the
    millisecond of the id's latest event. ``with_creation`` adds the request's ``cdt``.
    """
    acked_df = outcomes.where(col("outcome").isin(ACKED, ACKED_LOCK))
    change_cols = [
        col("req_id").alias("sync_id"),
        _acknowledged_status(),
        "duration",
        *(["cdt"] if with_creation else []),
    ]
    if as_of_event:
        return acked_df.groupBy(*change_cols).agg(
            timestamp_millis(F.max("event_ms") + 1).alias("created_before")
        )
    return acked_df.select(*change_cols).distinct()


def log_changes_from_acks(acks: DataFrame, log: DataFrame) -> DataFrame:
    """Compute `log_changes` directly from acks for a complete log, where ack timing and duplicates do not matter."""
    acked_ids = acks.select(col("req_id").alias("sync_id")).distinct()
    acked_requests = (
        deduplicate_requests(log)
        .where(has_both_timestamps())
        .join(acked_ids, "sync_id")
    )
    return with_duration(acked_requests).select(
        "sync_id", _acknowledged_status(), "duration"
    )


def apply_log_changes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the log without adding or removing rows or columns."""
    updated_cols = {
        name: coalesce(f"new.{name}", name) for name in ("status", "duration")
    }
    return _with_new_values(log, changes).withColumns(updated_cols).select(*log.columns)


def log_differences(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the log rows whose values would change, with their old and new values."""
    is_changed = col("new").isNotNull() & ~col("new").eqNullSafe(
        struct("status", "duration")
    )
    return (
        _with_new_values(log, changes)
        .where(is_changed)
        .select(
            "sync_id",
            "machine_id",
            "cdt",
            col("status").alias("old_status"),
            col("duration").alias("old_duration"),
            "new.*",
        )
    )


def lock_changes(outcomes: DataFrame) -> DataFrame:
    """Return one change per locked or unlocked ``machine_id``, with its new ``is_lock``."""
    return last_lock_writes(outcomes.where(col("outcome") == ACKED_LOCK)).select(
        "machine_id", "is_lock"
    )


def ordered_lock_changes(outcomes: DataFrame) -> DataFrame:
    """Compute `lock_changes` for a stream, including each event's ``order``. Arrival time breaks ties."""
    lock_write = struct(
        event_order("arrival_ms").alias("order"), col("trigger_ref").alias("is_lock")
    )
    latest_df = (
        outcomes.where(col("outcome") == ACKED_LOCK)
        .groupBy("machine_id")
        .agg(F.max(lock_write).alias("last"))
    )
    return latest_df.select("machine_id", "last.*")


def drop_stale_changes(changes: DataFrame, applied_changes: DataFrame) -> DataFrame:
    """Drop `ordered_lock_changes` rows that are older than the change already applied to their machine."""
    joined_df = changes.join(
        applied_changes.select("machine_id", col("order").alias("applied")),
        "machine_id",
        "left",
    )
    return joined_df.where(
        col("applied").isNull() | (col("order") >= col("applied"))
    ).drop("applied")


def last_lock_writes(lock_events: DataFrame) -> DataFrame:
    """Return the latest ``is_lock`` value per ``machine_id``, with the ack that set it."""
    lock_write = struct(col("trigger_ref").alias("is_lock"), "req_id", "accepted_ms")
    latest_df = lock_events.groupBy("machine_id").agg(
        max_by(lock_write, event_order()).alias("last")
    )
    return latest_df.select("machine_id", "last.*")


def apply_lock_changes(machines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply lock changes without adding or removing rows or columns. Changes to unknown machines are ignored."""
    joined_df = machines.join(
        changes.select("machine_id", col("is_lock").alias("new_lock")),
        "machine_id",
        "left",
    )
    return joined_df.withColumn("is_lock", coalesce("new_lock", "is_lock")).select(
        *machines.columns
    )


def union_target_tables(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Union the keys and updatable columns of the log and machines tables, with the table name in ``target``."""
    log_rows = log.select(
        lit("sync_log").alias("target"), "sync_id", "machine_id", "status", "duration"
    )
    machine_rows = machines.select(
        lit("machines").alias("target"), "machine_id", "is_lock"
    )
    return log_rows.unionByName(machine_rows, allowMissingColumns=True)


def _acknowledged_status() -> Column:
    return lit(ACKNOWLEDGED).alias("status")


def _with_new_values(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``new`` struct of updated values, which is null where no change applies."""
    cutoff = (
        col("created_before")
        if "created_before" in changes.columns
        else lit(None).cast("timestamp")
    )
    new_values_df = changes.select(
        "sync_id",
        struct("status", "duration").alias("new"),
        cutoff.alias("created_before"),
    )
    if is_stored(changes):
        new_values_df = mark_stored(new_values_df)
    is_before_cutoff = coalesce(col("cdt") < col("created_before"), lit(True))
    return skew_aware_join(log, new_values_df, ["sync_id"]).withColumn(
        "new", when(is_before_cutoff, col("new"))
    )
