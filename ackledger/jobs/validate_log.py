"""Validate the request log before applying acks, and quarantine rows that would cause incorrect or no-op updates."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from ackledger import schemas
from ackledger.operators.requests import (
    has_both_timestamps,
    deduplicate_requests,
    with_duration,
)
from ackledger.operators.skew import skew_aware_join
from ackledger.schemas import ACKNOWLEDGED, LOCK_TYPE
from ackledger.sources.datasets import read_checked
from ackledger.storage.scratch import mark_stored, scratch_scope, stage
from ackledger.storage.tables import SnapshotTable


class LogValidationResult(NamedTuple):
    """Output tables: valid rows go to ``sound`` unchanged, and invalid rows to ``quarantine`` with a ``faults`` array."""

    sound: SnapshotTable
    quarantine: SnapshotTable
    fault_counts: SnapshotTable


def validate_log(
    spark: SparkSession,
    log_path: str,
    machines_path: str,
    output: str,
    lock_type: int = LOCK_TYPE,
) -> LogValidationResult:
    """Write the valid rows, quarantined rows and fault counts under ``output``, overwriting any previous run."""
    log_df = read_checked(spark, log_path, schemas.SYNC_LOG)
    machines_df = read_checked(spark, machines_path, schemas.MACHINES)
    tables = LogValidationResult(
        *[
            SnapshotTable(spark, f"{output}/{name}")
            for name in LogValidationResult._fields
        ]
    )
    with scratch_scope():
        validated_df = stage(with_faults(log_df, machines_df, lock_type))
        is_valid = size("faults") == 0
        tables.sound.replace(validated_df.where(is_valid).drop("faults"))
        tables.quarantine.replace(validated_df.where(~is_valid))
        counts_df = (
            validated_df.select(explode("faults").alias("fault"))
            .groupBy("fault")
            .agg(count("*").alias("log_rows"))
        )
        tables.fault_counts.replace(counts_df)
    return tables


def with_faults(
    log_df: DataFrame, machines_df: DataFrame, lock_type: int = LOCK_TYPE
) -> DataFrame:
    """Add a ``faults`` array listing the validation checks that each row's stored values fail.

    The checks flag rows that would be skipped, get an incorrect duration or target the wrong machine.
    """
    requests_df = with_duration(deduplicate_requests(log_df)).select(
        "sync_id", col("duration").alias("due_duration")
    )
    registered_df = mark_stored(
        machines_df.select("machine_id", lit(True).alias("is_registered"))
    )
    joined_df = skew_aware_join(
        skew_aware_join(log_df, requests_df, ["sync_id"]), registered_df, ["machine_id"]
    )
    duration_differs = isnotnull("due_duration") & ~equal_null(
        "duration", "due_duration"
    )
    checks = {
        "no_id": isnull("sync_id"),
        "no_time": ~has_both_timestamps(),
        "reversed_time": col("udt") < col("cdt"),
        "no_type": isnull("trigger_type"),
        "no_lock_value": (col("trigger_type") == lock_type) & isnull("trigger_ref"),
        "no_machine": isnull("machine_id"),
        "unknown_machine": isnotnull("machine_id") & isnull("is_registered"),
        "wrong_duration": (col("status") == ACKNOWLEDGED) & duration_differs,
    }
    faults = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return joined_df.select(*log_df.drop("faults").columns, faults.alias("faults"))
