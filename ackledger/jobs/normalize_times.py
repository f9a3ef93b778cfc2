"""Normalize raw device clock readings to UTC and write them to a date-partitioned table."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ackledger.operators.terminal_times import normalize_readings
from ackledger.schemas import TERMINAL_TIMES
from ackledger.sources.datasets import read_checked, repartition_for_parallelism
from ackledger.storage.scratch import scratch_scope, stage
from ackledger.storage.tables import SnapshotTable


@dataclass(frozen=True)
class NormalizedTimes:
    """Output tables of `normalize_times`. Every reading is in exactly one of them."""

    normalized: SnapshotTable
    rejected: SnapshotTable


def normalize_times(
    spark: SparkSession, readings_path: str, output: str
) -> NormalizedTimes:
    """Write valid readings partitioned by ``utc_date``, and rejected ones with their raw text and reject reason.

    A rerun overwrites both tables.
    """
    readings_df = read_checked(spark, readings_path, TERMINAL_TIMES)
    tables = NormalizedTimes(
        SnapshotTable(spark, f"{output}/normalized"),
        SnapshotTable(spark, f"{output}/rejected"),
    )
    with scratch_scope():
        validated_df = stage(
            normalize_readings(repartition_for_parallelism(readings_df))
        )
        is_valid = col("reject_reason").isNull()
        normalized_df = validated_df.where(is_valid).select(
            "event_id", "machine_id", "utc_ts", "zone_time", "utc_date"
        )
        tables.normalized.replace(
            normalized_df.hint("rebalance", "utc_date"), partition_by=["utc_date"]
        )
        tables.rejected.replace(
            validated_df.where(~is_valid).select(*readings_df.columns, "reject_reason")
        )
    return tables
