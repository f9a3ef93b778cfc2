"""Queries on device clock readings."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.jobs.normalize_times import normalize_times
from ackledger.operators import terminal_times
from ackledger.plans.common import resolve_output_folder
from ackledger.reports import clocks
from ackledger.sources.datasets import Dataset


def utc_offset_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's UTC offset label into signed seconds and flag invalid labels."""
    offsets_df = terminal_times.with_offset_seconds(Dataset(spark, data_dir).readings)
    return offsets_df.select("event_id", "utc_offset", "offset_seconds", "usable")


def terminal_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's device time into a TIMESTAMP_NTZ from any of the three supported formats."""
    return terminal_times.with_local_timestamp(
        Dataset(spark, data_dir).readings
    ).select("event_id", "local_ts")


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to UTC using its offset label, formatted according to its output mode."""
    converted_df = terminal_times.to_utc_text(Dataset(spark, data_dir).readings)
    return converted_df.select("event_id", "out_mode", "converted")


def utc_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's server time to its local time zone, accounting for daylight saving time."""
    return terminal_times.to_zone_text(Dataset(spark, data_dir).readings).select(
        "event_id", "local_time"
    )


def terminal_time_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table of normalized readings with UTC dates and a table of rejects, and return their union."""
    tables = normalize_times(
        spark,
        Dataset(spark, data_dir).path("terminal_times"),
        resolve_output_folder(spark, output),
    )
    combined_df = tables.normalized.read().unionByName(
        tables.rejected.read(), allowMissingColumns=True
    )
    return combined_df.select(
        "event_id", "machine_id", "utc_ts", "utc_date", "zone_time", "reject_reason"
    )


def offset_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check offset labels against their time zones for flipped signs and missed daylight saving transitions."""
    return clocks.offset_label_audit(Dataset(spark, data_dir).readings)


def terminal_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's clock skew and drift rate."""
    return clocks.clock_drift(Dataset(spark, data_dir).readings)
