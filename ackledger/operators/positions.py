"""Compute consumer group offsets and the topic's arrival time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_millis, when


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest committed ``next_offset`` per partition, even if that commit rewinds the offset."""
    return commits.groupBy("group_id", "partition_id").agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )


def next_positions(records: DataFrame) -> DataFrame:
    """Return the ``next_offset`` to read in each partition after these records."""
    return records.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def start_positions(commits: DataFrame, group_id: str, records: DataFrame) -> DataFrame:
    """Return the ``next_offset`` at which a consumer group resumes each partition that has records or commits.

    The offset is null, meaning read from the earliest record, if the group has no commit for the
    partition or its committed offset is out of range.
    """
    committed = latest_commits(commits.where(col("group_id") == group_id))
    offset_ranges = records.groupBy("partition_id").agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
    )
    valid_offset = when(
        col("next_offset").between(col("first"), col("last") + 1), col("next_offset")
    )
    return offset_ranges.join(committed, "partition_id", "full").select(
        "partition_id", valid_offset.alias("next_offset")
    )


def arrival_span(raw: DataFrame) -> tuple[int, int] | None:
    """Return the earliest and latest arrival times in epoch milliseconds, or None if there are no records."""
    first_ms, last_ms = raw.select(
        unix_millis(F.min("arrival_ts")), unix_millis(F.max("arrival_ts"))
    ).first()
    return None if first_ms is None else (first_ms, last_ms)


def latest_arrival(raw: DataFrame) -> int | None:
    """Return the end of `arrival_span`, which reports use as the current time."""
    span = arrival_span(raw)
    return span[1] if span else None
