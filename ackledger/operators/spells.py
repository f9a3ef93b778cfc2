"""Sessionization: group each key's events into sessions in which consecutive events are less than a gap apart.

A span has a ``first`` and ``last`` event time and an event count, ``sightings``. Spans can be merged
incrementally and in any order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ackledger.functions.instants import floor_div


def spans(df: DataFrame, key_col: str, time_col: str, gap: int) -> DataFrame:
    """Aggregate events into one span per key and time bucket of width ``gap``.

    A bucket is too short to contain a session break. Partial aggregation reduces bursts before the shuffle.
    """
    grouped = df.groupBy(key_col, floor_div(col(time_col), gap).alias("slot"))
    time_bounds = [F.min(time_col).alias("first"), F.max(time_col).alias("last")]
    return grouped.agg(*time_bounds, count("*").alias("sightings")).drop("slot")


def merge_spans(spans_df: DataFrame, key_col: str, gap: int) -> DataFrame:
    """Merge each key's spans that are less than ``gap`` apart."""
    key_window = Window.partitionBy(key_col).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", col("first") - max_previous_end >= gap)
        .withColumn("spell", count_if("after_gap").over(key_window))
        .groupBy(key_col, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("spell")
    )
