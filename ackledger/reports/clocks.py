"""Reports on device clock drift and the accuracy of UTC offset labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regr_slope, when

from ackledger.functions.clocks import (
    SECOND_US,
    label_seconds,
    valid_timezone_or_null,
    utc_to_local_micros,
)
from ackledger.functions.instants import DAY_MS, MINUTE_MS, floor_div
from ackledger.operators.ordered import group_min, rank_values, percentile_candidate
from ackledger.operators.terminal_times import with_server_micros, with_utc_micros


def offset_label_audit(readings: DataFrame) -> DataFrame:
    """Compare offset labels with their time zone's actual UTC offset to detect flipped signs and stale labels."""
    server_us = col("server_micros")
    offset_seconds = floor_div(
        utc_to_local_micros(server_us, valid_timezone_or_null("zone_id")) - server_us,
        SECOND_US,
    )
    label_offset = col("label_seconds")
    zone_offset = col("zone_seconds")
    verdict = (
        when(label_offset.isNull() | zone_offset.isNull(), "unknown")
        .when(label_offset == zone_offset, "agree")
        .when(label_offset == -zone_offset, "sign_flipped")
        .otherwise("differ")
    )
    return (
        with_server_micros(readings)
        .groupBy(
            "utc_offset", "zone_id", offset_seconds.cast("int").alias("zone_seconds")
        )
        .agg(
            label_seconds(col("utc_offset")).alias("label_seconds"),
            count("*").alias("readings"),
        )
        .withColumn("verdict", verdict)
    )


def clock_drift(
    readings: DataFrame, outlier_threshold_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Compute each machine's median clock skew relative to the server, and its drift rate.

    Readings more than ``outlier_threshold_ms`` from the median (e.g. after a reset) are counted but not fitted.
    """
    server_ms = floor_div(col("server_micros"), 1000)
    skew_ms = floor_div(col("utc_micros"), 1000) - server_ms
    skews = with_server_micros(
        with_utc_micros(readings.where(col("machine_id").isNotNull()))
    ).select(
        "machine_id", "event_id", server_ms.alias("server_ms"), skew_ms.alias("skew_ms")
    )
    # Give invalid readings zero weight and drop them after ranking, so timestamp strings are parsed only once.
    weighted = skews.withColumn("weight", col("skew_ms").isNotNull().cast("int"))
    ranked = rank_values(
        weighted, ["machine_id"], ["skew_ms", "event_id"], "weight"
    ).where(col("weight") == 1)
    with_median = ranked.scan(
        median_skew_ms=group_min(percentile_candidate("skew_ms", 50)),
        first_ms=group_min(col("server_ms")),
    )
    deviation = col("skew_ms") - col("median_skew_ms")
    is_outlier = F.abs(deviation) > outlier_threshold_ms
    elapsed_days = (col("server_ms") - col("first_ms")) / DAY_MS
    return with_median.rows.groupBy("machine_id").agg(
        count("*").alias("readings"),
        F.min("median_skew_ms").alias("median_skew_ms"),
        count_if(is_outlier).alias("outliers"),
        regr_slope(when(~is_outlier, deviation), elapsed_days).alias(
            "drift_ms_per_day"
        ),
    )
