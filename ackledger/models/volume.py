"""Forecast the hourly number of accepted acks, which is the write load on the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    timestamp_millis,
    try_divide,
)

from ackledger.functions.instants import HOUR_MS, WEEK_HOURS, floor_div
from ackledger.storage.scratch import stage


def forecast_volume(
    accepted: DataFrame, cutoff_ms: int, horizon_hours: int = WEEK_HOURS
) -> DataFrame:
    """Return the ``forecast`` and actual count for each hour from the cutoff, training only on earlier hours.

    The forecast is the hour-of-day mean scaled by a day-of-week factor. These 31 averages need far less
    history than one average per hour of the week.
    """
    hour = col("hour")
    hourly = accepted.groupBy(floor_div(col("accepted_ms"), HOUR_MS).alias("hour"))
    counts = stage(hourly.agg(count("*").alias("accepted")))
    cutoff_hour = cutoff_ms // HOUR_MS
    first_hour = counts.select(least(F.min(hour), lit(cutoff_hour))).first()[0]
    calendar = (
        accepted.sparkSession.range(first_hour, cutoff_hour + horizon_hours)
        .toDF("hour")
        .join(counts, "hour", "left")
        .fillna(0, ["accepted"])
        .withColumns(
            {
                "hour_of_day": pmod(hour, lit(24)),
                "weekday": pmod(floor_div(hour, 24), lit(7)),
            }
        )
    )
    history = calendar.where(hour < cutoff_hour)
    overall_mean = history.select(avg("accepted")).scalar()
    hourly_means = history.groupBy("hour_of_day").agg(
        avg("accepted").alias("usual_for_hour")
    )
    weekday_means = history.groupBy("weekday").agg(
        avg("accepted").alias("usual_for_day")
    )
    day_factor = coalesce(try_divide("usual_for_day", overall_mean), lit(1.0))
    forecast = coalesce("usual_for_hour", overall_mean, lit(0.0)) * day_factor
    return (
        calendar.where(hour >= cutoff_hour)
        .join(hourly_means, "hour_of_day", "left")
        .join(weekday_means, "weekday", "left")
        .select(
            timestamp_millis(hour * HOUR_MS).alias("hour_ts"),
            "accepted",
            forecast.alias("forecast"),
        )
    )
