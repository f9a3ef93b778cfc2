"""Anomaly scoring of daily device metrics against each device's own baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log1p,
    median,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_millis,
    when,
)

from ackledger.operators.dedup import accepted_acks
from ackledger.operators.requests import join_requests
from ackledger.reports.devices import daily_device_counts, stage_with_device_key
from ackledger.schemas import WINDOW_MS
from ackledger.storage.scratch import stage

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def aggregate_daily_device_metrics(
    records: DataFrame, requests: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Aggregate ``records``, ``rejected``, ``duplicates`` and mean ack ``log_latency`` per record key and UTC day.

    Missing dates are filled from each device's first day to the last day in the dataset, so inactivity is visible.
    """
    records = stage_with_device_key(records)
    accepted = join_requests(accepted_acks(records, window_ms), requests, "left")
    latency_ms = col("accepted_ms") - unix_millis("cdt")
    log_latency = avg(when(latency_ms >= 0, log1p(latency_ms))).alias("log_latency")
    active_days = stage(daily_device_counts(records, accepted, log_latency))
    first_dates = active_days.groupBy("device_key").agg(
        F.min("arrival_date").alias("first_date")
    )
    date_spine = first_dates.withColumn(
        "last_date", active_days.select(F.max("arrival_date")).scalar()
    ).select(
        "device_key", explode(sequence("first_date", "last_date")).alias("arrival_date")
    )
    daily_metrics = date_spine.join(active_days, ["device_key", "arrival_date"], "left")
    return daily_metrics.fillna(0, ["records", "rejected", "duplicates"])


def score_anomalies(daily_metrics: DataFrame) -> DataFrame:
    """Add a deviation per signal, a combined ``score`` and its largest contributor, ``main_signal``.

    Expects the output of `aggregate_daily_device_metrics`. Each signal is variance-stabilized so that random noise has
    a standard deviation of about 1. Its deviation is a robust z-score: the difference from the device's median divided
    by the device's MAD-based standard deviation, which is floored at 1.
    """
    daily_metrics = stage(daily_metrics)
    fleet_by_date = daily_metrics.groupBy("arrival_date").agg(
        avg("records").alias("fleet_records")
    )
    by_device = Window.partitionBy("device_key")
    # Compare traffic with the device's median share of fleet traffic, so fleet-wide dips like weekends are not flagged.
    median_share = median(try_divide("records", "fleet_records")).over(by_device)
    signals = {
        "traffic": _anscombe_transform(col("records"))
        - _anscombe_transform(median_share * col("fleet_records")),
        "resends": _anscombe_transform(col("duplicates")),
        "rejects": _anscombe_transform(col("rejected")),
        "latency": col("log_latency"),
    }
    names = [f"{signal}_deviation" for signal in signals]
    stddevs = {
        name: greatest(median(F.abs(name)).over(by_device) * _MAD_TO_SIGMA, lit(1.0))
        for name in names
    }
    max_deviation = greatest(
        *[
            struct(F.abs(name).alias("size"), lit(signal).alias("signal"))
            for signal, name in zip(signals, names)
        ]
    )
    return (
        daily_metrics.join(broadcast(fleet_by_date), "arrival_date")
        .withColumns(dict(zip(names, signals.values())))
        .withColumns({name: col(name) - median(name).over(by_device) for name in names})
        .withColumns(
            {name: coalesce(col(name) / stddevs[name], lit(0.0)) for name in names}
        )
        .select(
            *daily_metrics.columns,
            *names,
            sqrt(sum(col(name) ** 2 for name in names)).alias("score"),
            max_deviation["signal"].alias("main_signal"),
        )
    )


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts a variance of about 1."""
    return 2 * sqrt(count + 3 / 8)
