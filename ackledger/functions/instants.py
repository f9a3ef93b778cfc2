"""UTC calendar arithmetic on epoch milliseconds, the unit in which acks are ordered and compared."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_HOURS = 7 * 24

# Epoch-millisecond sentinels outside the timestamp range, with headroom to avoid arithmetic overflow.
BEFORE_ALL_TIME, AFTER_ALL_TIME = -(2**62), 2**62


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return epoch_day_to_date(floor_div(millis, DAY_MS))


def as_timestamp(prefix: str) -> Column:
    """Convert the epoch-millisecond column ``<prefix>_ms`` to a timestamp column named ``<prefix>_ts``."""
    return timestamp_millis(f"{prefix}_ms").alias(f"{prefix}_ts")
