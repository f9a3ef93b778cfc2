"""Expressions for device timestamp strings, UTC offset labels and time zones.

Wall-clock times are represented as microseconds since 1970-01-01 00:00 on the same clock, so applying
an offset is simple addition. Invalid input returns null instead of failing the job.
"""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    expr,
    from_utc_timestamp,
    last_day,
    least,
    lit,
    lpad,
    make_date,
    nullif,
    pmod,
    regexp_extract,
    rpad,
    substring,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from ackledger.functions.instants import floor_div

SECOND_US = 1_000_000

# Fractional-second patterns for device and server timestamps, and the maximum UTC offset.
DEVICE_FRACTIONS = r"(\.\d{3}|\.\d{6})?"
SERVER_FRACTION = r"\.\d"
MAX_OFFSET_SECONDS = 18 * 3600

_DATE = r"(?!0000)\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
_TIME = r"(([01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00(?=[.0]*\z))"

_LABEL_PATTERN = r"\A[^-+:]*[-+:](\d+)[-+:](\d+)(?:[-+:]|\z)"
_OFFSET = r"\d|(0\d|1[0-7])(([0-5]\d){0,2}|(:[0-5]\d){1,2})|18((00){0,2}|(:00){1,2})"
_FIXED_ZONE = rf"\A(Z|UT|(UTC|GMT|UT)?[+-]({_OFFSET}))\z"


def parse_wall_clock_micros(
    text: Column, fraction_pattern: str = DEVICE_FRACTIONS
) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` plus a fraction matching ``fraction_pattern`` into wall-clock microseconds.

    A day past the end of the month is clamped to the month's last day, and ``24:00:00`` is treated as
    the start of the next day.
    """

    def extract_int(start: int, length: int) -> Column:
        return substring(text, start, length).cast("int")

    month_start = make_date(extract_int(1, 4), extract_int(6, 2), lit(1))
    epoch_day = unix_date(
        least(date_add(month_start, extract_int(9, 2) - 1), last_day(month_start))
    ).cast("long")
    seconds = (
        (epoch_day * 24 + extract_int(12, 2)) * 60 + extract_int(15, 2)
    ) * 60 + extract_int(18, 2)
    micros = rpad(substring(text, 21, 6), 6, "0").cast("long")
    return when(
        text.rlike(rf"\A{_DATE} {_TIME}{fraction_pattern}\z"),
        seconds * SECOND_US + micros,
    )


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert wall-clock microseconds to a timestamp without time zone."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '0.000001' SECOND") * micros
    )


def format_date(micros: Column) -> Column:
    """Format wall-clock microseconds as ``yyyy-MM-dd``."""
    return micros_to_timestamp_ntz(micros).cast("date").cast("string")


def format_timestamp_seconds(micros: Column) -> Column:
    """Format wall-clock microseconds as ``yyyy-MM-dd HH:mm:ss``, truncating to seconds."""
    return substring_index(micros_to_timestamp_ntz(micros).cast("string"), ".", 1)


def format_timestamp_millis(micros: Column) -> Column:
    """Format wall-clock microseconds as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds."""
    millis = floor_div(pmod(micros, lit(SECOND_US)), 1000)
    return concat(
        format_timestamp_seconds(micros), lit("."), lpad(millis.cast("string"), 3, "0")
    )


def label_seconds(label: Column) -> Column:
    """Parse an offset label such as ``UTC+05:30`` into signed seconds.

    Only the exact prefix ``UTC+`` gives a positive offset; ``+05:30`` and ``GMT+05:30`` are parsed as
    negative. This behavior is preserved because stored timestamps depend on it. The label audit reports its impact.
    """
    hours, minutes = (
        regexp_extract(label, _LABEL_PATTERN, group).try_cast("int").cast("long")
        for group in (1, 2)
    )
    abs_seconds = when(label.rlike(_LABEL_PATTERN), hours * 3600 + minutes * 60)
    sign = when(label.startswith("UTC+"), 1).otherwise(-1)
    out_of_range_sentinel = lit(MAX_OFFSET_SECONDS + 1)
    return (
        nullif(least(abs_seconds, out_of_range_sentinel), out_of_range_sentinel) * sign
    ).cast("int")


def valid_timezone_or_null(column: str) -> Column:
    """Return the column's time zone if it is an IANA name or a fixed offset of at most 18 hours, else null.

    Spark fails the whole job on a single unknown zone, and guesses the meaning of abbreviations such as IST.
    """
    is_region = expr(f"`{column}` IN ({_quoted_zone_ids()})")
    return when(is_region | col(column).rlike(_FIXED_ZONE), col(column))


def utc_to_local_micros(utc_micros: Column, timezone: Column) -> Column:
    """Convert UTC microseconds to wall-clock time in a zone from `valid_timezone_or_null`, accounting for DST."""
    return unix_micros(from_utc_timestamp(timestamp_micros(utc_micros), timezone))


@cache
def _quoted_zone_ids() -> str:
    """Return the JVM's available zone ids as comma-separated SQL string literals."""
    java = SparkSession.active()._jvm.java
    return (
        "'"
        + java.lang.String.join("', '", java.time.ZoneId.getAvailableZoneIds())
        + "'"
    )
