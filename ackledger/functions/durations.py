"""Compute and format request durations as stored in the log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, unix_millis, when

from ackledger.functions.instants import SECOND_MS, floor_div


def duration_seconds(start: Column | str = "cdt", end: Column | str = "udt") -> Column:
    """Return the absolute difference in whole seconds between two timestamps truncated to milliseconds.

    The result rounds up when ``end`` is after ``start`` and down when it is before:
    a difference of +1.5 seconds gives 2, and -1.5 seconds gives 1.
    """
    return F.abs(floor_div(unix_millis(start) - unix_millis(end), SECOND_MS))


def format_duration(seconds: Column) -> Column:
    """Format seconds as ``HH:MM:SS``. Hours may exceed two digits, and null input returns null."""
    hours = floor_div(seconds, 3600)
    return concat(
        when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        lit(":"),
        lpad((floor_div(seconds, 60) % 60).cast("string"), 2, "0"),
        lit(":"),
        lpad((seconds % 60).cast("string"), 2, "0"),
    )
