"""Normalize device clock readings whose timestamp format and time zone vary by row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis, when

from ackledger.functions import clocks
from ackledger.functions.instants import floor_div, utc_date

BAD_TIME = "bad_time"
BAD_OFFSET = "bad_offset"

# Values of out_mode. Any other value passes the input through unchanged.
DATE_ONLY = 0
DATE_AND_TIME = 1


def with_offset_seconds(
    readings: DataFrame, offset_col: str = "utc_offset"
) -> DataFrame:
    """Add ``offset_seconds`` and a ``usable`` flag indicating whether the UTC offset label is valid."""
    return readings.withColumn(
        "offset_seconds", clocks.label_seconds(col(offset_col))
    ).withColumn("usable", col("offset_seconds").isNotNull())


def with_local_timestamp(
    readings: DataFrame, time_col: str = "terminal_time"
) -> DataFrame:
    """Parse the device time into ``local_micros`` and the TIMESTAMP_NTZ column ``local_ts``."""
    return readings.withColumn(
        "local_micros", clocks.parse_wall_clock_micros(col(time_col))
    ).withColumn("local_ts", clocks.micros_to_timestamp_ntz(col("local_micros")))


def with_utc_micros(
    readings: DataFrame, time_col: str = "terminal_time", offset_col: str = "utc_offset"
) -> DataFrame:
    """Add ``utc_micros``, the device time converted to UTC using the row's offset label."""
    offset_micros = col("offset_seconds").cast("long") * clocks.SECOND_US
    parsed_df = with_offset_seconds(
        with_local_timestamp(readings, time_col), offset_col
    )
    return parsed_df.withColumn("utc_micros", col("local_micros") - offset_micros)


def with_server_micros(readings: DataFrame, time_col: str = "utc_time") -> DataFrame:
    """Add ``server_micros``, the server's UTC time when the reading was taken."""
    return readings.withColumn(
        "server_micros",
        clocks.parse_wall_clock_micros(col(time_col), clocks.SERVER_FRACTION),
    )


def to_utc_text(
    readings: DataFrame,
    time_col: str = "terminal_time",
    offset_col: str = "utc_offset",
    mode_col: str = "out_mode",
) -> DataFrame:
    """Add ``converted``, the UTC time formatted by the row's output mode. Invalid readings yield null in every mode."""
    utc_micros = col("utc_micros")
    converted = (
        when(utc_micros.isNull(), None)
        .when(
            col(mode_col) == DATE_AND_TIME, clocks.format_timestamp_millis(utc_micros)
        )
        .when(col(mode_col) == DATE_ONLY, clocks.format_date(utc_micros))
        .otherwise(col(time_col))
    )
    return with_utc_micros(readings, time_col, offset_col).withColumn(
        "converted", converted
    )


def to_zone_text(
    readings: DataFrame, time_col: str = "utc_time", zone_col: str = "zone_id"
) -> DataFrame:
    """Add ``local_time``, the server time formatted in the row's time zone."""
    zone_micros = clocks.utc_to_local_micros(
        col("server_micros"), clocks.valid_timezone_or_null(zone_col)
    )
    return with_server_micros(readings, time_col).withColumn(
        "local_time", clocks.format_timestamp_seconds(zone_micros)
    )


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Add ``utc_ts``, ``utc_date`` and ``zone_time`` to valid readings and a ``reject_reason`` to invalid ones."""
    utc_ms = floor_div(col("utc_micros"), 1000)
    zone_micros = clocks.utc_to_local_micros(
        col("utc_micros"), clocks.valid_timezone_or_null("zone_id")
    )
    reject_reason = when(col("local_micros").isNull(), BAD_TIME).when(
        ~col("usable"), BAD_OFFSET
    )
    return with_utc_micros(readings).select(
        *readings.columns,
        timestamp_millis(utc_ms).alias("utc_ts"),
        utc_date(utc_ms).alias("utc_date"),
        clocks.format_timestamp_seconds(zone_micros).alias("zone_time"),
        reject_reason.alias("reject_reason"),
    )
