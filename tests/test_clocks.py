from pathlib import Path

from pyspark.sql.functions import col

from ackledger.jobs.normalize_times import normalize_times
from ackledger.operators.requests import with_duration
from ackledger.operators.terminal_times import (
    to_utc_text,
    to_zone_text,
    with_offset_seconds,
)
from ackledger.schemas import TERMINAL_TIMES
from tests.support import at, frame, collect_tuples, write_table


def assert_expected(df, column: str) -> None:
    assert (
        collect_tuples(
            df.where(~col(column).eqNullSafe(col("expected"))).select(
                "expected", column
            )
        )
        == []
    )


def test_partial_seconds_round_up_only_for_positive_durations(spark):
    cases = [
        (0, "00:00:00"),
        (0.0009, "00:00:00"),
        (0.001, "00:00:01"),
        (1.5, "00:00:02"),
        (-1.5, "00:00:01"),
        (59.001, "00:01:00"),
        (3599.001, "01:00:00"),
        (3661, "01:01:01"),
        (360_061, "100:01:01"),
        (None, None),
    ]
    log_df = frame(
        spark,
        [(at(0), at(seconds), expected) for seconds, expected in cases],
        "cdt timestamp, udt timestamp, expected string",
    )
    assert_expected(with_duration(log_df), "duration")


def test_offsets_are_positive_only_with_utc_plus_prefix(spark):
    valid_offsets = {
        "UTC+05:30": 19800,
        "UTC-08:00": -28800,
        "UTC+5:30": 19800,
        "+05:30": -19800,
        "GMT+05:30": -19800,
        "UTC+05:30:45": 19800,
        "UTC+05:90": 23400,
        "UTC+18:00": 64800,
    }
    invalid_offsets = [
        "UTC+18:01",
        "UTC+05",
        "UTC",
        "",
        None,
        "UTC+05:30\n",
        "UTC+-5:00",
        "UTC+99999999999999999999:00",
    ]
    offsets_df = frame(
        spark,
        (valid_offsets | dict.fromkeys(invalid_offsets)).items(),
        "utc_offset string, expected int",
    )
    assert_expected(with_offset_seconds(offsets_df), "offset_seconds")


def test_local_time_to_utc(spark):
    cases = [
        ("2024-01-01 02:00:00", "UTC+05:30", 1, "2023-12-31 20:30:00.000"),
        ("2024-01-01 02:00:00.123999", "UTC+05:30", 1, "2023-12-31 20:30:00.123"),
        ("1970-01-01 00:00:00.000999", "UTC+05:30", 1, "1969-12-31 18:30:00.000"),
        ("2025-03-09 02:30:00", "UTC+00:00", 1, "2025-03-09 02:30:00.000"),
        ("0001-01-01 10:00:00", "UTC+01:00", 1, "0001-01-01 09:00:00.000"),
        ("2024-01-01 20:00:00.500", "UTC-08:00", 0, "2024-01-02"),
        ("2024-01-01 02:00:00", "UTC+05:30", 2, "2024-01-01 02:00:00"),
        ("2024-01-01 02:00:00", "UTC+05:30", None, "2024-01-01 02:00:00"),
        ("2024-01-01 02:00:00", "UTC", 2, None),
        ("2024-01-01 02:00:00.1", "UTC+05:30", 1, None),
        ("2024-01-01 02:00:00\n", "UTC+05:30", 1, None),
        ("0000-01-01 02:00:00", "UTC+05:30", 1, None),
        ("2024-02-30 10:00:00", "UTC+00:00", 1, "2024-02-29 10:00:00.000"),
        ("2024-02-32 10:00:00", "UTC+00:00", 1, None),
        ("2023-02-31 24:00:00.000", "UTC+00:00", 1, "2023-03-01 00:00:00.000"),
        ("2024-01-01 24:00:01", "UTC+00:00", 1, None),
        ("2024-01-01 24:00:00.001", "UTC+00:00", 1, None),
    ]
    readings_df = frame(
        spark,
        cases,
        "terminal_time string, utc_offset string, out_mode int, expected string",
    )
    assert_expected(to_utc_text(readings_df), "converted")


def test_utc_to_local_time_by_zone_id(spark):
    utc_time = "2024-07-01 20:00:00.9"
    invalid_zones = [
        "IST",
        "PST",
        "UTC+5:30",
        "+18:01",
        "+05:60",
        "+05:3000",
        "Plant/North",
        "utc",
        "",
        None,
    ]
    cases = [
        (utc_time, "UTC+05:30", "2024-07-02 01:30:00"),
        (utc_time, "+05:30", "2024-07-02 01:30:00"),
        (utc_time, "UT-023015", "2024-07-01 17:29:45"),
        (utc_time, "Etc/GMT+5", "2024-07-01 15:00:00"),
        (utc_time, "CET", "2024-07-01 22:00:00"),
        ("2024-03-10 06:59:59.0", "America/New_York", "2024-03-10 01:59:59"),
        ("2024-03-10 07:00:00.0", "America/New_York", "2024-03-10 03:00:00"),
        ("2024-07-01 20:00:00", "UTC", None),
        ("2024-07-01 20:00:00.123", "UTC", None),
        *[(utc_time, zone, None) for zone in invalid_zones],
    ]
    assert_expected(
        to_zone_text(
            frame(spark, cases, "utc_time string, zone_id string, expected string")
        ),
        "local_time",
    )


def test_normalize_times_rerun_overwrites_output(spark, tmp_path):
    valid_row = (1, 7, "2025-03-03 01:00:00", None, "UTC+02:00", "UTC", 1)
    invalid_row = (2, 7, "yesterday", None, "UTC+02:00", "UTC", 1)
    output_dir = str(tmp_path / "output")
    tables = normalize_times(
        spark,
        write_table(
            tmp_path / "first.parquet", [valid_row, invalid_row], TERMINAL_TIMES
        ),
        output_dir,
    )
    assert Path(tables.normalized.snapshot_path(), "utc_date=2025-03-02").is_dir()
    assert tables.normalized.read().count() == 1

    tables = normalize_times(
        spark,
        write_table(tmp_path / "second.parquet", [invalid_row], TERMINAL_TIMES),
        output_dir,
    )
    assert collect_tuples(tables.normalized.read().select("event_id", "utc_date")) == []
    assert collect_tuples(tables.rejected.read()) == [(*invalid_row, "bad_time")]
