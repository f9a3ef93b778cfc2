"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ackledger.operators.skew import HOT_KEY_ROWS_SETTING, SMALL_INPUT_BYTES_SETTING
from ackledger.plans.statements import statement

# Force skew handling on small tables: disable the small-input fast path and lower the hot key threshold to 20 rows.
FORCE_SKEW_SETTINGS = {HOT_KEY_ROWS_SETTING: "20", SMALL_INPUT_BYTES_SETTING: "0"}

START = datetime(2025, 3, 8, 23, 0, tzinfo=UTC)
START_MS = int(START.timestamp() * 1000)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def ack_record(
    offset: int, seconds: float, req_id: str | None, partition: int = 0, **fields
) -> tuple:
    """Build a raw_acks row."""
    return (
        b"device",
        json.dumps({"req_id": req_id, **fields}).encode(),
        partition,
        offset,
        at(seconds),
    )


def log_row(
    sync_id, created=0, ended=5, kind=1, value=0, machine=7, status=0, duration=None
) -> tuple:
    """Build a sync_log row."""
    return sync_id, kind, value, machine, at(created), at(ended), status, duration


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(result))


def run_sql_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement(name)).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point rounding."""
    assert result.columns == expected.column_names
    actual_rows = collect_multiset(result)
    expected_rows = collect_multiset(expected)

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            (
                pytest.approx(value, rel=1e-7, abs=1e-7)
                if isinstance(value, float)
                else value
            )
            for value in row
        )

    surplus, missing = (
        sorted(rows.elements(), key=non_float_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert surplus == [
        with_float_tolerance(row) for row in missing
    ], f"surplus {surplus[:3]}, missing {missing[:3]}"
