"""Input table schemas and their related codes and defaults."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The deduplication window of an accepted ack, the trigger_type of a lock request,
# and the status of an acknowledged log row.
WINDOW_MS = 120_000
LOCK_TYPE = 4
ACKNOWLEDGED = 1


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ACKS = _schema(
    msg_key=BinaryType(),
    payload=BinaryType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    arrival_ts=TimestampType(),
)

SYNC_LOG = _schema(
    sync_id=StringType(),
    trigger_type=IntegerType(),
    trigger_ref=IntegerType(),
    machine_id=LongType(),
    cdt=TimestampType(),
    udt=TimestampType(),
    status=IntegerType(),
    duration=StringType(),
)

MACHINES = _schema(
    machine_id=LongType(), is_lock=IntegerType(), structure_id=StringType()
)

# The subset of the machines table's columns that reconciliation needs.
LOCK_FLAGS = _schema(machine_id=LongType(), is_lock=IntegerType())

COMMITTED_OFFSETS = _schema(
    commit_id=LongType(),
    group_id=StringType(),
    partition_id=LongType(),
    next_offset=LongType(),
    commit_ts=TimestampType(),
)

TERMINAL_TIMES = _schema(
    event_id=LongType(),
    machine_id=LongType(),
    terminal_time=StringType(),
    utc_time=StringType(),
    utc_offset=StringType(),
    zone_id=StringType(),
    out_mode=IntegerType(),
)

STRUCTURE_ZONES = _schema(
    structure_id=StringType(), utc_offset=StringType(), zone_id=StringType()
)
