"""Join acks to the request log and classify their outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from ackledger.functions.durations import duration_seconds, format_duration
from ackledger.schemas import LOCK_TYPE

NO_LOG_ROW = "no_log_row"
NULL_TIMESTAMP = "null_timestamp"
ACKED = "acked"
ACKED_LOCK = "acked_lock"
OUTCOMES = (NO_LOG_ROW, NULL_TIMESTAMP, ACKED, ACKED_LOCK)

REQUEST_COLUMNS = ("trigger_type", "trigger_ref", "machine_id", "cdt", "udt")
_PRECEDENCE = ("cdt", "udt", "machine_id", "trigger_type", "trigger_ref")


def fill_null_integers(log: DataFrame) -> DataFrame:
    """Fill a null trigger type, trigger ref or machine id with 0, as every lookup does. The stored log is unchanged."""
    return log.fillna(0, ["trigger_type", "trigger_ref", "machine_id"])


def has_both_timestamps() -> Column:
    """Check that a request has both timestamps needed for a duration. Acks for other requests have no effect."""
    return col("cdt").isNotNull() & col("udt").isNotNull()


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate the log to one request per non-null ``sync_id`` to prevent fan-out when joining acks.

    Keeps each id's first row by creation time, end time, machine id, trigger type and trigger ref, with
    nulls last. ``log_rows`` is the id's row count before deduplication.
    """
    return fill_null_integers(first_log_rows(log))


def first_log_rows(log: DataFrame) -> DataFrame:
    """Return the rows that `deduplicate_requests` keeps, without filling nulls."""
    sort_fields = [
        field
        for name in _PRECEDENCE
        for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    first_rows = (
        log.where(col("sync_id").isNotNull())
        .groupBy("sync_id")
        .agg(F.min(struct(*sort_fields)).alias("first"), count("*").alias("log_rows"))
    )
    columns = [f"first.{name}" for name in REQUEST_COLUMNS]
    return first_rows.select("sync_id", *columns, "log_rows")


def join_requests(
    accepted: DataFrame, requests: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each accepted ack to its request. An id has at most one accepted ack per window, so no join key is hot."""
    return accepted.join(
        requests.select(col("sync_id").alias("req_id"), *REQUEST_COLUMNS), "req_id", how
    )


def orphan_acks(accepted: DataFrame, log: DataFrame) -> DataFrame:
    """Return the accepted acks that have no matching id in the log."""
    return accepted.join(
        log.select(col("sync_id").alias("req_id")).distinct(), "req_id", "left_anti"
    )


def with_outcome(
    events: DataFrame,
    requests: DataFrame,
    lock_type: int = LOCK_TYPE,
    as_of_event: bool = False,
) -> DataFrame:
    """Join each accepted ack or expiry to its request, and add its ``outcome`` and the ``duration`` it writes.

    With ``as_of_event``, an event whose ``event_ms`` precedes the request's creation is treated as unmatched.
    """
    joined = join_requests(events, requests, "left")
    if as_of_event:
        existed_at_event = coalesce(unix_millis("cdt") <= col("event_ms"), lit(True))
        joined = joined.withColumns(
            {name: when(existed_at_event, col(name)) for name in REQUEST_COLUMNS}
        )
    outcome = (
        when(col("trigger_type").isNull(), NO_LOG_ROW)
        .when(~has_both_timestamps(), NULL_TIMESTAMP)
        .when(col("trigger_type") == lock_type, ACKED_LOCK)
        .otherwise(ACKED)
    )
    return joined.withColumns(
        {"outcome": outcome, "duration": format_duration(duration_seconds())}
    )


def lock_acks(
    accepted: DataFrame, requests: DataFrame, lock_type: int = LOCK_TYPE
) -> DataFrame:
    """Return the accepted acks that write a lock flag, joined to their requests."""
    return join_requests(
        accepted,
        requests.where((col("trigger_type") == lock_type) & has_both_timestamps()),
    )


def with_duration(log: DataFrame) -> DataFrame:
    """Set ``duration_seconds`` and ``duration`` on every row from its ``cdt`` and ``udt`` timestamps."""
    return log.withColumn("duration_seconds", duration_seconds()).withColumn(
        "duration", format_duration(col("duration_seconds"))
    )


def request_facts(acks: DataFrame, log: DataFrame) -> DataFrame:
    """Return each request with its number of ``acks``, including duplicates, and the ``latency_ms`` to the first.

    Latency is ``first_ack_ms`` minus ``created_ms``, and is negative if the ack precedes the request's creation.
    """
    ack_stats = acks.groupBy(col("req_id").alias("sync_id")).agg(
        count("*").alias("acks"), F.min("arrival_ms").alias("first_ack_ms")
    )
    created_ms = unix_millis("cdt")
    return (
        deduplicate_requests(log)
        .join(ack_stats, "sync_id", "left")
        .withColumns(
            {
                "acks": coalesce("acks", lit(0)),
                "is_answered": col("first_ack_ms").isNotNull(),
                "created_ms": created_ms,
                "latency_ms": col("first_ack_ms") - created_ms,
            }
        )
    )


def filter_with_creation_time(facts: DataFrame) -> DataFrame:
    """Return the rows from `request_facts` that have a creation time and so can be ordered chronologically."""
    return facts.where(col("created_ms").isNotNull())
