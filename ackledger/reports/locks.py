"""Reports on how acks changed machine lock flags over time.

The reports take the output of `lock_acks`. Each machine's stored flag, its writes and, where
needed, its other requests are unioned into one timeline and scanned, which avoids time range joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from ackledger.functions.instants import (
    DAY_MS,
    as_timestamp,
    epoch_day_to_date,
    floor_div,
)
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.dedup import ACK, EXPIRED, to_ack_events
from ackledger.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    order_within,
    running_count,
)
from ackledger.operators.requests import NULL_TIMESTAMP, has_both_timestamps
from ackledger.schemas import LOCK_TYPE, WINDOW_MS

# Timeline row kinds other than writes, and the tie-break order of kinds within the same millisecond.
_STORED = "stored"
_REQUEST = "request"
_KIND_ORDER = (_STORED, EXPIRED, ACK, _REQUEST)


def lock_writes(
    locks: DataFrame, machines: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return every lock write by an ack or its expiry, numbered per machine, including writes to unknown machines."""
    numbered = _build_lock_timeline(locks, machines, window_ms).scan(
        write_no=running_count(_is_write())
    )
    write_cols = [
        "machine_id",
        "write_no",
        as_timestamp("event"),
        "kind",
        "req_id",
        "lock_value",
    ]
    return numbered.rows.where(_is_write()).select(
        *write_cols, _is_known_machine().alias("machine_known")
    )


def lock_periods(
    locks: DataFrame, machines: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return each machine's lock flag history as ``[valid_from, valid_to)`` periods.

    Period 0 holds the stored flag. A null bound means the period is open-ended.
    """
    periods = (
        _build_lock_timeline(locks, machines, window_ms)
        .where(_is_known_machine() & _starts_period())
        .scan(
            period_no=running_count(_is_write()), next_ms=first_after(col("event_ms"))
        )
    )
    return periods.rows.select(
        "machine_id",
        "period_no",
        col("lock_value").alias("is_lock"),
        timestamp_millis("event_ms").alias("valid_from"),
        timestamp_millis("next_ms").alias("valid_to"),
        "req_id",
    )


def stale_restores(
    locks: DataFrame, machines: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Find expiry events that overwrote a newer ack's value with a stale one, and how long the stale value lasted."""
    scanned = _build_lock_timeline(locks, machines, window_ms).scan(
        newer=last_before(when(col("kind") == ACK, struct("req_id", "lock_value"))),
        corrected_ms=first_after(when(_starts_period(), col("event_ms"))),
    )
    is_stale = (col("kind") == EXPIRED) & (col("lock_value") != col("newer.lock_value"))
    return scanned.rows.where(_is_known_machine() & is_stale).select(
        "machine_id",
        "req_id",
        as_timestamp("event"),
        col("lock_value").alias("stale_value"),
        col("newer.req_id").alias("newer_req_id"),
        col("newer.lock_value").alias("newer_value"),
        (col("corrected_ms") - col("event_ms")).alias("wrong_ms"),
    )


def requests_while_locked(
    locks: DataFrame,
    machines: DataFrame,
    requests: DataFrame,
    window_ms: int = WINDOW_MS,
    lock_type: int = LOCK_TYPE,
) -> DataFrame:
    """Return non-lock requests created while their machine was locked, with the lock in effect at the time."""
    non_lock_requests = requests.where(
        col("cdt").isNotNull() & (col("trigger_type") != lock_type)
    ).select(
        "machine_id",
        lit(_REQUEST).alias("kind"),
        unix_millis("cdt").alias("event_ms"),
        "sync_id",
        "trigger_type",
    )
    period = when(_starts_period(), struct("lock_value", "event_ms", "req_id"))
    scanned = _build_lock_timeline(locks, machines, window_ms, non_lock_requests).scan(
        period=last_before(period)
    )
    return scanned.rows.where(
        (col("kind") == _REQUEST)
        & _is_known_machine()
        & (col("period.lock_value") != 0)
    ).select(
        "sync_id",
        "machine_id",
        "trigger_type",
        timestamp_millis("event_ms").alias("created_ts"),
        col("period.lock_value").alias("is_lock"),
        timestamp_millis("period.event_ms").alias("locked_since"),
        col("period.req_id").alias("lock_req_id"),
    )


def locked_time_daily(periods: DataFrame, span_ms: tuple[int, int] | None) -> DataFrame:
    """Sum the milliseconds each machine was locked on each UTC day of the span, given the output of `lock_periods`."""
    first_day, last_day = (
        (millis // DAY_MS for millis in span_ms) if span_ms else (0, -1)
    )
    locked_periods = periods.where(col("is_lock") != 0).select(
        "machine_id",
        greatest(unix_millis("valid_from"), lit(first_day * DAY_MS)).alias("since"),
        least(unix_millis("valid_to"), lit((last_day + 1) * DAY_MS)).alias("until"),
    )
    days = sequence(
        floor_div(col("since"), DAY_MS), floor_div(col("until") - 1, DAY_MS)
    )
    overlap_ms = least("until", (col("day") + 1) * DAY_MS) - greatest(
        "since", col("day") * DAY_MS
    )
    return (
        locked_periods.where(col("since") < col("until"))
        .withColumn("day", explode(days))
        .groupBy("machine_id", epoch_day_to_date(col("day")).alias("lock_date"))
        .agg(F.sum(overlap_ms).alias("locked_ms"))
    )


def intent_mismatches(
    accepted: DataFrame,
    requests: DataFrame,
    machines: DataFrame,
    lock_type: int = LOCK_TYPE,
) -> DataFrame:
    """Find machines whose final lock flag differs from the value in their latest lock request, with the ``cause``."""
    acks = accepted.select(
        col("req_id").alias("sync_id"), "accepted_ms", *POSITION_COLUMNS
    )
    lock_requests = requests.where(
        (col("trigger_type") == lock_type) & col("cdt").isNotNull()
    )
    is_acked = col("accepted_ms").isNotNull()
    cause = (
        when(~is_acked, "unanswered")
        .when(~has_both_timestamps(), NULL_TIMESTAMP)
        .otherwise("overwritten")
    )
    write_order = when(
        is_acked & has_both_timestamps(), struct("accepted_ms", *POSITION_COLUMNS)
    )
    per_machine = (
        lock_requests.join(acks, "sync_id", "left")
        .groupBy("machine_id")
        .agg(
            F.max(struct("cdt", "sync_id", "trigger_ref", cause.alias("cause"))).alias(
                "newest"
            ),
            max_by("trigger_ref", write_order).alias("written"),
        )
    )
    return (
        machines.join(per_machine, "machine_id")
        .select(
            "machine_id",
            coalesce("written", "is_lock").alias("is_lock"),
            "newest.sync_id",
            col("newest.trigger_ref").alias("wanted_lock"),
            "newest.cause",
        )
        .where(~col("is_lock").eqNullSafe(col("wanted_lock")))
    )


def _build_lock_timeline(
    locks: DataFrame,
    machines: DataFrame,
    window_ms: int,
    extra_events: DataFrame | None = None,
) -> OrderedGroups:
    """Order each machine's events as they take effect. The stored flag has a null timestamp, so it sorts first."""
    events = to_ack_events(locks, window_ms).select(
        "machine_id",
        "kind",
        "event_ms",
        *POSITION_COLUMNS,
        "req_id",
        col("trigger_ref").alias("lock_value")
    )
    stored_flags = machines.select(
        "machine_id", lit(_STORED).alias("kind"), col("is_lock").alias("lock_value")
    )
    events = events.unionByName(stored_flags, allowMissingColumns=True)
    if extra_events is not None:
        events = events.unionByName(extra_events, allowMissingColumns=True)
    events = events.withColumn(
        "kind_no", array_position(lit(list(_KIND_ORDER)), col("kind"))
    )
    return order_within(
        events, ["machine_id"], ["event_ms", "kind_no", *POSITION_COLUMNS]
    ).scan(
        stored_flags=running_count(col("kind") == _STORED),
        value_before=last_before(col("lock_value")),
    )


def _is_known_machine() -> Column:
    return col("stored_flags") > 0


def _is_write() -> Column:
    return col("kind").isin(ACK, EXPIRED)


def _starts_period() -> Column:
    return (col("kind") == _STORED) | (
        _is_write() & ~col("lock_value").eqNullSafe(col("value_before"))
    )
