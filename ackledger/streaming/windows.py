"""Deduplication windows over a stream of acks, with the same semantics as `ackledger.operators.dedup`.

Open windows are kept in a table between steps. Acks inside one are duplicates; all others go through the batch
operators, which spread a hot key across many tasks. Spark's state store would send all of that key's acks to one task.
"""

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from ackledger.functions.instants import BEFORE_ALL_TIME
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.dedup import ACK, DUPLICATE, EXPIRED, accepted_acks, label_acks
from ackledger.operators.skew import skew_aware_join
from ackledger.schemas import WINDOW_MS
from ackledger.storage.scratch import mark_stored
from ackledger.storage.stream_logs import BatchStateStore
from ackledger.streaming.runtime import StreamRun
from ackledger.streaming.steps import Step

ARRIVAL_CLOCK = "arrival"
WALL_CLOCK = "wall"

# Kinds of state rows: an open window, an ack buffered to allow for late data, and the current watermark.
OPEN, HELD, CLOCK = "open", "held", "clock"

_ACK_COLUMNS = ("req_id", "arrival_ms", *POSITION_COLUMNS)


@dataclass(frozen=True)
class Windowing:
    """Time settings for a stream's deduplication windows.

    The wall clock assigns each ack its step's processing time, and suits a live topic. The arrival clock uses
    event time. It matches the batch result for any backlog, and afterwards as long as no record arrives more
    than ``lateness_ms`` behind those already applied; acks are buffered for that long. An even later ack
    is not dropped: it is a duplicate if its id has an open window, and accepted otherwise.
    """

    window_ms: int = WINDOW_MS
    clock: str = ARRIVAL_CLOCK
    lateness_ms: int = 0

    def __post_init__(self) -> None:
        if self.clock not in (ARRIVAL_CLOCK, WALL_CLOCK):
            raise ValueError(f"clock must be '{ARRIVAL_CLOCK}' or '{WALL_CLOCK}'")
        if self.window_ms <= 0 or self.lateness_ms < 0:
            raise ValueError(
                "window_ms must be positive, and lateness_ms must not be negative"
            )
        if self.lateness_ms and self.clock == WALL_CLOCK:
            raise ValueError("lateness_ms only applies to the arrival clock")


class StreamWindows:
    """Converts each step's validated records into events. An id is evicted from state when its window expires."""

    def __init__(
        self,
        spark: SparkSession,
        run: StreamRun,
        windowing: Windowing,
        with_duplicates: bool = False,
    ):
        if with_duplicates and windowing.clock != ARRIVAL_CLOCK:
            raise ValueError("duplicates are only reported under the arrival clock")
        self._spark = spark
        self._windowing = windowing
        self._on_wall_clock = windowing.clock == WALL_CLOCK
        self._with_duplicates = with_duplicates
        self._decided = BatchStateStore(spark, run.path("decided"))
        self.waiting = BatchStateStore(spark, run.path("open_windows"))

    def advance(self, step: Step) -> tuple[DataFrame, int]:
        """Return the step's events, with ``kind`` and ``event_ms``, and an upper bound on earlier steps' event times.

        Results are persisted first, so a retried step returns the same events under either clock.
        """
        state = self.waiting.latest(step.number)
        prev_ms = (
            BEFORE_ALL_TIME
            if state is None
            else state.where(_is_kind(CLOCK)).first().event_ms
        )
        clock_ms = (
            time.time_ns() // 1_000_000
            if self._on_wall_clock
            else step.last_ms - self._windowing.lateness_ms
        )
        classified = self._decided.leave(
            step.number, lambda: self._decide(step, state, max(prev_ms, clock_ms))
        )
        self.waiting.leave(
            step.number, lambda: classified.where(_is_kind(OPEN, HELD, CLOCK))
        )
        return classified.where(_is_kind(ACK, DUPLICATE, EXPIRED)), prev_ms

    def _decide(self, step: Step, state: DataFrame | None, now_ms: int) -> DataFrame:
        window_ms = self._windowing.window_ms
        lateness_ms = self._windowing.lateness_ms
        cutoff_ms = now_ms + lateness_ms + window_ms if step.ends_replay else now_ms
        end_ms = col("accepted_ms") + window_ms
        dfs = [
            _with_kind(
                CLOCK,
                self._spark.range(cutoff_ms, cutoff_ms + 1, numPartitions=1).toDF(
                    "accepted_ms"
                ),
            )
        ]

        acks = step.rows.where(col("req_id").isNotNull()).select(*_ACK_COLUMNS)
        if state is not None:
            acks = acks.unionByName(state.where(_is_kind(HELD)).select(*_ACK_COLUMNS))
        if lateness_ms:
            dfs.append(_with_kind(HELD, acks.where(col("arrival_ms") >= cutoff_ms)))
            acks = acks.where(col("arrival_ms") < cutoff_ms)
        acks = _first_ack_per_id(acks) if self._on_wall_clock else mark_stored(acks)
        if state is not None:
            open_windows = state.where(_is_kind(OPEN))
            dfs.append(open_windows)
            if self._on_wall_clock:
                acks = acks.join(
                    open_windows.where(end_ms > now_ms).select("req_id"),
                    "req_id",
                    "left_anti",
                )
            else:
                joined = skew_aware_join(
                    acks,
                    mark_stored(open_windows.select("req_id", "accepted_ms")),
                    ["req_id"],
                )
                is_duplicate = coalesce(col("arrival_ms") < end_ms, lit(False))
                dfs += (
                    [_with_kind(DUPLICATE, joined.where(is_duplicate))]
                    if self._with_duplicates
                    else []
                )
                acks = joined.where(~is_duplicate).drop("accepted_ms")

        combined = reduce(
            lambda acc, df: acc.unionByName(df, True),
            dfs,
            self._deduplicated(acks, now_ms),
        )
        status = when(end_ms <= cutoff_ms, EXPIRED).otherwise(OPEN)
        kinds = (
            when(_is_kind(ACK), array("kind", status))
            .when(_is_kind(OPEN), array(status))
            .otherwise(array("kind"))
        )
        ack_ms = when(_is_kind(DUPLICATE), col("arrival_ms")).otherwise(
            col("accepted_ms")
        )
        events = combined.select(
            *_ACK_COLUMNS, "accepted_ms", explode(kinds).alias("kind")
        )
        return events.withColumn(
            "event_ms", when(_is_kind(EXPIRED), end_ms).otherwise(ack_ms)
        )

    def _deduplicated(self, acks: DataFrame, now_ms: int) -> DataFrame:
        """Deduplicate acks that fall outside all earlier windows, adding ``kind`` and ``accepted_ms``."""
        if self._on_wall_clock:
            return _with_kind(ACK, acks.withColumn("accepted_ms", lit(now_ms)))
        if self._with_duplicates:
            kind = when(col("is_accepted"), ACK).otherwise(DUPLICATE)
            return label_acks(acks, self._windowing.window_ms).withColumn("kind", kind)
        return _with_kind(
            ACK,
            accepted_acks(acks, self._windowing.window_ms).withColumn(
                "arrival_ms", col("accepted_ms")
            ),
        )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows, so that windows expire while the topic is idle."""
    ticks = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.unionByName(
        ticks.where("value < 0").select(col("value").alias("arrival_ms")), True
    )


def _first_ack_per_id(acks: DataFrame) -> DataFrame:
    """Return the earliest ack per id. On the wall clock a step's acks share one time, so no other can open a window."""
    first_acks = acks.groupBy("req_id").agg(
        F.min(struct("arrival_ms", *POSITION_COLUMNS)).alias("first")
    )
    return first_acks.select("req_id", "first.*")


def _is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def _with_kind(kind: str, df: DataFrame) -> DataFrame:
    return df.withColumn("kind", lit(kind))
