"""Match the request stream against the ack stream to flag requests that time out.

A stream-stream join would pair every duplicate of a request with every resend of its ack in a single task. This job
instead keeps both in state while they can still match. A skew-aware ordered scan finds each request's earliest ack.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_millis, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from ackledger.functions.instants import AFTER_ALL_TIME, BEFORE_ALL_TIME
from ackledger.operators.decode import validate
from ackledger.operators.ordered import first_after, order_within
from ackledger.schemas import WINDOW_MS
from ackledger.storage.stream_logs import BatchStateStore
from ackledger.storage.tables import BatchLog
from ackledger.streaming.runtime import StreamRun
from ackledger.streaming.steps import Step, start_in_steps


class TimeoutMonitor:
    """Appends one row per request id and creation time, with the earliest ack within ``timeout_ms`` before or after.

    A request is finalized once both streams are ``lateness_ms`` past its deadline, so the result
    does not depend on which stream is ahead.
    """

    def __init__(
        self,
        log: DataFrame,
        raw_df: DataFrame,
        run: StreamRun,
        timeout_ms: int = WINDOW_MS,
        lateness_ms: int = 0,
    ):
        acks = validate(raw_df).select(
            "req_id", "arrival_ms", lit(True).alias("is_ack")
        )
        requests = log.where(col("cdt").isNotNull()).select(
            "sync_id", unix_millis("cdt"), lit(False)
        )
        self._both = acks.union(requests)
        self._run = run
        self._patience_ms = timeout_ms
        self._lateness_ms = lateness_ms
        self._waiting = BatchStateStore(raw_df.sparkSession, run.path("waiting"))
        self.table = BatchLog(raw_df.sparkSession, run.path("request_verdicts"))

    def start(self, replay: bool = False) -> StreamingQuery:
        """Start the query. A ``replay`` stops after the available rows and finalizes all pending requests."""
        return start_in_steps(self._run, self._both, self._write, replay)

    def _write(self, step: Step) -> None:
        state = self._waiting.latest(step.number)
        df = step.rows if state is None else step.rows.unionByName(state)
        # Each stream's max event time is kept in state as a row with a null id.
        max_times = df.groupBy("is_ack").agg(F.max("arrival_ms").alias("arrival_ms"))
        now_ms = self._now_ms(step, max_times)
        events = df.where(col("req_id").isNotNull()).distinct()
        self.table.append(step.number, lambda: self._verdicts(events, now_ms))
        # Retain acks for two timeouts: a matching request can be created one timeout later and takes another to expire.
        retain = (
            col("arrival_ms")
            > now_ms
            - when(col("is_ack"), 2).otherwise(1).cast("long") * self._patience_ms
        )
        self._waiting.leave(
            step.number,
            lambda: events.where(retain).unionByName(
                max_times, allowMissingColumns=True
            ),
        )

    def _now_ms(self, step: Step, max_times: DataFrame) -> int:
        if step.in_replay:
            return AFTER_ALL_TIME if step.ends_replay else step.last_ms
        num_streams, slowest_ms = max_times.select(
            count("*"), F.min("arrival_ms")
        ).first()
        return slowest_ms - self._lateness_ms if num_streams == 2 else BEFORE_ALL_TIME

    def _verdicts(self, events: DataFrame, now_ms: int) -> DataFrame:
        is_ack = col("is_ack")
        time_ms = col("arrival_ms")
        with_sort_key = events.withColumn(
            "from_ms", when(is_ack, time_ms).otherwise(time_ms - self._patience_ms)
        )
        scanned = order_within(with_sort_key, ["req_id"], ["from_ms", "is_ack"]).scan(
            ack_ms=first_after(when(is_ack, time_ms))
        )
        ack_ms = when(col("ack_ms") < time_ms + self._patience_ms, col("ack_ms"))
        return scanned.rows.where(
            ~is_ack & (time_ms + self._patience_ms <= now_ms)
        ).select(
            col("req_id").alias("sync_id"),
            timestamp_millis(time_ms).alias("created_ts"),
            timestamp_millis(ack_ms).alias("ack_ts"),
            ack_ms.isNull().alias("timed_out"),
        )
