"""Streaming monitors for topic traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    timestamp_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ackledger.functions.conditions import any_of
from ackledger.functions.instants import AFTER_ALL_TIME, MINUTE_MS, floor_div
from ackledger.operators.decode import (
    MALFORMED,
    MISSING_REQ_ID,
    valid_records,
    validate,
)
from ackledger.operators.spells import merge_spans, spans
from ackledger.storage.scratch import stage
from ackledger.storage.stream_logs import BatchStateStore, PartitionedLog
from ackledger.storage.tables import BatchLog, KeyedTable
from ackledger.streaming.runtime import StreamRun
from ackledger.streaming.steps import Step, start_in_steps

# Slide intervals per partition of the retry storm counts table: one day at the default interval.
_STEPS_PER_PARTITION = 288


class RateMonitor:
    """Maintains a table of record, reject and byte counts per partition and time window.

    Without ``lateness_ms``, all late records are counted, at the cost of one state row per window and
    partition. With it, a watermark evicts windows after that delay and later records are dropped.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        run: StreamRun,
        window_ms: int = 5 * MINUTE_MS,
        lateness_ms: int | None = None,
    ):
        self._raw = (
            raw_df
            if lateness_ms is None
            else raw_df.withWatermark("arrival_ts", f"{lateness_ms} milliseconds")
        )
        self._run = run
        self._window_ms = window_ms
        self.table = KeyedTable(
            raw_df.sparkSession, run.path("ack_rates"), ["window_start", "partition_id"]
        )

    def start(self) -> StreamingQuery:
        metrics = {
            "records": count("*"),
            "valid_acks": count("req_id"),
            MALFORMED: count_if(col("reject_reason") == MALFORMED),
            MISSING_REQ_ID: count_if(col("reject_reason") == MISSING_REQ_ID),
            "payload_bytes": F.sum(coalesce(octet_length("payload"), lit(0))),
        }
        totals = (
            validate(self._raw)
            .groupBy(
                window("arrival_ts", f"{self._window_ms} milliseconds"), "partition_id"
            )
            .agg(*[expr.alias(name) for name, expr in metrics.items()])
            .select(col("window.start").alias("window_start"), "partition_id", *metrics)
        )
        # Each batch holds running totals rather than increments, so the upsert is idempotent.
        return self._run.start(
            totals, lambda batch_df, _: self.table.upsert(batch_df), "update"
        )


class BurstMonitor:
    """Appends one row per burst: consecutive acks for the same request id that are less than ``gap_ms`` apart.

    This is the gap-based alternative to the fixed deduplication window. A burst stays open for ``lateness_ms``
    after its end. Unlike with a session window, an even later ack starts a new burst instead of being dropped.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        run: StreamRun,
        gap_ms: int = 5 * MINUTE_MS,
        lateness_ms: int = 0,
    ):
        self._raw = raw_df
        self._run = run
        self._gap_ms = gap_ms
        self._lateness_ms = lateness_ms
        self._open = BatchStateStore(raw_df.sparkSession, run.path("open_bursts"))
        self.table = BatchLog(raw_df.sparkSession, run.path("ack_bursts"))

    def start(self, replay: bool = False) -> StreamingQuery:
        """Start the query. A ``replay`` stops after the available records and closes every burst."""
        return start_in_steps(
            self._run,
            validate(self._raw).select("req_id", "arrival_ms"),
            self._write,
            replay,
        )

    def _write(self, step: Step) -> None:
        ack_spans = spans(
            step.rows.where(col("req_id").isNotNull()),
            "req_id",
            "arrival_ms",
            self._gap_ms,
        )
        if (open_bursts := self._open.latest(step.number)) is not None:
            ack_spans = ack_spans.unionByName(open_bursts)
        bursts = stage(merge_spans(ack_spans, "req_id", self._gap_ms))
        end_ms = col("last") + self._gap_ms
        is_closed = end_ms <= (
            AFTER_ALL_TIME if step.ends_replay else step.last_ms - self._lateness_ms
        )
        closed = bursts.where(is_closed).select(
            "req_id", *map(timestamp_millis, ("first", "last", end_ms)), "sightings"
        )
        self.table.append(
            step.number,
            lambda: closed.toDF("req_id", "first_ts", "last_ts", "expired_ts", "acks"),
        )
        self._open.leave(step.number, lambda: bursts.where(~is_closed))


class StormMonitor:
    """Maintains alerts for devices whose acks exceed their distinct requests by at least ``min_resends`` in a window.

    Windows slide by ``slide_ms`` and span two such intervals. Counts per device, interval and request go to a
    table instead of the state store, so records may be arbitrarily late: each micro-batch recomputes the
    windows it affects. A window's resend count never decreases, so alerts are never retracted.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        run: StreamRun,
        slide_ms: int = 5 * MINUTE_MS,
        min_resends: int = 10,
    ):
        self._raw = raw_df
        self._run = run
        self._step_ms = slide_ms
        self._min_resends = min_resends
        self._counts = PartitionedLog(raw_df.sparkSession, run.path("resend_counts"))
        self.table = KeyedTable(
            raw_df.sparkSession, run.path("storm_alerts"), ["source_id", "window_start"]
        )

    def start(self) -> StreamingQuery:
        acks = valid_records(self._raw, "source_id").where(col("source_id").isNotNull())
        bucket = floor_div(col("arrival_ms"), self._step_ms).alias("step")
        return self._run.start(acks.select("source_id", bucket, "req_id"), self._write)

    def _write(self, acks: DataFrame, batch_id: int) -> None:
        batch_counts = stage(
            acks.groupBy(*acks.columns).agg(count("*").alias("acks")),
            self._raw.sparkSession,
        )
        bucket = col("step")
        partition_col = floor_div(bucket, _STEPS_PER_PARTITION).alias("part")
        self._counts.append(batch_id, batch_counts.select("*", partition_col))
        windows = explode(array(bucket - 1, bucket)).alias("window")
        affected = batch_counts.select("*", windows)
        if batch_id > 0:
            required_buckets = batch_counts.select(
                explode(sequence(bucket - 1, bucket + 1)).alias("step")
            )
            bounds = (
                required_buckets.groupBy(partition_col)
                .agg(F.min(bucket), F.max(bucket))
                .collect()
            )
            counts = self._counts.read(
                {row.part for row in bounds}, batch_counts.schema
            )
            counts = counts.where(
                any_of([bucket.between(low, high) for _, low, high in bounds])
            ).select("*", windows)
            affected = counts.join(
                affected.select("source_id", "window").distinct(),
                ["source_id", "window"],
                "left_semi",
            )
        alerts = (
            affected.groupBy(
                "source_id",
                timestamp_millis(col("window") * self._step_ms).alias("window_start"),
            )
            .agg(
                F.sum("acks").alias("acks"), count_distinct("req_id").alias("requests")
            )
            .where(col("acks") - col("requests") >= self._min_resends)
        )
        self.table.upsert(alerts)
