"""Streaming jobs that track device state. Neither uses a watermark, so records may arrive in any order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ackledger.functions.instants import DAY_MS, floor_div
from ackledger.operators.decode import POSITION_COLUMNS, valid_records, validate
from ackledger.operators.spells import merge_spans, spans
from ackledger.storage.scratch import stage
from ackledger.storage.stream_logs import BatchStateStore, PartitionedLog
from ackledger.storage.tables import KeyedTable, upserted
from ackledger.streaming.runtime import StreamRun

_REPORTED_COLUMNS = ("structure_id", "license_id", "expiry_date")
_ALERT_KEY = ("source_id", "last_seen_ts")


class DeviceRegistry:
    """Maintains a table of each device's site and license, taken from its latest ack."""

    def __init__(self, raw_df: DataFrame, run: StreamRun):
        self._raw = raw_df
        self._run = run
        self.table = KeyedTable(raw_df.sparkSession, run.path("devices"), ["source_id"])

    def start(self) -> StreamingQuery:
        devices = (
            valid_records(self._raw, "source_id", *_REPORTED_COLUMNS)
            .where(col("source_id").isNotNull())
            .groupBy("source_id")
            .agg(
                F.max(
                    struct(
                        "arrival_ts", *POSITION_COLUMNS, "req_id", *_REPORTED_COLUMNS
                    )
                ).alias("latest"),
                F.min("arrival_ts").alias("first_seen_ts"),
            )
            .select(
                "source_id",
                *[f"latest.{name}" for name in _REPORTED_COLUMNS],
                col("latest.req_id").alias("last_req_id"),
                col("latest.arrival_ts").alias("last_seen_ts"),
                "first_seen_ts",
            )
        )
        return self._run.start(
            devices, lambda batch_df, _: self.table.upsert(batch_df), "update"
        )


class SilenceMonitor:
    """Maintains a table of inactivity alerts for devices with no ack for ``silence_ms``; ``back_ts`` closes an alert.

    State is a table of activity sessions per device, separated by gaps of at least ``silence_ms``.
    A late record can merge two sessions, which retracts the alert between them. Each micro-batch recomputes
    only the devices it contains and those whose inactivity timeout has elapsed since the previous batch.
    """

    def __init__(self, raw_df: DataFrame, run: StreamRun, silence_ms: int = DAY_MS):
        self._raw = raw_df
        self._run = run
        self._silence_us = silence_ms * 1000
        self._clock = BatchStateStore(raw_df.sparkSession, run.path("clock"))
        self._sightings = PartitionedLog(
            raw_df.sparkSession, run.path("last_sightings")
        )
        self._spells = KeyedTable(
            raw_df.sparkSession, run.path("active_spells"), ["source_id"]
        )
        self.table = KeyedTable(
            raw_df.sparkSession,
            run.path("silence_alerts"),
            _ALERT_KEY,
            _apply_alert_changes,
        )

    def start(self) -> StreamingQuery:
        events = validate(self._raw, "source_id").select(
            when(col("req_id").isNotNull(), col("source_id")).alias("source_id"),
            unix_micros("arrival_ts").alias("seen_us"),
        )
        return self._run.start(events, self._write)

    def _write(self, events: DataFrame, batch_id: int) -> None:
        batch_spans = stage(
            spans(events, "source_id", "seen_us", self._silence_us),
            self._raw.sparkSession,
        )
        prev_clock = self._clock.latest(batch_id)
        prev_us = None if prev_clock is None else prev_clock.first()[0]
        max_event_time = greatest(F.max("last"), lit(prev_us)).alias("now_us")
        now_us = self._clock.leave(
            batch_id, lambda: batch_spans.select(max_event_time)
        ).first()[0]

        device_spans = batch_spans.where(col("source_id").isNotNull())
        self._sightings.append(
            batch_id,
            device_spans.withColumn("part", floor_div(col("last"), self._silence_us)),
        )
        if prev_us is not None:
            device_spans = stage(self._with_known_spells(device_spans, prev_us, now_us))

        sessions = stage(merge_spans(device_spans, "source_id", self._silence_us))
        alerts = self._alerts(sessions, now_us)
        if prev_us is not None:
            alert_keys = device_spans.select(
                "source_id", timestamp_micros("last").alias("last_seen_ts")
            ).distinct()
            alerts = alert_keys.join(alerts, list(_ALERT_KEY), "left")
        self.table.upsert(alerts)
        session_struct = struct("first", "last", "sightings")
        self._spells.upsert(
            sessions.groupBy("source_id").agg(
                collect_list(session_struct).alias("spells")
            )
        )

    def _with_known_spells(
        self, new_df: DataFrame, prev_us: int, now_us: int
    ) -> DataFrame:
        """Add all stored sessions of devices that have a new span or a session whose alert just became due."""
        first_us = prev_us + 1 - self._silence_us
        last_us = now_us - self._silence_us
        is_due = col("last").between(first_us, last_us)
        parts = (
            range(first_us // self._silence_us, last_us // self._silence_us + 1)
            if now_us > prev_us
            else ()
        )
        devices = (
            new_df.union(self._sightings.read(parts, new_df.schema).where(is_due))
            .select("source_id")
            .distinct()
        )
        stored = self._spells.read(only=stage(devices)).select(
            "source_id", inline("spells")
        )
        combined = new_df.withColumn("is_news", lit(True)).unionByName(
            stored.withColumn("is_news", is_due)
        )
        needs_update = F.max("is_news").over(Window.partitionBy("source_id"))
        return (
            combined.withColumn("is_news", needs_update)
            .where("is_news")
            .drop("is_news")
        )

    def _alerts(self, sessions: DataFrame, now_us: int | None) -> DataFrame:
        alert_us = col("last") + self._silence_us
        return (
            sessions.withColumn(
                "back_us",
                lead("first").over(Window.partitionBy("source_id").orderBy("first")),
            )
            .where(alert_us <= lit(now_us))
            .select(
                "source_id",
                timestamp_micros("last").alias("last_seen_ts"),
                timestamp_micros(alert_us).alias("alert_ts"),
                timestamp_micros("back_us").alias("back_ts"),
            )
        )


def _apply_alert_changes(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changes into the alerts. A change with a null ``alert_ts`` deletes its alert."""
    return upserted(alerts, changes, _ALERT_KEY).where(col("alert_ts").isNotNull())
