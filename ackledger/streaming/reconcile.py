"""The main streaming job: deduplicate acks, acknowledge their requests and apply lock changes to the machines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_millis
from pyspark.sql.streaming import StreamingQuery

from ackledger import schemas
from ackledger.operators.decode import (
    rejected_records,
    validate,
    nullify_valid_raw_columns,
)
from ackledger.operators.dedup import ACK
from ackledger.operators.positions import next_positions, start_positions
from ackledger.operators.requests import with_outcome
from ackledger.operators.updates import (
    log_changes,
    drop_stale_changes,
    ordered_lock_changes,
)
from ackledger.settings import JobSettings
from ackledger.sources.datasets import read_checked
from ackledger.sources.topic import read_retained, read_topic
from ackledger.storage.scratch import stage
from ackledger.storage.tables import BatchLog, KeyedTable, SnapshotTable
from ackledger.storage.targets import Targets
from ackledger.streaming.lookup import NEW_LOG_ROW, RequestLookup
from ackledger.streaming.steps import Step, start_in_steps
from ackledger.streaming.windows import WALL_CLOCK, StreamWindows, with_heartbeat

_log = logging.getLogger(__name__)


class Reconciler:
    """Applies a stream of acks to the request log and the machines table.

    The run's folder holds the checkpoint and the open windows. Every write in a step is idempotent, so a
    failure at any point, even between the two updates, causes no data loss or duplicates. The job also maintains
    a ``quarantine`` of rejected records, the ``outcomes`` of all events, the ``last_locks`` that prevent a late
    ack from overwriting a newer one, and the offsets (``positions``) up to which both updates are complete.
    """

    def __init__(self, spark: SparkSession, settings: JobSettings):
        self._spark = spark
        self._settings = settings
        self.targets = Targets(spark, settings.sync_log, settings.machines)
        self.windows = StreamWindows(spark, settings.run, settings.windows)
        self.quarantine = BatchLog(spark, settings.run.path("quarantine"))
        self.outcomes = BatchLog(spark, settings.run.path("outcomes"))
        self.last_locks = KeyedTable(
            spark, settings.run.path("last_locks"), ["machine_id"]
        )
        self.positions = SnapshotTable(spark, settings.run.path("positions"))
        self._lookup = RequestLookup(self.targets.log, self.windows.waiting)

    def start(self) -> StreamingQuery:
        """Start the query. Any backlog in the source, at startup or later, is processed in time order."""
        return start_in_steps(self._settings.run, self._records(), self._write)

    def replay(self, new_log_rows: DataFrame | None = None) -> None:
        """Process all records retained in the source, then expire every window. Call again to resume if interrupted.

        Rows from the ``new_log_rows`` stream are inserted into the log as the replay reaches their creation time.
        """
        records = self._records()
        if new_log_rows is not None:
            if not self._settings.rules.as_of_event:
                raise ValueError("a log that grows during a replay needs as_of_event")
            inserts = new_log_rows.select(
                unix_millis("cdt").alias("arrival_ms"), struct("*").alias(NEW_LOG_ROW)
            )
            records = records.unionByName(inserts, allowMissingColumns=True)
        min_steps = 1 if new_log_rows is None else 2
        start_in_steps(
            self._settings.run, records, self._write, replay=True, min_steps=min_steps
        ).awaitTermination()

    def _records(self) -> DataFrame:
        _log.info("starting reconciliation with %r", self._settings)
        self.targets.check_columns()
        raw_df = read_topic(
            self._spark,
            self._settings.source,
            self._resumed_offsets(),
            whole_backlog=True,
        )
        records = nullify_valid_raw_columns(validate(raw_df))
        return (
            with_heartbeat(records)
            if self._settings.windows.clock == WALL_CLOCK
            else records
        )

    def _resumed_offsets(self) -> dict[int, int | None] | None:
        """Return each partition's start offset, saved on the first run so later commits or records cannot change it."""
        resume = self._settings.resume
        if resume is None:
            return None
        table = SnapshotTable(self._spark, self._settings.run.path("start_offsets"))
        if not table.exists():
            commits = read_checked(
                self._spark, resume.commits_path, schemas.COMMITTED_OFFSETS
            )
            table.replace(
                start_positions(
                    commits,
                    resume.group_id,
                    read_retained(self._spark, self._settings.source),
                )
            )
        return dict(table.read().collect())

    def _write(self, step: Step) -> None:
        if NEW_LOG_ROW in step.rows.columns:
            self._lookup.insert_new_rows(step)
        num_read, num_rejected = step.rows.select(
            count("partition_id"), count("reject_reason")
        ).first()
        if num_rejected:
            self.quarantine.append(step.number, lambda: rejected_records(step.rows))
        self._apply(step, *self.windows.advance(step))
        # Offset order differs from time order, so a backlog's offsets can only be saved after its last slice.
        if step.backlog is None and num_read:
            self._save_positions(step.rows)
        elif step.backlog and step.last_ms == step.backlog.ends_ms[-1]:
            self._save_positions(step.backlog.read(step.backlog.ends_ms))
        if num_read:
            _log.info(
                "step %d: %d records read, %d of them rejected",
                step.number,
                num_read,
                num_rejected,
            )

    def _apply(self, step: Step, events: DataFrame, applied_until_ms: int) -> None:
        rules = self._settings.rules
        if not rules.reapply_on_expiry:
            events = events.where(col("kind") == ACK)
        min_event_ms = events.select(F.min("event_ms")).first()[0]
        if min_event_ms is None:
            return
        outcomes = self.outcomes.append(
            step.number,
            lambda: with_outcome(
                events,
                self._lookup.requests_for(step, events),
                rules.lock_type,
                rules.as_of_event,
            ),
        )
        locks = ordered_lock_changes(outcomes)
        if min_event_ms <= applied_until_ms and self.last_locks.exists():
            locks = stage(locks)
            locks = stage(
                drop_stale_changes(
                    locks, self.last_locks.read(only=locks.select("machine_id"))
                )
            )
        changes = log_changes(
            outcomes, rules.as_of_event, with_creation=self.targets.log_in_database
        )
        self.targets.apply(changes, locks.drop("order"))
        self.last_locks.upsert(locks)

    def _save_positions(self, records: DataFrame) -> None:
        offsets = next_positions(records.where(col("partition_id").isNotNull()))
        if self.positions.exists():
            offsets = offsets.unionByName(self.positions.read())
        self.positions.replace(
            offsets.groupBy("partition_id").agg(
                F.max("next_offset").alias("next_offset")
            )
        )
