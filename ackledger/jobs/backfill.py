"""Apply all retained acks in one batch run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ackledger import schemas
from ackledger.operators.decode import (
    POSITION_COLUMNS,
    rejected_records,
    validate,
    nullify_valid_raw_columns,
)
from ackledger.operators.dedup import accepted_acks, to_ack_events
from ackledger.operators.requests import deduplicate_requests, with_outcome
from ackledger.operators.updates import (
    apply_lock_changes,
    apply_log_changes,
    lock_changes,
    log_changes,
)
from ackledger.schemas import LOCK_TYPE, WINDOW_MS
from ackledger.sources.datasets import read_checked, repartition_for_parallelism
from ackledger.storage.scratch import mark_stored, scratch_scope, stage
from ackledger.storage.tables import SnapshotTable
from ackledger.storage.targets import Targets


@dataclass(frozen=True)
class Backfill:
    """Batch reconciliation job that writes its tables under ``output``.

    Every run writes rejected records to ``quarantine`` and the results of accepted acks to ``outcomes``.
    Expiry events are skipped because, with a complete log, they only repeat the effect of the original ack.
    """

    spark: SparkSession
    output: str
    window_ms: int = WINDOW_MS
    lock_type: int = LOCK_TYPE

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.output}/{name}")

    def rebuild(self, acks_path: str, log_path: str, machines_path: str) -> None:
        """Write updated copies of the log and machines tables as ``sync_log`` and ``machines``."""
        raw_df = read_checked(self.spark, acks_path, schemas.RAW_ACKS)
        log_df = read_checked(self.spark, log_path, schemas.SYNC_LOG)
        machines_df = read_checked(self.spark, machines_path, schemas.MACHINES)
        with scratch_scope():
            outcomes_df = self._decide(raw_df, log_df)
            self.table("sync_log").replace(
                apply_log_changes(log_df, log_changes(outcomes_df))
            )
            self.table("machines").replace(
                apply_lock_changes(machines_df, lock_changes(outcomes_df))
            )

    def apply_in_place(self, raw_df: DataFrame, targets: Targets) -> None:
        """Update the target tables in place, for example in their databases."""
        targets.check_columns()
        with scratch_scope():
            outcomes_df = self._decide(raw_df, targets.log.read())
            targets.apply(
                log_changes(outcomes_df, with_creation=targets.log_in_database),
                lock_changes(outcomes_df),
            )

    def _decide(self, raw_df: DataFrame, log_df: DataFrame) -> DataFrame:
        records_df = quarantine_rejects(raw_df, self.table("quarantine"))
        accepted_df = accepted_acks(
            mark_stored(records_df.select("req_id", "arrival_ms", *POSITION_COLUMNS)),
            self.window_ms,
        )
        outcomes_df = with_outcome(
            to_ack_events(accepted_df, with_expiries=False),
            deduplicate_requests(log_df),
            self.lock_type,
        )
        return self.table("outcomes").replace(outcomes_df).read()


def quarantine_rejects(raw_df: DataFrame, quarantine: SnapshotTable) -> DataFrame:
    """Validate records once, quarantine the rejected ones, and return all records as a materialized DataFrame."""
    records_df = stage(
        nullify_valid_raw_columns(
            validate(
                repartition_for_parallelism(raw_df.select(*schemas.RAW_ACKS.names))
            )
        )
    )
    quarantine.replace(rejected_records(records_df))
    return records_df
