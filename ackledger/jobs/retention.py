"""Keep the live request log small by archiving inactive, acknowledged requests to a date-partitioned history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, struct, unix_millis

from ackledger import schemas
from ackledger.functions.instants import BEFORE_ALL_TIME, DAY_MS, utc_date
from ackledger.operators.decode import valid_acks
from ackledger.operators.positions import latest_arrival
from ackledger.operators.requests import REQUEST_COLUMNS
from ackledger.operators.skew import skew_aware_join
from ackledger.operators.updates import apply_log_changes, log_changes_from_acks
from ackledger.sources.datasets import read_checked, repartition_for_parallelism
from ackledger.storage.folders import Folder
from ackledger.storage.scratch import scratch_scope, stage
from ackledger.storage.tables import SnapshotTable, publish

RETENTION_DAYS = 7


class LogRetention:
    """Maintains two tables under ``output``: the ``live`` log and a history partitioned as ``run=N/history_date=D``.

    Each run appends to the history atomically before overwriting the live log. Rows that are already archived
    are skipped, so it is safe to rerun after a failure or a success, even with newer acks.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._history = Folder(spark, f"{output}/history")
        self.live = SnapshotTable(spark, f"{output}/live")

    def run(
        self, acks_path: str, log_path: str, retention_days: int = RETENTION_DAYS
    ) -> None:
        """Apply all acks and archive requests last active over ``retention_days`` UTC days before the latest record."""
        if retention_days < 0:
            raise ValueError("the days to keep must not be negative")
        raw_df = read_checked(self._spark, acks_path, schemas.RAW_ACKS)
        log_df = read_checked(self._spark, log_path, schemas.SYNC_LOG)
        latest_ms = latest_arrival(raw_df)
        cutoff_ms = (
            BEFORE_ALL_TIME
            if latest_ms is None
            else (latest_ms // DAY_MS - retention_days) * DAY_MS
        )
        run_ids = self._history.numbers("run")
        with scratch_scope():
            acks_by_request = valid_acks(repartition_for_parallelism(raw_df)).groupBy(
                "req_id"
            )
            acks_df = stage(
                acks_by_request.agg(F.max("arrival_ms").alias("arrival_ms"))
            )
            log_df = stage(
                apply_log_changes(log_df, log_changes_from_acks(acks_df, log_df))
            )
            dated_df = stage(
                with_history_date(
                    self._not_yet_moved(log_df) if run_ids else log_df,
                    acks_df,
                    cutoff_ms,
                )
            )
            archive_df = dated_df.where(col("history_date").isNotNull())
            if not archive_df.isEmpty():
                run_partition = f"run={max(run_ids, default=0) + 1}"
                publish(
                    archive_df.hint("rebalance", "history_date"),
                    self._history,
                    run_partition,
                    ["history_date"],
                )
            self.live.replace(
                dated_df.where(col("history_date").isNull()).drop("history_date")
            )

    def history(self) -> DataFrame:
        """Return all archived rows with their ``history_date``."""
        if not self._history.numbers("run"):
            return (
                self.live.read()
                .limit(0)
                .withColumn("history_date", lit(None).cast("date"))
            )
        return self._spark.read.parquet(self._history.path).drop("run")

    def _not_yet_moved(self, log_df: DataFrame) -> DataFrame:
        row_key = struct("sync_id", *REQUEST_COLUMNS).alias("row_identity")
        archived_df = self.history().select(row_key).distinct()
        return stage(
            skew_aware_join(
                log_df.select("*", row_key), archived_df, ["row_identity"], "left_anti"
            ).select(*log_df.columns)
        )


def with_history_date(
    log_df: DataFrame, acks_df: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Add ``history_date``: the UTC date of an id's last log or ack activity, or null if it cannot be archived.

    An id can be archived when all of its rows are acknowledged and its last activity is before the cutoff. Rows
    without an id and ids without any timestamp are never archived.
    """
    is_open = ~col("status").eqNullSafe(schemas.ACKNOWLEDGED)
    activity_df = log_df.select(
        "sync_id",
        unix_millis(greatest("cdt", "udt")).alias("active_ms"),
        is_open.alias("is_open"),
    )
    archivable_df = (
        activity_df.union(acks_df.select("req_id", "arrival_ms", lit(False)))
        .groupBy("sync_id")
        .agg(F.max("active_ms").alias("active_ms"), bool_or("is_open").alias("is_open"))
        .where(~col("is_open") & (col("active_ms") < cutoff_ms))
        .select("sync_id", utc_date(col("active_ms")).alias("history_date"))
    )
    return skew_aware_join(log_df, archivable_df, ["sync_id"])
