"""Request lookup for each step's events that avoids a full log scan for every step of a backlog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, explode

from ackledger.operators.requests import REQUEST_COLUMNS, deduplicate_requests
from ackledger.operators.skew import fits_broadcast
from ackledger.storage.database import DatabaseTable
from ackledger.storage.stream_logs import BatchStateStore
from ackledger.storage.tables import KeyedTable
from ackledger.streaming.steps import Slices, Step, slice_end

# Optional struct column that carries new request log rows in the same stream as the acks.
NEW_LOG_ROW = "new_log_row"


class RequestLookup:
    """Looks up requests, directly by key if the log is a database table or the step is not part of a backlog.

    For a backlog, a Parquet log is joined once to the ids of all slices and of the windows in ``state_store``, and the
    result is cached on disk, partitioned by slice. The cache is rebuilt only if another writer inserts into the log.
    Outside its own slice, a step needs only the requests for windows carried over from earlier steps.
    """

    def __init__(self, log: KeyedTable | DatabaseTable, state_store: BatchStateStore):
        self._log = log
        self._waiting = state_store
        self._by_slice: Slices | None = None
        self._valid_for: tuple[Slices, int] | None = None

    def insert_new_rows(self, step: Step) -> None:
        """Insert the step's new rows into the log. Idempotent across retries of the step."""
        cache_was_valid = self._valid_for == self._occasion(step)
        self._log.insert(_new_log_rows(step.rows), label=f"step-{step.number}")
        if cache_was_valid:
            self._valid_for = self._occasion(step)

    def requests_for(self, step: Step, events: DataFrame) -> DataFrame:
        """Return one request per id for the ids in ``events``. The result may also include other ids."""
        if step.backlog is None or isinstance(self._log, DatabaseTable):
            ids = events.select(col("req_id").alias("sync_id"))
            return deduplicate_requests(self._log.rows_for(ids, REQUEST_COLUMNS))
        state = self._waiting.latest(step.number)
        if self._valid_for != (cache_key := self._occasion(step)):
            self._by_slice, self._valid_for = (
                self._for_all_slices(step, state),
                cache_key,
            )
        current_df = self._by_slice.read([step.last_ms])
        if state is None:
            return current_df
        other_df = self._by_slice.read(step.backlog.covering(events) - {step.last_ms})
        if fits_broadcast(state):
            other_df = other_df.join(
                broadcast(state.select(col("req_id").alias("sync_id"))),
                "sync_id",
                "left_semi",
            )
        return current_df.unionByName(other_df).dropDuplicates(["sync_id"])

    def _occasion(self, step: Step) -> tuple[Slices, int]:
        return step.backlog, self._log.last_insert()

    def _for_all_slices(self, step: Step, state: DataFrame | None) -> Slices:
        backlog_df = step.backlog.read(step.backlog.ends_ms)
        acks = backlog_df.select("req_id", "arrival_ms")
        if state is not None:
            acks = acks.unionByName(state.select(*acks.columns))
        ends_ms = collect_set(slice_end(col("arrival_ms"), step.backlog.ends_ms)).alias(
            "until_ms"
        )
        keys_df = acks.dropna().groupBy(col("req_id").alias("sync_id")).agg(ends_ms)
        log_rows = self._log.rows_for(keys_df.select("sync_id"), REQUEST_COLUMNS)
        if NEW_LOG_ROW in backlog_df.columns:
            log_rows = log_rows.unionByName(
                _new_log_rows(backlog_df).select(*log_rows.columns)
            )
        requests = keys_df.join(deduplicate_requests(log_rows), "sync_id").withColumn(
            "until_ms", explode("until_ms")
        )
        return Slices.store(
            requests, step.scratch, f"requests-{step.number}", len(step.backlog.ends_ms)
        )


def _new_log_rows(df: DataFrame) -> DataFrame:
    return df.where(col(NEW_LOG_ROW).isNotNull()).select(f"{NEW_LOG_ROW}.*")
