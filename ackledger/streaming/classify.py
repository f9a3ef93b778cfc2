"""A standalone deduplication job that records the outcome of every ack."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ackledger.functions.instants import as_timestamp
from ackledger.operators.decode import POSITION_COLUMNS, validate
from ackledger.storage.tables import BatchLog
from ackledger.streaming.runtime import StreamRun
from ackledger.streaming.steps import Step, start_in_steps
from ackledger.streaming.windows import StreamWindows, Windowing


class AckClassifier:
    """Classifies a stream's valid acks as accepted or duplicate, and appends each ack and expiry event exactly once."""

    def __init__(
        self, raw_df: DataFrame, run: StreamRun, windowing: Windowing = Windowing()
    ):
        self._raw = raw_df
        self._run = run
        self.windows = StreamWindows(
            raw_df.sparkSession, run, windowing, with_duplicates=True
        )
        self.table = BatchLog(raw_df.sparkSession, run.path("classified_acks"))

    def start(self, replay: bool = False) -> StreamingQuery:
        """Start the query. With ``replay``, process the available records, expire all windows and stop."""
        records_df = validate(self._raw).select(
            "req_id", "arrival_ms", *POSITION_COLUMNS
        )
        return start_in_steps(self._run, records_df, self._write, replay)

    def _write(self, step: Step) -> None:
        events_df, _ = self.windows.advance(step)
        timestamp_columns = as_timestamp("event"), as_timestamp("accepted")
        self.table.append(
            step.number,
            lambda: events_df.select(
                "req_id", "kind", *timestamp_columns, *POSITION_COLUMNS
            ),
        )
