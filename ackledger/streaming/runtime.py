"""Shared configuration and startup logic for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ackledger.session import session_settings
from ackledger.storage.scratch import scratch_scope


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, table paths and trigger settings for a streaming job.

    A job restarted with the same ``folder`` resumes from its checkpoint. With ``until_caught_up``
    it stops after processing the data available at startup. ``partitions`` is the number
    of state partitions, which cannot change after the first run.
    """

    folder: str
    until_caught_up: bool = False
    trigger_seconds: float = 0
    partitions: int | None = None
    name: str | None = None

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def beside(self, job_name: str) -> "StreamRun":
        """Return a copy of these settings for another job, rooted in a subfolder."""
        return replace(
            self,
            folder=self.path(job_name),
            name=self.name and f"{self.name}-{job_name}",
        )

    def start(
        self,
        stream: DataFrame,
        write: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write`` with each micro-batch and its id. A failed batch is retried on restart."""

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write(batch_df, batch_id)

        writer = stream.writeStream.outputMode(mode).foreachBatch(write_with_cleanup)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.name:
            writer = writer.queryName(self.name)
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.trigger_seconds * 1000)} milliseconds"
            )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_settings(stream.sparkSession, shuffle_conf):
            return writer.start()
