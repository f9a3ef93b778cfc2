"""Intermediate results and output locations shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from ackledger.operators.decode import valid_acks
from ackledger.operators.dedup import accepted_acks
from ackledger.operators.requests import lock_acks, deduplicate_requests, request_facts
from ackledger.sources.datasets import Dataset
from ackledger.storage.scratch import scratch_folder
from ackledger.streaming.runtime import StreamRun


class ReconciliationInputs(Dataset):
    """A dataset that exposes intermediate reconciliation results, using the default window and lock type."""

    def acks(self, *fields: str) -> DataFrame:
        return valid_acks(self.payloads, *fields)

    def accepted(self, *fields: str) -> DataFrame:
        return accepted_acks(self.acks(*fields))

    def requests(self) -> DataFrame:
        return deduplicate_requests(self.sync_log)

    def facts(self) -> DataFrame:
        return request_facts(self.acks(), self.sync_log)

    def locks(self) -> DataFrame:
        return lock_acks(self.accepted(), self.requests())


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a scratch directory that lasts for the lifetime of the application."""
    return output or scratch_folder(spark, "output")


def build_stream_run(spark: SparkSession, output: str | None) -> StreamRun:
    """Configure a streaming run over stored tables, resuming any previous run in ``output``.

    The number of state partitions is set to Spark's default parallelism.
    """
    return StreamRun(
        resolve_output_folder(spark, output),
        until_caught_up=True,
        partitions=spark.sparkContext.defaultParallelism,
    )
