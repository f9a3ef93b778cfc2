"""Tables that persist streaming state across micro-batches. Batch writes are idempotent."""

import math
import uuid
from collections.abc import Callable, Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ackledger.storage.folders import Folder
from ackledger.storage.scratch import mark_stored
from ackledger.storage.tables import BatchLog


class BatchStateStore:
    """State passed from one batch to the next. A writer deletes the state it wrote once no retry can need it."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._log = BatchLog(spark, path)
        self._own_writes: list[Folder] = []

    def leave(self, batch_id: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Persist a batch's state unless a previous attempt already did, and return the persisted state."""
        batch_dir = self._folder.child(f"batch_id={batch_id}")
        is_new_batch = not batch_dir.exists()
        state_df = self._log.append(batch_id, compute)
        if is_new_batch:
            self._own_writes.append(batch_dir)
        if len(self._own_writes) > 2:
            self._own_writes.pop(0).remove()
        return state_df

    def latest(self, before: float = math.inf) -> DataFrame | None:
        """Return the state of the latest batch with an ID less than ``before``, or None if there is no such batch."""
        prior_ids = [
            batch_id
            for batch_id in self._folder.numbers("batch_id")
            if batch_id < before
        ]
        if not prior_ids:
            return None
        return mark_stored(
            self._folder.spark.read.parquet(
                f"{self._folder.path}/batch_id={max(prior_ids)}"
            )
        )


class PartitionedLog:
    """An append-only log partitioned by the integer column ``part``, so readers list only the partitions they need."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def append(self, batch_id: int, df: DataFrame) -> None:
        staging_dir = self._folder.child(f"_draft-{uuid.uuid4().hex}")
        df.hint("rebalance", "part").write.partitionBy("part").parquet(staging_dir.path)
        for part in staging_dir.numbers("part"):
            batch_dir = (
                self._folder.child(f"part={part}")
                .create()
                .child(f"batch_id={batch_id}")
            )
            if not batch_dir.exists():
                staging_dir.child(f"part={part}").rename_to(batch_dir)
        staging_dir.remove()

    def read(self, partitions: Container[int], schema: StructType) -> DataFrame:
        paths = [
            f"{self._folder.path}/part={part}"
            for part in self._folder.numbers("part")
            if part in partitions
        ]
        return (
            self._folder.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
