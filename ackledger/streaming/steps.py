"""Process a stream in bounded steps, in event-time order.

There is no global order across files or topic partitions, so capping the micro-batch size would make results depend
on that cap. Instead, each micro-batch reads all available data. If that exceeds the step size, the batch is written
out partitioned into time slices, and a second stream feeds the job one slice per trigger. That stream's checkpoint
lets a restarted job resume from the first uncommitted slice.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ackledger.functions.instants import BEFORE_ALL_TIME
from ackledger.sources.topic import BATCH_ROWS_PER_CORE
from ackledger.storage.folders import Folder
from ackledger.storage.scratch import mark_stored, scratch_folder, scratch_scope, stage
from ackledger.storage.tables import publish
from ackledger.streaming.runtime import StreamRun

STEP_ROWS_SETTING = "spark.ackledger.stepRows"

# Step numbers reserved per micro-batch: the first is for the unsplit batch, and the rest are for its slices.
_MAX_STEPS_PER_BATCH = 1_000_000

# Each task writes one file per slice it holds. Above this limit, avoiding small files is worth a shuffle.
_MAX_FILES_PER_TASK = 64


@dataclass(frozen=True)
class Slices:
    """A dataset partitioned by time slice. The partition column ``until_ms`` is the slice's inclusive end time."""

    folder: Folder
    schema: StructType

    @classmethod
    def store(
        cls, df: DataFrame, parent: Folder, name: str, num_slices: int
    ) -> "Slices":
        output_df = (
            df.hint("rebalance", "until_ms") if num_slices > _MAX_FILES_PER_TASK else df
        )
        return cls(
            publish(output_df, parent, name, ["until_ms"]), df.drop("until_ms").schema
        )

    @cached_property
    def ends_ms(self) -> list[int]:
        return sorted(self.folder.numbers("until_ms"))

    def covering(self, df: DataFrame) -> set[int]:
        """Return the slice end times that `slice_end` assigns to the ``arrival_ms`` values in ``df``."""
        return set(
            df.select(collect_set(slice_end(col("arrival_ms"), self.ends_ms))).first()[
                0
            ]
        )

    def read(self, ends_ms: Iterable[int]) -> DataFrame:
        paths = [
            f"{self.folder.path}/until_ms={end}"
            for end in set(ends_ms).intersection(self.ends_ms)
        ]
        return mark_stored(self.folder.spark.read.schema(self.schema).parquet(*paths))


@dataclass(frozen=True)
class Step:
    """Materialized ``rows`` with times at or before ``last_ms``. A failed step is retried with the same ``number``.

    In a replay, the micro-batch contains the entire input. A step that is one of several slices also references the
    full ``backlog`` and a ``scratch`` folder that is retained until the last slice completes.
    """

    number: int
    rows: DataFrame
    last_ms: int
    in_replay: bool
    backlog: Slices | None = None
    scratch: Folder | None = None

    @property
    def ends_replay(self) -> bool:
        return self.in_replay and (
            self.backlog is None or self.last_ms == self.backlog.ends_ms[-1]
        )


def start_in_steps(
    run: StreamRun,
    stream: DataFrame,
    write: Callable[[Step], None],
    replay: bool = False,
    min_steps: int = 1,
) -> StreamingQuery:
    """Call ``write`` for each step of a stream with an ``arrival_ms`` column. A ``replay`` stops once caught up."""
    spark = stream.sparkSession
    folder = Folder(spark, run.path("steps"))
    created_markers: list[Folder] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        base_step = batch_id * _MAX_STEPS_PER_BATCH
        name = f"backlog={batch_id}"
        progress = folder.child(f"progress={batch_id}")
        unsplit_marker = folder.child(f"undivided={batch_id}")
        if folder.child(name).exists() or progress.exists():
            _stream_slices(
                Slices(folder.child(name), batch_df.schema),
                progress,
                base_step + 1,
                write,
                replay,
            )
            return
        staged_df = stage(batch_df, spark)
        num_rows, last_ms = staged_df.select(
            count("arrival_ms"), F.max("arrival_ms")
        ).first()
        num_steps = max(min_steps, math.ceil(num_rows / get_rows_per_step(spark)))
        if num_steps > 1 and num_rows and not unsplit_marker.exists():
            backlog = Slices.store(
                _assign_time_slices(staged_df, num_steps, last_ms),
                folder,
                name,
                num_steps,
            )
            _stream_slices(backlog, progress, base_step + 1, write, replay)
            backlog.folder.remove()
            return
        # A batch that started as a single step must be retried as one, even if the step size has changed.
        if not unsplit_marker.exists():
            created_markers.append(unsplit_marker.create())
        if len(created_markers) > 1:
            created_markers.pop(0).remove()
        write(
            Step(base_step, staged_df, last_ms if num_rows else BEFORE_ALL_TIME, replay)
        )

    return replace(run, until_caught_up=run.until_caught_up or replay).start(
        stream, process_batch
    )


def get_rows_per_step(spark: SparkSession) -> int:
    """Return the approximate number of rows per step. This setting does not affect results."""
    return int(
        spark.conf.get(
            STEP_ROWS_SETTING,
            str(BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )


def slice_end(time_ms: Column, ends_ms: Sequence[int]) -> Column:
    """Return the first of the sorted ``ends_ms`` at or after ``time_ms``, or else the last. Nulls map to the first."""
    if len(ends_ms) == 1:
        return lit(ends_ms[0]).cast("long")
    left = ends_ms[: len(ends_ms) // 2]
    right = ends_ms[len(ends_ms) // 2 :]
    return when(time_ms > left[-1], slice_end(time_ms, right)).otherwise(
        slice_end(time_ms, left)
    )


def _stream_slices(
    backlog: Slices,
    progress: Folder,
    first_step: int,
    write: Callable[[Step], None],
    replay: bool,
) -> None:
    """Call ``write`` for each slice not yet committed to the checkpoint in ``progress``.

    A slice may span many files, so the stream reads one placeholder file per slice. The batch id selects the slice,
    which makes the order independent of file modification times.
    """
    spark = progress.spark
    placeholders = progress.child("tickets")
    if not placeholders.exists():
        publish(
            spark.range(len(backlog.ends_ms), numPartitions=len(backlog.ends_ms)),
            progress,
            "tickets",
        )
    scratch = Folder(spark, scratch_folder(spark, "backlog"))

    def write_slice(_: DataFrame, batch_id: int) -> None:
        end_ms = backlog.ends_ms[batch_id]
        write(
            Step(
                first_step + batch_id,
                backlog.read([end_ms]),
                end_ms,
                replay,
                backlog,
                scratch,
            )
        )

    trigger_stream = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(placeholders.path)
    )
    query = StreamRun(progress.path, until_caught_up=True).start(
        trigger_stream, write_slice
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _assign_time_slices(df: DataFrame, num_slices: int, last_ms: int) -> DataFrame:
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries_ms = df.select(
        percentile_approx("arrival_ms", quantiles, 20 * num_slices)
    ).first()[0]
    return df.withColumn(
        "until_ms", slice_end(col("arrival_ms"), sorted({*boundaries_ms, last_ms}))
    )
