"""A date-partitioned archive of the raw topic, for backfills beyond the broker's retention period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ackledger.functions.conditions import any_of
from ackledger.functions.instants import utc_date
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.schemas import RAW_ACKS
from ackledger.storage.folders import Folder
from ackledger.streaming.runtime import StreamRun

_ARCHIVE_SCHEMA = StructType(list(RAW_ACKS)).add("arrival_date", "date")


class TopicArchive:
    """Appends each record exactly once, with its bytes unchanged, to plain Parquet partitioned by ``arrival_date``.

    Records are deduplicated against the archive itself. Duplicates share a date, topic partition and offset, and files
    are sorted by partition and offset, so a micro-batch reads only its own offset ranges for the dates it contains.
    This detects duplicates no matter how far apart they arrive, and makes partially written batches safe to retry.
    """

    def __init__(self, raw_df: DataFrame, run: StreamRun):
        self._raw = raw_df
        self._run = run
        self._folder = Folder(raw_df.sparkSession, run.path("archive"))

    def start(self) -> StreamingQuery:
        self._folder.create()
        return self._run.start(
            self._raw.withColumn("arrival_date", utc_date(unix_millis("arrival_ts"))),
            self._write,
        )

    def read(self) -> DataFrame:
        return self._raw.sparkSession.read.schema(_ARCHIVE_SCHEMA).parquet(
            self._folder.path
        )

    def _write(self, batch_df: DataFrame, _: int) -> None:
        deduped_df = batch_df.dropDuplicates(list(POSITION_COLUMNS))
        if self._folder.names():
            deduped_df = deduped_df.join(
                self._positions_near(batch_df), list(POSITION_COLUMNS), "left_anti"
            )
        sorted_df = deduped_df.hint("rebalance", "arrival_date").sortWithinPartitions(
            "arrival_date", *POSITION_COLUMNS
        )
        sorted_df.write.mode("append").partitionBy("arrival_date").parquet(
            self._folder.path
        )

    def _positions_near(self, batch_df: DataFrame) -> DataFrame:
        partition, offset = map(col, POSITION_COLUMNS)
        distinct_dates = collect_set(col("arrival_date").cast("string"))
        ranges = (
            batch_df.groupBy(partition)
            .agg(F.min(offset), F.max(offset), distinct_dates)
            .collect()
        )
        date_dirs = {
            f"arrival_date={date}" for *_, dates in ranges for date in dates
        }.intersection(self._folder.names())
        reader = batch_df.sparkSession.read.schema(RAW_ACKS)
        archived_df = reader.parquet(
            *[f"{self._folder.path}/{name}" for name in date_dirs]
        ).select(*POSITION_COLUMNS)
        return archived_df.where(
            any_of(
                [
                    (partition == p) & offset.between(low, high)
                    for p, low, high, _ in ranges
                ]
            )
        )
