"""A file-backed topic that streaming tests append records to incrementally."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ackledger.schemas import RAW_ACKS
from ackledger.sources.topic import Topic, read_topic
from ackledger.streaming.runtime import StreamRun
from tests.support import write_table


class Feed:
    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._files = folder / "topic"
        self._files.mkdir()
        self.topic = Topic(path=str(self._files))
        self.run = StreamRun(str(folder / "run"), until_caught_up=True, partitions=2)

    def stream(self) -> DataFrame:
        return read_topic(self._spark, self.topic)

    def add(self, *records: tuple) -> None:
        write_table(
            self._files / f"{len(list(self._files.iterdir()))}.parquet",
            records,
            RAW_ACKS,
        )

    def send(self, job, *records: tuple, then_crash: bool = False) -> StreamingQuery:
        """Append records and run the job from its checkpoint until all available data is processed.

        With ``then_crash``, the query fails after writing its output but before Spark commits the micro-batch,
        so the next run replays that batch.
        """
        self.add(*records)
        if not then_crash:
            query = job.start()
            query.awaitTermination()
            return query

        original_foreach_batch = DataStreamWriter.foreachBatch

        def foreach_batch_with_crash(writer, write_batch):
            def write_and_crash(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("crash on purpose")

            return original_foreach_batch(writer, write_and_crash)

        with patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_crash):
            query = job.start()
        with pytest.raises(StreamingQueryException, match="crash on purpose"):
            query.awaitTermination()
        return query
