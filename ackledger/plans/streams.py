"""Streaming jobs run to completion over the stored tables. Each returns its job's output table.

An interrupted run resumes when called again with the same ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from ackledger.plans.common import build_stream_run
from ackledger.reports.topic import archive_inventory
from ackledger.schemas import SYNC_LOG
from ackledger.sources.datasets import Dataset
from ackledger.sources.topic import Topic, read_topic, stream_parquet
from ackledger.storage.tables import BatchLog
from ackledger.streaming.archive import TopicArchive
from ackledger.streaming.classify import AckClassifier
from ackledger.streaming.devices import DeviceRegistry, SilenceMonitor
from ackledger.streaming.timeouts import TimeoutMonitor
from ackledger.streaming.traffic import BurstMonitor, RateMonitor, StormMonitor


def ack_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every record the streaming source delivers from the earliest offset, including duplicates."""
    run = build_stream_run(spark, output)
    sink = BatchLog(spark, run.path("delivered"))
    run.start(_read_ack_stream(spark, data_dir), sink.write_batch).awaitTermination()
    return sink.read()


def ack_topic_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each topic record exactly once into a date-partitioned archive, and return the archive's inventory."""
    archive = TopicArchive(
        _read_ack_stream(spark, data_dir), build_stream_run(spark, output)
    )
    archive.start().awaitTermination()
    return archive_inventory(archive.read())


def ack_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each ack as accepted or duplicate, and emit an expiry event for each deduplication window."""
    return _run_replay(
        AckClassifier(
            _read_ack_stream(spark, data_dir, whole_backlog=True),
            build_stream_run(spark, output),
        )
    )


def ack_bursts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each request's resends into bursts, using a five-minute inactivity gap."""
    return _run_replay(
        BurstMonitor(
            _read_ack_stream(spark, data_dir, whole_backlog=True),
            build_stream_run(spark, output),
        )
    )


def request_timeout_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each logged request to its first ack within two minutes before or after it, or flag it as timed out."""
    log_stream = stream_parquet(
        spark, Dataset(spark, data_dir).path("sync_log"), SYNC_LOG
    )
    return _run_replay(
        TimeoutMonitor(
            log_stream,
            _read_ack_stream(spark, data_dir, whole_backlog=True),
            build_stream_run(spark, output),
        )
    )


def ack_rate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report traffic and rejected records per partition in five-minute windows."""
    return _run_monitor(RateMonitor, spark, data_dir, output)


def retry_storm_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for devices with ten or more resends within ten minutes."""
    return _run_monitor(StormMonitor, spark, data_dir, output)


def device_silence_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for devices that sent no ack for a day. An alert closes when the device resumes sending."""
    return _run_monitor(SilenceMonitor, spark, data_dir, output)


def device_registry_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each device's latest site and license."""
    return _run_monitor(DeviceRegistry, spark, data_dir, output)


def _read_ack_stream(
    spark: SparkSession, data_dir: str, whole_backlog: bool = False
) -> DataFrame:
    return read_topic(
        spark,
        Topic(path=Dataset(spark, data_dir).path("raw_acks")),
        whole_backlog=whole_backlog,
    )


def _run_replay(job: AckClassifier | BurstMonitor | TimeoutMonitor) -> DataFrame:
    job.start(replay=True).awaitTermination()
    return job.table.read()


def _run_monitor(
    monitor: type, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Run a monitor that handles out-of-order records and therefore does not need replay mode."""
    job = monitor(_read_ack_stream(spark, data_dir), build_stream_run(spark, output))
    job.start().awaitTermination()
    return job.table.read()
