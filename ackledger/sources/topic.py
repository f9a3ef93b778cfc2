"""Read the ack topic from Kafka or Parquet files as a stream of `RAW_ACKS` rows."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from ackledger.schemas import RAW_ACKS
from ackledger.sources.datasets import repartition_for_parallelism
from ackledger.storage.folders import Folder

KAFKA_FORMAT = "kafka"

# Kafka consumer tuning: large fetches, and long timeouts to tolerate slow batches.
CONSUMER_DEFAULTS = {
    "kafka.max.poll.records": "10000",
    "kafka.fetch.min.bytes": "1048576",
    "kafka.fetch.max.wait.ms": "500",
    "kafka.max.partition.fetch.bytes": "2097152",
    "kafka.session.timeout.ms": "60000",
    "kafka.heartbeat.interval.ms": "20000",
    "kafka.request.timeout.ms": "305000",
}

# Per-core rate limits, so that a backlog is processed in bounded micro-batches.
BATCH_ROWS_PER_CORE = 500_000
_BATCH_BYTES_PER_CORE = 64 * 1024 * 1024
_SIZE_LIMITS = ("maxoffsetspertrigger", "maxfilespertrigger", "maxbytespertrigger")

_EARLIEST = -2


@dataclass(frozen=True)
class Topic:
    """The ack source: a Kafka ``topic`` on ``brokers``, or Parquet files at ``path``.

    ``options`` are passed through to the Spark source, for example ``kafka.security.protocol`` and the
    ``kafka.ssl.*`` settings. They may contain secrets, so they are excluded from the repr.
    """

    brokers: str | None = None
    topic: str | None = None
    path: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.path) == bool(self.brokers) or bool(self.brokers) != bool(
            self.topic
        ):
            raise ValueError("the source needs either brokers and a topic, or a path")


def read_topic(
    spark: SparkSession,
    source: Topic,
    start_offsets: Mapping[int, int | None] | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream the topic. New partitions and files are discovered on every micro-batch.

    The first run starts at each partition's offset in ``start_offsets``, or at the earliest record if that
    is None. Later runs resume from the query's checkpoint. ``whole_backlog`` disables the micro-batch size
    limits, for jobs that split the backlog into time slices themselves.
    """
    cores = spark.sparkContext.defaultParallelism
    if source.path:
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in source.options
            else {"maxBytesPerTrigger": _BATCH_BYTES_PER_CORE * cores}
        )
        options = rate_limit | dict(source.options)
    else:
        options = {"maxOffsetsPerTrigger": BATCH_ROWS_PER_CORE * cores} | kafka_options(
            source, start_offsets
        )
    if whole_backlog:
        options = {
            name: value
            for name, value in options.items()
            if name.lower() not in _SIZE_LIMITS
        }
    if not source.path:
        return from_kafka(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )
    records = stream_parquet(spark, source.path, RAW_ACKS, options)
    if whole_backlog and Folder(spark, source.path).is_file():
        records = repartition_for_parallelism(
            records, sized_like=read_retained(spark, source)
        )
    return _filter_from_offsets(records, start_offsets) if start_offsets else records


def read_retained(spark: SparkSession, source: Topic) -> DataFrame:
    """Read all records currently retained in the topic as a batch DataFrame."""
    if source.path:
        return spark.read.schema(RAW_ACKS).parquet(source.path).select(*RAW_ACKS.names)
    return from_kafka(
        spark.read.format(KAFKA_FORMAT).options(**kafka_options(source)).load()
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet from a directory, a glob pattern or a single file, using a declared schema."""
    if Folder(spark, path).is_file():
        # The file source accepts a single file only as a glob pattern.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**options or {})
        .parquet(path)
        .select(*schema.names)
    )


def kafka_options(
    source: Topic, start_offsets: Mapping[int, int | None] | None = None
) -> dict[str, str]:
    """Build the options for Spark's Kafka source. If given, ``start_offsets`` must list every existing partition."""
    options = {
        "kafka.bootstrap.servers": source.brokers,
        "subscribe": source.topic,
        "startingOffsets": "earliest",
    }
    if start_offsets:
        offsets = {
            partition: _EARLIEST if offset is None else offset
            for partition, offset in start_offsets.items()
        }
        options["startingOffsets"] = json.dumps({source.topic: offsets})
    if source.user:
        credentials = [
            json.dumps(value or "", ensure_ascii=False)
            for value in (source.user, source.password)
        ]
        options["kafka.security.protocol"] = "SASL_SSL"
        options["kafka.sasl.mechanism"] = "PLAIN"
        options["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required username={} password={};".format(
                *credentials
            )
        )
    return CONSUMER_DEFAULTS | options | dict(source.options)


def from_kafka(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the `RAW_ACKS` schema."""
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrival_ts"),
    )


def _filter_from_offsets(
    records: DataFrame, start_offsets: Mapping[int, int | None]
) -> DataFrame:
    offsets_table = pa.table(
        {
            "partition_id": list(start_offsets),
            "first_offset": list(start_offsets.values()),
        }
    )
    offsets_df = records.sparkSession.createDataFrame(
        offsets_table, "partition_id long, first_offset long"
    )
    is_unread = coalesce(col("msg_offset") >= col("first_offset"), lit(True))
    return (
        records.join(broadcast(offsets_df), "partition_id", "left")
        .where(is_unread)
        .select(*records.columns)
    )
