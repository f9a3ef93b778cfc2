"""Tests for reading from a broker, using a fake of Spark's Kafka connector and dummy credentials."""

from datetime import UTC, datetime

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ackledger.schemas import RAW_ACKS
from ackledger.sources.topic import Topic, read_topic
from ackledger.storage.tables import BatchLog
from ackledger.streaming.runtime import StreamRun
from tests.support import collect_tuples


def test_read_topic_passes_configured_options_to_kafka(spark, tmp_path, monkeypatch):
    class EchoReader(DataSourceStreamReader):
        """Stream reader that emits one record per reader option."""

        def __init__(self, options):
            self.options = dict(options)

        def initialOffset(self):
            return {"done": False}

        def latestOffset(self):
            return {"done": True}

        def partitions(self, start, end):
            return [InputPartition(3)]

        def read(self, partition):
            for offset, (key, value) in enumerate(self.options.items()):
                yield key.encode(), value.encode(), partition.value, offset, datetime(
                    2025, 3, 3, tzinfo=UTC
                )

    class FakeKafkaSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def streamReader(self, schema):
            return EchoReader(self.options)

    session = spark.newSession()
    session.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr("ackledger.sources.topic.KAFKA_FORMAT", FakeKafkaSource.name())
    source = Topic(
        "broker:9093",
        "acks",
        user="me",
        password="pw",
        options={"kafka.ssl.keystore.location": "/k.jks"},
    )
    sink = BatchLog(session, str(tmp_path / "delivered"))
    query = StreamRun(str(tmp_path)).start(
        read_topic(session, source), sink.write_batch
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert sink.read().schema == RAW_ACKS
    options = {
        key.decode(): value.decode() for key, value, *_ in collect_tuples(sink.read())
    }
    assert options.items() >= {
        ("subscribe", "acks"),
        ("kafka.ssl.keystore.location", "/k.jks"),
    }
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert int(options["maxoffsetspertrigger"]) > 0
