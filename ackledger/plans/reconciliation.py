"""End-to-end reconciliation runs. Each updates copies of the sync log and machines tables and returns their final state.

An interrupted run resumes when called again with the same ``output``.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ackledger import schemas
from ackledger.jobs.backfill import Backfill
from ackledger.operators.updates import union_target_tables
from ackledger.plans.common import resolve_output_folder, build_stream_run
from ackledger.settings import JobSettings, Resume, Rules
from ackledger.sources.datasets import Dataset, read_checked
from ackledger.sources.topic import Topic, stream_parquet
from ackledger.storage.database import Database, embedded_database
from ackledger.storage.targets import Location, Targets
from ackledger.streaming.reconcile import Reconciler
from ackledger.streaming.runtime import StreamRun
from ackledger.streaming.windows import WALL_CLOCK, Windowing

CONSUMER_GROUP = "ack_sync"


def ack_reconcile_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all retained acks through the reconciler in event-time order until every window has expired."""
    data = Dataset(spark, data_dir)
    job = _build_reconciler(data, build_stream_run(spark, output))
    job.targets.load(*_read_target_tables(data))
    job.replay()
    return job.targets.read()


def ack_reconcile_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the reconciler from its consumer group's committed offsets, falling back to the earliest offset."""
    data = Dataset(spark, data_dir)
    job = _build_reconciler(
        data,
        build_stream_run(spark, output),
        resume=Resume(data.path("committed_offsets"), CONSUMER_GROUP),
    )
    job.targets.load(*_read_target_tables(data))
    job.replay()
    return job.targets.read()


def ack_reconcile_growing_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the reconciler while log rows are still arriving. An ack that precedes its row can only apply on expiry."""
    data = Dataset(spark, data_dir)
    sync_log, machines = _read_target_tables(data)
    job = _build_reconciler(
        data, build_stream_run(spark, output), rules=Rules(as_of_event=True)
    )
    job.targets.load(sync_log.limit(0), machines)
    job.replay(
        new_log_rows=stream_parquet(spark, data.path("sync_log"), sync_log.schema)
    )
    return job.targets.read()


def ack_reconcile_wall_clock(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window_ms: int = schemas.WINDOW_MS,
) -> DataFrame:
    """Run the reconciler over all retained acks with processing-time windows, as in production.

    Windows still open after the last ack expire immediately. Use ``ackledger stream`` to run continuously.
    """
    data = Dataset(spark, data_dir)
    job = _build_reconciler(
        data, build_stream_run(spark, output), windows=Windowing(window_ms, WALL_CLOCK)
    )
    job.targets.load(*_read_target_tables(data))
    job.replay()
    return job.targets.read()


def ack_reconcile_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the sync log and the lock flags from all retained acks in one batch run."""
    data = Dataset(spark, data_dir)
    backfill = Backfill(spark, resolve_output_folder(spark, output))
    backfill.rebuild(
        data.path("raw_acks"), data.path("sync_log"), data.path("machines")
    )
    return union_target_tables(
        backfill.table("sync_log").read(), backfill.table("machines").read()
    )


def ack_reconcile_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the sync log and machines tables into two databases, and apply all acks to them in place.

    The session settings ``spark.ackledger.sync_log.url``, ``.user`` and ``.password`` configure the first
    database, and ``spark.ackledger.machines.*`` the second. Without them, embedded databases in ``output`` are
    used. Tables loaded by an earlier run are not reloaded.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    targets = Targets(spark, *_database_locations(spark, folder)).load(
        *_read_target_tables(data)
    )
    Backfill(spark, folder).apply_in_place(data.raw_acks, targets)
    return targets.read()


def ack_database_sink_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all retained acks into two databases, using only SELECT and UPDATE statements.

    The databases are configured and seeded as in `ack_reconcile_database`. ``ackledger stream`` and
    ``ackledger replay`` run the same job against existing tables, without that setup.
    """
    data = Dataset(spark, data_dir)
    run = build_stream_run(spark, output)
    job = Reconciler(
        spark,
        JobSettings(
            Topic(path=data.path("raw_acks")),
            *_database_locations(spark, run.folder),
            run,
        ),
    )
    job.targets.load(*_read_target_tables(data))
    job.replay()
    return job.targets.read()


def _build_reconciler(
    data: Dataset, run: StreamRun, **choices: Windowing | Rules | Resume
) -> Reconciler:
    sync_log = Location(run.path("sync_log"))
    machines = Location(run.path("machines"))
    return Reconciler(
        data.spark,
        JobSettings(
            Topic(path=data.path("raw_acks")), sync_log, machines, run, **choices
        ),
    )


def _read_target_tables(data: Dataset) -> tuple[DataFrame, DataFrame]:
    return (
        read_checked(data.spark, data.path("sync_log"), schemas.SYNC_LOG),
        read_checked(data.spark, data.path("machines"), schemas.MACHINES),
    )


def _database_locations(spark: SparkSession, folder: str) -> Iterator[Location]:
    for table in ("sync_log", "machines"):
        config = {
            key: spark.conf.get(f"spark.ackledger.{table}.{key}", None)
            for key in ("url", "user", "password")
        }
        database = (
            Database(**config)
            if config["url"]
            else embedded_database(spark, f"{folder}/{table}_database")
        )
        yield Location(database=database, table=table)
