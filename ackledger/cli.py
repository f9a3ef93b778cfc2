"""Command-line interface. Run with ``python -m ackledger <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ackledger import schemas
from ackledger.jobs.backfill import Backfill
from ackledger.jobs.normalize_times import normalize_times
from ackledger.jobs.repair import repair_quarantine
from ackledger.jobs.retention import RETENTION_DAYS, LogRetention
from ackledger.jobs.validate_log import validate_log
from ackledger.plans import catalog
from ackledger.session import build_session
from ackledger.settings import JobSettings, load_settings
from ackledger.sources.datasets import read_checked
from ackledger.sources.topic import read_retained, read_topic
from ackledger.storage.tables import KeyedTable, SnapshotTable
from ackledger.storage.targets import Targets
from ackledger.streaming.archive import TopicArchive
from ackledger.streaming.devices import DeviceRegistry, SilenceMonitor
from ackledger.streaming.reconcile import Reconciler
from ackledger.streaming.traffic import RateMonitor, StormMonitor
from ackledger.streaming.windows import ARRIVAL_CLOCK

DEFAULT_QUERY = "acknowledged_requests"
MONITORS = {
    "archive": TopicArchive,
    "rates": RateMonitor,
    "storms": StormMonitor,
    "silence": SilenceMonitor,
    "registry": DeviceRegistry,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments)


def stream(arguments: argparse.Namespace) -> None:
    """Run the main job: apply the ack stream to the request log and the machines table."""
    Reconciler(_session(), arguments.settings).start().awaitTermination()


def replay(arguments: argparse.Namespace) -> None:
    """Replay all retained source records through the main job in time order, until all windows have expired."""
    run_settings = arguments.settings.run.beside("replay")
    window_settings = replace(
        arguments.settings.windows, clock=ARRIVAL_CLOCK, lateness_ms=0
    )
    Reconciler(
        _session(),
        replace(arguments.settings, run=run_settings, windows=window_settings),
    ).replay()


def load(arguments: argparse.Namespace) -> None:
    """Initialize the configured log and machines tables from Parquet, unless they already exist."""
    spark = _session()
    log_df = read_checked(spark, arguments.log, schemas.SYNC_LOG)
    machines_df = read_checked(spark, arguments.machines, schemas.LOCK_FLAGS)
    Targets(spark, arguments.settings.sync_log, arguments.settings.machines).load(
        log_df, machines_df
    )


def catch_up(arguments: argparse.Namespace) -> None:
    """Apply all retained source records to the log and machines tables in one batch run."""
    spark, settings = _session(), arguments.settings
    job = Backfill(
        spark,
        settings.run.path("catch_up"),
        settings.windows.window_ms,
        settings.rules.lock_type,
    )
    job.apply_in_place(
        read_retained(spark, settings.source),
        Targets(spark, settings.sync_log, settings.machines),
    )


def compact(arguments: argparse.Namespace) -> None:
    """Compact each Parquet target's changes into a snapshot. Do not run while a job is writing to the targets."""
    targets = Targets(
        _session(), arguments.settings.sync_log, arguments.settings.machines
    )
    for table in (targets.log, targets.machines):
        if isinstance(table, KeyedTable):
            table.compact()
            print(table.snapshot_path())


def repair(arguments: argparse.Namespace) -> None:
    """Recover request ids from the main job's quarantine and acknowledge their requests."""
    spark = _session()
    job = Reconciler(spark, arguments.settings)
    report = SnapshotTable(spark, arguments.settings.run.path("repairs"))
    report.replace(repair_quarantine(job.quarantine.read(), job.targets.log))
    _show_preview(
        report.read().groupBy("defect", "outcome").count().orderBy("defect", "outcome")
    )


def monitor(arguments: argparse.Namespace) -> None:
    """Run an auxiliary streaming job on the main job's source, writing to a separate subdirectory."""
    settings = arguments.settings
    records_df = read_topic(_session(), settings.source)
    MONITORS[arguments.kind](
        records_df, settings.run.beside(arguments.kind)
    ).start().awaitTermination()


def backfill(arguments: argparse.Namespace) -> None:
    """Write updated copies of the log and machines tables from stored acks."""
    job = Backfill(
        _session(), arguments.output, arguments.window_ms, arguments.lock_type
    )
    job.rebuild(arguments.acks, arguments.log, arguments.machines)
    for name in ("sync_log", "machines", "outcomes", "quarantine"):
        print(f"{name}: {job.table(name).snapshot_path()}")


def check_log(arguments: argparse.Namespace) -> None:
    """Split the request log into valid and quarantined rows, and count the rows that fail each check."""
    tables = validate_log(
        _session(),
        arguments.log,
        arguments.machines,
        arguments.output,
        arguments.lock_type,
    )
    for name, table in tables._asdict().items():
        print(f"{name}: {table.snapshot_path()}")


def retire(arguments: argparse.Namespace) -> None:
    """Archive inactive, acknowledged requests from the log to a date-partitioned history table."""
    job = LogRetention(_session(), arguments.output)
    job.run(arguments.acks, arguments.log, arguments.keep_days)
    print(f"live: {job.live.snapshot_path()}")


def normalize(arguments: argparse.Namespace) -> None:
    """Normalize device clock readings to UTC, writing a date-partitioned table and a table of rejected rows."""
    tables = normalize_times(_session(), arguments.readings, arguments.output)
    print(
        f"normalized: {tables.normalized.snapshot_path()}\nrejected: {tables.rejected.snapshot_path()}"
    )


def query(arguments: argparse.Namespace) -> None:
    """Run a named query over a directory of input tables, and preview the result or write it in full."""
    spark = _session()
    query_fn = catalog()[arguments.name]
    writes_tables = "output" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, arguments.data, arguments.output)
        if writes_tables
        else query_fn(spark, arguments.data)
    )
    if arguments.output:
        print(
            f"result: {SnapshotTable(spark, f'{arguments.output}/result').replace(result_df).snapshot_path()}"
        )
    else:
        _show_preview(result_df)


def queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in catalog().items():
        print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _show_preview(df: DataFrame) -> None:
    df.show(40, truncate=60)


def _settings_file(path: str) -> JobSettings:
    try:
        return load_settings(path)
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ackledger", description="Reconcile device acks with their sync requests."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    settings_commands = (stream, replay, load, catch_up, compact, repair, monitor)
    for command in (
        *settings_commands,
        backfill,
        check_log,
        retire,
        normalize,
        query,
        queries,
    ):
        name = command.__name__.replace("_", "-")
        parsers[command] = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    parsers[monitor].add_argument("kind", choices=MONITORS)
    for command in settings_commands:
        parsers[command].add_argument(
            "settings", type=_settings_file, help="the job's TOML file"
        )
    for command in (backfill, retire):
        parsers[command].add_argument(
            "--acks", required=True, help="Parquet table of raw records"
        )
    for command in (load, backfill, check_log, retire):
        parsers[command].add_argument(
            "--log", required=True, help="Parquet table of the request log"
        )
    for command in (load, backfill, check_log):
        parsers[command].add_argument(
            "--machines", required=True, help="Parquet table of the machines"
        )
    parsers[normalize].add_argument(
        "--readings", required=True, help="Parquet table of clock readings"
    )
    for command in (backfill, check_log, retire, normalize, query):
        parsers[command].add_argument(
            "--output", required=command is not query, help="folder to write to"
        )
    for command in (backfill, check_log):
        parsers[command].add_argument(
            "--lock-type", type=int, default=schemas.LOCK_TYPE
        )
    parsers[backfill].add_argument("--window-ms", type=int, default=schemas.WINDOW_MS)
    parsers[retire].add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    parsers[query].add_argument(
        "name", nargs="?", default=DEFAULT_QUERY, choices=catalog(), metavar="name"
    )
    parsers[query].add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input"
    )
    return parser
