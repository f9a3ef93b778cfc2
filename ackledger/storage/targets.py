"""The two target tables updated by acks, each stored as Parquet or in a database."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ackledger import schemas
from ackledger.operators.updates import (
    apply_lock_changes,
    apply_log_changes,
    union_target_tables,
)
from ackledger.sources.datasets import read_checked
from ackledger.storage.database import Database, DatabaseTable
from ackledger.storage.tables import KeyedTable


@dataclass(frozen=True)
class Location:
    """The location of a target table: either a Parquet ``path`` or a ``table`` in a ``database``."""

    path: str | None = None
    database: Database | None = None
    table: str | None = None

    def __post_init__(self) -> None:
        if bool(self.path) == bool(self.database) or bool(self.database) != bool(
            self.table
        ):
            raise ValueError(
                "a target needs either a path, or a database url and a table"
            )


def open_log_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the request log as a Parquet table whose changes only update existing rows."""
    return KeyedTable(spark, path, ["sync_id"], apply_log_changes)


def open_machines_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the machine registry as a Parquet table whose changes only update existing rows."""
    return KeyedTable(spark, path, ["machine_id"], apply_lock_changes)


class Targets:
    """The request log and machine registry tables."""

    def __init__(self, spark: SparkSession, log: Location, machines: Location):
        self._spark = spark
        self.log_in_database = log.database is not None
        self.log = (
            open_log_table(spark, log.path)
            if log.path
            else DatabaseTable(
                spark, log.database, log.table, schemas.SYNC_LOG, "sync_id", "cdt"
            )
        )
        self.machines = (
            open_machines_table(spark, machines.path)
            if machines.path
            else DatabaseTable(
                spark,
                machines.database,
                machines.table,
                schemas.LOCK_FLAGS,
                "machine_id",
                "machine_id",
            )
        )

    def load(self, log: DataFrame, machines: DataFrame) -> "Targets":
        """Load the initial data into both target tables, skipping any table that already exists."""
        for table, df in ((self.log, log), (self.machines, machines)):
            if table.exists():
                continue
            if isinstance(table, KeyedTable):
                table.replace(df)
            else:
                table.create(df)
        return self

    def check_columns(self) -> None:
        """Fail fast if a target table or a required column is missing."""
        for table, schema in (
            (self.log, schemas.SYNC_LOG),
            (self.machines, schemas.LOCK_FLAGS),
        ):
            if isinstance(table, KeyedTable):
                read_checked(self._spark, table.snapshot_path(), schema)
            else:
                table.check_columns()

    def apply(self, log_changes_df: DataFrame, lock_changes_df: DataFrame) -> None:
        """Update the request log and then, if that succeeds, the machine registry.

        The updates do not share a transaction. Both are idempotent, so after a failure the caller
        can retry with the same changes.
        """
        self.log.update(log_changes_df)
        self.machines.update(lock_changes_df)

    def read(self) -> DataFrame:
        """Return the current contents of both tables, combined by `union_target_tables`."""
        return union_target_tables(self.log.read(), self.machines.read())
