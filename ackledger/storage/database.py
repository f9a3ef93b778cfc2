"""Relational database tables that executors read and update by key.

Spark's JDBC writer only inserts, so updating through it requires staging tables and the privilege to create them. Tasks
use the database's Python driver instead. Except for `DatabaseTable.create`, SELECT and UPDATE privileges are enough.
"""

import sqlite3
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from importlib import import_module
from itertools import batched, chain, pairwise
from typing import Any
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ackledger.sources.datasets import require_columns
from ackledger.storage.folders import Folder
from ackledger.storage.scratch import stage

_BATCH_ROWS = 10_000
_KEYS_PER_LOOKUP = 1_000
_VALUES_PER_INSERT = 900

# Spark-to-SQL type mapping for the initial load. Other Spark types are stored as text.
_COLUMN_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}

_SQLITE_ALLOWED_ACTIONS = {
    sqlite3.SQLITE_SELECT,
    sqlite3.SQLITE_READ,
    sqlite3.SQLITE_FUNCTION,
    sqlite3.SQLITE_UPDATE,
    sqlite3.SQLITE_TRANSACTION,
}


def _connect_postgresql(url: str, properties: Mapping[str, Any], _: bool) -> Any:
    return import_module("psycopg").connect(url, **properties)


def _connect_mysql(url: str, properties: Mapping[str, Any], _: bool) -> Any:
    pymysql = import_module("pymysql")
    parsed_url = urlparse(url)
    connect_args = {
        "host": parsed_url.hostname,
        "port": parsed_url.port,
        "database": parsed_url.path[1:],
    }
    return pymysql.connect(
        **connect_args, cursorclass=pymysql.cursors.SSCursor, **properties
    )


def _connect_sqlite(url: str, _: Mapping[str, Any], for_setup: bool) -> Any:
    """Connect to SQLite. It has no user accounts, so an authorizer restricts non-setup connections instead."""
    uri = f"file:{urlparse(url).path}?mode={'rwc' if for_setup else 'rw'}"
    connection = sqlite3.connect(
        uri, uri=True, timeout=600, isolation_level="IMMEDIATE"
    )
    # Size the cache for one transaction's dirty pages, and allow worker threads for the sort that builds an index.
    connection.executescript("PRAGMA cache_size = -24576; PRAGMA threads = 3")
    if not for_setup:
        connection.set_authorizer(
            lambda action, *_: (
                sqlite3.SQLITE_OK
                if action in _SQLITE_ALLOWED_ACTIONS
                else sqlite3.SQLITE_DENY
            )
        )
    return connection


@dataclass(frozen=True)
class Dialect:
    """Database-specific settings. Casting to ``exact`` makes string comparisons sensitive to case and trailing spaces.

    Databases that serialize writers benefit from a larger ``rows_per_commit``, as each transaction waits for a lock.
    """

    connect: Callable[[str, Mapping[str, Any], bool], Any]
    exact: str
    instant: str
    text: str = "TEXT"
    parameter: str = "%s"
    quote: str = '"'
    indexed_text: str = ""
    stores_nul: bool = True
    streams_by_name: bool = False
    rows_per_commit: int = _BATCH_ROWS

    def quoted(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote

    def reader(self, connection: Any) -> Any:
        """Return a cursor that streams results instead of fetching them all at once."""
        return (
            connection.cursor("reader") if self.streams_by_name else connection.cursor()
        )

    def chunks(
        self, batches: Iterator[pa.RecordBatch], size: int
    ) -> Iterator[Sequence[tuple]]:
        """Return parameter tuples in chunks of at most ``size``. Timestamps are UTC datetimes or epoch microseconds."""
        ts_type = pa.int64() if self.instant == "BIGINT" else pa.timestamp("us")

        def to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            columns = [
                col.cast(ts_type) if pa.types.is_timestamp(col.type) else col
                for col in batch.columns
            ]
            return zip(*map(_to_python_values, columns))

        return batched(chain.from_iterable(map(to_rows, batches)), size)


DIALECTS = {
    "postgresql": Dialect(
        _connect_postgresql,
        exact="TEXT",
        instant="TIMESTAMP",
        stores_nul=False,
        streams_by_name=True,
    ),
    "mysql": Dialect(
        _connect_mysql,
        exact="BINARY",
        instant="DATETIME(6)",
        text="CHAR",
        quote="`",
        indexed_text="(191)",
    ),
    "sqlite": Dialect(
        _connect_sqlite,
        exact="BLOB",
        instant="BIGINT",
        parameter="?",
        rows_per_commit=100_000,
    ),
}


@dataclass(frozen=True)
class Database:
    """Database connection settings. The URL and options may contain credentials, so the repr omits them."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 10
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @property
    def dialect(self) -> Dialect:
        if dialect := DIALECTS.get(self.url.removeprefix("jdbc:").partition(":")[0]):
            return dialect
        raise ValueError(
            f"the database URL must start with one of {', '.join(DIALECTS)}"
        )

    @property
    def properties(self) -> dict[str, Any]:
        settings = {"user": self.user, "password": self.password, **self.options}
        return {key: value for key, value in settings.items() if value is not None}

    @contextmanager
    def connection(self, for_setup: bool = False) -> Iterator[Any]:
        """Yield a connection that commits on success. If the block raises, closing the connection rolls back."""
        with closing(
            self.dialect.connect(
                self.url.removeprefix("jdbc:"), self.properties, for_setup
            )
        ) as connection:
            yield connection
            connection.commit()


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return an embedded SQLite database for trial runs. The directory must be mounted on every executor."""
    return Database(
        f"sqlite://{quote(Folder(spark, folder).create().mounted_path())}/data.db"
    )


class DatabaseTable:
    """A table with a declared schema, updated by a single ``key`` column and read in parallel ranges of ``split_by``.

    Rows are loaded and updated in ``split_by`` order so that each transaction rewrites only a few adjacent pages.
    Ordering by a random key would rewrite one page per row.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: str,
        split_by: str,
    ):
        self._spark = spark
        self._database = database
        self._dialect = database.dialect
        self._name = name
        self._schema = schema
        self._key = key
        self._split_by = split_by
        self._connections = min(
            database.max_connections, spark.sparkContext.defaultParallelism
        )

    def exists(self) -> bool:
        with self._database.connection(for_setup=True) as connection:
            try:
                connection.cursor().execute(f"SELECT 1 FROM {self._name} WHERE 1 = 0")
            except connection.DatabaseError:
                return False
        return True

    def create(self, df: DataFrame) -> None:
        """Create the table by loading ``df`` into a staging table, indexing its key and renaming it once complete.

        Each chunk is committed together with its ID, so a retried task skips the chunks it has already loaded.
        """
        database = self._database
        quoted = self._dialect.quoted
        staging = f"{self._name}_{uuid.uuid4().hex[:8]}"
        sql_types = _COLUMN_TYPES | {"timestamp": self._dialect.instant}
        column_defs = ", ".join(
            f"{quoted(name)} {sql_types.get(dtype, 'TEXT')}"
            for name, dtype in df.dtypes
        )
        placeholders = f"({', '.join([self._dialect.parameter] * len(df.columns))})"
        rows_per_insert = max(1, _VALUES_PER_INSERT // len(df.columns))

        def load_partition(batches: Iterator[pa.RecordBatch]) -> None:
            partition_id = TaskContext.get().partitionId()
            with database.connection(for_setup=True) as connection:
                cursor = connection.cursor()
                for chunk_id, chunk in enumerate(
                    database.dialect.chunks(batches, database.dialect.rows_per_commit)
                ):
                    inserts = [
                        (len(rows), list(chain(*rows)))
                        for rows in batched(chunk, rows_per_insert)
                    ]
                    try:
                        cursor.execute(
                            f"INSERT INTO {staging}_runs VALUES ({partition_id}, {chunk_id})"
                        )
                    except connection.IntegrityError:
                        connection.rollback()
                        continue
                    for row_count, params in inserts:
                        cursor.execute(
                            f"INSERT INTO {staging} VALUES {', '.join([placeholders] * row_count)}",
                            params,
                        )
                    connection.commit()

        self.execute(f"CREATE TABLE {staging} ({column_defs})")
        try:
            self.execute(
                f"CREATE TABLE {staging}_runs (task INTEGER, run INTEGER, PRIMARY KEY (task, run))"
            )
            string_casts = {
                name: F.col(name).cast("string")
                for name, dtype in df.dtypes
                if dtype not in sql_types
            }
            _for_each_task(
                self._in_table_order(df.withColumns(string_casts)), load_partition
            )
            key = quoted(self._key) + (
                self._dialect.indexed_text if self._is_text(self._key) else ""
            )
            self.execute(
                f"CREATE INDEX {staging.rpartition('.')[2]}_by_key ON {staging} ({key})"
            )
            self.execute(
                f"ALTER TABLE {staging} RENAME TO {self._name.rpartition('.')[2]}"
            )
        finally:
            self.execute(f"DROP TABLE IF EXISTS {staging}")
            self.execute(f"DROP TABLE IF EXISTS {staging}_runs")

    def execute(self, statement: str) -> None:
        """Execute a setup statement in its own transaction."""
        with self._database.connection(for_setup=True) as connection:
            connection.cursor().execute(statement)

    def check_columns(self) -> None:
        require_columns(list(self.columns), self._schema, self._name)

    def read(self) -> DataFrame:
        """Read the current contents of the entire table."""
        self.check_columns()
        split_by = self._column(self._split_by)
        marker = self._dialect.parameter
        with self._database.connection() as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT MIN({split_by}), MAX({split_by}) FROM {self._name}")
            lower, upper = cursor.fetchone()
        predicates = [(f"{split_by} IS NULL", ())]
        if lower is not None:
            starts = [
                lower + (upper - lower) * i // self._connections
                for i in range(self._connections)
            ]
            predicates += [
                (f"{split_by} >= {marker} AND {split_by} < {marker}", bounds)
                for bounds in pairwise(starts)
            ]
            predicates.append((f"{split_by} >= {marker}", starts[-1:]))

        def get_partition_predicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, Sequence]]:
            return (predicates[i] for batch in batches for i in batch["id"].to_pylist())

        predicate_ids_df = self._spark.range(
            len(predicates), numPartitions=self._connections
        )
        return self._select(
            predicate_ids_df, get_partition_predicates, self._schema.names
        )

    def rows_for(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up the current rows for the given keys. The result may include additional rows.

        The filter is pushed down to the database to avoid transferring the entire table.
        """
        dialect = self._dialect
        key = self._column(self._key)
        if self._is_text(self._key) and not dialect.stores_nul:
            keys_df = keys_df.where(~F.col(self._key).contains("\0"))

        def build_key_predicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, Sequence]]:
            for chunk in dialect.chunks(batches, _KEYS_PER_LOOKUP):
                yield f"{key} IN ({', '.join([dialect.parameter] * len(chunk))})", [
                    value for (value,) in chunk
                ]

        return self._select(
            self._by_key(keys_df.distinct()),
            build_key_predicates,
            [self._key, *columns],
        )

    def update(self, changes_df: DataFrame) -> None:
        """Update rows matched by key with the non-key columns of ``changes_df``.

        Each task commits one bounded chunk at a time. A failed chunk is rolled back and fails the update, which is
        safe to retry. The ``split_by`` column, if present, only orders the writes and is not updated.
        """
        columns = [
            name
            for name in changes_df.columns
            if name not in (self._key, self._split_by)
        ]
        database = self._database
        statement = self.update_statement(columns)

        def update_partition(batches: Iterator[pa.RecordBatch]) -> None:
            with database.connection() as connection:
                for chunk in database.dialect.chunks(
                    batches, database.dialect.rows_per_commit
                ):
                    connection.cursor().executemany(statement, chunk)
                    connection.commit()

        exact_key = (
            [F.col(self._key).alias("exact_key")] if self._is_text(self._key) else []
        )
        sorted_df = (
            self._in_table_order(changes_df)
            if self._split_by in changes_df.columns
            else self._by_key(changes_df)
        )
        _for_each_task(
            sorted_df.select(*columns, self._key, *exact_key), update_partition
        )

    def update_statement(self, columns: Sequence[str]) -> str:
        """Build the parameterized UPDATE statement.

        A string key is compared twice: directly, so that an index can be used, and with a cast for an exact match.
        """
        key = self._column(self._key)
        marker = self._dialect.parameter
        exact_type = self._dialect.exact
        assignments = ", ".join(f"{self._column(name)} = {marker}" for name in columns)
        recheck = (
            f" AND CAST({key} AS {exact_type}) = CAST({marker} AS {exact_type})"
            if self._is_text(self._key)
            else ""
        )
        return f"UPDATE {self._name} SET {assignments} WHERE {key} = {marker}{recheck}"

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping from lowercase column names to their names in the database."""
        with self._database.connection() as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT * FROM {self._name} WHERE 1 = 0")
            return {column[0].lower(): column[0] for column in cursor.description}

    def _column(self, name: str) -> str:
        return self._dialect.quoted(self.columns[name])

    def _is_text(self, name: str) -> bool:
        return self._schema[name].dataType.typeName() == "string"

    def _by_key(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._connections, self._key).sortWithinPartitions(
            self._key
        )

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by ``split_by``. All columns break ties, so retried tasks see the same row order."""
        partitioned_df = df.repartitionByRange(
            self._connections, self._split_by, self._key
        )
        return partitioned_df.sortWithinPartitions(
            self._split_by, *[df[i] for i in range(len(df.columns))]
        )

    def _select(
        self, input_df: DataFrame, get_predicates: Callable, columns: Sequence[str]
    ) -> DataFrame:
        """Query the table in parallel and stage the matching rows.

        ``get_predicates`` maps the batches of each ``input_df`` partition to (SQL predicate, parameters) pairs.
        """
        database = self._database
        schema = StructType([self._schema[name] for name in columns])
        select_exprs = [
            (
                f"CAST({self._column(name)} AS {self._dialect.text})"
                if self._is_text(name)
                else self._column(name)
            )
            for name in columns
        ]
        query = f"SELECT {', '.join(select_exprs)} FROM {self._name} WHERE "
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with database.connection() as connection:
                for predicate, params in get_predicates(batches):
                    with closing(database.dialect.reader(connection)) as cursor:
                        cursor.execute(query + predicate, params)
                        while rows := cursor.fetchmany(_BATCH_ROWS):
                            yield pa.record_batch(
                                list(map(pa.array, zip(*rows), arrow_schema.types)),
                                schema=arrow_schema,
                            )

        return stage(input_df.mapInArrow(fetch_partition, schema))


def _to_python_values(column: pa.Array) -> list:
    """Convert an array like ``to_pylist``, but without creating an Arrow scalar for each string or integer."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        return np.where(column.is_null(), None, column.fill_null(0)).tolist()
    return column.to_pylist()


def _for_each_task(
    df: DataFrame, consume: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        consume(batches)
        yield from ()

    df.mapInArrow(process_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
