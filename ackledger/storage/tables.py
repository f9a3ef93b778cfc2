"""Parquet outputs that tolerate failures and retries.

Each write goes to a hidden staging directory that is then renamed to a numbered one, so it becomes visible
atomically. Nothing is overwritten, and output from previous runs is never deleted.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from ackledger.functions.conditions import any_of
from ackledger.operators.skew import fits_broadcast, is_small_input, skew_aware_join
from ackledger.storage.folders import Folder
from ackledger.storage.scratch import mark_stored, input_bytes, stage

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_INSERTS = "inserts"

# Up to this many keys are pushed down as equality filters, so Parquet skips all other pages of a sorted snapshot.
_MAX_PUSHDOWN_KEYS = 256

# Compact only when pending writes reach this fraction of the snapshot size, keeping the cost linear in write volume.
_COMPACTION_RATIO = 0.1

# Keep row groups small, as each is read by a single task. Zstandard level 1 compresses IDs as well as the default.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.compression.codec.zstd.level": 1,
}


def publish(
    df: DataFrame,
    parent: Folder,
    name: str,
    partition_by: Sequence[str] = (),
    label: str = "",
) -> Folder:
    """Atomically write ``df`` to ``parent/name``, adding a hidden marker if ``label`` is given.

    Uses Zstandard unless the session sets a codec: most of the data is request IDs, which Snappy barely compresses.
    """
    staging_dir = parent.child(f"_draft-{uuid.uuid4().hex}")
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
        staging_dir.path, compression=codec
    )
    if partition_by and not any("=" in entry for entry in staging_dir.names()):
        # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
        df.limit(0).write.mode("append").parquet(staging_dir.path)
    if label:
        staging_dir.child(f"_{label}").create()
    return staging_dir.rename_to(parent.child(name))


def upserted(df: DataFrame, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` with ``changes_df`` upserted by key."""
    return (
        df.join(changes_df, list(keys), "left_anti")
        .select(*df.columns)
        .unionByName(changes_df)
    )


class BatchLog:
    """An append-only streaming output with one directory per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def append(self, batch_id: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Write a batch unless a previous attempt already did, and return the persisted rows."""
        name = f"batch_id={batch_id}"
        batch_dir = self._folder.child(name)
        reader = self._folder.spark.read
        if not batch_dir.exists():
            batch_df = compute()
            publish(batch_df, self._folder, name)
            reader = reader.schema(batch_df.schema)
        return mark_stored(reader.parquet(batch_dir.path))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch as a streaming sink. An already written batch is still evaluated to commit its state."""
        if self._folder.child(f"batch_id={batch_id}").exists():
            batch_df.write.format("noop").mode("append").save()
        else:
            publish(batch_df, self._folder, f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        return self._folder.spark.read.parquet(self._folder.path).drop("batch_id")


class SnapshotTable:
    """A table that is fully replaced on each write. Readers see the latest committed version.

    A long-running writer deletes the versions it wrote once ``kept_snapshots`` newer snapshots exist.
    """

    kept_snapshots = 10

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own_writes: list[tuple[str, Folder]] = []
        self._last_written: dict[str, tuple[int, StructType]] = {}

    def exists(self) -> bool:
        return bool(self._versions(_SNAPSHOT))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Self:
        self._commit(_SNAPSHOT, df, partition_by)
        while (
            sum(kind == _SNAPSHOT for kind, _ in self._own_writes) > self.kept_snapshots
        ):
            self._own_writes.pop(0)[1].remove()
        return self

    def read(self) -> DataFrame:
        return mark_stored(
            self._scan(_SNAPSHOT, self._latest_snapshot()).drop("version")
        )

    def snapshot_path(self) -> str:
        """Return the path of the latest snapshot, which is a plain Parquet directory."""
        return self._path(_SNAPSHOT, self._latest_snapshot())

    def _latest_snapshot(self) -> int:
        versions = self._versions(_SNAPSHOT)
        if not versions:
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        return max(versions)

    def _path(self, kind: str, version: int) -> str:
        return f"{self._folder.path}/{kind}/version={version}"

    def _versions(self, kind: str) -> list[int]:
        return self._folder.child(kind).numbers("version")

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
    ) -> None:
        existing_versions = [
            version
            for subdir in self._folder.names()
            for version in self._versions(subdir)
        ]
        version = max(existing_versions, default=0) + 1
        version_dir = publish(
            df, self._folder.child(kind), f"version={version}", partition_by, label
        )
        self._own_writes.append((kind, version_dir))
        self._last_written[kind] = version, df.schema

    def _scan(self, kind: str, *versions: int) -> DataFrame:
        """Read the given versions with a ``version`` column. A cached schema avoids a schema inference job."""
        reader = self._spark.read.option("basePath", f"{self._folder.path}/{kind}")
        cached_version, schema = self._last_written.get(kind, (None, None))
        if cached_version in versions:
            reader = reader.schema(schema)
        return reader.parquet(*[self._path(kind, version) for version in versions])


class KeyedTable(SnapshotTable):
    """A merge-on-read table: a snapshot plus later changes by key, so each micro-batch writes only its changes.

    ``merge`` takes the existing rows and at most one change per key and returns the merged rows; the default
    is an upsert. Every ``compact_after`` writes, the pending writes are compacted into a new snapshot if they
    are large enough. Concurrent writers are not supported.
    """

    kept_snapshots = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        compact_after: int = 100,
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._apply = merge or (lambda df, changes_df: upserted(df, changes_df, keys))
        self._compact_after = compact_after

    def update(self, changes_df: DataFrame) -> None:
        """Record ``changes_df``, which must contain at most one change per key."""
        self._add(_CHANGES, changes_df)

    def upsert(self, df: DataFrame) -> None:
        """Call `update` with complete rows, or create the table from them if it does not exist."""
        if self.exists():
            self.update(df)
        else:
            self.replace(df)

    def insert(self, df: DataFrame, label: str = "") -> None:
        """Insert rows, which earlier changes do not affect. This is a no-op if ``label`` matches the latest insert."""
        if (
            not label
            or not self._folder.child(
                f"{_INSERTS}/version={self.last_insert()}/_{label}"
            ).exists()
        ):
            self._add(_INSERTS, df, label)

    def last_insert(self) -> int:
        """Return the version of the latest insert, or 0 if there is none. It increases with every insert."""
        return max(self._versions(_INSERTS), default=0)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Self:
        """Write a new snapshot, sorted by key if large. A hash of the scalar columns spreads hot keys across files."""
        if not is_small_input(df):
            hash_columns = [
                f"`{name}`"
                for name, dtype in df.dtypes
                if dtype in ("bigint", "string", "timestamp")
            ]
            salt = xxhash64(*hash_columns)
            df = df.repartitionByRange(*self._keys, salt).sortWithinPartitions(
                *self._keys
            )
        return super().replace(df, partition_by)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        snapshot_version, insert_versions, change_versions = self._current_versions()
        df = self._stored_rows(snapshot_version, insert_versions)
        if only is not None:
            df = self._with_keys(df, only)
        if not change_versions:
            return (
                df.drop("version")
                if only is not None
                else mark_stored(df.drop("version"))
            )
        changes_df = self._scan(_CHANGES, *change_versions)
        if only is not None:
            changes_df = self._with_keys(changes_df, only)
        inserts_precede_changes = max(insert_versions, default=0) < min(change_versions)
        if (
            inserts_precede_changes
            and len(change_versions) > 1
            and only is None
            and not is_small_input(changes_df)
        ):
            # The changes are too large to broadcast, so skip staging and let the join reuse the deduplication shuffle.
            return self._apply(
                mark_stored(df.drop("version")),
                self._newest(changes_df).drop("version"),
            )
        if len(change_versions) > 1 or only is not None:
            changes_df = stage(self._newest(changes_df))
        updates_df = mark_stored(changes_df.drop("version"))
        if inserts_precede_changes:
            return self._apply(mark_stored(df.drop("version")), updates_df)
        # Few rows are inserted after their key's latest change, so find them by key and exclude them from the merge.
        versions_df = changes_df.select(*self._keys, col("version").alias("changed_in"))
        inserted_df = (
            df.where(col("version") > min(change_versions))
            .select(*self._keys, "version")
            .distinct()
        )
        newer_df = stage(
            inserted_df.join(versions_df, self._keys)
            .where("version > changed_in")
            .drop("changed_in")
        )
        base_df, exempt_df = (
            skew_aware_join(mark_stored(df), newer_df, newer_df.columns, how).select(
                *df.drop("version").columns
            )
            for how in ("left_anti", "left_semi")
        )
        return self._apply(
            mark_stored(base_df) if fits_broadcast(newer_df) else base_df, updates_df
        ).unionByName(exempt_df)

    def rows_for(self, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up the current rows for the given keys. Changes are not applied, so ``columns`` must be immutable.

        For large key sets all rows are returned, since filtering would duplicate the work of the caller's join.
        """
        df = self._stored_rows(*self._current_versions()[:2]).select(
            *self._keys, *columns
        )
        return self._with_keys(df, keys_df) if is_small_input(keys_df) else df

    def compact(self) -> None:
        self.replace(self.read())

    def _add(self, kind: str, df: DataFrame, label: str = "") -> None:
        snapshot_version = self._latest_snapshot()
        self._commit(kind, df, label=label)
        pending = dict(zip((_INSERTS, _CHANGES), self._current_versions()[1:]))
        if sum(map(len, pending.values())) % self._compact_after == 0:
            size = sum(
                input_bytes(self._scan(subdir, *versions))
                for subdir, versions in pending.items()
                if versions
            )
            if size >= _COMPACTION_RATIO * input_bytes(
                self._scan(_SNAPSHOT, snapshot_version)
            ):
                self.compact()

    def _current_versions(self) -> tuple[int, list[int], list[int]]:
        """Return the latest snapshot version and the insert and change versions committed after it."""
        snapshot = self._latest_snapshot()
        return snapshot, *(
            [v for v in self._versions(kind) if v > snapshot]
            for kind in (_INSERTS, _CHANGES)
        )

    def _stored_rows(
        self, snapshot_version: int, insert_versions: Sequence[int]
    ) -> DataFrame:
        df = self._scan(_SNAPSHOT, snapshot_version)
        return (
            df.unionByName(self._scan(_INSERTS, *insert_versions))
            if insert_versions
            else df
        )

    def _with_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if not is_small_input(keys_df):
            return df.join(keys_df, self._keys, "left_semi")
        if not is_small_input(df):
            pushdown_keys = (
                keys_df.select(self._keys[0]).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
            )
            if len(pushdown_keys) <= _MAX_PUSHDOWN_KEYS:
                df = df.where(
                    any_of([col(self._keys[0]) == value for (value,) in pushdown_keys])
                )
        return df.join(broadcast(keys_df), self._keys, "left_semi")

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in changes_df.columns if name not in self._keys]
        )
        latest_df = changes_df.groupBy(*self._keys).agg(
            max_by(values, "version").alias("newest")
        )
        return latest_df.select(*self._keys, "newest.*")
