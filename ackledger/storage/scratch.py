"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, lets multiple readers reuse one computation, and protects
it against executor loss.
"""

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from ackledger.session import is_single_process
from ackledger.storage.folders import Folder

# Filtered reads of a sorted table load entire Parquet pages, so keep the pages small.
_PAGE_ROWS = 1024

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)
_stored: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ackledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit."""
    folder = Folder(
        spark, f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    ).create()
    scoped_folders = _scope.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so long-running streams do not accumulate them."""
    scoped_folders: list[Folder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def stage(
    df: DataFrame, spark: SparkSession | None = None, sorted_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. An already materialized DataFrame is returned unchanged.

    Pass ``spark`` to move a micro-batch out of its streaming session, where adaptive query execution is disabled.
    ``sorted_by`` sorts each file by that column, so that filters on it read only the matching pages.
    """
    if is_stored(df):
        return df
    spark = spark or df.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    if sorted_by is None:
        df.write.parquet(path)
    else:
        df.sortWithinPartitions(sorted_by).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        ).parquet(path)
    return mark_stored(spark.read.schema(df.schema).parquet(path))


def mark_stored(df: DataFrame) -> DataFrame:
    """Mark ``df`` as a plain Parquet scan so that `stage` skips it. Rescanning it is as cheap as reading a copy."""
    _stored.add(df)
    return df


def is_stored(df: DataFrame) -> bool:
    return df in _stored


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``. Sources of unknown size are treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def row_identity() -> Column:
    """Return a unique identifier for each row of a materialized table, including exact duplicates."""
    return struct("_metadata.row_index", "_metadata.file_path")
