"""Deduplicate resent acks.

Acks are ordered per request id by arrival millisecond and topic position. An ack is accepted unless
another was accepted less than one window length earlier. Duplicates never extend a window: with a
120-second window and arrivals at 0, 100, 130, 240 and 260, those at 0, 130 and 260 are accepted.

Non-hot ids need one shuffle and one sorted pass. The rows of a hot id are never shuffled to one task:
its windows are computed from its distinct arrival times, block by block, and joined back.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ackledger.functions.instants import floor_div
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.hot_windows import find_hot_window_starts
from ackledger.operators.skew import HotKeys, find_hot_keys
from ackledger.operators.window_math import WindowScanner, differs_from_previous
from ackledger.schemas import WINDOW_MS
from ackledger.storage.scratch import row_identity, stage

ACK = "ack"
DUPLICATE = "duplicate"
EXPIRED = "expired"


def label_acks(acks: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``accepted_ms`` (the start of the ack's window) and ``is_accepted`` to every ack.

    At most one copy of a record is accepted. Rows with a null ``req_id`` are dropped.
    """
    acks, hot_keys = _prepare_acks(acks, window_ms)
    if hot_keys is None:
        return _label_sequentially(acks, window_ms)
    return _label_sequentially(hot_keys.others(acks), window_ms).unionByName(
        _label_hot_acks(_materialize_hot_acks(hot_keys), hot_keys, window_ms)
    )


def accepted_acks(acks: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return the acks that start a window, with ``arrival_ms`` renamed to ``accepted_ms``."""
    acks, hot_keys = _prepare_acks(acks, window_ms)
    if hot_keys is None:
        return _accept_sequentially(acks, window_ms)
    return _accept_sequentially(hot_keys.others(acks), window_ms).unionByName(
        _accept_hot_acks(_materialize_hot_acks(hot_keys), hot_keys, window_ms)
    )


def duplicate_acks(acks: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return duplicate acks with their arrival time as ``seen_ms`` and their ``delay_ms`` after the accepted ack."""
    duplicates = (
        label_acks(acks, window_ms).where(~col("is_accepted")).drop("is_accepted")
    )
    return duplicates.withColumnRenamed("arrival_ms", "seen_ms").withColumn(
        "delay_ms", col("seen_ms") - col("accepted_ms")
    )


def ack_windows(acks: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return one row per window with its accepted ack, last arrival, expiry time and duplicate count."""
    return (
        label_acks(acks, window_ms)
        .groupBy("req_id", "accepted_ms")
        .agg(
            *[
                F.max(when(col("is_accepted"), col(name))).alias(name)
                for name in POSITION_COLUMNS
            ],
            F.max("arrival_ms").alias("last_seen_ms"),
            (count("*") - 1).alias("duplicates"),
        )
        .withColumn("expired_ms", col("accepted_ms") + window_ms)
    )


def to_ack_events(
    accepted: DataFrame, window_ms: int = WINDOW_MS, with_expiries: bool = True
) -> DataFrame:
    """Explode each accepted ack into an ack event and an optional expiry event, with ``kind`` and ``event_ms``."""
    delays = {ACK: 0, EXPIRED: window_ms} if with_expiries else {ACK: 0}
    events = [
        struct(lit(kind).alias("kind"), (col("accepted_ms") + delay).alias("event_ms"))
        for kind, delay in delays.items()
    ]
    return accepted.select("*", inline(array(*events)))


def event_order(*tiebreakers: str) -> Column:
    """Return the sort key for applying events: time, expiries before acks, ``tiebreakers``, then topic position."""
    return struct(
        "event_ms",
        (col("kind") == ACK).alias("is_ack"),
        *tiebreakers,
        *POSITION_COLUMNS,
    )


def count_windows(acks: DataFrame, lengths_ms: Sequence[int]) -> DataFrame:
    """Count total ``acks`` and how many would be ``accepted``, per request id and ``window_ms``."""
    acks, hot_keys = _prepare_acks(acks, *lengths_ms)
    if hot_keys is None:
        return _count_sequentially(acks, lengths_ms)
    return _count_sequentially(hot_keys.others(acks), lengths_ms).unionByName(
        _count_hot_acks(_materialize_hot_acks(hot_keys), hot_keys, lengths_ms)
    )


def _prepare_acks(
    records: DataFrame, *lengths_ms: int
) -> tuple[DataFrame, HotKeys | None]:
    if min(lengths_ms) <= 0:
        raise ValueError("the length of a window must be positive")
    records, hot_keys = find_hot_keys(records, ["req_id"])
    return records.where(col("req_id").isNotNull()), hot_keys


def _materialize_hot_acks(hot_keys: HotKeys) -> DataFrame:
    """Materialize the acks of hot ids so that repeated passes over them do not rescan the full input."""
    return stage(hot_keys.rows.where(col("req_id").isNotNull()))


def _label_sequentially(acks: DataFrame, window_ms: int) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(window_ms)
        for batch in filter(len, batches):
            is_accepted, starts = scanner.scan(batch)
            yield batch.append_column("accepted_ms", pa.array(starts)).append_column(
                "is_accepted", pa.array(is_accepted)
            )

    schema = (
        StructType(list(acks.schema))
        .add("accepted_ms", "long")
        .add("is_accepted", "boolean")
    )
    return _in_order(acks).mapInArrow(label_batches, schema)


def _accept_sequentially(acks: DataFrame, window_ms: int) -> DataFrame:
    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WindowScanner(window_ms)
        for batch in filter(len, batches):
            is_accepted, _ = scanner.scan(batch)
            yield batch.filter(is_accepted)

    return (
        _in_order(acks)
        .mapInArrow(filter_accepted, acks.schema)
        .withColumnRenamed("arrival_ms", "accepted_ms")
    )


def _in_order(acks: DataFrame) -> DataFrame:
    return acks.repartition("req_id").sortWithinPartitions(
        "req_id", "arrival_ms", *POSITION_COLUMNS
    )


def _count_sequentially(acks: DataFrame, lengths_ms: Sequence[int]) -> DataFrame:
    length_by_col = {f"accepted_{length}": length for length in lengths_ms}

    def count_acks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanners = {
            name: WindowScanner(length) for name, length in length_by_col.items()
        }
        for batch in filter(len, batches):
            group_starts = np.flatnonzero(differs_from_previous(batch["req_id"]))
            counts = {
                "req_id": batch["req_id"].take(group_starts),
                "acks": np.diff(group_starts, append=len(batch)),
            }
            for name, scanner in scanners.items():
                is_accepted, _ = scanner.scan(batch)
                counts[name] = np.add.reduceat(
                    is_accepted, group_starts, dtype=np.int64
                )
            yield pa.record_batch(counts)

    schema = ", ".join(
        ["req_id string", "acks long", *[f"{name} long" for name in length_by_col]]
    )
    count_structs = [
        struct(lit(length).cast("long").alias("window_ms"), col(name).alias("accepted"))
        for name, length in length_by_col.items()
    ]
    return (
        acks.select("req_id", "arrival_ms")
        .repartition("req_id")
        .sortWithinPartitions("req_id", "arrival_ms")
        .mapInArrow(count_acks, schema)
        .groupBy("req_id")
        .agg(*[F.sum(name).alias(name) for name in ("acks", *length_by_col)])
        .select("req_id", "acks", inline(array(*count_structs)))
    )


def _accept_hot_acks(acks: DataFrame, hot_keys: HotKeys, window_ms: int) -> DataFrame:
    """Return the ack that starts each window of a hot id, breaking ties by lowest topic position."""
    window_keys = ["hot_no", "accepted_ms"]
    # Materializing the starts gives Spark their size, so it can broadcast them if they are small enough.
    starts = stage(
        find_hot_window_starts(acks, hot_keys, [window_ms]).select(*window_keys)
    )
    candidates = (
        hot_keys.only(acks)
        .withColumnRenamed("arrival_ms", "accepted_ms")
        .join(starts, window_keys, "left_semi")
    )
    first_ack = min_by(struct(*candidates.columns), struct(*POSITION_COLUMNS))
    return (
        candidates.groupBy(*window_keys)
        .agg(first_ack.alias("first"))
        .select("first.*")
        .drop("hot_no")
    )


def _label_hot_acks(acks: DataFrame, hot_keys: HotKeys, window_ms: int) -> DataFrame:
    """Range join hot acks to their windows using bins of one window length, so each ack has at most two candidates."""
    acks = acks.withColumn("row", row_identity())
    first_bin = floor_div(col("accepted_ms"), window_ms)
    windows = stage(_accept_hot_acks(acks, hot_keys, window_ms)).select(
        col("req_id").alias("window_id"),
        explode(array(first_bin, first_bin + 1)).alias("slot"),
        "accepted_ms",
        col("row").alias("accepted_row"),
    )
    join_conditions = [
        col("req_id") == col("window_id"),
        floor_div(col("arrival_ms"), window_ms) == col("slot"),
        (col("arrival_ms") - col("accepted_ms")).between(0, window_ms - 1),
    ]
    labelled = (
        hot_keys.only(acks)
        .join(windows, join_conditions)
        .withColumn("is_accepted", col("row") == col("accepted_row"))
    )
    return labelled.drop("hot_no", "window_id", "slot", "row", "accepted_row")


def _count_hot_acks(
    acks: DataFrame, hot_keys: HotKeys, lengths_ms: Sequence[int]
) -> DataFrame:
    starts = find_hot_window_starts(acks, hot_keys, lengths_ms)
    accepted_counts = starts.groupBy("hot_no", "window_ms").agg(
        count("*").alias("accepted")
    )
    totals = (
        hot_keys.only(acks).groupBy("hot_no", "req_id").agg(count("*").alias("acks"))
    )
    return totals.join(accepted_counts, "hot_no").drop("hot_no")
