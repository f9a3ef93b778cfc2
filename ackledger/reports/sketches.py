"""Low-cost approximate reports based on sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ackledger.functions.instants import utc_date
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.skew import fits_broadcast
from ackledger.storage.tables import SnapshotTable

# Theta sketches of 2**14 hashes are exact below that cardinality and within about 0.8% above, in any input order.
_SKETCH_LOG2 = 14

# Frequent-item sketches of this size have a count error below 1/4000 of the row count.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_BUCKETS = 256

# Blocked Bloom filter layout: each block has two words and is sized for five ids. An id sets four bits per word.
_BLOOM_WORDS = ("low_word", "high_word")
_BITS_PER_WORD = 4
_IDS_PER_BLOCK = 5


def daily_distinct_requests(acks: DataFrame) -> DataFrame:
    """Return the exact ack count and approximate distinct request id count per UTC day."""
    return acks.groupBy(_arrival_date()).agg(
        count("*").alias("acks"),
        theta_sketch_estimate(_theta_sketch("req_id")).alias("approx_requests"),
    )


def device_sketches(acks: DataFrame) -> DataFrame:
    """Build a mergeable ``sketch`` of the active devices per site and UTC day."""
    device_acks = acks.where(
        col("structure_id").isNotNull() & col("source_id").isNotNull()
    )
    return device_acks.groupBy("structure_id", _arrival_date()).agg(
        _theta_sketch("source_id").alias("sketch")
    )


def active_devices(
    sketches: DataFrame, lookback_days: Sequence[int] = (1, 7)
) -> DataFrame:
    """Estimate rolling n-day distinct devices (``devices_<n>d``) per site and active day from `device_sketches`."""

    def estimate_devices(days: int) -> Column:
        merged = theta_union_agg(when(col("age") < days, col("sketch")), _SKETCH_LOG2)
        return theta_sketch_estimate(merged).alias(f"devices_{days}d")

    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(lookback_days) - 1)))
        )
        .groupBy("structure_id", date_add("arrival_date", "age").alias("arrival_date"))
        .agg(F.min("age").alias("least_age"), *map(estimate_devices, lookback_days))
        .where(col("least_age") == 0)
        .drop("least_age")
    )


def latency_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency percentiles per request type, within 0.05% of the true rank."""
    estimates = percentile_approx(
        "latency_ms", [percentile / 100 for percentile in percentiles], 2_000
    )
    percentile_cols = [
        estimates[i].alias(f"p{percentile}_ms")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        facts.where(col("latency_ms").isNotNull())
        .groupBy("trigger_type")
        .agg(count("*").alias("answered"), *percentile_cols)
    )


def heavy_hitters(
    acks: DataFrame, fields: Sequence[str], min_share: float = 0.0015
) -> DataFrame:
    """Return the values of each string field whose estimated count is at least ``min_share`` of all acks.

    Sketches are merged per bucket first, so that no single task merges a sketch from every input split.
    """
    accumulate_exprs = [
        f"approx_top_k_accumulate({name}, {_MAX_TRACKED_ITEMS}) AS {name}"
        for name in fields
    ]
    combine_exprs = [
        f"approx_top_k_combine({name}, {_MAX_TRACKED_ITEMS}) AS {name}"
        for name in fields
    ]
    top_k = math.ceil(2 / min_share)
    stack_args = ", ".join(
        f"'{name}', approx_top_k_estimate({name}, {top_k})" for name in fields
    )
    return (
        acks.select(*fields, (spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(count("*").alias("acks"), *map(expr, accumulate_exprs))
        .groupBy(lit("all lanes"))
        .agg(F.sum("acks").alias("acks"), *map(expr, combine_exprs))
        .selectExpr("acks", f"stack({len(fields)}, {stack_args}) AS (field_name, top)")
        .select("acks", "field_name", inline("top"))
        .where(col("item").isNotNull() & (col("count") >= col("acks") * min_share))
        .select(
            "field_name",
            col("item").alias("field_value"),
            col("count").alias("approx_acks"),
        )
    )


def trace_sample(acks: DataFrame, one_in: int = 20) -> DataFrame:
    """Return all acks for about one request id in ``one_in``. Sampling hashes only the id, so it is deterministic."""
    is_sampled = pmod(xxhash64("req_id"), lit(one_in)) == 0
    return (
        acks.where(is_sampled)
        .select("req_id", *POSITION_COLUMNS, "arrival_ts")
        .distinct()
    )


class KnownIds:
    """A persisted Bloom filter of the log's ids, with about five bytes per id and a false positive rate under 0.1%.

    It is stored as a table of blocks rather than a single object, so it can be built and probed at any scale.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)

    def build(self, log: DataFrame) -> "KnownIds":
        num_blocks = log.count() // _IDS_PER_BLOCK + 1
        bloom_blocks = (
            log.where(col("sync_id").isNotNull())
            .groupBy(_block("sync_id", num_blocks))
            .agg(
                *[
                    bit_or(_bloom_mask("sync_id", word)).alias(word)
                    for word in _BLOOM_WORDS
                ]
            )
        )
        self._table.replace(
            bloom_blocks.withColumn("blocks", lit(num_blocks).cast("long"))
        )
        return self

    def certain_orphans(self, acks: DataFrame) -> DataFrame:
        """Return the request ids that are definitely not in the log, with their ack count and first arrival time."""
        bloom_blocks = self._table.read()
        metadata = bloom_blocks.select("blocks").first()
        block_id = _block("req_id", metadata.blocks if metadata else 1)
        is_absent = lit(False)
        for word in _BLOOM_WORDS:
            mask = _bloom_mask("req_id", word)
            is_absent |= ~col(word).bitwiseAND(mask).eqNullSafe(mask)

        def aggregate_by_id(df: DataFrame) -> DataFrame:
            return df.groupBy("req_id").agg(
                count("*").alias("acks"), F.min("arrival_ts").alias("first_seen_ts")
            )

        def filter_orphans(df: DataFrame, blocks: DataFrame) -> DataFrame:
            return (
                df.select("*", block_id)
                .join(blocks, "block", "left")
                .where(is_absent)
                .select(*df.columns)
            )

        if fits_broadcast(bloom_blocks):
            return aggregate_by_id(filter_orphans(acks, broadcast(bloom_blocks)))
        return filter_orphans(aggregate_by_id(acks), bloom_blocks)


def _arrival_date() -> Column:
    return utc_date(col("arrival_ms")).alias("arrival_date")


def _theta_sketch(col_name: str) -> Column:
    # Hash the value first because sketches ignore the empty string, which is a valid id.
    return theta_sketch_agg(xxhash64(col_name), _SKETCH_LOG2)


def _block(col_name: str, num_blocks: int) -> Column:
    return pmod(xxhash64(col_name), lit(num_blocks)).alias("block")


def _bloom_mask(col_name: str, word: str) -> Column:
    bit_positions = [
        f"int(shiftright(xxhash64({col_name}, '{word}'), {6 * i}) & 63)"
        for i in range(_BITS_PER_WORD)
    ]
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
