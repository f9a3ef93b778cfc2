"""Hot key detection and skew-aware joins.

A stuck gateway, a busy machine or a trial license can account for a large share of a table. Operators
process such hot keys separately. This only changes how work is distributed, never the result, so
approximate row counts per key are sufficient.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    equal_null,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)

from ackledger.storage.scratch import mark_stored, input_bytes, is_stored, stage

HOT_KEY_ROWS_SETTING = "spark.ackledger.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000

# Inputs below this size can be broadcast, and processing them in one task is faster than counting their keys.
SMALL_INPUT_BYTES_SETTING = "spark.ackledger.smallInputBytes"
_DEFAULT_SMALL_INPUT_BYTES = 16 * 1024 * 1024

# Caps the size of hot key broadcasts. Any key beyond this limit holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 32

# Number of hash buckets for staged rows. Sampled rows go into a second set of as many buckets.
_NUM_KEY_BUCKETS = 64
_KEY_BUCKET_COLUMN = "key_lane"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total size of the input files is below the small-input threshold."""
    threshold_bytes = df.sparkSession.conf.get(
        SMALL_INPUT_BYTES_SETTING, str(_DEFAULT_SMALL_INPUT_BYTES)
    )
    return input_bytes(df) < int(threshold_bytes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is materialized (so its size is known) and small enough to broadcast."""
    return is_stored(df) and is_small_input(df)


@dataclass(frozen=True)
class HotKeys:
    """Up to `MAX_HOT_KEYS` hot key values, each identified by ``hot_no``.

    ``lanes`` is the source table filtered to the hash buckets that contain those keys.
    """

    keys: Sequence[str]
    table: DataFrame
    estimated_rows: Sequence[int]
    has_nulls: bool
    lanes: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The source rows that have a hot key."""
        return self.only(self.lanes).drop("hot_no")

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``hot_no``, which is null for rows without a hot key. Key matching is null-safe."""
        key_aliases = {key: f"hot_{key}" for key in self.keys}
        equals = equal_null if self.has_nulls else operator.eq
        join_conditions = [
            equals(col(key), col(alias)) for key, alias in key_aliases.items()
        ]
        return df.join(
            broadcast(self.table.withColumnsRenamed(key_aliases)),
            join_conditions,
            "left",
        ).drop(*key_aliases.values())

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key, tagged with ``hot_no``."""
        return self.tag(df).where(col("hot_no").isNotNull())

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self.tag(df).where(col("hot_no").isNull()).drop("hot_no")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, HotKeys | None]:
    """Detect hot keys by sampling. Return the input and its hot keys, or None for the latter if there are none.

    Detection needs an extra pass, so the input is staged first and the staged DataFrame is returned. Each staged
    file is sorted by bucket, so the sample and the hot key rows can be read without a full scan.
    """
    spark = df.sparkSession
    if is_small_input(df):
        return df, None
    threshold = get_hot_key_threshold(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_offset = when(rand(seed=0) < sample_fraction, _NUM_KEY_BUCKETS).otherwise(0)
    bucketed_df = df.withColumn(
        _KEY_BUCKET_COLUMN, pmod(xxhash64(*keys), lit(_NUM_KEY_BUCKETS)) + sample_offset
    )
    if not is_stored(df):
        bucketed_df = stage(bucketed_df, sorted_by=_KEY_BUCKET_COLUMN)
        df = mark_stored(bucketed_df.drop(_KEY_BUCKET_COLUMN))
    hot_key_counts = (
        bucketed_df.where(col(_KEY_BUCKET_COLUMN) >= _NUM_KEY_BUCKETS)
        .groupBy(*keys, _KEY_BUCKET_COLUMN)
        .agg((count("*") / sample_fraction).alias("estimate"))
        .where(col("estimate") >= threshold)
        .orderBy(desc("estimate"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if hot_key_counts.num_rows == 0:
        return df, None
    indexed_keys = hot_key_counts.select(list(keys)).append_column(
        "hot_no", pa.array(range(hot_key_counts.num_rows))
    )
    schema = df.select(*keys).schema.toNullable().add("hot_no", "long")
    estimated_rows = [
        int(estimate) for estimate in hot_key_counts["estimate"].to_pylist()
    ]
    has_nulls = any(indexed_keys[key].null_count for key in keys)
    hot_buckets = sorted(
        {
            bucket - offset
            for bucket in hot_key_counts[_KEY_BUCKET_COLUMN].to_pylist()
            for offset in (0, _NUM_KEY_BUCKETS)
        }
    )
    hot_buckets_df = bucketed_df.where(col(_KEY_BUCKET_COLUMN).isin(hot_buckets)).drop(
        _KEY_BUCKET_COLUMN
    )
    return df, HotKeys(
        keys,
        spark.createDataFrame(indexed_keys, schema),
        estimated_rows,
        has_nulls,
        hot_buckets_df,
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table of any size that has at most one row per join key.

    A small materialized lookup table is broadcast. Otherwise hot keys use a broadcast join against just their
    lookup rows, and the remaining keys use a shuffle join. ``how`` is left, inner, left_semi or left_anti.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    df, hot_keys = find_hot_keys(df, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    lookup_df = stage(lookup_df)
    hot_joined_df = hot_keys.rows.join(
        broadcast(hot_keys.only(lookup_df).drop("hot_no")), join_keys, how
    )
    return (
        hot_keys.others(df).join(lookup_df, join_keys, how).unionByName(hot_joined_df)
    )
