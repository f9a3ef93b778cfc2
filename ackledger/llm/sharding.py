"""Deterministic shuffling and sharding that computes each row's position with a permutation instead of a sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ackledger.llm.columns import int_div, row_fingerprint, unique_column_name
from ackledger.llm.feistel import permute_index, seeded_round_function
from ackledger.llm.numbering import with_prefix_sums


def shuffled_position(row_number: Column, num_rows: int, seed: int = 0) -> Column:
    """Return the position of ``row_number`` in a permutation of ``num_rows`` rows determined by ``seed``."""
    return permute_index(
        row_number, max(num_rows, 1), seeded_round_function("shard", seed)
    )


def assign_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns.

    Rows are numbered by content fingerprint, shuffled with a Feistel permutation and assigned round-robin. Shard sizes
    differ by at most one row, and slots are consecutive from 0. Nulls and empty or long texts get no special handling,
    duplicate rows each get their own slot, and empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = unique_column_name(df, "number")
    numbered = with_prefix_sums(df, row_fingerprint(df), {index_col: lit(1)})
    shuffled = numbered.withColumn(
        index_col, shuffled_position(col(index_col), df.count(), seed)
    )
    assignments = {
        "shard": (col(index_col) % num_shards).cast("int"),
        "slot": int_div(col(index_col), num_shards),
    }
    return shuffled.withColumns(assignments).drop(index_col)


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to new ``shard=N/part=M`` partitions, each with a sorted range of slots.

    Large shards are split across multiple tasks. An existing ``part`` column is replaced.
    """
    parts = df.withColumn("part", int_div(col("slot"), rows_per_file)).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
