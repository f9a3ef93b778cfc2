"""Compute consecutive row numbers and running totals without moving a whole table or large group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    shiftright,
    struct,
)

from ackledger.llm.columns import named, unique_column_name
from ackledger.operators.skew import get_hot_key_threshold
from ackledger.storage.scratch import stage

# Rows are bucketed into 2**bits ranges. The upper limit bounds the offset table, which is summed in a single task and
# broadcast.
_RANGE_BITS = (10, 20)
_RANGES_PER_PARTITION = 16


def with_prefix_sums(
    df: DataFrame,
    fingerprint: Column,
    sum_exprs: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``sum_exprs``, per group and in `row_fingerprint` order.

    The leading bits of the fingerprint split each group into evenly sized ranges. The first pass totals each range, and
    the second adds the range's offset to a running sum within it, so ``df`` must be deterministic. The result is
    independent of the partitioning and the number of ranges. The ``group_cols`` columns must not contain nulls.

    Rows with the same fingerprint must be exact duplicates, and are ordered consecutively. Only duplicates can skew a
    range, and in a skewed range they are counted before the shuffle instead of being sent to one task.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = min(
        max((num_partitions * _RANGES_PER_PARTITION).bit_length(), _RANGE_BITS[0]),
        _RANGE_BITS[1],
    )
    high_col, low_col, range_col, size_col, offsets_col, skewed_col = (
        unique_column_name(df, name)
        for name in ("high", "low", "range", "range_rows", "offsets", "crowded")
    )
    df = df.withColumns({high_col: fingerprint["high"], low_col: fingerprint["low"]})
    df = df.withColumn(range_col, shiftright(high_col, 64 - bits))

    range_keys = [*group_cols, range_col]
    order_cols = [high_col, low_col]
    range_sums = [F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    totals = df.groupBy(*range_keys).agg(count("*").alias(size_col), *range_sums)
    offsets = struct(
        *[
            _exclusive_prefix_sum(col(name), group_cols, [range_col]).alias(name)
            for name in sum_exprs
        ]
    )
    mean_size = F.sum(size_col).over(Window.partitionBy(*group_cols)) / 2**bits
    is_skewed = col(size_col) > 2 * mean_size + get_hot_key_threshold(spark)
    offsets_df = stage(
        totals.select(
            *range_keys, offsets.alias(offsets_col), is_skewed.alias(skewed_col)
        )
    )
    joined = df.join(
        offsets_df if group_cols else broadcast(offsets_df), range_keys, "left"
    )

    prefix_sums = {
        name: _exclusive_prefix_sum(expr, range_keys, order_cols)
        for name, expr in sum_exprs.items()
    }
    if offsets_df.where(col(skewed_col)).isEmpty():
        summed = joined.withColumns(prefix_sums)
    else:
        skewed_df = _prefix_sums_over_duplicates(
            joined.where(col(skewed_col)),
            sum_exprs,
            range_keys,
            order_cols,
            num_partitions,
        )
        summed = (
            joined.where(~col(skewed_col)).withColumns(prefix_sums).union(skewed_df)
        )
    result = summed.withColumns(
        {name: col(offsets_col)[name] + col(name) for name in sum_exprs}
    )
    return result.drop(high_col, low_col, range_col, offsets_col, skewed_col)


def _exclusive_prefix_sum(
    expr: Column, keys: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(expr).over(window) - expr


def _prefix_sums_over_duplicates(
    df: DataFrame,
    sum_exprs: Mapping[str, Column],
    keys: Sequence[str],
    order_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Apply `_exclusive_prefix_sum` to deduplicated rows, then restore duplicates in bounded chunks across tasks."""
    row_col, count_col, start_col, index_col = (
        unique_column_name(df, name) for name in ("row", "copies", "first_copy", "copy")
    )
    first_row = first(struct(*map(named, df.columns))).alias(row_col)
    deduplicated = (
        df.groupBy(*keys, *order_cols)
        .agg(first_row, count("*").alias(count_col))
        .select(f"{row_col}.*", count_col)
    )
    prefix_sums = {
        name: _exclusive_prefix_sum(expr * col(count_col), keys, order_cols)
        for name, expr in sum_exprs.items()
    }
    chunk_size = get_hot_key_threshold(df.sparkSession)
    return (
        deduplicated.withColumns(prefix_sums)
        .withColumn(
            start_col, explode(sequence(lit(0), col(count_col) - 1, lit(chunk_size)))
        )
        .repartition(num_partitions, *order_cols, start_col)
        .withColumn(
            index_col,
            explode(
                sequence(start_col, least(col(start_col) + chunk_size, count_col) - 1)
            ),
        )
        .withColumns(
            {
                name: col(name) + expr * col(index_col)
                for name, expr in sum_exprs.items()
            }
        )
        .drop(count_col, start_col, index_col)
    )
