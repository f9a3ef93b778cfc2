"""Skew-resistant window functions over ordered groups of any size.

A standard window sorts each group in one task. Here a hot group is split into range buckets of
similar size (the ``piece`` column). Each bucket is scanned independently and then merged with a
one-row summary of the other buckets, which gives exactly the same result as the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from ackledger.operators.skew import HotKeys, find_hot_keys, get_hot_key_threshold
from ackledger.storage.scratch import stage

# Bucket size grows with the data to cap the count at about this many, which bounds both broadcasts below.
_MAX_BUCKETS = 20_000
_BUCKETS_PER_CORE = 16
_SAMPLES_PER_BUCKET = 8

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """An associative aggregation of a value over a window frame. Null values are ignored.

    ``fold`` aggregates a window frame and ``merge`` combines a bucket's local result with that of the
    other buckets. Order-dependent aggregations also define ``pick`` to select a bucket's value by sort key.
    """

    value: Column
    frame: tuple[int, int]
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None
    backward: bool = False

    def over(
        self,
        value: Column,
        window: WindowSpec,
        order_by: Sequence[str],
        frame: tuple[int, int],
    ) -> Column:
        direction = desc if self.backward else asc
        return self.fold(value).over(
            window.orderBy(*map(direction, order_by)).rowsBetween(*frame)
        )

    def summary(self, sort_key: Column) -> Column:
        if self.pick is None:
            return self.fold(self.value)
        return self.pick(self.value, when(self.value.isNotNull(), sort_key))


def running_sum(value: Column) -> Scan:
    """Compute the sum up to and including the current row."""
    return Scan(
        value,
        _RUNNING_FRAME,
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
    )


def running_count(condition: Column | None = None) -> Scan:
    """Count matching rows up to and including the current row. Without a condition, this is the row number."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_max(value: Column) -> Scan:
    """Compute the maximum up to and including the current row."""
    return Scan(value, _RUNNING_FRAME, F.max, greatest)


def running_min(value: Column) -> Scan:
    """Compute the minimum up to and including the current row."""
    return Scan(value, _RUNNING_FRAME, F.min, least)


def last_before(value: Column) -> Scan:
    """Find the last non-null value before the current row. Wrap a nullable value in a struct for ``lag`` semantics."""
    return Scan(value, _PRECEDING_FRAME, _last_non_null, coalesce, max_by)


def first_after(value: Column) -> Scan:
    """Find the first non-null value after the current row."""
    return Scan(
        value, _PRECEDING_FRAME, _last_non_null, coalesce, min_by, backward=True
    )


def max_before(value: Column) -> Scan:
    """Compute the maximum over all preceding rows."""
    return Scan(value, _PRECEDING_FRAME, F.max, greatest)


def min_after(value: Column) -> Scan:
    """Compute the minimum over all following rows."""
    return Scan(value, _PRECEDING_FRAME, F.min, least, backward=True)


def group_sum(value: Column) -> Scan:
    """Compute the sum over the whole group."""
    return Scan(value, _FULL_FRAME, F.sum, lambda local, total: coalesce(total, local))


def group_min(value: Column) -> Scan:
    """Compute the minimum over the whole group."""
    return Scan(value, _FULL_FRAME, F.min, least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Build one with `order_within`.

    Chained scans and filters share one shuffle.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_cut: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("hot_no", "piece")

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan, named by its keyword."""
        window = Window.partitionBy(
            *self._keys, *(["hot_no", "piece"] if self._is_cut else [])
        )
        df = self._rows.withColumns(
            {
                name: scan.over(scan.value, window, self._order, scan.frame)
                for name, scan in scans.items()
            }
        )
        if self._is_cut:
            merged_cols = {
                name: scan.merge(col(name), col(f"carried.{name}"))
                for name, scan in scans.items()
            }
            carry_df = broadcast(self._carried(scans))
            df = (
                df.join(carry_df, ["hot_no", "piece"], "left")
                .withColumns(merged_cols)
                .drop("carried")
            )
        return replace(self, _rows=df)

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per bucket of a hot group, with the other buckets' contribution to each scan."""
        sort_key = _sort_key(self._order)
        summaries = (
            self._rows.where(col("hot_no").isNotNull())
            .groupBy("hot_no", "piece")
            .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        )
        window = Window.partitionBy("hot_no")
        carry_cols = [
            scan.over(
                col(name),
                window,
                ["piece"],
                _FULL_FRAME if scan.frame == _FULL_FRAME else _PRECEDING_FRAME,
            ).alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select("hot_no", "piece", struct(*carry_cols).alias("carried"))


def order_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Prepare rows for scans per key, ascending by the ``order_by`` columns with nulls first.

    Rows that tie on ``order_by`` stay in one bucket, so aggregate or drop exact duplicates beforehand.
    """
    df, hot_keys = find_hot_keys(df, keys)
    return OrderedGroups(
        df if hot_keys is None else _assign_range_buckets(df, hot_keys, order_by),
        keys,
        order_by,
        hot_keys is not None,
    )


def rank_values(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight_col: str
) -> OrderedGroups:
    """Add the cumulative and total counts that `percentile_candidate` needs to a frequency table."""
    return order_within(counts, keys, order_by).scan(
        highest_rank=running_sum(col(weight_col)),
        ranked_values=group_sum(col(weight_col)),
    )


def percentile_candidate(value: str, percent: int) -> Column:
    """Return the value for `rank_values` rows at or above rank ``ceil(n * percent / 100)``, otherwise null.

    The minimum of this column is the nearest-rank percentile.
    """
    return when(col("highest_rank") * 100 >= col("ranked_values") * percent, col(value))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _sort_key(order_by: Sequence[str]) -> Column:
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])


def _assign_range_buckets(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Add ``hot_no`` and the bucket index ``piece``: the number of the group's range boundaries at or before the row.

    Boundaries come from a sample of a few rows per bucket. Their choice does not affect scan results.
    """
    spark = df.sparkSession
    num_buckets = min(
        _MAX_BUCKETS, _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    rows_per_bucket = max(
        1,
        get_hot_key_threshold(spark) // 4,
        sum(hot_keys.estimated_rows) // num_buckets,
    )
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, rows_per_bucket)
    sort_key = struct(*order_by)
    samples = sort_array(collect_list(sort_key))
    boundaries = stage(
        hot_keys.only(
            hot_keys.lanes.sample(samples_per_bucket / rows_per_bucket, seed=0)
        )
        .groupBy("hot_no")
        .agg(
            F.filter(
                samples, lambda _, index: (index + 1) % samples_per_bucket == 0
            ).alias("cuts")
        )
        .withColumn("leading", col("cuts")[order_by[0]])
    )
    df = (
        hot_keys.tag(df)
        .join(broadcast(boundaries), "hot_no", "left")
        .withColumn("piece", lit(0))
    )
    # Unroll the binary search into projections to stay in generated code, where the arrays are not copied per row.
    for bit in reversed(
        range((2 * max(hot_keys.estimated_rows) // rows_per_bucket).bit_length())
    ):
        candidate = col("piece").bitwiseOR(2**bit)
        boundary = try_element_at("leading", candidate)
        value = col(order_by[0])
        at_or_after = when(boundary != value, boundary < value).otherwise(
            try_element_at("cuts", candidate) <= sort_key
        )
        df = df.withColumn(
            "piece", when(at_or_after, candidate).otherwise(col("piece"))
        )
    return df.drop("cuts", "leading")
