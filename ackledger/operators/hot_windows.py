"""Compute deduplication windows for hot request ids that have too many rows for one task.

Each window's start depends on all earlier windows, so an id's history cannot simply be partitioned.
However, a time block has a limited number of entry states, and the exit state for each can be
precomputed. Blocks are summarized this way in parallel, and the summaries are merged into wider blocks
until one task can scan an id's whole history. That scan gives each child block's entry state, which is
propagated down to the arrivals. The result is exact, and group size is bounded regardless of row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from ackledger.functions.instants import floor_div
from ackledger.operators.skew import HotKeys
from ackledger.operators.window_math import summarize_block, walk_block, walk_from_start

# Approximate maximum number of steps per group, or four per millisecond of the window if that is greater.
BLOCK_STEPS = 4_000_000

_STEPS_SCHEMA = "hot_no long, window_ms long, start_ms long, end_ms long"
_STEPS_TAKEN_SCHEMA = "hot_no long, window_ms long, start_ms long, free_ms long"


def find_hot_window_starts(
    acks: DataFrame, hot_keys: HotKeys, lengths_ms: Sequence[int]
) -> DataFrame:
    """Return the window starts of hot ids as ``hot_no``, ``window_ms`` and ``accepted_ms``."""
    arrival_times = (
        hot_keys.only(acks)
        .select("hot_no", col("arrival_ms").alias("start_ms"))
        .distinct()
    )
    span_ms = acks.select(F.max("arrival_ms") - F.min("arrival_ms")).first()[0] or 0
    widths_by_length = {length: _block_widths(length, span_ms) for length in lengths_ms}
    depth = max(map(len, widths_by_length.values()))

    def group_by_block(df: DataFrame, level: int) -> GroupedData:
        width = coalesce(
            *[
                when(col("window_ms") == length, widths[min(level, len(widths) - 1)])
                for length, widths in widths_by_length.items()
            ]
        )
        return df.withColumn("block", floor_div(col("start_ms"), width)).groupBy(
            "hot_no", "window_ms", "block"
        )

    arrivals = arrival_times.withColumn(
        "window_ms", explode(lit(list(widths_by_length)).cast("array<long>"))
    )
    levels = [arrivals.withColumn("end_ms", col("start_ms") + col("window_ms"))]
    for level in range(depth):
        levels.append(
            group_by_block(levels[level], level).applyInArrow(
                summarize_block, _STEPS_SCHEMA
            )
        )

    steps_taken = (
        levels[depth]
        .groupBy("hot_no", "window_ms")
        .applyInArrow(walk_from_start, _STEPS_TAKEN_SCHEMA)
    )
    for level in reversed(range(depth)):
        steps_taken = (
            group_by_block(levels[level], level)
            .cogroup(group_by_block(steps_taken, level))
            .applyInArrow(walk_block, _STEPS_TAKEN_SCHEMA)
        )
    return steps_taken.select(
        "hot_no", "window_ms", col("start_ms").alias("accepted_ms")
    )


def _block_widths(window_ms: int, span_ms: int) -> list[int]:
    """Return the block width for each level, adding levels until ``fan_in`` blocks cover the span."""
    fan_in = max(4, BLOCK_STEPS // window_ms)
    widths = [window_ms * fan_in]
    while widths[-1] * fan_in < span_ms:
        widths.append(widths[-1] * fan_in)
    return widths
