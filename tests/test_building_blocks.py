"""Check that skew-aware operators return the same results as their standard equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, lit, spark_partition_id, when

from ackledger.operators import components, ordered
from ackledger.operators.skew import find_hot_keys, skew_aware_join
from ackledger.session import session_settings
from tests.support import at, collect_multiset, frame, collect_tuples

ROW_SCHEMA = "key string, time long, tie long, value long"


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    keys = rng.choices(["hot"] * 12 + [None] * 4 + [f"k{i}" for i in range(50)], k=900)
    times = [None, 0, 0, 0, *range(20)]
    values = [None, None, *range(-5, 5)]
    return frame(
        spark,
        [
            (key, rng.choice(times), tiebreaker, rng.choice(values))
            for tiebreaker, key in enumerate(keys)
        ],
        ROW_SCHEMA,
    )


def test_scans_match_native_window_functions(rows, hot_routes):
    value = col("value")
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("time", "tie")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    sparse_value = when(col("tie") % 97 == 0, col("tie"))
    pairs = {
        "number": (ordered.running_count(), F.row_number().over(ordered_window)),
        "sum": (ordered.running_sum(value), F.sum(value).over(ordered_window)),
        "max": (
            ordered.running_max(sparse_value),
            F.max(sparse_value).over(ordered_window),
        ),
        "min": (
            ordered.running_min(sparse_value),
            F.min(sparse_value).over(ordered_window),
        ),
        "before": (
            ordered.last_before(value),
            last(value, True).over(preceding_window),
        ),
        "far_before": (
            ordered.last_before(sparse_value),
            last(sparse_value, True).over(preceding_window),
        ),
        "after": (
            ordered.first_after(value),
            first(value, True).over(following_window),
        ),
        "far_after": (
            ordered.first_after(sparse_value),
            first(sparse_value, True).over(following_window),
        ),
        "total": (ordered.group_sum(value), F.sum(value).over(group_window)),
        "least": (
            ordered.group_min(sparse_value),
            F.min(sparse_value).over(group_window),
        ),
    }
    scanned = ordered.order_within(rows, ["key"], ["time", "tie"]).scan(
        **{name: pair[0] for name, pair in pairs.items()}
    )
    assert collect_multiset(scanned.rows) == collect_multiset(
        rows.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_hot_key_is_split_across_partitions_when_all_times_tie(spark, hot_routes):
    skewed_df = spark.range(4_000).select(
        lit("hot").alias("key"), lit(0).alias("time"), "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = (
            ordered.order_within(skewed_df, ["key"], ["time", "id"])
            .scan(number=ordered.running_count())
            .rows
        )
        actual = collect_tuples(
            numbered_df.select("id", "number", spark_partition_id())
        )
    assert all(row_number == row_id + 1 for row_id, row_number, _ in actual)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1_500


def test_percentiles_are_exact(spark, hot_routes):
    values = sorted(random.Random(4).choices(range(-100, 100), k=333))
    counts_df = frame(
        spark,
        [("key", *pair) for pair in Counter(values).items()],
        "key string, value long, count long",
    )
    ranked_df = ordered.rank_values(counts_df, ["key"], ["value"], "count").rows
    percentiles = [1, 50, 95, 99, 100]
    actual = ranked_df.select(
        *[
            F.min(ordered.percentile_candidate("value", percentile))
            for percentile in percentiles
        ]
    ).first()
    assert list(actual) == [
        values[-(-len(values) * percentile // 100) - 1] for percentile in percentiles
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_aware_join_matches_native_join(spark, rows, hot_routes, how):
    lookup_df = frame(
        spark,
        [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)],
        "key string, found long",
    )
    assert collect_multiset(
        skew_aware_join(rows, lookup_df, ["key"], how)
    ) == collect_multiset(rows.join(lookup_df, ["key"], how))


def test_keys_below_row_threshold_are_not_hot(spark, hot_routes):
    keys_df = frame(
        spark, [("hot",)] * 30 + [(None,)] * 25 + [("cold",)] * 19, "key string"
    )
    _, hot_keys = find_hot_keys(keys_df, ["key"])
    assert collect_tuples(hot_keys.table) == [("hot", 0), (None, 1)]
    assert find_hot_keys(keys_df.where("key = 'cold'"), ["key"])[1] is None


def test_reading_hot_key_rows_skips_most_other_rows(spark, hot_routes):
    keys_df = frame(
        spark, [("hot",)] * 50 + [(f"k{i}",) for i in range(2000)], "key string"
    )
    materialized_df, hot_keys = find_hot_keys(keys_df, ["key"])
    assert collect_multiset(materialized_df) == collect_multiset(keys_df)
    assert collect_multiset(hot_keys.rows) == {("hot",): 50}
    assert hot_keys.lanes.count() < 150


def test_supports_struct_hot_key_with_timestamp_and_null_fields(spark, hot_routes):
    key_schema = "key struct<id: string, created: timestamp, machine: long>"
    hot_key = ("a", at(1), None)
    cold_key = ("a", at(2), 7)
    skewed_df = frame(spark, [(hot_key,)] * 30 + [(cold_key,)], key_schema)
    lookup_df = frame(spark, [(hot_key, 1)], f"{key_schema}, found long")
    assert find_hot_keys(skewed_df, ["key"])[1].rows.count() == 30
    assert collect_multiset(
        skew_aware_join(skewed_df, lookup_df, ["key"]).select("found")
    ) == {(1,): 30, (None,): 1}


def test_connected_components_with_single_and_distributed_merges(
    spark, monkeypatch, either_route
):
    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    chain = [(f"a{i}", f"a{i + 1}") for i in range(300)]
    star = [(f"b{i}", "b") for i in range(300)]
    ring = [(f"c{i}", f"c{(i + 1) % 40}") for i in range(40)]
    edges = [*chain, *star, *ring, ("d", "d")]
    random.Random(5).shuffle(edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    ):
        labels = collect_tuples(
            components.connected_components(
                frame(spark, edges, "node string, hub string")
            )
        )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in labels}) == 4
    assert all(node[0] == component[0] for node, component in labels)
