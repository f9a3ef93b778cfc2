"""Check that approximate queries stay within their documented error bounds."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ackledger.plans import estimates
from ackledger.reports import sketches
from tests.support import START_MS, run_sql_statement, collect_tuples


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture(scope="module")
def acks(folder) -> pd.DataFrame:
    return run_sql_statement("valid_acks", folder).to_pandas()


def test_distinct_requests(spark, folder, acks):
    actual = {
        day: counts
        for day, *counts in collect_tuples(
            estimates.distinct_requests_approx(spark, folder)
        )
    }
    ids_by_day = acks.groupby("arrival_date")["req_id"]
    assert actual == {
        day: [len(ids), pytest.approx(ids.nunique(), rel=0.03)]
        for day, ids in ids_by_day
    }


def test_high_cardinality_estimates_ignore_duplicates_and_order(spark):
    ids_df = spark.range(200_000).select(
        col("id").cast("string").alias("req_id"), lit(START_MS).alias("arrival_ms")
    )
    baseline = (
        sketches.daily_distinct_requests(ids_df.coalesce(1)).first().approx_requests
    )
    with_duplicates = (
        sketches.daily_distinct_requests(
            ids_df.union(ids_df.limit(5_000)).repartition(5)
        )
        .first()
        .approx_requests
    )
    assert baseline == with_duplicates == pytest.approx(200_000, rel=0.03)


def test_active_devices(spark, folder, acks):
    device_acks = acks.dropna(subset=["structure_id", "source_id"])
    devices_by_site_day = (
        device_acks.groupby(["structure_id", "arrival_date"])["source_id"]
        .agg(set)
        .to_dict()
    )

    def count_active_devices(site, day, window_days):
        return len(
            set().union(
                *[
                    devices_by_site_day.get((site, day - timedelta(days_ago)), ())
                    for days_ago in range(window_days)
                ]
            )
        )

    actual = {
        (site, day): counts
        for site, day, *counts in collect_tuples(
            estimates.active_devices_approx(spark, folder)
        )
    }
    assert actual == {
        key: pytest.approx(
            [count_active_devices(*key, 1), count_active_devices(*key, 7)], rel=0.03
        )
        for key in devices_by_site_day
    }


def test_latency_quantiles(spark, folder):
    request_latencies = (
        run_sql_statement("request_ack_latency", folder)
        .to_pandas()
        .dropna(subset=["latency_ms"])
    )
    actual = {
        trigger_type: stats
        for trigger_type, *stats in collect_tuples(
            estimates.latency_quantiles_approx(spark, folder)
        )
    }
    assert actual.keys() == set(request_latencies["trigger_type"])
    for trigger_type, latencies in request_latencies.groupby("trigger_type")[
        "latency_ms"
    ]:
        acked_count, *quantiles = actual[trigger_type]
        assert acked_count == len(latencies)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (latencies < estimate).sum() <= (
                probability + 0.001
            ) * acked_count + 1
            assert (latencies <= estimate).sum() >= (
                probability - 0.001
            ) * acked_count - 1


def test_heavy_hitters(spark, folder, acks):
    actual = {
        (name, value): count
        for name, value, count in collect_tuples(
            estimates.heavy_hitters_approx(spark, folder)
        )
    }
    exact = acks[["req_id", "source_id", "license_id"]].melt().value_counts().to_dict()
    assert actual.keys() >= {
        key for key, count in exact.items() if count >= len(acks) / 500
    }
    assert all(
        exact[key] >= len(acks) / 1000 >= abs(exact[key] - count)
        for key, count in actual.items()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        when(col("id") % 499 == 0, "heavy")
        .when(col("id") % 1009 == 1, "light")
        .otherwise(F.hex("id"))
    )
    actual = collect_tuples(
        sketches.heavy_hitters(
            spark.range(500_000, numPartitions=6).select(value.alias("name")), ["name"]
        )
    )
    assert actual == [("name", "heavy", pytest.approx(1_003, abs=200))]


def test_orphan_screen(spark, folder, acks, either_route):
    known_ids = run_sql_statement("requests", folder)["sync_id"].to_pylist()
    orphans = acks[~acks["req_id"].isin(known_ids)].groupby("req_id")["arrival_ts"]
    exact = {
        (req_id, len(times), times.min().to_pydatetime()) for req_id, times in orphans
    }
    actual = set(collect_tuples(estimates.orphan_screen_approx(spark, folder)))
    assert actual <= exact
    assert len(actual) >= 0.99 * len(exact) > 0


def test_trace_sample(spark, folder, acks):
    actual = collect_tuples(
        estimates.request_trace_sample(spark, folder).drop("arrival_ts")
    )
    sampled_ids = {req_id for req_id, *_ in actual}
    distinct_count = acks["req_id"].nunique()
    assert abs(len(sampled_ids) - distinct_count / 20) <= math.sqrt(distinct_count) + 1
    traces = acks.loc[
        acks["req_id"].isin(sampled_ids), ["req_id", "partition_id", "msg_offset"]
    ]
    assert sorted(actual) == sorted(set(traces.itertuples(index=False, name=None)))
