"""Validate models against an exact solution or on held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from ackledger.functions.instants import DAY_MS, HOUR_MS
from ackledger.models import anomalies, clusters, requests, volume
from ackledger.models.effects import Effects, fit_effects
from ackledger.operators.decode import validate
from ackledger.operators.requests import deduplicate_requests
from ackledger.plans import predictions
from ackledger.schemas import RAW_ACKS, SYNC_LOG
from tests.support import (
    at,
    frame,
    log_row,
    ack_record,
    run_sql_statement,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def fit_dense_ridge(
    pdf: pd.DataFrame, target: pd.Series, penalty: float
) -> dict[tuple, float]:
    indicators = {
        kind: pd.get_dummies(pdf[key])
        for kind, key in (("machine", "machine_id"), ("type", "trigger_type"))
    }
    design = pd.concat(indicators, axis=1).astype(float)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(design.shape[1]),
        design.T @ (target - target.mean()),
    )
    return dict(zip(design.columns, effects))


def create_unseen_request(spark):
    return frame(spark, [(123_456_789, 99)], "machine_id long, trigger_type int")


def test_latency_effects_match_closed_form_ridge_solution(spark, folder):
    latency_pdf = (
        run_sql_statement("request_ack_latency", folder)
        .to_pandas()
        .query("latency_ms > 0")
    )
    actual = {
        (kind, member): np.log(factor)
        for kind, member, _, factor in collect_tuples(
            predictions.latency_effects(spark, folder)
        )
    }
    assert actual == pytest.approx(
        fit_dense_ridge(latency_pdf, np.log(latency_pdf["latency_ms"]), 10), abs=1e-9
    )


def test_effects_match_ridge_solution_when_types_require_multiple_passes(spark):
    rng = random.Random(7)
    rows = [
        (machine, kind, machine % 3 + kind % 5 + rng.random())
        for machine in range(20)
        for kind in range(20)
    ]
    rows += rng.sample(rows, 40)
    pdf = pd.DataFrame(rows, columns=["machine_id", "trigger_type", "value"])
    model = fit_effects(
        frame(spark, rows, "machine_id long, trigger_type int, value double"),
        col("value"),
        2.0,
    )
    actual = {
        (kind, member): effect
        for kind, member, _, effect in collect_tuples(model.table)
        if kind != "level"
    }
    assert actual == pytest.approx(fit_dense_ridge(pdf, pdf["value"], 2.0), abs=1e-8)


def test_miss_model_beats_base_rate_and_predicts_after_reload(spark, folder, tmp_path):
    holdout_pdf = predictions.ack_miss_model(spark, folder, str(tmp_path)).toPandas()
    latency_pdf = (
        run_sql_statement("request_ack_latency", folder)
        .to_pandas()
        .dropna(subset=["created_ts"])
    )
    base_rate = (
        1
        - (
            latency_pdf.loc[
                ~latency_pdf["sync_id"].isin(holdout_pdf["sync_id"]), "latency_ms"
            ]
            < 120_000
        ).mean()
    )

    def log_loss(probability):
        return -np.log(
            np.where(holdout_pdf["missed"], probability, 1 - probability)
        ).mean()

    assert len(holdout_pdf) > 1_000
    assert log_loss(holdout_pdf["miss_probability"]) < 0.9 * log_loss(base_rate)
    scored_df = requests.predict_misses(
        Effects.load(spark, f"{tmp_path}/miss_model"), create_unseen_request(spark)
    )
    assert scored_df.first().miss_probability == pytest.approx(base_rate, abs=0.05)


def test_duration_model_beats_median_baseline_and_predicts_after_reload(
    spark, folder, tmp_path
):
    holdout_pdf = predictions.request_duration_model(
        spark, folder, str(tmp_path)
    ).toPandas()
    completed_pdf = (
        run_sql_statement("requests", folder).to_pandas().query("udt >= cdt")
    )
    median = completed_pdf.loc[
        ~completed_pdf["sync_id"].isin(holdout_pdf["sync_id"]), "elapsed"
    ].median()

    def mean_absolute_log_error(predicted_seconds):
        return np.abs(
            np.log1p(predicted_seconds) - np.log1p(holdout_pdf["duration_seconds"])
        ).mean()

    assert len(holdout_pdf) > 1_000
    assert mean_absolute_log_error(
        holdout_pdf["predicted_seconds"]
    ) < 0.75 * mean_absolute_log_error(median)
    scored_df = requests.predict_durations(
        Effects.load(spark, f"{tmp_path}/duration_model"), create_unseen_request(spark)
    )
    assert median / 2 < scored_df.first().predicted_seconds < median * 2


def test_clusters_are_compact_and_assign_machines_to_nearest_centroid(spark, folder):
    machines_pdf = predictions.machine_behavior_clusters(spark, folder).toPandas()
    features = machines_pdf[list(clusters.FEATURE_COLUMNS)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(machines_pdf["cluster_no"]).mean().to_numpy()
    distances = ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (distances.argmin(axis=1) == machines_pdf["cluster_no"]).mean() >= 0.97
    assert (
        distances[machines_pdf.index, machines_pdf["cluster_no"]].sum()
        <= 0.5 * (standardized**2).to_numpy().sum()
    )


def test_fewer_machines_than_clusters(spark):
    features_df = frame(
        spark,
        [(1, 0.1, 2.0, 0.0)],
        "machine_id long, answer_rate double, log_latency double, log_acks double",
    )
    assert collect_tuples(clusters.cluster_machines(features_df)) == [
        (1, 0.1, 2.0, 0.0, 0)
    ]


def test_volume_forecast_beats_mean_baseline(spark, folder):
    holdout_pdf = predictions.ack_volume_forecast(spark, folder).toArrow().to_pandas()
    hours = (
        run_sql_statement("ack_dedup", folder).to_pandas()["accepted_ts"].dt.floor("h")
    )
    hourly_counts = hours.value_counts().sort_index().asfreq("h", fill_value=0)
    mean = hourly_counts[hourly_counts.index < holdout_pdf["hour_ts"].min()].mean()
    assert len(holdout_pdf) == 168
    assert list(holdout_pdf["accepted"]) == [
        hourly_counts.get(hour, 0) for hour in holdout_pdf["hour_ts"]
    ]
    assert (holdout_pdf["forecast"] - holdout_pdf["accepted"]).abs().mean() < 0.7 * (
        mean - holdout_pdf["accepted"]
    ).abs().mean()


def test_holdout_week_does_not_leak_into_forecast(spark):
    history = [(hour * HOUR_MS,) for hour in range(48)]
    accepted_df = frame(spark, history + [(2 * DAY_MS,)] * 500, "accepted_ms long")
    assert set(
        collect_tuples(volume.forecast_volume(accepted_df, 2 * DAY_MS).drop("hour_ts"))
    ) == {(500, 1.0), (0, 1.0)}


def test_injected_anomalies_get_highest_scores(spark):
    injected = {
        ("d1", 3): "resends",
        ("d2", 5): "rejects",
        ("d3", 7): "latency",
        ("d4", 9): "traffic",
    }
    acks, log_rows = [], []
    for device in (f"d{i}" for i in range(20)):
        for day in range(12):
            signal = injected.get((device, day))
            for i in range(0 if signal == "traffic" else 10):
                req_id = f"{device}-{day}-{i}"
                created = day * 86_400 + i
                log_rows.append(log_row(req_id, created, created + 1))
                ack = (device, created + (900 if signal == "latency" else 1), req_id)
                acks += [ack] * (2 if signal == "resends" else 1) + [
                    (device, created, None)
                ] * (signal == "rejects")
    raw_acks = [
        (device.encode(), *ack_record(offset, *rest)[1:])
        for offset, (device, *rest) in enumerate(acks)
    ]
    daily_metrics_df = anomalies.aggregate_daily_device_metrics(
        validate(frame(spark, raw_acks, RAW_ACKS)),
        deduplicate_requests(frame(spark, log_rows, SYNC_LOG)),
    )
    scores = collect_tuples(
        anomalies.score_anomalies(daily_metrics_df)
        .orderBy(desc("score"))
        .select("device_key", "arrival_date", "main_signal")
    )
    assert len(scores) == 20 * 12
    assert set(scores[:4]) == {
        (device, at(day * 86_400).date(), signal)
        for (device, day), signal in injected.items()
    }


def test_sample_data_yields_one_finite_score_per_device_and_day(spark, folder):
    scores_pdf = predictions.device_anomaly_scores(spark, folder).toPandas()
    assert (
        len(scores_pdf) > 0
        and not scores_pdf.duplicated(["device_key", "arrival_date"]).any()
    )
    assert np.isfinite(scores_pdf["score"]).all()
