"""Queries that fit a model. Predictions cover the held-out last week and are returned with the actual values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from ackledger.models import anomalies, clusters, effects, requests, volume
from ackledger.operators.decode import validate
from ackledger.operators.positions import latest_arrival
from ackledger.operators.requests import filter_with_creation_time, with_duration
from ackledger.plans.common import ReconciliationInputs, resolve_output_folder
from ackledger.storage.scratch import stage

_CREATION_TIME_COLUMNS = ("sync_id", "machine_id", "trigger_type", "created_ms")


def latency_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose ack latency into per-machine and per-request-type factors to identify which are slow."""
    return effects.estimate_latency_effects(
        ReconciliationInputs(spark, data_dir).facts()
    )


def ack_miss_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts the probability of a new request getting no ack within two minutes."""
    inputs = ReconciliationInputs(spark, data_dir)
    labeled_df = stage(
        requests.with_missed(filter_with_creation_time(inputs.facts())).select(
            *_CREATION_TIME_COLUMNS, "missed"
        )
    )
    cutoff_ms = requests.last_week_start(latest_arrival(inputs.raw_acks))
    model_path = f"{resolve_output_folder(spark, output)}/miss_model"
    train_df, holdout_df = _split_by_time(labeled_df, cutoff_ms)
    requests.fit_miss_model(train_df, cutoff_ms).save(model_path)
    predictions_df = requests.predict_misses(
        effects.Effects.load(spark, model_path), holdout_df
    )
    return predictions_df.select("sync_id", "missed", "miss_probability")


def request_duration_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts a new request's duration from its machine and type."""
    completed_df = with_duration(
        ReconciliationInputs(spark, data_dir).requests().where(col("udt") >= col("cdt"))
    )
    completed_df = completed_df.withColumn("created_ms", unix_millis("cdt"))
    labeled_df = stage(completed_df.select(*_CREATION_TIME_COLUMNS, "duration_seconds"))
    cutoff_ms = requests.last_week_start(
        labeled_df.select(F.max("created_ms")).first()[0]
    )
    model_path = f"{resolve_output_folder(spark, output)}/duration_model"
    train_df, holdout_df = _split_by_time(labeled_df, cutoff_ms)
    requests.fit_duration_model(train_df).save(model_path)
    predictions_df = requests.predict_durations(
        effects.Effects.load(spark, model_path), holdout_df
    )
    return predictions_df.select("sync_id", "duration_seconds", "predicted_seconds")


def machine_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines into four groups by ack reliability, latency and duplicate rate."""
    return clusters.cluster_machines(
        clusters.compute_machine_features(ReconciliationInputs(spark, data_dir).facts())
    )


def ack_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly accepted ack volume, which is the write load on the log."""
    inputs = ReconciliationInputs(spark, data_dir)
    return volume.forecast_volume(
        inputs.accepted(), requests.last_week_start(latest_arrival(inputs.raw_acks))
    )


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device's daily traffic, resends, rejects and latency for anomalies against its own baseline."""
    inputs = ReconciliationInputs(spark, data_dir)
    return anomalies.score_anomalies(
        anomalies.aggregate_daily_device_metrics(
            validate(inputs.payloads), inputs.requests()
        )
    )


def _split_by_time(
    labeled_df: DataFrame, cutoff_ms: int
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("created_ms") < cutoff_ms
    return labeled_df.where(is_before_cutoff), labeled_df.where(~is_before_cutoff)
