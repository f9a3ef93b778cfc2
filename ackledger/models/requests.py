"""Predict a new request's duration and its probability of a late or missing ack from its machine and type."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    least,
    lit,
    ln,
    log1p,
    when,
)

from ackledger.functions.instants import DAY_MS
from ackledger.models.effects import Effects, fit_effects
from ackledger.schemas import WINDOW_MS
from ackledger.storage.scratch import stage

# Machines stop responding and later recover, so a request's weight in its machine's miss rate halves every week.
_HALF_LIFE_MS = 7 * DAY_MS

# Prior strengths: the number of requests at which an estimate is shrunk halfway toward the global mean.
_MACHINE_MISS_PRIOR = 4.0
_TYPE_MISS_PRIOR = 20.0
_DURATION_PRIOR = 2.0

# Keeps probabilities strictly between 0 and 1 in floating point.
_MAX_LOG_ODDS = 30.0


def last_week_start(latest_ms: int | None) -> int:
    """Return the start of the model evaluation period: the seven UTC days ending with the day of ``latest_ms``."""
    return ((latest_ms or 0) // DAY_MS - 6) * DAY_MS


def with_missed(facts: DataFrame, timeout_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``missed``: whether a request received no ack within ``timeout_ms`` of its creation."""
    return facts.withColumn(
        "missed", coalesce(col("latency_ms") >= timeout_ms, lit(True))
    )


def fit_miss_model(requests: DataFrame, now_ms: int) -> Effects:
    """Fit the log odds of ``missed`` per machine and type, each shrunk toward the overall rate."""
    weight = F.pow(0.5, (now_ms - col("created_ms")) / _HALF_LIFE_MS)
    measures = {
        "requests": lit(1),
        "weight": weight,
        "misses": when(col("missed"), weight).otherwise(0.0),
    }
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    pair_stats = stage(requests.groupBy("machine_id", "trigger_type").agg(*sum_exprs))
    overall_rate = (
        pair_stats.select((F.sum("misses") + 0.5) / (F.sum("weight") + 1)).first()[0]
        or 0.5
    )
    intercept = math.log(overall_rate / (1 - overall_rate))

    def estimate_effects_by(key: str, prior: float) -> DataFrame:
        rate = (F.sum("misses") + prior * overall_rate) / (F.sum("weight") + prior)
        effect = ln(rate / (1 - rate)) - intercept
        return pair_stats.groupBy(key).agg(
            F.sum("requests").alias("requests"), effect.alias("effect")
        )

    machines = estimate_effects_by("machine_id", _MACHINE_MISS_PRIOR)
    return Effects.of(
        intercept, machines, estimate_effects_by("trigger_type", _TYPE_MISS_PRIOR)
    )


def predict_misses(model: Effects, requests: DataFrame) -> DataFrame:
    """Add ``miss_probability`` using a model from `fit_miss_model`."""
    log_odds = _clamp(col("score"), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    return (
        model.with_score(requests)
        .withColumn("miss_probability", 1 / (1 + exp(-log_odds)))
        .drop("score")
    )


def fit_duration_model(requests: DataFrame) -> Effects:
    """Fit ``duration_seconds`` on a log scale, where the effects are additive and outliers have little influence."""
    return fit_effects(requests, log1p("duration_seconds"), _DURATION_PRIOR)


def predict_durations(model: Effects, requests: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` using a model from `fit_duration_model`."""
    seconds = greatest(expm1("score"), lit(0.0))
    return (
        model.with_score(requests)
        .withColumn("predicted_seconds", seconds)
        .drop("score")
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
