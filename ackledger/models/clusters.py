"""K-means clustering of machines by answer rate, latency and acks per request."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
)

from ackledger.operators.requests import filter_with_creation_time
from ackledger.storage.scratch import stage

FEATURE_COLUMNS = ("answer_rate", "log_latency", "log_acks")

# Treat a feature as constant if its standard deviation is only floating-point noise.
_MIN_STDDEV = 1e-12


def compute_machine_features(facts: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each machine that answered at least one request."""
    is_answered = col("is_answered")
    return (
        filter_with_creation_time(facts)
        .groupBy("machine_id")
        .agg(
            avg(is_answered.cast("double")).alias("answer_rate"),
            avg(when(is_answered, log1p(greatest("latency_ms", lit(0))))).alias(
                "log_latency"
            ),
            avg(when(is_answered, ln("acks"))).alias("log_acks"),
        )
        .where(col("answer_rate") > 0)
    )


def cluster_machines(
    features: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add ``cluster_no`` using k-means on standardized features, keeping the lowest-cost model of the seeded runs."""
    features = stage(features)
    stats = features.select(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled_columns = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_columns:
        return features.withColumn("cluster_no", lit(0))
    assembled = features.withColumn("features", array_to_vector(array(*scaled_columns)))
    k_means = KMeans(k=num_clusters, maxIter=100, tol=0.01, predictionCol="cluster_no")
    models = [k_means.setSeed(seed).fit(assembled) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled)
        .drop("features")
    )
