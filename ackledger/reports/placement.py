"""Device-to-machine mapping, used to infer the machine id of requests logged without one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct

from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.skew import skew_aware_join


def first_acks_per_device(acks: DataFrame) -> DataFrame:
    """Return the arrival time, partition and offset of the ``first`` ack for each ``sync_id`` and ``source_id``."""
    by_device = acks.where(col("source_id").isNotNull()).groupBy(
        col("req_id").alias("sync_id"), "source_id"
    )
    return by_device.agg(F.min(struct("arrival_ms", *POSITION_COLUMNS)).alias("first"))


def device_machines(first_acks: DataFrame, requests: DataFrame) -> DataFrame:
    """Map each device to its most frequent ``machine_id``, with that machine's ``votes`` and total ``device_votes``.

    Each request a device acknowledged counts as one vote for its logged machine, and ties go to the lowest id.
    A device without votes gets a null ``machine_id``.
    """
    acked_requests = skew_aware_join(
        first_acks.drop("first"), requests.select("sync_id", "machine_id"), ["sync_id"]
    )
    vote_counts = acked_requests.groupBy("source_id", "machine_id").agg(
        count("machine_id").alias("votes")
    )
    return vote_counts.groupBy("source_id").agg(
        min_by("machine_id", struct(-col("votes"), "machine_id")).alias("machine_id"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("device_votes"),
    )


def infer_missing_machines(
    requests: DataFrame, first_acks: DataFrame, device_mapping: DataFrame
) -> DataFrame:
    """Join each request with a null ``machine_id`` to the `device_machines` row of the first device that acked it."""
    first_device = first_acks.groupBy("sync_id").agg(
        min_by("source_id", "first").alias("source_id")
    )
    without_machine = requests.where(isnull("machine_id")).select(
        "sync_id", "trigger_type"
    )
    with_device = without_machine.join(first_device, "sync_id", "left")
    inferred = skew_aware_join(with_device, device_mapping, ["source_id"]).fillna(
        0, ["trigger_type", "votes", "device_votes"]
    )
    return inferred.select("sync_id", "trigger_type", *device_mapping.columns)
