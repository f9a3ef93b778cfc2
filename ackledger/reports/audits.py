"""Consistency checks across the acks, the sync log and the machines table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    trim,
    unix_millis,
    when,
)

from ackledger.functions.instants import as_timestamp
from ackledger.operators.requests import join_requests
from ackledger.operators.skew import skew_aware_join
from ackledger.schemas import ACKNOWLEDGED
from ackledger.storage.scratch import mark_stored, stage


def orphan_near_matches(acks: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Find acked ids that match the sync log only after trimming and lowercasing.

    These suggest firmware that corrupts ids. ``candidates`` counts the matching log ids, ``sync_id`` is the
    smallest of them, and ``difference`` says whether it differs in padding, case or both.
    """
    acked_ids = acks.groupBy("req_id").agg(
        count("*").alias("acks"), F.min("arrival_ms").alias("first_seen_ms")
    )
    logged_ids = (
        sync_log.select(col("sync_id").alias("req_id"))
        .where(col("req_id").isNotNull())
        .distinct()
    )
    candidates = logged_ids.groupBy(_normalize_id("req_id")).agg(
        F.min("req_id").alias("sync_id"), count("*").alias("candidates")
    )
    orphans = acked_ids.join(logged_ids, "req_id", "left_anti").select(
        "*", _normalize_id("req_id")
    )
    difference = (
        when(trim("req_id") == trim("sync_id"), "padding")
        .when(lower("req_id") == lower("sync_id"), "case")
        .otherwise("padding_and_case")
    )
    return orphans.join(candidates, "loose_id").select(
        "req_id",
        "sync_id",
        "candidates",
        difference.alias("difference"),
        "acks",
        as_timestamp("first_seen"),
    )


def unbacked_acknowledgements(
    acks: DataFrame, sync_log: DataFrame, span_ms: tuple[int, int] | None
) -> DataFrame:
    """Find ids marked as acknowledged in the sync log that have no matching valid ack.

    Only ids first created within ``span_ms`` are returned, since older acks may no longer be retained.
    """
    acked_ids = acks.select(col("req_id").alias("sync_id")).distinct()
    in_span = unix_millis("created_ts").between(*span_ms) if span_ms else lit(False)
    return (
        sync_log.where(col("sync_id").isNotNull())
        .groupBy("sync_id")
        .agg(
            F.min("cdt").alias("created_ts"),
            count_if(col("status") == ACKNOWLEDGED).alias("acknowledged_rows"),
        )
        .where((col("acknowledged_rows") > 0) & in_span)
        .join(acked_ids, "sync_id", "left_anti")
    )


def site_mismatches(
    accepted: DataFrame, requests: DataFrame, machines: DataFrame
) -> DataFrame:
    """Find machines whose registered site is null or differs from the site reported in their acks."""
    acks_with_site = accepted.where(col("structure_id").isNotNull())
    reported = (
        join_requests(acks_with_site, requests)
        .groupBy("machine_id", col("structure_id").alias("reported_site"))
        .agg(
            count("*").alias("acks"),
            F.min("accepted_ms").alias("first_ms"),
            F.max("accepted_ms").alias("last_ms"),
        )
    )
    registered = mark_stored(
        stage(machines).select(
            "machine_id", col("structure_id").alias("registered_site")
        )
    )
    return (
        skew_aware_join(reported, registered, ["machine_id"], "inner")
        .where(~col("reported_site").eqNullSafe(col("registered_site")))
        .select(
            "machine_id",
            "registered_site",
            "reported_site",
            "acks",
            as_timestamp("first"),
            as_timestamp("last"),
        )
    )


def _normalize_id(col_name: str) -> Column:
    return lower(trim(col_name)).alias("loose_id")
