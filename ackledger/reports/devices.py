"""Reports on devices, their sites and their licenses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    row_number,
    struct,
    substr,
    timestamp_millis,
    when,
)

from ackledger.functions.clocks import valid_timezone_or_null, utc_to_local_micros
from ackledger.functions.instants import DAY_MS, epoch_day_to_date, floor_div, utc_date
from ackledger.operators.components import connected_components
from ackledger.operators.decode import POSITION_COLUMNS, device_key
from ackledger.operators.dedup import accepted_acks
from ackledger.operators.ordered import (
    first_after,
    group_sum,
    last_before,
    order_within,
    running_count,
)
from ackledger.operators.skew import skew_aware_join
from ackledger.schemas import WINDOW_MS
from ackledger.storage.scratch import mark_stored, stage

# Node prefixes that prevent collisions between identical device and license ids in the graph.
_DEVICE_PREFIX = "device:"
_LICENSE_PREFIX = "license:"


def stage_with_device_key(records: DataFrame) -> DataFrame:
    """Stage validated records with their ``device_key``, which is also set for rejected records."""
    return stage(
        records.select(
            "req_id", "arrival_ms", *POSITION_COLUMNS, device_key().alias("device_key")
        )
    )


def daily_device_counts(
    records: DataFrame, accepted: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count ``records``, ``rejected`` and ``duplicates`` per UTC day and device key from `stage_with_device_key`.

    ``extra_aggs`` may reference any other columns of the accepted acks.
    """
    flagged = records.select(
        "device_key", "arrival_ms", isnull("req_id").alias("is_rejected")
    )
    return (
        flagged.unionByName(
            accepted.withColumn("arrival_ms", col("accepted_ms")),
            allowMissingColumns=True,
        )
        .where(col("device_key").isNotNull())
        .groupBy(utc_date(col("arrival_ms")).alias("arrival_date"), "device_key")
        .agg(
            count("is_rejected").alias("records"),
            count_if("is_rejected").alias("rejected"),
            (count_if(~col("is_rejected")) - count("accepted_ms")).alias("duplicates"),
            *extra_aggs,
        )
    )


def noisiest_devices(
    records: DataFrame, top_n: int = 10, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return each UTC day's ``top_n`` device keys by rejected plus duplicate count, given validated records."""
    records = stage_with_device_key(records)
    dropped_count = col("rejected") + col("duplicates")
    rank_window = Window.partitionBy("arrival_date").orderBy(
        dropped_count.desc(), "device_key"
    )
    return (
        daily_device_counts(records, accepted_acks(records, window_ms))
        .where(dropped_count > 0)
        .withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= top_n)
        .select(
            "arrival_date",
            "day_rank",
            "device_key",
            "records",
            "rejected",
            "duplicates",
        )
    )


def local_day_report(accepted: DataFrame, site_timezones: DataFrame) -> DataFrame:
    """Count accepted acks, requests and devices per site and local date, using UTC if the time zone is unknown."""
    sites = mark_stored(
        stage(site_timezones).select(
            "structure_id", valid_timezone_or_null("zone_id").alias("zone")
        )
    )
    local_micros = utc_to_local_micros(
        col("accepted_ms") * 1000, coalesce("zone", lit("UTC"))
    )
    return (
        skew_aware_join(
            accepted.where(col("structure_id").isNotNull()), sites, ["structure_id"]
        )
        .groupBy(
            "structure_id",
            epoch_day_to_date(floor_div(local_micros, DAY_MS * 1000)).alias(
                "local_date"
            ),
            col("zone").isNotNull().alias("zone_known"),
        )
        .agg(
            count("*").alias("accepted"),
            count_distinct("req_id").alias("requests"),
            count_distinct("source_id").alias("devices"),
        )
    )


def license_periods(acks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's license and expiry date. Reverting also starts a new period."""
    order_cols = ("arrival_ts", *POSITION_COLUMNS)
    licensed_acks = (
        _filter_licensed_acks(acks)
        .select("source_id", *order_cols, "license_id", "expiry_date")
        .distinct()
    )
    license_terms = struct("license_id", "expiry_date")
    periods = (
        order_within(licensed_acks, ["source_id"], order_cols)
        .scan(
            report_no=running_count(),
            reports=group_sum(lit(1)),
            terms_before=last_before(license_terms),
        )
        .where(~license_terms.eqNullSafe(col("terms_before")))
        .scan(
            period_no=running_count(),
            next=first_after(struct("report_no", "arrival_ts")),
        )
    )
    return periods.rows.select(
        "source_id",
        "period_no",
        "license_id",
        "expiry_date",
        col("arrival_ts").alias("valid_from"),
        col("next.arrival_ts").alias("valid_to"),
        (coalesce("next.report_no", col("reports") + 1) - col("report_no")).alias(
            "acks"
        ),
    )


def expired_license_use(accepted: DataFrame) -> DataFrame:
    """Summarize accepted acks sent after the expiry date in their own payload, per device and license."""
    expiry = when(
        col("expiry_date").rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"),
        col("expiry_date").try_cast("date"),
    )
    return (
        _filter_licensed_acks(accepted)
        .withColumn("days_over", datediff(utc_date(col("accepted_ms")), expiry))
        .where(col("days_over") > 0)
        .groupBy("source_id", "license_id")
        .agg(
            count("*").alias("acks"),
            timestamp_millis(F.min("accepted_ms")).alias("first_ts"),
            timestamp_millis(F.max("accepted_ms")).alias("last_ts"),
            F.max("days_over").alias("max_days_over"),
        )
    )


def license_sharing_groups(acks: DataFrame) -> DataFrame:
    """Group devices into connected components linked by shared or transferred licenses."""
    pairs = _filter_licensed_acks(acks).select("source_id", "license_id").distinct()
    edges = pairs.select(
        concat(lit(_DEVICE_PREFIX), "source_id").alias("node"),
        concat(lit(_LICENSE_PREFIX), "license_id").alias("hub"),
    )
    members = stage(connected_components(edges))
    is_device = col("node").startswith(_DEVICE_PREFIX)
    source_id = substr("node", lit(len(_DEVICE_PREFIX) + 1))
    # Use the smallest device id as the group id so that it does not depend on how the graph was partitioned.
    groups = members.groupBy("component").agg(
        F.min(when(is_device, source_id)).alias("group_id"),
        count_if(is_device).alias("group_devices"),
        count_if(~is_device).alias("group_licenses"),
    )
    return (
        skew_aware_join(members, groups, ["component"], "inner")
        .where(is_device)
        .select(
            source_id.alias("source_id"), "group_id", "group_devices", "group_licenses"
        )
    )


def _filter_licensed_acks(acks: DataFrame) -> DataFrame:
    return acks.where(col("source_id").isNotNull() & col("license_id").isNotNull())
