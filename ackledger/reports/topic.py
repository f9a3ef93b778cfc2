"""Topic health reports: completeness, ordering, lag, schema drift and volume after deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_entries,
    map_keys,
    max_by,
    octet_length,
    reverse,
    sequence,
    size,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from ackledger.functions import payloads
from ackledger.functions.instants import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    utc_date,
)
from ackledger.operators.decode import (
    MALFORMED,
    MISSING_REQ_ID,
    POSITION_COLUMNS,
    valid_records,
)
from ackledger.operators.dedup import accepted_acks, count_windows
from ackledger.operators.ordered import (
    last_before,
    order_within,
    rank_values,
    percentile_candidate,
    running_count,
    running_max,
    running_min,
)
from ackledger.operators.positions import latest_commits
from ackledger.operators.requests import OUTCOMES, with_outcome
from ackledger.schemas import LOCK_TYPE, WINDOW_MS
from ackledger.storage.scratch import stage

SWEPT_WINDOWS_MS = (
    10 * SECOND_MS,
    MINUTE_MS,
    2 * MINUTE_MS,
    5 * MINUTE_MS,
    HOUR_MS,
    6 * HOUR_MS,
)


def daily_funnel(
    records: DataFrame,
    requests: DataFrame,
    window_ms: int = WINDOW_MS,
    lock_type: int = LOCK_TYPE,
) -> DataFrame:
    """Break down each UTC day's validated records into rejects, duplicates and accepted acks by outcome."""
    records = stage(
        records.select("req_id", "arrival_ms", *POSITION_COLUMNS, "reject_reason")
    )
    outcomes = with_outcome(accepted_acks(records, window_ms), requests, lock_type)
    records_and_outcomes = records.select("arrival_ms", "reject_reason").unionByName(
        outcomes.select(col("accepted_ms").alias("arrival_ms"), "outcome"),
        allowMissingColumns=True,
    )
    record_count = count("*") - count("outcome")
    return records_and_outcomes.groupBy(
        utc_date(col("arrival_ms")).alias("arrival_date")
    ).agg(
        record_count.alias("records"),
        *[
            count_if(col("reject_reason") == reason).alias(reason)
            for reason in (MALFORMED, MISSING_REQ_ID)
        ],
        (record_count - count("reject_reason") - count("outcome")).alias("duplicates"),
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES],
    )


def window_sweep(
    acks: DataFrame, window_lengths_ms: Sequence[int] = SWEPT_WINDOWS_MS
) -> DataFrame:
    """Compare deduplication window lengths by how many acks each would accept. All lengths share one shuffle."""
    zero_rows = acks.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(window_lengths_ms))).alias("window_ms"),
        lit(0).alias("acks"),
        lit(0).alias("accepted"),
    )
    return (
        count_windows(acks, window_lengths_ms)
        .drop("req_id")
        .unionByName(zero_rows)
        .groupBy(col("window_ms").alias("ttl_ms"))
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum(col("acks") - col("accepted")).alias("duplicates"),
            count_if(col("accepted") > 1).alias("reaccepted_ids"),
            F.max("accepted").alias("max_accepted"),
        )
    )


def open_window_peaks(accepted: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return the peak number of open deduplication windows per UTC hour, which is the streaming state size.

    Each window is replicated to every hour it overlaps, so hours are independent, and each running
    total covers at most one row per millisecond.
    """
    start_ms = col("accepted_ms")
    end_ms = col("accepted_ms") + window_ms
    hour_start = col("hour") * HOUR_MS

    def build_delta(at_ms: Column, change: int, is_new: Column) -> Column:
        return struct(
            at_ms.alias("at_ms"), lit(change).alias("change"), is_new.alias("is_new")
        )

    deltas = array(
        build_delta(greatest(start_ms, hour_start), 1, start_ms >= hour_start),
        build_delta(end_ms, -1, lit(False)),
    )
    open_counts = (
        accepted.withColumn(
            "hour",
            explode(
                sequence(floor_div(start_ms, HOUR_MS), floor_div(end_ms - 1, HOUR_MS))
            ),
        )
        .select("hour", inline(deltas))
        .where(col("at_ms") < hour_start + HOUR_MS)
        .groupBy("hour", "at_ms")
        .agg(F.sum("change").alias("change"), count_if("is_new").alias("accepted"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy("hour").orderBy("at_ms"))
        )
    )
    return (
        open_counts.where(col("accepted") > 0)
        .groupBy("hour")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.max("open").alias("peak_open"),
            timestamp_millis(max_by("at_ms", struct("open", -col("at_ms")))).alias(
                "peak_ts"
            ),
        )
        .select(
            timestamp_millis(hour_start).alias("hour_ts"),
            "accepted",
            "peak_open",
            "peak_ts",
        )
    )


def offset_gaps(raw: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the arrival times before and after each gap."""
    with_previous = order_within(
        _deduplicate_records(raw), ["partition_id"], ["msg_offset"]
    ).scan(
        below=last_before(col("msg_offset")), before_ts=last_before(col("arrival_ts"))
    )
    gap_size = col("msg_offset") - col("below") - 1
    return with_previous.rows.where(gap_size > 0).select(
        "partition_id",
        (col("below") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        gap_size.alias("missing"),
        "before_ts",
        col("arrival_ts").alias("after_ts"),
    )


def lateness_profile(raw: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Measure lateness per partition against the maximum arrival time at lower offsets, to size the watermark delay."""
    arrival_ms = unix_millis("arrival_ts")
    scanned = order_within(
        _deduplicate_records(raw), ["partition_id"], ["msg_offset"]
    ).scan(newest_ms=running_max(arrival_ms))
    counts = scanned.rows.groupBy(
        "partition_id", (col("newest_ms") - arrival_ms).alias("late_ms")
    ).count()

    def count_late_records(min_late_ms: int) -> Column:
        return F.sum(when(col("late_ms") >= min_late_ms, col("count")).otherwise(0))

    return (
        rank_values(counts, ["partition_id"], ["late_ms"], "count")
        .rows.groupBy("partition_id")
        .agg(
            count_late_records(0).alias("records"),
            count_late_records(1).alias("late"),
            count_late_records(window_ms).alias("late_beyond_window"),
            F.min(percentile_candidate("late_ms", 99)).alias("p99_late_ms"),
            F.max("late_ms").alias("max_late_ms"),
        )
    )


def consumer_lag(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the backlog each consumer group would read from each partition if it restarted now.

    A group with no commit, or with a commit outside the retained offsets, reads ``from_earliest``.
    Commits are interleaved with records by descending offset, so one scan handles any number of groups.
    """
    is_commit = col("group_id").isNotNull()
    commit_markers = latest_commits(commits).withColumnRenamed(
        "next_offset", "msg_offset"
    )
    combined = _deduplicate_records(raw).unionByName(
        commit_markers, allowMissingColumns=True
    )
    combined = stage(
        combined.withColumns({"age": bitwise_not("msg_offset"), "is_commit": is_commit})
    )
    scanned = order_within(combined, ["partition_id"], ["age", "is_commit"]).scan(
        ahead=running_count(~is_commit), oldest_ahead_ts=running_min(col("arrival_ts"))
    )
    commit_lag = scanned.rows.where(is_commit).select(
        "group_id",
        "partition_id",
        col("msg_offset").alias("next_offset"),
        "ahead",
        "oldest_ahead_ts",
    )
    partition_stats = (
        combined.where(~is_commit)
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("lowest"),
            F.max("msg_offset").alias("highest"),
            count("*").alias("records"),
            F.min("arrival_ts").alias("oldest_ts"),
        )
    )
    group_ids = commits.select(collect_set("group_id")).scalar()
    has_valid_commit = coalesce(
        col("next_offset").between(col("lowest"), col("highest") + 1), lit(False)
    )
    return (
        partition_stats.withColumn("groups", group_ids)
        .withColumn("group_id", explode("groups"))
        .join(commit_lag, ["group_id", "partition_id"], "left")
        .select(
            "group_id",
            "partition_id",
            "next_offset",
            (~has_valid_commit).alias("from_earliest"),
            when(has_valid_commit, col("ahead"))
            .otherwise(col("records"))
            .alias("unread"),
            when(has_valid_commit, col("oldest_ahead_ts"))
            .otherwise(col("oldest_ts"))
            .alias("oldest_unread_ts"),
        )
    )


def profile_payload_fields(raw: DataFrame) -> DataFrame:
    """Profile the top-level fields of valid acks: JSON type, first and last seen, and whether the decoder knows them.

    Payloads are grouped by structure (``outline``) first, so only the few distinct structures are parsed.
    """
    outlines = (
        valid_records(raw)
        .groupBy(payloads.outline(col("payload").cast("string")).alias("outline"))
        .agg(
            count("*").alias("acks"),
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
        )
    )

    def keep_last_per_key(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)
        last_entries = F.filter(
            entries,
            lambda entry, i: array_position(reverse(keys), entry.key) == size(keys) - i,
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            last_entries
        )

    field_entries = payloads.evaluate_once(
        payloads.parse_json_fields(col("outline")), keep_last_per_key
    )
    return (
        outlines.select("acks", "first", "last", inline(field_entries))
        .groupBy(
            col("key").alias("field_name"),
            payloads.json_type(col("value")).alias("json_type"),
        )
        .agg(
            F.sum("acks").alias("acks"),
            F.min("first").alias("first_seen_ts"),
            F.max("last").alias("last_seen_ts"),
        )
        .withColumn("known", col("field_name").isin(*payloads.KNOWN_FIELD_NAMES))
    )


def archive_inventory(archive: DataFrame) -> DataFrame:
    """Summarize an archive's record count, offset range and payload bytes per partition and ``arrival_date``."""
    return archive.groupBy("partition_id", "arrival_date").agg(
        count("*").alias("records"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )


def _deduplicate_records(raw: DataFrame) -> DataFrame:
    return raw.select(*POSITION_COLUMNS, "arrival_ts").distinct()
