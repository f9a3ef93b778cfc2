"""Request acknowledgement reports. Most take the output of `request_facts` as input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from ackledger.functions.durations import duration_seconds
from ackledger.functions.instants import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    WEEK_HOURS,
    as_timestamp,
    ceil_div,
    floor_div,
    utc_date,
)
from ackledger.operators.dedup import to_ack_events, event_order
from ackledger.operators.ordered import (
    last_before,
    order_within,
    rank_values,
    percentile_candidate,
    running_count,
)
from ackledger.operators.requests import (
    REQUEST_COLUMNS,
    filter_with_creation_time,
    has_both_timestamps,
    join_requests,
    fill_null_integers,
)
from ackledger.operators.skew import skew_aware_join
from ackledger.schemas import ACKNOWLEDGED, LOCK_TYPE, WINDOW_MS
from ackledger.storage.scratch import mark_stored, stage

_CREATION_ORDER = ("created_ms", "sync_id")


def overdue_requests(
    facts: DataFrame, log: DataFrame, now_ms: int | None, timeout_ms: int = WINDOW_MS
) -> DataFrame:
    """Return requests that have waited at least ``timeout_ms`` for an ack and are not logged as acknowledged.

    A request is ``superseded`` if its machine has answered a later request of the same type, in which
    case resending it may be unsafe.
    """
    join_keys = ["machine_id", "trigger_type"]
    facts = stage(
        filter_with_creation_time(facts).select(
            "sync_id", *join_keys, "created_ms", "is_answered"
        )
    )
    latest_answered = (
        facts.where("is_answered")
        .groupBy(*join_keys)
        .agg(F.max("created_ms").alias("newest_answered_ms"))
    )
    age_ms = lit(now_ms).cast("long") - col("created_ms")
    overdue = mark_stored(facts.where(~col("is_answered") & (age_ms >= timeout_ms)))
    acknowledged_ids = (
        log.where(col("status") == ACKNOWLEDGED).select("sync_id").distinct()
    )
    return (
        skew_aware_join(overdue, latest_answered, join_keys)
        .join(acknowledged_ids, "sync_id", "left_anti")
        .select(
            "sync_id",
            *join_keys,
            as_timestamp("created"),
            floor_div(age_ms, SECOND_MS).alias("age_seconds"),
            coalesce(col("newest_answered_ms") > col("created_ms"), lit(False)).alias(
                "superseded"
            ),
        )
    )


def service_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate answer counts, exact latency percentiles and mean duration by (day, type), day, type and overall."""
    date_col = "request_date"
    type_col = "trigger_type"
    seconds = when(col("is_answered"), duration_seconds())
    counts = (
        filter_with_creation_time(facts)
        .select(
            utc_date(col("created_ms")).alias(date_col),
            type_col,
            "latency_ms",
            "is_answered",
            seconds.alias("seconds"),
        )
        .groupingSets(
            [
                [*keys, "latency_ms"]
                for keys in ([date_col, type_col], [date_col], [type_col], [])
            ],
            date_col,
            type_col,
            "latency_ms",
        )
        .agg(
            count("*").alias("requests"),
            count_if("is_answered").alias("answered"),
            count("seconds").alias("timed"),
            F.sum("seconds").alias("seconds"),
        )
    )
    # Emit the grand total row even when there are no requests.
    zero_row = facts.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS requests", "0 AS answered"
    )
    ranked = rank_values(
        counts.unionByName(zero_row, allowMissingColumns=True),
        [date_col, type_col],
        ["latency_ms"],
        "answered",
    )
    grain = concat_ws(
        "_",
        when(col(date_col).isNotNull(), "day"),
        when(col(type_col).isNotNull(), "type"),
    )
    return (
        ranked.rows.groupBy(date_col, type_col)
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("answered").alias("answered"),
            F.min(percentile_candidate("latency_ms", 50)).alias("p50_ms"),
            F.min(percentile_candidate("latency_ms", 95)).alias("p95_ms"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration_seconds"),
        )
        .select(when(grain == "", "all").otherwise(grain).alias("grain"), "*")
    )


def hourly_backlog(
    facts: DataFrame, span_ms: tuple[int, int] | None, lock_type: int = LOCK_TYPE
) -> DataFrame:
    """Count the requests, locks and machines waiting for an ack at each UTC hour boundary in the span.

    Each wait interval emits +1 at its start and -1 at its end, so the cost does not depend on
    its length. Both window functions run over hourly aggregates, never over individual requests.
    """
    start_hour, stop_hour = (
        (-(-span_ms[0] // HOUR_MS), span_ms[1] // HOUR_MS + 1) if span_ms else (0, 0)
    )
    intervals = (
        filter_with_creation_time(facts)
        .select(
            "machine_id",
            "trigger_type",
            greatest(ceil_div(col("created_ms"), HOUR_MS), lit(start_hour)).alias(
                "since"
            ),
            least(ceil_div(col("first_ack_ms"), HOUR_MS), lit(stop_hour)).alias(
                "until"
            ),
        )
        .where(col("since") < col("until"))
        .groupBy("machine_id", "since", "until")
        .agg(
            count("*").alias("requests"),
            count_if(col("trigger_type") == lock_type).alias("locks"),
        )
    )
    preceding_window = (
        Window.partitionBy("machine_id")
        .orderBy("since", "until")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Avoid double-counting a machine: count only the part of an interval not covered by its earlier intervals.
    intervals = intervals.withColumn(
        "uncovered",
        least(greatest("since", F.max("until").over(preceding_window)), "until"),
    )

    measures = ("open_requests", "open_locks", "waiting_machines")

    def build_delta(hour_col: str, *changes: Column | int) -> Column:
        delta_cols = [
            lit(change).cast("long").alias(name)
            for name, change in zip(measures, changes)
        ]
        return struct(col(hour_col).alias("hour"), *delta_cols)

    def sum_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("hour").agg(*[F.sum(name).alias(name) for name in measures])

    hour = col("hour")
    requests = col("requests")
    locks = col("locks")
    deltas = array(
        build_delta("since", requests, locks, 0),
        build_delta("uncovered", 0, 0, 1),
        build_delta("until", -requests, -locks, -1),
    )
    # Replicate each hour's net change to the start of every later week so that weekly running totals are independent.
    weeks = sequence(floor_div(hour, WEEK_HOURS), lit((stop_hour - 1) // WEEK_HOURS))
    hourly_deltas = sum_by_hour(
        intervals.select(inline(deltas)).where(hour < stop_hour)
    ).withColumn("week", explode(weeks))
    hour_spine = facts.sparkSession.range(start_hour, stop_hour).select(
        inline(array(build_delta("id", 0, 0, 0)))
    )
    timeline = hourly_deltas.withColumn(
        "hour", greatest(hour, col("week") * WEEK_HOURS)
    ).drop("week")
    week_to_date = Window.partitionBy(floor_div(hour, WEEK_HOURS)).orderBy(hour)
    return sum_by_hour(timeline.unionByName(hour_spine)).select(
        timestamp_millis(hour * HOUR_MS).alias("hour_ts"),
        *[F.sum(name).over(week_to_date).alias(name) for name in measures],
    )


def machine_health(facts: DataFrame, machines: DataFrame) -> DataFrame:
    """Return each registered machine's answer rate, median latency, last answer time and longest unanswered streak."""
    facts = stage(
        filter_with_creation_time(facts).select(
            "machine_id", *_CREATION_ORDER, "is_answered", "first_ack_ms", "latency_ms"
        )
    )
    answer_stats = (
        order_within(facts, ["machine_id"], _CREATION_ORDER)
        .scan(run=running_count(col("is_answered")))
        .rows.groupBy("machine_id", "run")
        .agg(
            count("*").alias("requests"),
            count_if("is_answered").alias("answered"),
            F.max("first_ack_ms").alias("last"),
        )
        .groupBy("machine_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("answered").alias("answered"),
            F.max("last").alias("last_answer_ms"),
            F.max(col("requests") - col("answered")).alias("longest_miss_run"),
        )
    )
    latency_counts = (
        facts.where("is_answered").groupBy("machine_id", "latency_ms").count()
    )
    medians = (
        rank_values(latency_counts, ["machine_id"], ["latency_ms"], "count")
        .rows.groupBy("machine_id")
        .agg(F.min(percentile_candidate("latency_ms", 50)).alias("median_latency_ms"))
    )
    return (
        machines.join(answer_stats, "machine_id", "left")
        .join(medians, "machine_id", "left")
        .fillna(0, ["requests", "answered", "longest_miss_run"])
        .select(
            "machine_id",
            "requests",
            "answered",
            try_divide("answered", "requests").alias("answer_rate"),
            "median_latency_ms",
            as_timestamp("last_answer"),
            "longest_miss_run",
        )
    )


def reissue_chains(facts: DataFrame, max_gap_ms: int = 15 * MINUTE_MS) -> DataFrame:
    """Find chains of unanswered requests that were reissued under a new id.

    A request continues the chain of the previous request with the same machine, type and value if that
    request is at most ``max_gap_ms`` older and was still unanswered.
    """
    chain_keys = ("machine_id", "trigger_type", "trigger_ref")
    created_ms = col("created_ms")
    previous_unanswered = coalesce(col("before.first_ack_ms") > created_ms, lit(True))
    is_reissue = (
        col("before").isNotNull()
        & (created_ms - col("before.created_ms") <= max_gap_ms)
        & previous_unanswered
    )
    reissues = (
        order_within(
            filter_with_creation_time(facts).select(
                *chain_keys, *_CREATION_ORDER, "first_ack_ms"
            ),
            chain_keys,
            _CREATION_ORDER,
        )
        .scan(before=last_before(struct(*_CREATION_ORDER, "first_ack_ms")))
        .scan(chain=running_count(~is_reissue))
        .where(is_reissue)
    )
    # Only reissues remain after the filter, so the original request is the predecessor of the first reissue.
    return (
        reissues.rows.groupBy(*chain_keys, "chain")
        .agg(
            F.min("before").alias("first"),
            F.max(struct(*_CREATION_ORDER)).alias("last"),
            (count("*") + 1).alias("attempts"),
            F.min(least("first_ack_ms", "before.first_ack_ms")).alias("answered_ms"),
        )
        .select(
            col("first.sync_id").alias("first_sync_id"),
            col("last.sync_id").alias("last_sync_id"),
            *chain_keys,
            "attempts",
            timestamp_millis("first.created_ms").alias("started_ts"),
            as_timestamp("answered"),
        )
    )


def site_outages(
    facts: DataFrame, machines: DataFrame, min_requests: int = 5
) -> DataFrame:
    """Find runs of at least ``min_requests`` consecutive unanswered requests to the same site."""
    machine_sites = mark_stored(
        stage(machines)
        .select("machine_id", "structure_id")
        .where("structure_id IS NOT NULL")
    )
    requests = filter_with_creation_time(facts).select(
        "machine_id", *_CREATION_ORDER, "is_answered"
    )
    by_site = order_within(
        skew_aware_join(requests, machine_sites, ["machine_id"], "inner"),
        ["structure_id"],
        _CREATION_ORDER,
    )
    with_answer_count = by_site.scan(answers=running_count(col("is_answered")))
    # Group each run with the answered request that ends it.
    run_id = (col("answers") - col("is_answered").cast("int")).alias("run")
    is_unanswered = ~col("is_answered")
    per_machine = with_answer_count.rows.groupBy(
        "structure_id", run_id, when(is_unanswered, col("machine_id")).alias("hit")
    ).agg(
        F.min(when(is_unanswered, struct(*_CREATION_ORDER))).alias("first"),
        F.max(when(is_unanswered, col("created_ms"))).alias("ended_ms"),
        count_if(is_unanswered).alias("requests"),
        F.max(when(~is_unanswered, col("created_ms"))).alias("recovered_ms"),
    )
    return (
        per_machine.groupBy("structure_id", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_ms").alias("ended_ms"),
            F.sum("requests").alias("requests"),
            count("hit").alias("machines_hit"),
            F.max("recovered_ms").alias("recovered_ms"),
        )
        .where(col("requests") >= min_requests)
        .select(
            "structure_id",
            col("first.sync_id").alias("first_sync_id"),
            timestamp_millis("first.created_ms").alias("started_ts"),
            as_timestamp("ended"),
            "requests",
            "machines_hit",
            as_timestamp("recovered"),
        )
    )


def log_conflicts(log: DataFrame, lock_type: int = LOCK_TYPE) -> DataFrame:
    """Find ids with multiple log rows and flag whether the rows yield different durations or lock updates."""
    variants = fill_null_integers(
        log.where(col("sync_id").isNotNull())
        .groupBy("sync_id", *REQUEST_COLUMNS)
        .count()
    )
    writes_lock = (col("trigger_type") == lock_type) & has_both_timestamps()

    def has_conflict(value: Column) -> Column:
        return count(value).between(1, count("*") - 1) | ~F.min(value).eqNullSafe(
            F.max(value)
        )

    lock_differs = has_conflict(when(writes_lock, col("machine_id"))) | has_conflict(
        when(writes_lock, col("trigger_ref"))
    )
    return (
        variants.groupBy("sync_id")
        .agg(
            F.sum("count").alias("log_rows"),
            count("*").alias("variants"),
            has_conflict(duration_seconds()).alias("duration_differs"),
            lock_differs.alias("lock_differs"),
        )
        .where(col("log_rows") > 1)
    )


def early_ack_rescues(
    accepted: DataFrame, requests: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return requests acked before they were logged, with the first ack event at or after their creation, if any."""
    joined = join_requests(accepted, requests).withColumn(
        "created_ms", unix_millis("cdt")
    )
    eligible_event_order = when(col("event_ms") >= col("created_ms"), event_order())
    first_eligible_event = min_by(struct("event_ms", "kind"), eligible_event_order)
    return (
        to_ack_events(joined, window_ms)
        .groupBy("req_id", "created_ms")
        .agg(
            F.min("accepted_ms").alias("first_ack_ms"),
            first_eligible_event.alias("rescue"),
        )
        .where(col("first_ack_ms") < col("created_ms"))
        .select(
            col("req_id").alias("sync_id"),
            as_timestamp("created"),
            (col("created_ms") - col("first_ack_ms")).alias("early_ms"),
            timestamp_millis("rescue.event_ms").alias("rescued_ts"),
            col("rescue.kind").alias("rescued_by"),
        )
    )
