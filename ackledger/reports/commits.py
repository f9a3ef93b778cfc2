"""Reports on the delay between record arrival and consumer group offset commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    unix_millis,
)

from ackledger.functions.instants import utc_date
from ackledger.operators.decode import POSITION_COLUMNS
from ackledger.operators.ordered import (
    first_after,
    max_before,
    min_after,
    order_within,
    rank_values,
    percentile_candidate,
)
from ackledger.operators.positions import next_positions
from ackledger.operators.skew import skew_aware_join
from ackledger.storage.scratch import stage

_CONSUMER_KEYS = ["group_id", "partition_id"]
_CONSUMER_DAY_KEYS = [*_CONSUMER_KEYS, "arrival_date"]


def commit_delays(raw_acks: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute commit delays and total, committed and rewound record counts per consumer group, partition and UTC day.

    A record is committed by the first commit above its offset. Commits beyond a partition's end offset are ignored,
    and a group is reported even for partitions it never committed.
    """
    arrival_ms = unix_millis("arrival_ts")
    time_cols = arrival_ms.alias("arrival_ms"), utc_date(arrival_ms).alias(
        "arrival_date"
    )
    records = stage(
        raw_acks.select(*POSITION_COLUMNS, "arrival_ts")
        .distinct()
        .select(*POSITION_COLUMNS, *time_cols)
    )
    by_delay = _match_records_to_commits(
        records, stage(_advancing_commits(commits, records))
    ).groupBy(*_CONSUMER_DAY_KEYS, "delay_ms")
    counts = by_delay.agg(
        count("*").alias("committed"), count_if("is_rewound").alias("rewound")
    )
    delay_stats = (
        rank_values(counts, _CONSUMER_DAY_KEYS, ["delay_ms"], "committed")
        .rows.groupBy(*_CONSUMER_DAY_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in ("committed", "rewound")],
            *[
                F.min(percentile_candidate("delay_ms", percent)).alias(
                    f"p{percent}_delay_ms"
                )
                for percent in (50, 95)
            ],
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )
    return (
        records.groupBy("partition_id", "arrival_date")
        .agg(count("*").alias("records"))
        .withColumn("groups", commits.select(collect_set("group_id")).scalar())
        .withColumn("group_id", explode("groups"))
        .drop("groups")
        .join(delay_stats, _CONSUMER_DAY_KEYS, "left")
        .fillna(0, ["committed", "rewound"])
    )


def _advancing_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return commits whose offset (``msg_offset``) exceeds all earlier ones, with the lowest offset committed later."""
    end_offsets = stage(next_positions(records).withColumnRenamed("next_offset", "end"))
    valid_commits = skew_aware_join(
        commits, end_offsets, ["partition_id"], "inner"
    ).where(col("next_offset") <= col("end"))
    offset = col("next_offset")
    scanned = order_within(valid_commits, _CONSUMER_KEYS, ["commit_id"]).scan(
        furthest=max_before(offset), rewind=min_after(offset)
    )
    commit = struct(unix_millis("commit_ts").alias("at_ms"), "rewind").alias("commit")
    advancing = scanned.rows.where(isnull("furthest") | (offset > col("furthest")))
    return advancing.select(*_CONSUMER_KEYS, offset.alias("msg_offset"), commit)


def _match_records_to_commits(
    records: DataFrame, advancing_commits: DataFrame
) -> DataFrame:
    """Find each record's commit per consumer group in one scan, by interleaving records and commits in offset order."""
    consumer_groups = stage(
        advancing_commits.groupBy("partition_id").agg(
            collect_set("group_id").alias("groups")
        )
    )
    with_groups = skew_aware_join(records, consumer_groups, ["partition_id"], "inner")
    group_records = with_groups.withColumn("group_id", explode("groups")).drop("groups")
    combined = group_records.unionByName(
        advancing_commits, allowMissingColumns=True
    ).withColumn("is_record", isnull("commit"))
    scanned = order_within(combined, _CONSUMER_KEYS, ["msg_offset", "is_record"]).scan(
        next=first_after(col("commit"))
    )
    return scanned.rows.where(col("is_record") & isnotnull("next")).withColumns(
        {
            "delay_ms": col("next.at_ms") - col("arrival_ms"),
            "is_rewound": col("next.rewind") <= col("msg_offset"),
        }
    )
