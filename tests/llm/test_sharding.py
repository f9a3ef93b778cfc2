import statistics
from collections import Counter

from pyspark.sql.functions import col, lit, spark_partition_id

from ackledger.llm.columns import row_fingerprint
from ackledger.llm.feistel import permute_index, seeded_round_function
from ackledger.llm.numbering import with_prefix_sums
from ackledger.llm.sharding import assign_shards, shuffled_position, write_shards
from ackledger.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    row,
)
from tests.support import FORCE_SKEW_SETTINGS, collect_multiset, frame, collect_tuples

ROWS = (
    make_document_rows(["the same text"] * 200)
    + [row(7, "a repeated row")] * 40
    + EDGE_CASE_ROWS
)


def test_permute_index_is_bijective_for_each_size(spark):
    rows = [
        (size, index) for size in [*range(1, 40), 1000, 1025] for index in range(size)
    ]
    permuted_index = permute_index(col("index"), col("size"), seeded_round_function(1))
    assert (
        sorted(
            collect_tuples(
                frame(spark, rows, "size long, index long").select(
                    "size", permuted_index
                )
            )
        )
        == rows
    )


def test_shuffled_positions_are_unique_and_uncorrelated_for_trillion_rows(spark):
    positions = [
        pos
        for (pos,) in collect_tuples(
            spark.range(2000).select(shuffled_position(col("id"), 10**12 + 1))
        )
    ]
    assert (
        len(set(positions)) == 2000 and 0 <= min(positions) and max(positions) <= 10**12
    )
    assert abs(statistics.correlation(positions[1:], positions[:-1])) < 0.1


def test_shards_are_balanced_contiguous_and_deterministic(spark):
    def collect_assignments(
        rows: list[tuple], num_partitions: int, seed: int
    ) -> Counter:
        sharded_df = assign_shards(
            documents(spark, rows).repartition(num_partitions), 16, seed
        )
        return Counter(
            check_passthrough_and_collect(sharded_df, "slot", "shard", "doc_id")
        )

    actual = collect_assignments(ROWS, 1, seed=0)
    assert sorted(assignment[:2] for assignment in actual.elements()) == [
        divmod(i, 16) for i in range(len(ROWS))
    ]
    assert (
        actual
        == collect_assignments(ROWS[::-1], 5, seed=0)
        != collect_assignments(ROWS, 1, seed=1)
    )


def test_skew_handling_spreads_duplicates_across_tasks_without_changing_assignments(
    spark,
):
    docs_df = documents(spark, ROWS + [row(900, "a flood")] * 1010)
    expected = Counter(
        check_passthrough_and_collect(
            assign_shards(docs_df, 16), "slot", "shard", "doc_id"
        )
    )
    with session_settings(spark, FORCE_SKEW_SETTINGS):
        sharded_df = assign_shards(docs_df, 16).withColumn("task", spark_partition_id())
        actual = check_passthrough_and_collect(
            sharded_df, "slot", "shard", "doc_id", "task"
        )
    assert Counter(assignment[:3] for assignment in actual) == expected
    assert (
        max(Counter(task for *_, doc_id, task in actual if doc_id == 900).values())
        < 400
    )


def test_grouped_prefix_sums_include_duplicate_rows(spark, hot_routes):
    rows = (
        [(1, 7)] * 90
        + [(2, 7)] * 45
        + [(2, 0)] * 30
        + [(size % 2 + 1, size) for size in range(3000)]
    )
    df = frame(spark, rows, "source long, size long")
    sum_columns = {"number": lit(1), "before": col("size")}
    actual = collect_tuples(
        with_prefix_sums(df, row_fingerprint(df), sum_columns, ["source"])
    )
    assert Counter(record[:2] for record in actual) == Counter(rows)
    running_counts = Counter()
    running_sizes = Counter()
    for source, size, row_number, prefix_sum in sorted(
        actual, key=lambda record: record[2]
    ):
        assert (row_number, prefix_sum) == (
            running_counts[source],
            running_sizes[source],
        )
        running_counts[source] += 1
        running_sizes[source] += size


def test_write_shards_partitions_output_by_slot_range(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50), 2), str(tmp_path / "shards"), rows_per_file=10
    )
    last_part_df = spark.read.parquet(f"{tmp_path}/shards/shard=1/part=2")
    assert collect_tuples(last_part_df.select("slot")) == [
        (slot,) for slot in range(20, 25)
    ]
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/shards").select("id")
    ) == collect_multiset(spark.range(50))
