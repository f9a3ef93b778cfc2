import statistics
from collections import Counter

import pytest

from ackledger.llm.mixing import (
    apply_mixture,
    assign_blocks_to_shards,
    named_weights,
    plan_mixture,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
    split_words,
)
from tests.support import collect_multiset, frame, collect_tuples

ROWS = EDGE_CASE_ROWS[:-1] + [
    document
    for i, (source, count) in enumerate(
        {"B": 6, "a": 300, "b": 40, "c": 80, "é": 0, "": 30}.items()
    )
    for document in make_document_rows(
        [prose(seed, 5 + seed % 40) for seed in range(count)] + [""], source, 1000 * i
    )
]


def expected_mixture_targets(sizes: Counter, weights: dict) -> dict:
    targets, remaining = {}, sizes.total()
    while weights:
        quotas = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source, quota in quotas.items()
            if quota > 3 * sizes[source]
        }
        targets |= capped or quotas
        remaining -= sum(capped.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def words_by_source(rows: list[tuple]) -> Counter:
    word_counts = Counter()
    for _, text, _, source, _ in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def test_mixture_meets_targets_regardless_of_input_order(spark):
    sizes = words_by_source(ROWS)
    docs_df = documents(spark, ROWS)
    targets = expected_mixture_targets(
        sizes, dict(zip([*sorted(sizes.keys() - {None}), None], [5, 2, 1] * 3))
    )
    plan = plan_mixture(docs_df, round_robin_weights([5, 2, 1]), shards=3)
    assert dict(
        collect_tuples(plan.sources.select("source", "target"))
    ) == pytest.approx(targets)

    sampled_rows = check_passthrough_and_collect(
        apply_mixture(docs_df, plan), "doc_id", "text", "lang", "source", "n_chars"
    )
    sampled_sizes = words_by_source(sampled_rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 45 for source, target in targets.items()
    )
    assert Counter(sampled_rows) <= Counter(ROWS * 3)

    reordered_plan = plan_mixture(
        documents(spark, ROWS[::-1]).repartition(5),
        round_robin_weights([5, 2, 1]),
        shards=3,
    )
    assert collect_multiset(
        reordered_plan.draws.drop("fingerprint")
    ) == collect_multiset(plan.draws.drop("fingerprint"))


def test_excludes_sources_without_weight(spark):
    docs_df = documents(spark, ROWS)
    sampled_df = apply_mixture(
        docs_df, plan_mixture(docs_df, named_weights({"a": 1, None: 1}), share=0.1)
    )
    assert set(check_passthrough_and_collect(sampled_df, "source")) == {("a",), (None,)}


def test_block_assignment_is_exact_and_hypergeometric(spark):
    blocks = [
        (source, block)
        for source, quota in enumerate([2400, 3600, 7])
        for block in range(quota)
    ]
    assignments = collect_tuples(
        assign_blocks_to_shards(
            frame(spark, blocks, "source_no long, block long"), 200
        ).select("source_no", "block", "shard")
    )
    assert sorted(assignment[:2] for assignment in assignments) == blocks
    assert Counter(Counter(shard for *_, shard in assignments).values()) == {
        30: 193,
        31: 7,
    }
    first_source_counts = Counter(
        shard for source, _, shard in assignments if source == 0
    )
    assert statistics.variance(first_source_counts.values()) == pytest.approx(
        30 * 0.4 * 0.6, rel=0.3
    )
