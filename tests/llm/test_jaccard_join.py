import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ackledger.llm.jaccard_join import drop_near_duplicates, with_components
from ackledger.llm.parity_sketch import Similarity, bit_sketch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    check_passthrough_and_collect,
    prose,
    row,
    word,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_clusters(rows: list[tuple], similarity: Similarity) -> Counter:
    shingle_sets = [shingles(text, similarity.words) for _, text, *_ in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]

    def min_doc_id(cluster: int) -> int | None:
        return min(
            (
                doc[0]
                for doc, label in zip(rows, labels)
                if label == cluster and doc[0] is not None
            ),
            default=None,
        )

    return Counter(
        (doc[0], len(shingle_set), min_doc_id(label))
        for doc, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def make_near_duplicate_chains() -> list[str]:
    """Generate groups of texts, each a small edit of an earlier one, so that near-duplicate pairs form chains."""
    rng = random.Random(3)
    texts = ["a", "A", "a b", "a  b\n", "é", "É"]
    for seed, length in enumerate([4, 11, 12, 22, 33, 64, 66, 130, 257, 600]):
        variants = [prose(seed, length).split()]
        for _ in range(14):
            variant = list(rng.choice(variants))
            pos = rng.choice([0, length, rng.randrange(length)])
            variant[pos : pos + rng.randrange(2)] = [
                word(rng.randrange(99))
            ] * rng.randrange(2 + length // 30)
            variants.append(variant)
        texts += map(" ".join, variants)
    return texts + [
        f"{prose(77, 200)} {prose(100 + suffix_length, suffix_length)}"
        for suffix_length in range(40)
    ]


@pytest.mark.parametrize(
    ("similarity", "tile_texts"), [(Similarity(3, 90), 512), (Similarity(5, 80), 5)]
)
def test_components_match_brute_force(spark, similarity, tile_texts):
    rows = make_document_rows(make_near_duplicate_chains()) + EDGE_CASE_ROWS
    result_df = with_components(documents(spark, rows), similarity, tile_texts)
    assert Counter(
        check_passthrough_and_collect(result_df, "doc_id", "n_shingles", "component_id")
    ) == brute_force_clusters(rows, similarity)


def test_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_chains()
    rows = make_document_rows(texts + texts[::7]) + EDGE_CASE_ROWS
    shingle_sets = [shingles(text, 3) for _, text, *_ in rows]
    link_counts = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts.update([i, j])
    result_df = with_components(
        documents(spark, rows), Similarity(3, 80), tile_texts=6, count_links=True
    )
    expected = Counter(
        (doc_id, link_counts[index]) for index, (doc_id, *_) in enumerate(rows)
    )
    assert (
        Counter(check_passthrough_and_collect(result_df, "doc_id", "n_links"))
        == expected
    )


def test_link_counts_handle_empty_input(spark):
    assert (
        check_passthrough_and_collect(
            with_components(documents(spark, []), count_links=True), "n_links"
        )
        == []
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = prose(1, 200)
    rows = [
        row(None, text),
        row(7, text),
        *[row(3, text + " more")] * 2,
        row(9, prose(2, 200)),
        row(4, ""),
        row(5, ""),
    ]
    assert sorted(
        check_passthrough_and_collect(
            drop_near_duplicates(documents(spark, rows)), "doc_id"
        )
    ) == [(3,), (4,), (5,), (9,)]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([50, 80, 90, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_blocking_key_after_pruning(
    overlap, split_fraction, percent, seed
):
    similarity = Similarity(percent=percent)
    num_differing = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + num_differing, dtype=np.uint64
    )
    split_index = int(split_fraction * num_differing)
    hash_sets = np.sort(hashes[: overlap + split_index]), np.sort(hashes[split_index:])
    keys = [
        {
            key
            for _, blocks, num_prunable in similarity.banded_blocks(hash_set)
            for key in sorted(blocks.tolist())[num_prunable:]
        }
        for hash_set in hash_sets
    ]
    assert keys[0] & keys[1]
    assert (
        np.bitwise_count(
            bit_sketch(hash_sets[0], 256) ^ bit_sketch(hash_sets[1], 256)
        ).sum()
        <= num_differing
    )
