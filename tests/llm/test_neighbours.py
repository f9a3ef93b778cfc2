import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ackledger.llm.multi_index import Codebooks
from ackledger.llm.neighbours import build_index, search
from ackledger.llm.queries import nearest_embeddings
from tests.support import frame, collect_tuples


def brute_force_neighbours(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = []
    for query_id in sorted(ids[ids % 20 == 0].tolist()):
        scores = matrix @ vectors[query_id]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("count", [3, 400])
def test_full_budget_search_is_exact_with_ties_duplicates_and_invalid_vectors(
    spark, count
):
    points = np.random.default_rng(1).choice([-2.0, -1.0, 1.0, 3.0], (count, 5))
    points[::3] = 3.0
    valid_vectors = dict(enumerate(points.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        *[[9.0] * 4 + [value] for value in (None, math.nan, math.inf)],
    ]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [9.0] * 5),
        *zip(range(1000, 2000, 20), invalid_vectors),
    ]
    vectors_df = frame(spark, rows, "vec_id long, embedding array<float>").selectExpr(
        "*", "1 AS cell", "2 AS score"
    )
    result_df = search(
        build_index(vectors_df, tile_rows=50),
        vectors_df.where("vec_id % 20 = 0"),
        k=7,
        budget=count,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_neighbours(valid_vectors, 7)


def test_query_block_size_does_not_affect_results(spark):
    points = np.random.default_rng(3).normal(size=(600, 6))
    vectors_df = frame(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<double>"
    )
    index = build_index(vectors_df, tile_rows=40)
    single_block_rows, multi_block_rows = (
        sorted(collect_tuples(search(index, vectors_df, 3, 50, block_size)))
        for block_size in (600, 16)
    )
    assert (
        len(single_block_rows) == 3 * len(points)
        and single_block_rows == multi_block_rows
    )


def test_budgets_to_reach_returns_minimum_budget_to_probe_cell():
    rng = np.random.default_rng(4)
    codebooks = Codebooks.fit(rng.normal(size=(200, 6)), 9)
    query = rng.normal(size=6)
    cell_sizes = rng.poisson(2, 81)
    cells = rng.choice(np.flatnonzero(cell_sizes), 30)
    for cell, budget in zip(
        cells, codebooks.budgets_to_reach(query, cell_sizes, cells)
    ):
        assert codebooks.probe(query, cell_sizes, budget)[-1] == cell
        assert budget == 1 or cell not in codebooks.probe(query, cell_sizes, budget - 1)


def test_recall_against_brute_force(spark, data_root):
    data_dir = data_root / "sf0.1"
    vectors = dict(
        collect_tuples(
            pq.read_table(
                data_dir / "embeddings.parquet", columns=["vec_id", "embedding"]
            )
        )
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 20)
    }
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_tuples(
            nearest_embeddings(spark, str(data_dir))
        )
    }
    assert len(actual) == len(expected)
    assert len(expected & actual.keys()) >= 0.9 * len(expected)
    assert actual == pytest.approx(
        {pair: np.dot(vectors[pair[0]], vectors[pair[1]]) for pair in actual}, abs=1e-12
    )


def test_cells_are_traversed_in_order_of_summed_distance():
    sample = np.random.default_rng(2).normal(size=(200, 6))
    codebooks = Codebooks.fit(sample, 9)
    query = sample[0]
    inner_products = np.add.outer(
        codebooks.first @ query[:3], codebooks.second @ query[3:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-inner_products).tolist()
