"""Approximate nearest neighbour search by inner product over a distributed inverted multi-index.

Entries are ordered by cell and partitioned into evenly sized tiles, so a large cell spans several tiles. The queries
that probe a tile are also split into evenly sized blocks, and the tile is replicated once per block.
Each query reranks only the entries in the cells it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ackledger.llm.arrays import (
    concat_ranges,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
)
from ackledger.llm.multi_index import Codebooks, top_k_candidate_mask, rerank
from ackledger.storage.scratch import stage

# The cell size table sent to every task has at most _MAX_CENTROIDS**2 entries.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 24

_QUERY_BATCH_SIZE = 256

_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, cell long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """Result of `build_index`. ``entries`` holds each valid row's ``vec_id``, ``embedding``, ``cell`` and ``tile``."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    tile_rows: int
    entries: DataFrame

    @property
    def dimensions(self) -> int:
        return self.codebooks.first.shape[1] + self.codebooks.second.shape[1]


def build_index(
    vectors: DataFrame, training_rows: int = 20_000, tile_rows: int = 8192
) -> MultiIndex:
    """Index rows of ``vec_id`` and ``embedding``, fitting the codebooks on at most ``training_rows`` of them.

    Rows with a null ID are dropped, as are vectors that are null, all zero, contain a null or non-finite component, or
    differ from the most common length. Rows are deduplicated and other columns are ignored. Empty input produces an
    empty index.
    """
    valid_df = stage(_filter_valid_vectors(vectors))
    length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = valid_df.where(size("embedding") == dimensions)
    sample = _sample_by_hash(valid_df, num_rows, training_rows)["embedding"]
    num_centroids = min(_MAX_CENTROIDS, math.isqrt(num_rows // _ENTRIES_PER_CELL) + 1)
    codebooks = Codebooks.fit(
        _to_matrix(sample) if num_rows else np.zeros((1, dimensions)), num_centroids
    )

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cell_of(_to_matrix(embeddings)))

    quantised = stage(valid_df.withColumn("cell", assign_cell("embedding")))
    counts = quantised.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    @arrow_udf("long")
    def assign_tile(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids = cells.to_numpy()
        return pa.array(
            (
                lengths_to_offsets(cell_sizes)[cell_ids]
                + hashes.to_numpy() % cell_sizes[cell_ids]
            )
            // tile_rows
        )

    return MultiIndex(
        codebooks,
        cell_sizes,
        tile_rows,
        quantised.withColumn("tile", assign_tile("cell", "row_hash")),
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int,
    queries_per_block: int = 2048,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours among about ``budget`` candidate entries.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact inner product in double
    precision, and ties are broken by lowest ID.

    Queries have the same schema and validation rules as indexed rows. A query never matches an entry with its own ID,
    and queries that share an ID each get their own results. Each task holds one tile and about ``queries_per_block``
    queries; this setting does not affect the result.
    """
    queries = _filter_valid_vectors(queries).where(
        size("embedding") == index.dimensions
    )
    probes = stage(_plan_probes(index, queries, max(budget, k + 1)))
    block_counts = stage(
        probes.groupBy("tile").agg(ceil(count("*") / queries_per_block).alias("blocks"))
    )
    probes = (
        probes.join(block_counts, "tile")
        .withColumn("block", pmod("row_hash", "blocks"))
        .drop("blocks")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    entries = (
        index.entries.join(block_counts, "tile")
        .withColumn("block", block_ids)
        .drop("blocks")
    )

    def scan_tile(query_table: pa.Table, tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_top_k_in_tile(query_table, tile, k)))

    candidates = (
        probes.groupBy("tile", "block")
        .cogroup(entries.groupBy("tile", "block"))
        .applyInArrow(scan_tile, _RESULT_SCHEMA)
    )
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def budget_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
) -> int:
    """Estimate the minimum budget at which `search` reaches the target ``recall``.

    Recall is measured against a brute-force search over all entries, using at most ``sample_size`` queries.
    """
    queries = stage(
        _filter_valid_vectors(queries).where(size("embedding") == index.dimensions)
    )
    query_sample = _sample_by_hash(queries, queries.count(), sample_size)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tile(query_sample, pa.table(batch), k)

    true_neighbours = _rank_top_k(
        index.entries.drop("tile").mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    )
    cells_by_query = dict(
        true_neighbours.groupBy("query_hash").agg(collect_list("cell")).collect()
    )
    required_budgets = []
    for row_hash, query in zip(
        query_sample["row_hash"].to_pylist(), _to_matrix(query_sample["embedding"])
    ):
        cells = np.array(cells_by_query.get(row_hash, []), np.int64)
        required_budgets.extend(
            index.codebooks.budgets_to_reach(query, index.cell_sizes, cells)
        )
    return int(np.quantile(required_budgets or [1], recall, method="higher"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .dropna()
        .where(is_finite & is_nonzero)
    )
    return valid_df.distinct().withColumn("row_hash", xxhash64("vec_id", "embedding"))


def _sample_by_hash(df: DataFrame, num_rows: int, limit: int) -> pa.Table:
    """Collect the ``limit`` rows with the lowest hashes, prefiltering so that each task need not send that many."""
    fraction = min(1.0, (2 * limit + 100) / max(num_rows, 1))
    return (
        df.where(col("row_hash") < int(fraction * 2**64) - 2**63 - 1)
        .orderBy("row_hash")
        .limit(limit)
        .toArrow()
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, lengths = flatten_lists(embeddings)
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))


def _plan_probes(index: MultiIndex, queries: DataFrame, budget: int) -> DataFrame:
    """Return one row per query and ``tile``, listing the ``cells`` to probe in that tile."""
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    tile_rows = index.tile_rows

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        offsets = lengths_to_offsets(cell_sizes)
        first_tile = offsets[:-1] // tile_rows
        last_tile = (offsets[1:] - 1) // tile_rows
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            row_indices, tiles, cell_lists = [], [], []
            for row_idx, query in enumerate(_to_matrix(batch["embedding"])):
                cells = np.sort(
                    np.array(codebooks.probe(query, sizes, budget), np.int64)
                )
                tiles_per_cell = last_tile[cells] - first_tile[cells] + 1
                query_tiles = np.repeat(
                    first_tile[cells], tiles_per_cell
                ) + concat_ranges(tiles_per_cell)
                starts = np.flatnonzero(is_run_start(query_tiles))
                row_indices += [row_idx] * len(starts)
                tiles += query_tiles[starts].tolist()
                cell_lists += np.split(np.repeat(cells, tiles_per_cell), starts)[1:]
            probes = batch.take(pa.array(row_indices, pa.int64())).append_column(
                "tile", pa.array(tiles, pa.int64())
            )
            yield probes.append_column("cells", to_list_array(cell_lists, np.int32))

    repartitioned = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row_hash"
    )
    return repartitioned.mapInArrow(
        probe, f"{queries.schema.toDDL()}, tile long, cells array<int>"
    )


def _top_k_in_tile(
    query_table: pa.Table, tile: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries from its ``cells``, or from the whole tile if that column is absent."""
    tile = tile.take(
        top_k_candidate_mask(
            _to_matrix(tile["embedding"]), tile["vec_id"].to_numpy(), k
        )
    ).sort_by("cell")
    vectors = _to_matrix(tile["embedding"])
    ids = tile["vec_id"].to_numpy()
    cells = tile["cell"].to_numpy()
    for batch in query_table.to_batches(_QUERY_BATCH_SIZE):
        queries = _to_matrix(batch["embedding"])
        query_ids = batch["vec_id"].to_numpy()
        has_cells = "cells" in batch.column_names
        approx_scores = (
            _score_probed_cells(queries, batch["cells"], vectors, cells)
            if has_cells
            else queries @ vectors.T
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        query_idx, entry_idx, scores = rerank(approx_scores, queries, vectors, ids, k)
        columns = [
            query_ids[query_idx],
            batch["row_hash"].take(query_idx),
            ids[entry_idx],
            cells[entry_idx],
            scores,
        ]
        yield pa.record_batch(
            columns, ["query_id", "query_hash", "vec_id", "cell", "score"]
        )


def _score_probed_cells(
    queries: np.ndarray, cell_lists: pa.Array, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Score queries against the cells they probe, with one matrix product per cell. All other pairs get ``-inf``."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    probed_cells, counts = flatten_lists(cell_lists)
    order = np.argsort(probed_cells)
    probed_cells, query_idx = (
        probed_cells[order],
        np.repeat(np.arange(len(queries)), counts)[order],
    )
    run_starts = np.flatnonzero(is_run_start(probed_cells))
    starts, ends = (
        np.searchsorted(cells, probed_cells[run_starts], side).tolist()
        for side in ("left", "right")
    )
    for cell_query_idx, start, end in zip(
        np.split(query_idx, run_starts)[1:], starts, ends
    ):
        scores[cell_query_idx, start:end] = (
            queries[cell_query_idx] @ vectors[start:end].T
        )
    return scores


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
