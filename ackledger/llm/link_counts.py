"""Count the documents that each text matches in a similarity join, without emitting the pairs.

Each pair of tiles in a candidate group forms one cell, whose task sums the matches for each of its texts. Two texts may
share several groups, so a pair is counted only in the group with the lowest leader.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from ackledger.llm.arrays import flatten_lists, is_run_start
from ackledger.llm.parity_sketch import Similarity


def count_cross_text_links(
    members: DataFrame, row_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``partners``, the number of matching rows with a different text, for each ``key`` that has any.

    ``members`` holds each ``key`` and ``text`` per candidate group ``leader``, with its ``tile`` and the group's tile
    count, ``tiles``. ``row_counts`` holds the number of rows per ``key`` in its ``copies`` column.
    """

    def count_matches(cell: pa.Table) -> pa.Table:
        tile_ids = cell["tile"].to_numpy()
        pair_mask = (
            cell["other_tile"].to_numpy()[:, None] == tile_ids
        ) & ~_intersection_matrix(cell["lower_leaders"])
        adjacency = similarity.link_matrix(
            list(similarity.shingle_sets(cell["text"].combine_chunks())), pair_mask
        )
        match_counts = adjacency @ cell["copies"].to_numpy()
        return pa.table({"key": cell["key"], "partners": match_counts}).filter(
            match_counts > 0
        )

    texts = (
        members.groupBy("key")
        .agg(collect_set("leader").alias("leaders"))
        .join(row_counts, "key")
    )
    lower_leaders = F.filter(
        "leaders", lambda other_leader: other_leader < col("leader")
    ).alias("lower_leaders")
    other_tile = explode(sequence(lit(0), col("tiles") - 1)).alias("other_tile")
    return (
        members.join(texts, "key")
        .select("leader", "key", "text", "copies", "tile", lower_leaders, other_tile)
        .withColumns(
            {"low": least("tile", "other_tile"), "high": greatest("tile", "other_tile")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(count_matches, "key string, partners long")
        .groupBy("key")
        .agg(F.sum("partners").alias("partners"))
    )


def _intersection_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Return a square boolean matrix whose entry (i, j) is true if lists i and j share a value."""
    values, lengths = flatten_lists(lists)
    order = np.argsort(values)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)[order]
    intersects = np.zeros((len(lengths), len(lengths)), bool)
    for rows_with_value in np.split(
        row_indices, np.flatnonzero(is_run_start(values[order]))
    ):
        intersects[np.ix_(rows_with_value, rows_with_value)] = True
    return intersects
