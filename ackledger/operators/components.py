"""Compute connected components by iterative graph contraction.

In each iteration, tasks merge their edges into local components. A node that appears in several tasks
links their components, and those links form the next, smaller graph. The number of iterations is
logarithmic in the graph's size, regardless of its diameter.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    xxhash64,
)

from ackledger.operators.skew import get_hot_key_threshold, skew_aware_join
from ackledger.storage.scratch import mark_stored, stage

# Number of Arrow batches of edges that a task merges at a time, which bounds its memory use.
BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    Edges are undirected and given by the string columns ``node`` and ``hub``. They are partitioned by ``hub``,
    and adaptive query execution splits skewed partitions. Once the edge count is at most
    `get_hot_key_threshold`, a single task performs the final merge.
    """
    label_maps, edges = [], stage(edges)
    while edges.count() > get_hot_key_threshold(edges.sparkSession):
        by_hub = (
            edges.select("node", "hub")
            .hint("rebalance", "hub")
            .sortWithinPartitions("hub")
        )
        local_roots = by_hub.mapInArrow(
            partial(_find_local_roots, BATCHES_PER_MERGE), "node string, root string"
        )
        # A node has at most one root per merge. Pick one by a hash salted per iteration, so paths contract evenly.
        representative = min_by("root", xxhash64("root", lit(len(label_maps)))).alias(
            "component"
        )
        roots = stage(
            stage(local_roots)
            .groupBy("node")
            .agg(collect_set("root").alias("roots"), representative)
        )
        label_maps.append(mark_stored(roots.select("node", "component")))
        next_edges = roots.select(
            explode("roots").alias("node"), col("component").alias("hub")
        ).where("node != hub")
        edges = stage(next_edges.distinct())

    final_roots = (
        edges.select("node", "hub")
        .coalesce(1)
        .mapInArrow(partial(_find_local_roots, None), "node string, root string")
    )
    labels = stage(final_roots.withColumnRenamed("root", "component"))
    for child_labels in reversed(label_maps):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        labels = skew_aware_join(child_labels, parent_labels, ["component"]).select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_local_roots(
    at_a_time: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, at_a_time)):
        endpoints = [
            batch[name].cast(pa.large_string())
            for name in ("hub", "node")
            for batch in chunk
        ]
        encoded = pa.concat_arrays(endpoints).dictionary_encode()
        nodes = encoded.dictionary
        roots = nodes.take(
            _min_component_labels(
                *encoded.indices.to_numpy().reshape(2, -1), len(nodes)
            )
        )
        string_type = chunk[0].schema.field("node").type
        for batch in pa.table({"node": nodes, "root": roots}).to_batches(10_000):
            yield batch.cast(pa.schema({"node": string_type, "root": string_type}))


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root
