"""Exact self-join of documents on n-gram Jaccard similarity, reported as connected components and link counts.

1. Compute blocking keys from each text's parity sketch, per size band.
2. Drop keys that occur in only one text. This prunes nearly all texts that have no match.
3. Skip as many of each text's most frequent keys as is safe, so boilerplate does not generate candidates.
4. Merge the remaining keys' buckets into candidate groups by their lowest member. Near-duplicates share dozens of
   buckets but few groups, so their texts are replicated only a few times in the shuffle.
5. Verify each group tile by tile, emitting spanning links rather than all pairs. For groups with multiple tiles, a
   second pass compares the members outside the largest component with all other members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ackledger.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    index_in_run,
    is_run_start,
)
from ackledger.llm.columns import digest, unique_column_name, text_or_empty
from ackledger.llm.link_counts import count_cross_text_links
from ackledger.llm.parity_sketch import Similarity
from ackledger.llm.staging import stage_result
from ackledger.operators.components import connected_components
from ackledger.operators.skew import fits_broadcast
from ackledger.storage.scratch import stage

TILE_TEXTS = 512
_TILE_SHINGLES = 2_000_000
_BIN_SHINGLES = 4_000_000


def with_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_texts: int = TILE_TEXTS,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Existing columns with those names are replaced. Null texts and texts without words match nothing, not even their
    exact duplicates. Duplicate rows are preserved. Rows with null or duplicate ids are matched as usual, and a
    component whose ids are all null gets a null id. Texts are not truncated, and empty input yields empty output.
    ``tile_texts`` does not affect the result.

    ``count_links`` also adds ``n_links``, the exact number of other rows that each row matches directly. Exact
    duplicates add no cost, but all near-duplicate pairs must be compared, whereas components need only one link each.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")

    def compute_text_results() -> DataFrame:
        sketches, members = _generate_candidates(docs, similarity, tile_texts)
        texts = stage(_assign_components(sketches, members, similarity, tile_texts))
        component_ids = stage(
            texts.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        labelled = (
            texts.join(component_ids, "component")
            .select("key", "n_shingles", "component_id")
            .distinct()
        )
        if count_links:
            labelled = _with_link_counts(labelled, docs, members, similarity)
        return labelled.select(
            col("key").alias(key_col),
            struct(*labelled.drop("key").columns).alias(result_col),
        )

    joined = docs.withColumn(key_col, _text_key()).join(
        stage_result(docs.sparkSession, compute_text_results), key_col, "left"
    )
    n_shingles = col(result_col)["n_shingles"]
    component_id = when(n_shingles > 0, col(result_col)["component_id"]).otherwise(
        col("doc_id")
    )
    link_cols = {"n_links": col(result_col)["n_links"]} if count_links else {}
    return joined.withColumns(
        {"n_shingles": n_shingles, "component_id": component_id} | link_cols
    ).drop(key_col, result_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to one row per `with_components` component, keeping the smallest id (nulls last).

    Texts without words are only deduplicated by id and text.
    """
    row_key_col = unique_column_name(docs, "identity")

    def select_representatives() -> DataFrame:
        row_key = concat_ws(":", "key", "doc_id")
        dedup_key = when(col("n_shingles") > 0, col("component")).otherwise(row_key)
        first_key = min_by(
            row_key, struct(col("doc_id").isNull(), "doc_id", "key")
        ).alias(row_key_col)
        sketches, members = _generate_candidates(docs, similarity, TILE_TEXTS)
        return (
            _assign_components(sketches, members, similarity, TILE_TEXTS)
            .groupBy(dedup_key)
            .agg(first_key)
            .select(row_key_col)
        )

    keyed_docs = docs.withColumn(row_key_col, concat_ws(":", _text_key(), "doc_id"))
    representatives = keyed_docs.join(
        stage_result(docs.sparkSession, select_representatives),
        row_key_col,
        "left_semi",
    )
    return representatives.dropDuplicates([row_key_col]).drop(row_key_col)


def _text_key() -> Column:
    return F.hex(digest(text_or_empty("text")))


def _generate_candidates(
    docs: DataFrame, similarity: Similarity, tile_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all documents, and the candidate group members with their ``text`` and ``tiles``."""
    texts = docs.select("doc_id", _text_key().alias("key"), "text")
    sketches = stage(_compute_sketches(texts, similarity))
    members = stage(
        _build_candidate_groups(sketches, stage(_find_shared_blocks(sketches)))
    )
    group_sizes = members.groupBy("leader").agg(
        count("*").alias("texts"), _required_tile_count(tile_texts).alias("tiles")
    )
    members = stage(
        members.join(stage(group_sizes.where("texts > 1").drop("texts")), "leader")
    )
    if fits_broadcast(members):
        texts = texts.join(broadcast(members), "key", "left_semi")
    return sketches, stage(
        members.join(texts.select("key", "text").dropDuplicates(["key"]), "key")
    )


def _assign_components(
    sketches: DataFrame, members: DataFrame, similarity: Similarity, tile_texts: int
) -> DataFrame:
    """Return at least one row per document with ``doc_id``, text ``key``, ``n_shingles`` and ``component`` label."""
    within_tiles = members.withColumns(
        {"cell": _tile_id("tiles"), "component": col("key")}
    )
    links = stage(_verify_candidates(within_tiles, similarity))
    multi_tile = members.where("tiles > 1")
    if not multi_tile.isEmpty():
        tile_pairs = _assign_tile_pairs(
            stage(_join_component_labels(multi_tile.drop("text"), links)), tile_texts
        )
        links = links.unionByName(
            stage(
                _verify_candidates(
                    tile_pairs.join(multi_tile, ["leader", "key"]), similarity
                )
            )
        )
    return _join_component_labels(sketches.select("doc_id", "key", "n_shingles"), links)


def _with_link_counts(
    texts: DataFrame, docs: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add ``n_links`` to distinct texts, counting a row's exact duplicates plus all rows with similar texts."""
    row_counts = stage(
        docs.groupBy(_text_key().alias("key")).agg(count("*").alias("copies"))
    )
    match_counts = count_cross_text_links(
        members.withColumn("tile", _tile_id("tiles")), row_counts, similarity
    )
    n_links = when(
        col("n_shingles") > 0, col("copies") - 1 + coalesce("partners", lit(0))
    ).otherwise(0)
    return (
        texts.join(row_counts, "key")
        .join(match_counts, "key", "left")
        .select(*texts.columns, n_links.alias("n_links"))
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and size band, with its ``blocks`` and a ``sketch`` id shared by exact duplicates."""

    @arrow_udf(
        "array<struct<n_shingles: long, band: long, spare: long, blocks: array<long>>>"
    )
    def sketch_udf(text_batch: pa.Array) -> pa.Array:
        band_metadata, blocks, offsets = [], [], [0]
        for shingles in similarity.shingle_sets(text_batch):
            for band, keys, n_skippable in similarity.banded_blocks(shingles):
                band_metadata.append((len(shingles), band, n_skippable))
                blocks.append(keys)
            offsets.append(len(blocks))
        fields = [
            *np.array(band_metadata, np.int64).reshape(-1, 3).T,
            to_list_array(blocks, np.int64),
        ]
        bands = pa.StructArray.from_arrays(
            fields, ["n_shingles", "band", "spare", "blocks"]
        )
        return pa.ListArray.from_arrays(offsets, bands)

    banded = texts.select("doc_id", "key", inline_outer(sketch_udf("text")))
    return banded.withColumn("sketch", xxhash64("key", "band"))


def _find_shared_blocks(sketches: DataFrame) -> DataFrame:
    """Return the (``block``, ``sketch``) pairs whose blocking key occurs in more than one sketch.

    There is one key for every few words in the corpus, so keys are shuffled as arrays, one per batch and bin. Each
    batch routes a key's first two sketches to the key's bin, which is enough to detect that it is shared. The rest are
    flagged as shared and spread across all bins, so even a hot key found in a third of the corpus causes no skew.
    """
    n_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bins = max(
        4 * n_partitions,
        (sketches.agg(F.sum("n_shingles")).first()[0] or 0) // _BIN_SHINGLES,
    )

    def pack_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch_ids, first_indices = np.unique(
                batch["sketch"].to_numpy(), return_index=True
            )
            blocks, lengths = flatten_lists(batch["blocks"].take(first_indices))
            order = np.argsort(blocks)
            blocks, sketch_ids = blocks[order], np.repeat(sketch_ids, lengths)[order]
            known_shared = index_in_run(blocks) >= 2
            bin_ids = np.where(known_shared, sketch_ids, blocks) % n_bins
            order = np.argsort(
                bin_ids.astype(np.min_scalar_type(n_bins)), kind="stable"
            )
            counts = np.bincount(bin_ids)
            offsets = lengths_to_offsets(counts[counts > 0])
            arrays = [
                pa.ListArray.from_arrays(offsets, column[order])
                for column in (blocks, sketch_ids, known_shared)
            ]
            yield pa.record_batch(
                [np.flatnonzero(counts), *arrays],
                ["bin", "blocks", "holders", "proven"],
            )

    def filter_shared(table: pa.Table) -> pa.Table:
        blocks, sketch_ids, known_shared = (
            flatten_lists(table[name])[0] for name in ("blocks", "holders", "proven")
        )
        order = np.argsort(blocks)
        blocks = blocks[order]
        sketch_ids = sketch_ids[order]
        is_new_block = is_run_start(blocks)
        run_ids = np.cumsum(is_new_block)
        is_shared = (
            np.bincount(run_ids, is_run_start(sketch_ids) & ~is_new_block)[run_ids] > 0
        ) | known_shared[order]
        return pa.table({"block": blocks[is_shared], "sketch": sketch_ids[is_shared]})

    schema = "bin long, blocks array<long>, holders array<long>, proven array<boolean>"
    packed = sketches.select("sketch", "blocks").mapInArrow(pack_by_bin, schema)
    return packed.groupBy("bin").applyInArrow(filter_shared, "block long, sketch long")


def _build_candidate_groups(sketches: DataFrame, shared_blocks: DataFrame) -> DataFrame:
    """Return each text's ``key`` and ``n_shingles`` per bucket ``leader``, skipping its ``spare`` largest buckets."""
    buckets = stage(
        shared_blocks.groupBy("block").agg(
            count("*").alias("holders"), F.min("sketch").alias("leader")
        )
    )
    frequency_window = Window.partitionBy("sketch").orderBy(desc("holders"), "block")
    ranked = shared_blocks.join(buckets, "block").withColumn(
        "rank", dense_rank().over(frequency_window)
    )
    leader_ranks = ranked.groupBy("sketch", "leader").agg(F.max("rank").alias("rank"))
    texts = sketches.select("sketch", "key", "n_shingles", "spare").distinct()
    return (
        leader_ranks.join(texts, "sketch")
        .where("rank > spare")
        .select("leader", "key", "n_shingles")
    )


def _required_tile_count(tile_texts: int) -> Column:
    return ceil(greatest(count("*") / tile_texts, F.sum("n_shingles") / _TILE_SHINGLES))


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("key", "leader"), tile_count_col)


def _assign_tile_pairs(members: DataFrame, tile_texts: int) -> DataFrame:
    """Assign members to cells (tile pairs) so that any two unconnected members of a group share a cell.

    Members outside their group's largest component fill the first tiles. Every pair includes at least one such tile.
    """
    component_sizes = members.groupBy("leader", "component").count()
    largest = stage(
        component_sizes.groupBy("leader").agg(
            max_by("component", "count").alias("largest")
        )
    )
    members = stage(
        members.join(largest, "leader").withColumn(
            "outside", col("component") != col("largest")
        )
    )
    tile_counts = members.groupBy("leader", "outside").agg(
        _required_tile_count(tile_texts).alias("tiles")
    )
    layout = tile_counts.groupBy("leader").agg(
        F.max(when(col("outside"), col("tiles"))).alias("outer"),
        F.max(when(~col("outside"), col("tiles"))).alias("inner"),
    )
    tile_id = when(col("outside"), _tile_id("outer")).otherwise(
        col("outer") + _tile_id("inner")
    )
    partner_tiles = sequence(
        lit(0), col("outer") + when(col("outside"), col("inner")).otherwise(0) - 1
    )
    paired = members.join(stage(layout.dropna()), "leader").withColumn(
        "partner", explode(partner_tiles)
    )
    cell_id = greatest(tile_id, "partner") * col("outer") + least(tile_id, "partner")
    return paired.select("leader", cell_id.alias("cell"), "key", "component")


def _verify_candidates(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the (``node``, ``hub``) links that connect different components within each cell.

    Shingles are recomputed after the shuffle because texts are half the size of their shingle sets.
    """

    def find_links(cell: pa.Table) -> pa.Table:
        labels = (
            cell["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        links = similarity.spanning_links(
            list(similarity.shingle_sets(cell["text"].combine_chunks())), labels
        )
        nodes, hubs = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table(
            {"node": cell["key"].take(nodes), "hub": cell["key"].take(hubs)}
        )

    by_cell = candidates.select("leader", "cell", "key", "component", "text").groupBy(
        "leader", "cell"
    )
    return by_cell.applyInArrow(find_links, "node string, hub string")


def _join_component_labels(texts: DataFrame, links: DataFrame) -> DataFrame:
    labels = stage(connected_components(links)).withColumnRenamed("node", "key")
    return texts.join(labels, "key", "left").withColumn(
        "component", coalesce("component", "key")
    )
