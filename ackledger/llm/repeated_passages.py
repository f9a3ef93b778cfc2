"""Exact substring deduplication of a corpus, using suffix arrays over content-defined shards.

A window is a substring of the minimum match length, and its anchor (minimizer) is the smallest hash of its fixed-length
substrings. Identical windows have the same anchor. Texts are split into segments of consecutive windows that share an
anchor, and segments are sharded by anchor. All occurrences of a window therefore land in the same shard, where a suffix
array finds them.

Segments whose anchor occurs only once contain no duplicates and are skipped, and identical segments are deduplicated
before sharding. Segments with a skewed anchor are split recursively using longer anchors. At the last level the anchor
covers the whole window, so even very frequent passages can be split.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ackledger.llm.arrays import (
    concat_ranges,
    flatten_binary,
    flatten_lists,
    index_in_run,
    slice_by_bytes,
    is_run_start,
)
from ackledger.llm.columns import digest, unique_column_name, text_or_empty
from ackledger.llm.staging import stage_result
from ackledger.llm.suffix_array import permuted_lcp, suffix_array
from ackledger.operators.skew import fits_broadcast
from ackledger.operators.spells import merge_spans
from ackledger.storage.scratch import stage

SHARD_BYTES = 1024 * 1024
_SEGMENT_WINDOWS = 1024
_SLICE_BYTES = 4 * 1024 * 1024

# Number of windows hashed per batch, sized to keep the working arrays in the CPU cache.
_HASH_BATCH_SIZE = 32_768
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` long and occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Matches never cross document boundaries.
    Adds or replaces ``removed_spans``, the merged ``start`` and ``end`` byte offsets, and ``kept_bytes``, the remaining
    UTF-8 text. ``kept_bytes`` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. IDs may be null or non-unique. Each row is a separate document, so duplicate rows
    match each other. Texts are not truncated, and empty input returns an empty DataFrame. ``shard_bytes`` does not
    affect the result.
    """
    if min_bytes < 2:
        raise ValueError("a passage must have at least two bytes")
    key_col, ranges_col, out_col = (
        unique_column_name(docs, name) for name in ("piece", "ranges", "outcome")
    )
    data = text_or_empty("text").cast("binary")
    doc_key = digest(concat_ws(":", xxhash64("doc_id"), text_or_empty("text")))
    anchor_sizes = sorted(
        {min_bytes - int(min_bytes * fraction) for fraction in (0.75, 0.1, 0)}
    )

    def find_document_ranges() -> DataFrame:
        pieces = docs.select(
            doc_key.alias("piece"),
            data.alias("data"),
            lit(1).cast("long").alias("copies"),
        )
        matches = _find_repeated_ranges(pieces, min_bytes, anchor_sizes, shard_bytes)
        return (
            matches.groupBy("piece")
            .agg(sort_array(collect_set(array("start", "end"))))
            .toDF(key_col, ranges_col)
        )

    matches = stage_result(docs.sparkSession, find_document_ranges)
    if fits_broadcast(matches):
        matches = broadcast(matches)
    joined = docs.withColumn(key_col, doc_key).join(matches, key_col, "left")
    remove_udf = arrow_udf(
        _remove_ranges,
        "struct<spans: array<struct<start: long, end: long>>, kept: binary>",
    )
    cleaned = joined.withColumn(
        out_col, remove_udf(when(col(ranges_col).isNotNull(), data), ranges_col)
    )
    results = {
        "removed_spans": col(out_col)["spans"],
        "kept_bytes": coalesce(col(out_col)["kept"], data),
    }
    return cleaned.withColumns(results).drop(key_col, ranges_col, out_col)


def _find_repeated_ranges(
    pieces: DataFrame, window: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Find the ``start`` and ``end`` of repeats in each ``piece``, counting each row's ``data`` ``copies`` times."""
    anchor_size, *longer_sizes = anchor_sizes
    full_plan = stage(_plan_segments(pieces, window, anchor_size))
    plan = full_plan.where("copies > 0")
    duplicates = full_plan.where("copies = 0")
    repeated = stage(
        plan.groupBy("anchor")
        .agg(F.sum("seen").alias("seen"))
        .where("seen > 1")
        .select("anchor")
    )
    occurrences = stage(
        _read_segments(pieces, plan.join(repeated, "anchor", "left_semi"))
    )
    distinct = occurrences.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies")
    )
    segments = stage(
        distinct.withColumns({"piece": digest("data"), "size": octet_length("data")})
    )

    bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed = stage(bytes_per_anchor.where(col("size") > shard_bytes).select("anchor"))
    num_shards = 1 + (segments.agg(F.sum("size")).first()[0] or 0) // shard_bytes
    if longer_sizes and not skewed.isEmpty():
        refined = _find_repeated_ranges(
            stage(segments.join(skewed, "anchor")), window, longer_sizes, shard_bytes
        )
        merged = merge_spans(
            refined.toDF("piece", "first", "last").withColumn("sightings", lit(1)),
            "piece",
            gap=1,
        )
        matches = _search_shards(
            segments.join(skewed, "anchor", "left_anti"), window, num_shards
        )
        matches = matches.union(merged.drop("sightings"))
    else:
        matches = _search_shards(segments, window, num_shards)
    joined = occurrences.join(
        stage(matches).withColumnRenamed("piece", "segment"), "segment"
    )
    ranges = joined.select(
        "piece",
        *[(col("offset") + col(bound)).alias(bound) for bound in ("start", "end")],
    )
    return ranges.union(
        duplicates.select("piece", "offset", col("offset") + col("size"))
    )


def _plan_segments(pieces: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Compute the ``piece``, ``offset``, ``size`` and ``anchor`` of each segment.

    ``seen`` is 1 only if the segment cannot contain a repeat on its own. Identical segments within a batch are combined
    map-side: the first gets the total ``copies`` and the rest get 0.
    """

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[part]
            for source in batches
            for part in slice_by_bytes(source["data"], _SLICE_BYTES)
        ):
            row, offset, num_windows, anchor = _split_into_segments(
                *flatten_binary(batch["data"]), window, anchor_size
            )
            texts = batch["data"].to_numpy(zero_copy_only=False)[row]
            size = num_windows + window - 1
            first_indices = _first_duplicate_indices(texts, offset, size, anchor)
            copies = np.bincount(
                first_indices, batch["copies"].to_numpy()[row], len(row)
            ).astype(np.int64)
            segments = zip(texts, offset.tolist(), num_windows.tolist())
            seen = copies + [
                _may_overlap_itself(*segment, window) for segment in segments
            ]
            columns = [
                batch["piece"].take(row),
                offset,
                size,
                anchor.view(np.int64),
                copies,
                seen,
            ]
            yield pa.record_batch(
                columns, ["piece", "offset", "size", "anchor", "copies", "seen"]
            )

    eligible = pieces.select("piece", "data", "copies").where(
        octet_length("data") >= window
    )
    return eligible.mapInArrow(
        plan_batches,
        "piece binary, offset long, size long, anchor long, copies long, seen long",
    )


def _first_duplicate_indices(
    texts: np.ndarray, offset: np.ndarray, size: np.ndarray, anchor: np.ndarray
) -> np.ndarray:
    """Map each segment to the first one with the same anchor and size, or to itself if their bytes differ."""
    order = np.lexsort((size, anchor))
    indices = np.arange(len(size))
    first_indices = np.empty_like(indices)
    first_indices[order] = order[
        indices - np.minimum(index_in_run(anchor[order]), index_in_run(size[order]))
    ]
    for i in np.flatnonzero(first_indices != indices):
        first = first_indices[i]
        if not texts[i].startswith(
            texts[first][offset[first] : offset[first] + size[first]], offset[i]
        ):
            first_indices[i] = i
    return first_indices


def _may_overlap_itself(
    text: bytes, offset: int, num_windows: int, window: int
) -> bool:
    """Check whether the bytes shared by a segment's windows recur within it, as they must if two windows are equal."""
    last_start = offset + num_windows - 1
    return (
        text.find(
            text[last_start : offset + window], last_start + 1, last_start + window
        )
        >= 0
    )


def _split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Split the texts delimited by ``bounds`` and return each segment's row index, offset, window count and anchor."""
    changes, anchors = _find_anchor_changes(data, window, anchor_size)
    start_limits = bounds[1:] - window + 1
    split_points = np.unique(np.concatenate([changes, bounds[:-1], start_limits]))
    in_bounds = (
        split_points[:-1]
        < start_limits[np.searchsorted(bounds, split_points[:-1], "right") - 1]
    )
    starts = split_points[:-1][in_bounds]
    ends = split_points[1:][in_bounds]

    segment_counts = -((starts - ends) // _SEGMENT_WINDOWS)
    starts = (
        np.repeat(starts, segment_counts)
        + concat_ranges(segment_counts) * _SEGMENT_WINDOWS
    )
    lengths = np.minimum(np.repeat(ends, segment_counts) - starts, _SEGMENT_WINDOWS)
    row = np.searchsorted(bounds, starts, "right") - 1
    return (
        row,
        starts - bounds[row],
        lengths,
        anchors[np.searchsorted(changes, starts, "right") - 1],
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each window whose anchor differs from the previous window's."""
    chunk_size = _HASH_BATCH_SIZE + window - 1
    powers, inv_powers = (
        np.cumprod(np.full(chunk_size, pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    powers *= _HASH_BASE
    sums = np.zeros(chunk_size + 1, np.uint64)
    starts, anchors = [], []
    for start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        chunk = data[start : start + chunk_size]
        count = len(chunk) - anchor_size + 1
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1 : len(chunk) + 1])
        min_hashes = (sums[anchor_size : len(chunk) + 1] - sums[:count]) * inv_powers[
            :count
        ]
        width = anchor_size
        while step := min(width - anchor_size + 1, window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        changes = np.flatnonzero(is_run_start(min_hashes))
        starts.append(start + changes)
        anchors.append(min_hashes[changes])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    return starts[is_run_start(anchors)], anchors[is_run_start(anchors)]


def _read_segments(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """Extract the ``data`` of each planned segment and add its digest as ``segment``."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            source[part]
            for source in batches
            for part in slice_by_bytes(source["data"], SHARD_BYTES)
        ):
            row = batch["cuts"].value_parent_indices()
            segment_specs = batch["cuts"].flatten()
            offset, size, anchor, copies = segment_specs.flatten()
            texts = batch["data"].to_numpy(zero_copy_only=False)[row.to_numpy()]
            data = [
                text[start : start + n]
                for text, start, n in zip(texts, offset.to_numpy(), size.to_numpy())
            ]
            columns = [
                batch["piece"].take(row),
                copies,
                anchor,
                offset,
                pa.array(data, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["piece", "copies", "anchor", "offset", "data"]
            )

    by_piece = plan.groupBy("piece").agg(
        collect_set(struct("offset", "size", "anchor", "copies")).alias("cuts")
    )
    joined = pieces.join(stage(by_piece), "piece").select(
        "piece", "data", sort_array("cuts").alias("cuts")
    )
    segments = joined.mapInArrow(
        read_batches, "piece binary, copies long, anchor long, offset long, data binary"
    )
    return segments.withColumn("segment", digest("data"))


def _search_shards(segments: DataFrame, window: int, num_shards: int) -> DataFrame:
    """Find each segment's repeated ranges, skipping the suffix sort for anchors whose segments are all duplicated."""

    def search_shard(shard: pa.Table) -> pa.Table:
        needs_search = pc.field("anchor").isin(
            shard.filter(pc.field("copies") == 1)["anchor"].combine_chunks()
        )
        duplicates = shard.filter(~needs_search)
        remaining = shard.filter(needs_search)
        ends = pc.binary_length(duplicates["data"]).cast(pa.int64())
        ranges = pa.table(
            {
                "piece": duplicates["piece"],
                "start": np.zeros(len(duplicates), np.int64),
                "end": ends,
            }
        )
        return (
            pa.concat_tables([ranges, _ranges_by_suffix_array(remaining, window)])
            if len(remaining)
            else ranges
        )

    sharded = segments.drop("size").withColumn(
        "shard", pmod(xxhash64("anchor"), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "piece binary, start long, end long"
    )


def _ranges_by_suffix_array(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's repeated ranges by grouping adjacent sorted suffixes that share a prefix of ``window`` bytes."""
    data, bounds = flatten_binary(shard["data"])
    order = suffix_array(data)
    group_ids = np.empty(len(data), np.int64)
    group_ids[order] = np.cumsum((permuted_lcp(data, order) < window)[order])
    row = np.repeat(np.arange(len(shard)), np.diff(bounds))
    in_bounds = np.arange(len(data)) + window <= bounds[1:][row]
    is_repeated = (
        in_bounds
        & (np.bincount(group_ids, shard["copies"].to_numpy()[row] * in_bounds) > 1)[
            group_ids
        ]
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    row_offsets = bounds[row[run_starts]]
    range_columns = {
        "start": run_starts - row_offsets,
        "end": run_ends - 1 + window - row_offsets,
    }
    return pa.table({"piece": shard["piece"].take(row[run_starts]), **range_columns})


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges into ``spans`` and concatenate the remaining bytes as ``kept``."""
    results = []
    for text, text_ranges in zip(texts.to_numpy(zero_copy_only=False), ranges):
        if text is None:
            results.append(([], None))
            continue
        starts, ends = flatten_lists(text_ranges.values)[0].reshape(-1, 2).T
        ends = np.maximum.accumulate(ends)
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        remaining = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        results.append((list(zip(starts, ends)), remaining))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
    )
