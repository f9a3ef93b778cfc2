"""Suffix array construction by induced sorting (SA-IS) and permuted longest-common-prefix (PLCP) arrays for a shard.

Implements the algorithms of Nong, Zhang and Chan (2009) and Kärkkäinen, Manzini and Puglisi (2009), vectorized
with NumPy.
"""

import numpy as np

from ackledger.llm.arrays import concat_ranges, index_in_run

# Marks a slot that the current scan will fill. Other empty slots hold suffix 0, which induces nothing.
_PENDING = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``symbols`` must be non-negative integers."""
    text = np.zeros(len(symbols) + 1, np.int32)
    text[:-1] = symbols
    text[:-1] += 1
    return _sorted_suffixes(text)[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in ``order``, indexed by byte offset.

    If the same byte precedes both suffixes, the value is one less than at the previous offset. Only the remaining,
    irreducible pairs are compared, eight bytes at a time.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    irreducible = np.ones(size, bool)
    irreducible[1:] = (previous[1:] != previous[:-1] + 1) | (
        data[:-1] != padded[previous[:-1]]
    )

    words = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    match_ends = np.zeros(size, np.int64)
    starts = pos = np.flatnonzero(irreducible)
    prev_pos = previous[starts]
    while len(starts):
        diff_bits = words[pos] ^ words[prev_pos]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & diff_bits - 1) >> 3,
            size - np.maximum(pos, prev_pos),
        )
        match_ends[starts] = pos + matched_bytes
        active = matched_bytes == 8
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    changes = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(text, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[substring_order[is_lms[substring_order]]]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sorted_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign a dense rank to each leftmost S-type (LMS) substring, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    pairs = np.flatnonzero(lengths[:-1] == lengths[1:])
    pair = np.repeat(pairs, lengths[pairs])
    offset = concat_ranges(lengths[pairs])
    differs = lengths[:-1] != lengths[1:]
    differs[pair[text[starts[pair] + offset] != text[starts[pair + 1] + offset]]] = True
    names = np.zeros(len(lms_order), np.int32)
    names[lms_order[1:]] = np.cumsum(differs)
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from the LMS suffixes: L-type in a forward scan, then S-type in a backward scan."""
    counts = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
    ends = np.cumsum(counts)
    starts = ends - counts
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)

    order = np.where(is_s_slot, 0, _PENDING)
    _append_to_buckets(order, starts[1::2], text[lms_positions], lms_positions)
    _scan(order, starts[::2], np.where(is_s_type, -1, text))
    order[is_s_slot] = _PENDING
    order[0] = len(text) - 1
    _scan(order[::-1], len(text) - ends[1::2], np.where(is_s_type, text, -1))
    return order


def _scan(order: np.ndarray, next_free: np.ndarray, bucket_ids: np.ndarray) -> None:
    """Scan ``order`` and append each suffix's predecessor to its bucket, skipping those with bucket ID -1.

    All slots before the first pending one are final, so each iteration processes them as a batch.
    """
    prev_bucket_ids = np.concatenate(
        [np.full(1, -1, bucket_ids.dtype), bucket_ids[:-1]]
    )
    offset, batch_size = 0, 256
    while offset < len(order):
        batch = order[offset : offset + batch_size]
        min_index = batch.argmin()
        finalized = batch[:min_index] if batch[min_index] == _PENDING else batch
        buckets = prev_bucket_ids[finalized]
        inducing = np.flatnonzero(buckets >= 0)
        _append_to_buckets(order, next_free, buckets[inducing], finalized[inducing] - 1)
        offset = offset + len(finalized)
        batch_size = 2 * len(finalized) + 256


def _append_to_buckets(
    order: np.ndarray, next_free: np.ndarray, buckets: np.ndarray, suffixes: np.ndarray
) -> None:
    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    buckets = sorted_keys >> 32
    slots = next_free[buckets] + index_in_run(buckets)
    order[slots] = suffixes[sorted_keys & 0xFFFFFFFF]
    np.maximum.at(next_free, buckets, slots + 1)
