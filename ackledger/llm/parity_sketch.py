"""Parity sketches of shingle sets, and an exact Jaccard join over a few hundred sets within a single task.

Each shingle flips the bit selected by its hash. Shingles shared by two sets cancel out, so the Hamming distance between
their sketches is at most the size of their symmetric difference, which the Jaccard threshold bounds. By the pigeonhole
principle, if the sketch has more blocks than that bound, similar sets must agree on at least one whole block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ackledger.llm.arrays import slice_by_bytes, is_run_start

_SLICE_BYTES = 2 * 1024 * 1024

# Blocks added beyond the pigeonhole minimum, so that even tiny sets rarely have too few non-empty blocks.
_EXTRA_BLOCKS = 16

# With this many bits per allowed difference, collisions reduce a distance at the threshold by about 10%.
_BITS_PER_DIFFERENCE = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the threshold must be 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width produces one
        shingle, and a text with no words produces none.
        """
        for batch_slice in slice_by_bytes(texts, _SLICE_BYTES):
            trimmed = pc.ascii_trim_whitespace(
                pc.ascii_lower(texts[batch_slice].fill_null(""))
            )
            word_lists = pc.ascii_split_whitespace(trimmed)
            words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
            vocab_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)),
                np.uint64,
            )
            word_hashes = vocab_hashes[words.indices.to_numpy()]
            shingles = _shingle_hashes(word_hashes, self.words)
            offsets = word_lists.offsets.to_pylist()
            for start, end, n_bytes in zip(
                offsets, offsets[1:], pc.binary_length(trimmed).to_pylist()
            ):
                if n_bytes == 0:
                    yield word_hashes[:0]
                elif end - start < self.words:
                    yield _shingle_hashes(word_hashes[start:end], end - start)
                else:
                    sorted_shingles = np.sort(shingles[start : end - self.words + 1])
                    yield sorted_shingles[is_run_start(sorted_shingles)]

    def slack(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def banded_blocks(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield the band, block keys and number of prunable keys for each size band that a set is joined in.

        A band covers all set sizes with the same bit length, and a pair is joined in the band of its smaller set.
        Matching sets share a key in that band, even after each drops its prunable keys from the end of any common
        ordering (prefix filtering).

        A block's key is the XOR of its hashes. Empty blocks get no key because they would match everywhere. Matching
        sets that agree only on empty blocks both have few non-empty ones, so all such sets also get a sentinel key.
        """
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            band_max_size = 2**band - 1
            block_ids = (shingles >> 32) * (
                self.slack(band_max_size) * 5 // 4 + _EXTRA_BLOCKS
            ) >> 32
            keys = np.bitwise_xor.reduceat(
                shingles, np.flatnonzero(is_run_start(block_ids))
            )
            n_required = self.slack(min(size, band_max_size)) + 1
            if 0 < len(keys) < n_required:
                keys = np.append(keys, np.uint64(0))
            yield band, keys + band, max(0, len(keys) - n_required)

    def spanning_links(
        self, sets: Sequence[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs that form a spanning forest of the matches, given the already connected ``components``.

        Only pairs within the Hamming distance bound are verified, nearest first.
        """
        sizes, sketches = self._sizes_and_sketches(sets)
        components = components.copy()
        for i in range(1, len(sets)):
            candidates = self._within_reach(
                i, np.flatnonzero(components[:i] != components[i]), sizes, sketches
            )
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * overlap >= self.percent * (sizes[i] + sizes[j] - overlap):
                    yield i, int(j)
                    components[components == components[i]] = components[j]
                    candidates = candidates[components[candidates] != components[i]]

    def link_matrix(
        self, sets: Sequence[np.ndarray], pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return the adjacency matrix of matches among pairs in the symmetric ``pair_mask``. Sets must be non-empty."""
        sizes, sketches = self._sizes_and_sketches(sets)
        shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        ids_by_set = np.split(shingle_ids, np.cumsum(sizes))
        in_current_set = np.zeros(len(shingles), bool)
        adjacency = np.zeros_like(pair_mask)
        for i in range(1, len(sets)):
            candidates = self._within_reach(
                i, np.flatnonzero(pair_mask[i, :i]), sizes, sketches
            )
            in_current_set[ids_by_set[i]] = True
            overlap = np.array(
                [np.count_nonzero(in_current_set[ids_by_set[j]]) for j in candidates],
                np.int64,
            )
            in_current_set[ids_by_set[i]] = False
            adjacency[i, candidates] = 100 * overlap >= self.percent * (
                sizes[i] + sizes[candidates] - overlap
            )
        return adjacency | adjacency.T

    def _sizes_and_sketches(
        self, sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(shingles) for shingles in sets])
        n_bits = 64 * (4 + _BITS_PER_DIFFERENCE * self.slack(int(sizes.max())) // 64)
        return sizes, np.stack([bit_sketch(shingles, n_bits) for shingles in sets])

    def _within_reach(
        self,
        index: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        sketches: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` within the Hamming distance bound of the set at ``index``, nearest first."""
        distance = np.bitwise_count(sketches[candidates] ^ sketches[index]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = distance * (100 + self.percent) <= (
            sizes[candidates] + sizes[index]
        ) * (100 - self.percent)
        return candidates[within_bound][np.argsort(distance[within_bound])]


def bit_sketch(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a parity sketch of ``n_bits`` bits, which must be a multiple of 64."""
    flip_counts = np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = _splitmix64_finalise(word_hashes)
    for offset in range(1, width):
        hashes = _splitmix64_finalise(hashes[:-1] + word_hashes[offset:])
    return hashes


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
