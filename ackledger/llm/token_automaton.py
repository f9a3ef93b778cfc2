"""A deterministic finite automaton that accepts exactly the token sequences produced by byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with a self-loop for every
symbol and applies two steps for each merge of ``left`` and ``right``, in priority order:

1. Wherever a ``left`` arc is followed by a ``right`` arc, add an arc for the merged token that spans both.
2. Redirect the ``left`` arcs to a copy of their target state without the ``right`` arc. If ``left`` equals ``right``,
   omit the merged token's arc as well.

All arcs with the same label end in the same state, so a state is identified by its incoming token. Columns are ordered
so that each token is directly followed by its descendants, the tokens that later merges build by extending it. A
state's missing arcs then form a few intervals, so the transition table takes megabytes instead of being quadratic in
the vocabulary size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd

from ackledger.llm.arrays import concat_ranges

_NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """BPE automaton built by `compile_merges`. Token IDs are assigned to the base symbols first, then one per merge.

    ``missing_arcs`` holds the sorted bounds of the intervals without arcs, encoded as ``state * vocab_size + column``.
    ``label_edges`` is a trie of the reversed arc labels, in which edge n leads to node n + 1.
    """

    symbols: int
    column: np.ndarray
    missing_arcs: np.ndarray
    label_length: np.ndarray
    label_edges: pd.Index
    node_token: np.ndarray
    next_shorter: np.ndarray

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        cells = states.astype(np.int64) * len(self.column) + self.column[tokens]
        return (
            np.searchsorted(
                self.missing_arcs, cells.astype(self.missing_arcs.dtype), "right"
            )
            % 2
            == 0
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize concatenated non-empty words of the given lengths. Return the token IDs and per-word token counts.

        Each prefix of a word matches exactly one path. Its last arc is the label that ends at that position and is a
        valid transition from the state where the label starts. All words are processed together, one symbol per step,
        and the paths are then recovered by backtracking.
        """
        ends = np.cumsum(lengths)
        offsets = concat_ranges(lengths)
        last_arc = self._longest_labels(symbols, offsets)
        has_next_symbol = np.append(offsets[1:] > 0, False)
        positions = ends - lengths
        while len(positions := positions[has_next_symbol[positions]] + 1):
            pending = positions
            while len(
                pending := pending[
                    self.label_length[last_arc[pending]] <= offsets[pending]
                ]
            ):
                labels = last_arc[pending]
                pending = pending[
                    ~self.has_arc(last_arc[pending - self.label_length[labels]], labels)
                ]
                last_arc[pending] = self.next_shorter[last_arc[pending]]

        on_path = np.zeros(len(symbols), bool)
        positions = ends - 1
        while len(positions):
            on_path[positions] = True
            token_lengths = self.label_length[last_arc[positions]]
            positions = (positions - token_lengths)[token_lengths <= offsets[positions]]
        return last_arc[on_path], np.diff(np.cumsum(on_path)[ends - 1], prepend=0)

    def _longest_labels(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest arc label that ends at each position and starts within the same word."""
        longest = np.empty(len(symbols), np.int64)
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            nodes = (
                self.label_edges.get_indexer(
                    nodes * self.symbols + symbols[positions - depth]
                )
                + 1
            )
            tokens = self.node_token[nodes]
            longest[positions[tokens != _NO_TOKEN]] = tokens[tokens != _NO_TOKEN]
            depth += 1
            active = (nodes > 0) & (offsets[positions] >= depth)
            positions = positions[active]
            nodes = nodes[active]
        return longest


def compile_merges(
    num_symbols: int, merges: Sequence[tuple[int, int]]
) -> TokenAutomaton:
    """Compile ordered BPE merges into an automaton. Merge n creates token ``num_symbols + n`` from two earlier ones."""
    vocab_size = num_symbols + len(merges)
    subtree_sizes = [1] * vocab_size
    for merged in reversed(range(num_symbols, vocab_size)):
        subtree_sizes[merges[merged - num_symbols][0]] += subtree_sizes[merged]
    # A token's column range covers its own column, then those of the descendants that later merges will create.
    ends = np.cumsum(subtree_sizes[:num_symbols]).tolist()
    column = [end - size for end, size in zip(ends, subtree_sizes)]

    missing: list[tuple[tuple[int, int], ...]] = [()] * num_symbols
    labels = {symbol: (symbol,) for symbol in range(num_symbols)}
    for merged, (left, right) in enumerate(merges, num_symbols):
        right_subtree_range = column[right], ends[right]
        ends.append(ends[left])
        ends[left] -= subtree_sizes[merged]
        column.append(ends[left])
        missing.append(missing[right])
        if (
            left in labels
            and right in labels
            and not any(low <= column[right] < high for low, high in missing[left])
        ):
            labels[merged] = labels[left] + labels[right]
            missing[left] += (right_subtree_range,)

    bounds = np.fromiter(chain.from_iterable(chain.from_iterable(missing)), np.int64)
    cells = (
        np.repeat(
            np.arange(vocab_size) * vocab_size,
            [2 * len(intervals) for intervals in missing],
        )
        + bounds
    )
    missing_arcs = np.sort(cells).astype(np.min_scalar_type(vocab_size * vocab_size))
    lengths = np.array([len(labels.get(token, ())) for token in range(vocab_size)])
    return TokenAutomaton(
        num_symbols,
        np.array(column),
        missing_arcs,
        lengths,
        *_build_label_trie(labels, num_symbols, vocab_size),
    )


def _build_label_trie(
    labels: dict[int, tuple[int, ...]], num_symbols: int, vocab_size: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the trie edges, the token at each node, and each token's longest proper suffix that is also a label."""
    children = {}
    token_by_node = {}
    next_shorter = np.full(vocab_size, _NO_TOKEN)
    for token in sorted(labels, key=lambda token_id: len(labels[token_id])):
        node, suffix_token = 0, _NO_TOKEN
        for symbol in reversed(labels[token]):
            suffix_token = token_by_node.get(node, suffix_token)
            node = children.setdefault(node * num_symbols + symbol, len(children) + 1)
        token_by_node[node], next_shorter[token] = token, suffix_token
    node_token = np.array(
        [token_by_node.get(node, _NO_TOKEN) for node in range(len(children) + 1)]
    )
    return pd.Index(list(children)), node_token, next_shorter
