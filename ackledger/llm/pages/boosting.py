"""Gradient-boosted oblivious trees. Each level applies one split to all rows, so prediction is easily vectorised."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEAF_PENALTY = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble. Each tree is stored as its (feature name, threshold) splits and its leaf values."""

    trees: list[tuple[list[tuple[str, int]], list[float]]]

    def log_odds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        total = np.zeros(len(next(iter(features.values()))), np.float32)
        for splits, leaf_values in self.trees:
            leaf_idx = np.zeros(len(total), np.uint8)
            for name, threshold in splits:
                leaf_idx += leaf_idx + (features[name] > threshold)
            total += np.array(leaf_values, np.float32).take(leaf_idx)
        return total

    def to_lines(self) -> str:
        return "".join(json.dumps(tree) + "\n" for tree in self.trees)

    @classmethod
    def from_lines(cls, text: str) -> "BoostedTrees":
        return cls(list(map(json.loads, text.splitlines())))


def fit_trees(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss.

    Feature values must be bin indices below 32. Each tree uses a random half of the features.
    """
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        names = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        leaf_idx = np.zeros(len(labels), np.intp)
        splits = []
        for level in range(depth):
            bin_offsets = leaf_idx * _BINS
            gains = np.array(
                [
                    _split_gains(
                        bin_offsets + features[name], 2**level, residuals, hessians
                    )
                    for name in names
                ]
            )
            best_feature, threshold = divmod(int(gains.argmax()), _BINS)
            splits.append((names[best_feature], threshold))
            leaf_idx = 2 * leaf_idx + (features[names[best_feature]] > threshold)
        step = np.bincount(leaf_idx, residuals, 2**depth) / (
            np.bincount(leaf_idx, hessians, 2**depth) + _LEAF_PENALTY
        )
        leaf_values = (learning_rate * step).round(3)
        log_odds += leaf_values[leaf_idx]
        trees.append((splits, leaf_values.tolist()))
    return BoostedTrees(trees)


def _split_gains(
    bin_idx: np.ndarray, num_leaves: int, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the loss reduction, up to a constant, from splitting all leaves at each threshold of one feature."""
    residual_sums, hessian_sums = (
        np.bincount(bin_idx, values, num_leaves * _BINS)
        .reshape(num_leaves, _BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    right_gain = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + _LEAF_PENALTY
    )
    return (residual_sums**2 / (hessian_sums + _LEAF_PENALTY) + right_gain).sum(axis=0)
