"""NumPy gradient-boosted decision trees for binary classification on small non-negative integer features.

Each feature value has its own histogram bin, so the split search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from watchdesk.llm.calibration import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` routes values above its threshold to ``2n + 1``, others to ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_reg: float = 2,
    ) -> BoostedTrees:
        """Fit each tree as a Newton step on the log loss of the current ensemble (Chen and Guestrin, 2016)."""
        num_leaves = 2**depth
        num_bins = int(samples.max()) + 1
        model = cls(
            np.zeros((trees, num_leaves), np.int64),
            np.zeros((trees, num_leaves), np.uint8),
            np.zeros((trees, num_leaves)),
        )
        bins = samples + np.arange(samples.shape[1]) * num_bins
        logits = np.zeros(len(samples))
        for tree in range(trees):
            probs = sigmoid(logits)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.ones(len(samples), np.int64)
            for level_start in (2**level for level in range(depth)):
                shape = (level_start, samples.shape[1], num_bins)
                histogram_indices = (
                    bins + (node[:, None] - level_start) * shape[1] * num_bins
                ).ravel()
                residual_sum, hessian_sum = (
                    np.bincount(
                        histogram_indices, np.repeat(values, shape[1]), np.prod(shape)
                    )
                    .reshape(shape)
                    .cumsum(axis=2)
                    for values in (residuals, hessians)
                )
                right_gain = (residual_sum[..., -1:] - residual_sum) ** 2 / (
                    hessian_sum[..., -1:] - hessian_sum + l2_reg
                )
                best_splits = (
                    (residual_sum**2 / (hessian_sum + l2_reg) + right_gain)
                    .reshape(level_start, -1)
                    .argmax(axis=1)
                )
                level_nodes = tree, slice(level_start, 2 * level_start)
                model.features[level_nodes], model.thresholds[level_nodes] = divmod(
                    best_splits, num_bins
                )
                node = model._descend(tree, node, samples)
            leaf = node - num_leaves
            residual_sum, hessian_sum = (
                np.bincount(leaf, values, num_leaves)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + l2_reg)
            logits += model.leaves[tree, leaf]
        return model

    def logits(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_leaves = self.leaves.shape
        result = np.zeros(len(samples))
        for tree in range(num_trees):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = self._descend(tree, node, samples)
            result += self.leaves[tree, node - num_leaves]
        return result

    def _descend(self, tree: int, node: np.ndarray, samples: np.ndarray) -> np.ndarray:
        feature_values = samples.take(
            np.arange(0, samples.size, samples.shape[1])
            + self.features[tree].take(node)
        )
        return 2 * node + (feature_values > self.thresholds[tree].take(node))
