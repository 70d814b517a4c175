"""Vectorised leaf lookup and leaf value aggregation for tree ensembles."""

from functools import cached_property

import numpy as np

from churn_spark.models.trees import LEAF, Trees

_WORD_BITS = 64
# Bitmask lookup is faster than traversal when the masks fit in 64 MB and each tree needs few words.
_MAX_MASK_WORDS = 8_000_000
_MAX_WORDS_PER_TREE = 16
# Process rows in chunks small enough for the temporary arrays to fit in the CPU cache.
_SLICE_CELLS = 32_768


class _TraversalLookup:
    """Find leaves by traversing each tree from its root. Supports trees of any size."""

    def __init__(self, trees: Trees):
        self.trees, self.roots = trees, trees.roots
        self.width = trees.count
        self.node_of_slot = np.arange(len(trees.tree))

    def slots(self, feature_matrix: np.ndarray) -> np.ndarray:
        trees = self.trees
        current_nodes = np.tile(self.roots, len(feature_matrix))
        active = np.arange(len(current_nodes))
        while len(active := active[trees.feature[current_nodes[active]] != LEAF]):
            nodes = current_nodes[active]
            goes_left = (
                feature_matrix[active // self.width, trees.feature[nodes]]
                <= trees.threshold[nodes]
            )
            current_nodes[active] = np.where(
                goes_left, trees.left[nodes], trees.right[nodes]
            )
        return current_nodes.reshape(len(feature_matrix), self.width)


class _BitmaskLookup:
    """Branchless leaf lookup based on Lucchese et al., "QuickScorer" (SIGIR 2015).

    Each leaf is assigned one bit. For each feature and each bin between consecutive thresholds, a mask
    marks the leaves reachable from that bin. ANDing a row's masks leaves exactly one bit set per tree.
    """

    def __init__(
        self, trees: Trees, bin_edges: list[np.ndarray], words_per_tree: np.ndarray
    ):
        leaves = np.flatnonzero(trees.feature == LEAF)
        tree_ids = trees.tree[leaves]
        word, bit = np.divmod(
            np.arange(len(leaves)) - np.searchsorted(tree_ids, tree_ids), _WORD_BITS
        )
        word += (np.cumsum(words_per_tree) - words_per_tree)[tree_ids]
        leaf_bits = np.uint64(1) << bit.astype(np.uint64)

        self.cuts = bin_edges
        self.width = int(words_per_tree.sum())
        # Each word has an extra sentinel slot, used when none of its leaves is reached.
        self.first_slot = np.arange(self.width) * (_WORD_BITS + 1)
        self.node_of_slot = np.full(self.width * (_WORD_BITS + 1), len(trees.tree))
        self.node_of_slot[self.first_slot[word] + bit] = leaves
        self.masks = []
        for feature, thresholds in enumerate(bin_edges):
            toggles = np.zeros((len(thresholds) + 2, self.width), np.uint64)
            for bound in self._gap_ranges(trees, feature, thresholds):
                np.bitwise_xor.at(toggles, (bound[leaves], word), leaf_bits)
            self.masks.append(np.bitwise_xor.accumulate(toggles, out=toggles))

    @staticmethod
    def _gap_ranges(
        trees: Trees, feature: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each node, the half-open range of the feature's bins from which it is reachable."""
        start = np.zeros(len(trees.tree), int)
        stop = np.full(len(trees.tree), len(thresholds) + 1)
        for splits in trees.levels():
            left = trees.left[splits]
            right = trees.right[splits]
            uses_feature = trees.feature[splits] == feature
            split_bin = (np.searchsorted(thresholds, trees.threshold[splits]) + 1).clip(
                start[splits], stop[splits]
            )
            start[left], stop[left] = start[splits], np.where(
                uses_feature, split_bin, stop[splits]
            )
            start[right], stop[right] = (
                np.where(uses_feature, split_bin, start[splits]),
                stop[splits],
            )
        return start, stop

    def slots(self, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_mask = self.masks[0][self.cuts[0].searchsorted(feature_matrix[:, 0])]
        for feature in range(1, len(self.cuts)):
            leaf_mask &= self.masks[feature][
                self.cuts[feature].searchsorted(feature_matrix[:, feature])
            ]
        leaf_mask -= np.uint64(1)
        return self.first_slot + np.bitwise_count(leaf_mask)


class LeafAggregator:
    """Sum each row of ``node_values`` (one value per node) over the leaves that a feature vector reaches.

    The lookup structure is built lazily, so only the compact tree arrays are serialised to executors.
    """

    def __init__(self, trees: Trees, node_values: np.ndarray):
        self.trees, self.payloads = trees, node_values

    @cached_property
    def _finder(self) -> _BitmaskLookup | _TraversalLookup:
        trees = self.trees
        features = range(max(trees.feature.max(), 0) + 1)
        bin_edges = [
            np.unique(trees.threshold[trees.feature == feature]) for feature in features
        ]
        words_per_tree = -(
            -np.bincount(trees.tree[trees.feature == LEAF]) // _WORD_BITS
        )
        mask_words = (
            sum(len(thresholds) + 2 for thresholds in bin_edges) * words_per_tree.sum()
        )
        if (
            mask_words <= _MAX_MASK_WORDS
            and words_per_tree.mean() <= _MAX_WORDS_PER_TREE
        ):
            return _BitmaskLookup(trees, bin_edges, words_per_tree)
        return _TraversalLookup(trees)

    @cached_property
    def _payloads_by_slot(self) -> list[np.ndarray]:
        return [
            np.append(values, 0.0)[self._finder.node_of_slot]
            for values in self.payloads
        ]

    def __call__(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf sums with shape ``(len(feature_matrix), len(node_values))``."""
        sums = np.empty((len(feature_matrix), len(self.payloads)))
        chunk_size = max(1, _SLICE_CELLS // self._finder.width)
        for start in range(0, len(feature_matrix), chunk_size):
            slots = self._finder.slots(feature_matrix[start : start + chunk_size])
            for column, values in enumerate(self._payloads_by_slot):
                sums[start : start + chunk_size, column] = values.take(slots).sum(
                    axis=1
                )
        return sums
