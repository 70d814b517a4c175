"""Flat-array representation of a tree ensemble, for evaluating Arrow batches on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

LEAF = -1
NODE_SCHEMA = (
    "tree_no int, node_no int, feature_no int, threshold double, "
    "left_no int, right_no int, weight_0 double, weight_1 double"
)


def build_node_table(*columns: np.ndarray) -> pa.Table:
    """Build an Arrow table with ``NODE_SCHEMA`` from arrays given in schema order."""
    fields = [definition.split() for definition in NODE_SCHEMA.split(",")]
    schema = pa.schema(
        [
            (name, pa.int32() if dtype == "int" else pa.float64())
            for name, dtype in fields
        ]
    )
    return pa.table(list(columns), schema=schema)


@dataclass(frozen=True, eq=False)
class Trees:
    """A tree ensemble stored as parallel arrays with one entry per node, ordered by tree with the root first.

    ``left`` and ``right`` are indices into these arrays. A row goes left if its value of ``feature``
    is at most ``threshold``. A node's output is ``weight_1 / (weight_0 + weight_1)``.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    weight_0: np.ndarray
    weight_1: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table) -> Self:
        """Build an ensemble from a ``NODE_SCHEMA`` table. Rows may be unsorted and IDs need not be contiguous."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_ids = np.unique(nodes["tree_no"].to_numpy(), return_inverse=True)[1]

        def composite_key(column: str) -> np.ndarray:
            return (tree_ids << 32) + nodes[column].to_numpy()

        return cls(
            tree=tree_ids,
            feature=nodes["feature_no"].to_numpy(),
            threshold=nodes["threshold"].to_numpy(),
            left=np.searchsorted(composite_key("node_no"), composite_key("left_no")),
            right=np.searchsorted(composite_key("node_no"), composite_key("right_no")),
            weight_0=nodes["weight_0"].to_numpy(),
            weight_1=nodes["weight_1"].to_numpy(),
        )

    def to_table(self) -> pa.Table:
        """Convert the ensemble to an Arrow table with ``NODE_SCHEMA``."""
        root = self.roots[self.tree]
        is_leaf = self.feature == LEAF
        node_no = np.arange(len(root)) - root
        threshold = np.where(is_leaf, 0.0, self.threshold)
        children = [
            np.where(is_leaf, LEAF, child - root) for child in (self.left, self.right)
        ]
        return build_node_table(
            self.tree,
            node_no,
            self.feature,
            threshold,
            *children,
            self.weight_0,
            self.weight_1,
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.tree, prepend=-1))

    @property
    def count(self) -> int:
        return int(self.tree[-1]) + 1

    @property
    def outputs(self) -> np.ndarray:
        return self.weight_1 / (self.weight_0 + self.weight_1)

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the indices of the internal nodes of all trees, level by level from the roots."""
        nodes = self.roots
        while len(splits := nodes[self.feature[nodes] != LEAF]):
            yield splits
            nodes = np.concatenate([self.left[splits], self.right[splits]])

    def importances(self, n_features: int) -> np.ndarray:
        """Return Gini feature importances, normalised per tree and averaged over trees with positive total gain."""
        impurity = 2 * self.weight_0 * self.weight_1 / (self.weight_0 + self.weight_1)
        splits = np.flatnonzero(self.feature != LEAF)
        gain = (
            impurity[splits]
            - impurity[self.left[splits]]
            - impurity[self.right[splits]]
        )
        gains = np.zeros((self.count, n_features))
        np.add.at(gains, (self.tree[splits], self.feature[splits]), gain)
        gains = gains[gains.sum(axis=1) > 0]
        return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )

    def path_credits(self, n_features: int) -> np.ndarray:
        """Return each feature's cumulative contribution to the output along the path from the root to each node."""
        outputs = self.outputs
        contributions = np.zeros((n_features, len(self.tree)))
        for splits in self.levels():
            for children in (self.left[splits], self.right[splits]):
                contributions[:, children] = contributions[:, splits]
                contributions[self.feature[splits], children] += (
                    outputs[children] - outputs[splits]
                )
        return contributions
