"""Tests for the array-based tree representation and both leaf lookup strategies, checked against brute force."""

import random

import numpy as np
import pytest

from churn_spark.models import leaves
from churn_spark.models.leaves import LeafAggregator
from churn_spark.models.trees import LEAF, NODE_SCHEMA, Trees
from tests.support import create_arrow_table

THRESHOLDS = [-1.0, -0.5, 0.0, 0.25, 1.0]
FEATURE_VALUES = [*THRESHOLDS, -0.0, -0.75, 0.1, 1e308, -np.inf, np.inf]


def generate_random_nodes(
    rng: random.Random, depth: int
) -> dict[tuple[int, int], tuple]:
    """Generate random trees with non-contiguous IDs, repeated thresholds, unreachable leaves and a single-node tree."""
    nodes = {}

    def add_subtree(tree_no: int, node_no: int, remaining_depth: int) -> None:
        weights = rng.random() + 0.1, rng.random()
        if not remaining_depth or rng.random() < 0.1:
            nodes[tree_no, node_no] = (LEAF, 0.0, LEAF, LEAF, *weights)
            return
        children = 3 * node_no + 2, 3 * node_no + 1
        nodes[tree_no, node_no] = (
            rng.choice([0, 2]),
            rng.choice(THRESHOLDS),
            *children,
            *weights,
        )
        for child in children:
            add_subtree(tree_no, child, remaining_depth - 1)

    for tree_no in (3, 4, 9, 20):
        add_subtree(tree_no, 0, 0 if tree_no == 4 else depth)
    return nodes


def build_trees(nodes: dict) -> Trees:
    return Trees.from_table(
        create_arrow_table(
            NODE_SCHEMA, [(*key, *node) for key, node in reversed(nodes.items())]
        )
    )


def reference_predict(nodes: dict, point) -> float:
    total = 0.0
    for tree_no in {tree_no for tree_no, _ in nodes}:
        node = nodes[tree_no, 0]
        while node[0] != LEAF:
            node = nodes[tree_no, node[2] if point[node[0]] <= node[1] else node[3]]
        total += node[5] / (node[4] + node[5])
    return total


def outputs(trees: Trees, points: np.ndarray) -> np.ndarray:
    return LeafAggregator(trees, trees.outputs[np.newaxis])(points)[:, 0]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    return np.array([[a, 7.0, b] for a in FEATURE_VALUES for b in FEATURE_VALUES])


@pytest.mark.parametrize("room_for_masks", [0, 10**9])
@pytest.mark.parametrize("depth", [0, 1, 4, 6, 9])
def test_leaf_sums_match_reference_traversal(
    monkeypatch, points, room_for_masks, depth
):
    monkeypatch.setattr(leaves, "_MAX_MASK_WORDS", room_for_masks)
    for seed in range(5):
        nodes = generate_random_nodes(random.Random(seed), depth)
        np.testing.assert_allclose(
            outputs(build_trees(nodes), points),
            [reference_predict(nodes, point) for point in points],
        )


def test_predictions_are_independent_of_batching(points):
    trees = build_trees(generate_random_nodes(random.Random(1), 6))
    assert [outputs(trees, point[np.newaxis])[0] for point in points] == outputs(
        trees, points
    ).tolist()
    assert outputs(trees, points[:0]).size == 0


def test_root_outputs_plus_feature_contributions_equal_prediction(points):
    trees = build_trees(generate_random_nodes(random.Random(3), 6))
    contributions = LeafAggregator(trees, trees.path_credits(3))(points)
    np.testing.assert_allclose(
        trees.outputs[trees.roots].sum() + contributions.sum(axis=1),
        outputs(trees, points),
    )
    assert not contributions[:, 1].any()


def test_importances_ignore_trees_without_splits():
    pure_leaves = [
        (0, 1, LEAF, 0.0, LEAF, LEAF, 4.0, 0.0),
        (0, 2, LEAF, 0.0, LEAF, LEAF, 0.0, 4.0),
    ]
    nodes = [
        (0, 0, 1, 0.0, 1, 2, 4.0, 4.0),
        *pure_leaves,
        (1, 0, LEAF, 0.0, LEAF, LEAF, 4.0, 4.0),
    ]
    assert Trees.from_table(create_arrow_table(NODE_SCHEMA, nodes)).importances(
        2
    ).tolist() == [0.0, 1.0]
