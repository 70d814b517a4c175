import math
from dataclasses import replace

import numpy as np
import pytest

from churn_spark.llm import neighbour_scan
from churn_spark.llm.neighbour_graph import build_neighbour_graph
from churn_spark.llm.neighbour_search import find_nearest_neighbours
from churn_spark.llm.tables import Checkpoint
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def true_pairs(vectors: np.ndarray, query_ids: range) -> set[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return {
        (query_id, int(neighbour_id))
        for query_id in query_ids
        for neighbour_id in np.argsort(-(unit_vectors @ unit_vectors[query_id]))[1:6]
    }


def test_widens_narrow_beam_to_reach_recall_for_indexed_and_new_queries(spark, caplog):
    caplog.set_level("INFO", "churn_spark")
    vectors = np.random.default_rng(0).normal(size=(3050, 32))
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    graph = build_neighbour_graph(vectors_df.filter("vec_id < 3000"))
    result = find_nearest_neighbours(
        graph, vectors_df.filter("vec_id >= 2950"), beam_width=12, min_recall=0.98
    ).collect()
    assert "A beam of 24 finds" in caplog.text
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors[:3000].T
    np.fill_diagonal(similarities, -2)
    top5_cutoff = np.sort(similarities, axis=1)[:, -5]
    assert len(result) == 500 and all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id])
        for row in result
    )
    for is_new in (False, True):
        group_rows = [row for row in result if (row.query_id >= 3000) == is_new]
        assert (
            np.mean(
                [
                    similarities[row.query_id, row.vec_id] >= top5_cutoff[row.query_id]
                    for row in group_rows
                ]
            )
            >= 0.95
        )


def test_ranks_large_near_duplicate_groups_by_unquantized_vectors(spark, caplog):
    caplog.set_level("INFO", "churn_spark")
    vectors = np.random.default_rng(1).normal(size=(4000, 32))
    # The first group's quantized codes differ only by rounding; the second group's codes are identical.
    vectors[:2000] = vectors[0] + 3e-3 * vectors[:2000]
    vectors[2000:3000] = np.sign(vectors[2000]) + 1e-4 * vectors[2000:3000]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        build_neighbour_graph(vectors_df), vectors_df.filter("vec_id % 50 = 0")
    ).collect()
    pairs = {(row.query_id, row.vec_id) for row in result}
    expected_by_group = [
        true_pairs(vectors, range(*bounds, 50))
        for bounds in ((0, 2000), (2000, 3000), (3000, 4000))
    ]
    recalls = [len(pairs & expected) / len(expected) for expected in expected_by_group]
    assert len(result) == 400 and recalls[:2] == [1, 1] and recalls[2] >= 0.95, recalls
    assert (
        60
        <= next(
            record.args[0]
            for record in caplog.records
            if "distinct queries" in record.msg
        )
        < 70
    )


def test_finds_neighbours_unreachable_in_graph(spark, caplog):
    vectors = np.random.default_rng(3).normal(size=(400, 8))
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    graph = build_neighbour_graph(vectors_df, max_iterations=0)
    # Make half of the nodes unreachable by dropping every edge that touches a node with an odd hash.
    disconnected_graph = replace(
        graph, edges=graph.edges.filter("node % 2 = 0 AND other % 2 = 0")
    )
    result = find_nearest_neighbours(
        disconnected_graph, vectors_df.filter("vec_id < 40")
    ).collect()
    recall = (
        len(
            {(row.query_id, row.vec_id) for row in result}
            & true_pairs(vectors, range(40))
        )
        / 200
    )
    assert len(result) == 200 and recall == 1, recall
    assert "Recall stalls" in caplog.text


def test_exact_scan_merges_tiles_and_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbour_scan, "_BLOCK_VALUES", 60)
    vectors = np.random.default_rng(2).integers(1, 4, size=(90, 3)).astype(float)
    probes = Checkpoint(
        create_df(
            spark, "probe long, wanted array<double>", enumerate(vectors[:50].tolist())
        )
    )
    vectors_df = create_df(
        spark, "vec_id long, vector array<double>", enumerate(vectors.tolist())
    )
    result = neighbour_scan.find_exact_neighbours(
        probes, Checkpoint(vectors_df.withColumn("node", vectors_df.vec_id)), 3, 5
    )
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors[:50] @ vectors.T / np.outer(norms[:50], norms)
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (probe, rank, vec_id)
        for probe, neighbour_ids in enumerate(nearest)
        for rank, vec_id in enumerate(neighbour_ids, 1)
    ]
    assert_same_rows(result.select("probe", "rank", "vec_id"), expected)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [2.0, 0.0]) for vec_id in range(20, 300)),
    ]
    rows += [(10, [1.0]), (11, [3.0, 4.0]), (11, [3.0, 4.0]), (12, [0.0, 1.0])]
    vectors_df = add_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "vector", "score"
    )
    result = find_nearest_neighbours(
        build_neighbour_graph(vectors_df),
        vectors_df.filter("vec_id IN (0, 2, 4, 12, 20, 299)"),
        count=3,
    )
    expected = {
        12: [(11, 0.8), (10, 0.0), (20, 0.0)],
        20: [(10, 1.0), (21, 1.0), (22, 1.0)],
    }
    expected[299] = [(10, 1.0), (20, 1.0), (21, 1.0)]
    assert_same_rows(
        result,
        [
            (query_id, rank, *row)
            for query_id in expected
            for rank, row in enumerate(expected[query_id], 1)
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_row_input(spark, rows):
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    assert (
        find_nearest_neighbours(build_neighbour_graph(vectors_df), vectors_df).collect()
        == []
    )
