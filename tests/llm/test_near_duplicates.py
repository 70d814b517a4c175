import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from churn_spark.llm import near_duplicates
from churn_spark.llm.components import connected_components
from churn_spark.llm.minhash import MinHash, compute_shingle_sets, prune_candidate_pairs
from churn_spark.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    generate_words,
    create_text_df,
    add_conflicting_columns,
    tokenize_text,
)
from tests.support import assert_same_rows, create_df


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: node for node in nodes}
    for a, b in edges:
        min_id, max_id = sorted((component_by_node[a], component_by_node[b]))
        component_by_node = {
            node: min_id if component_id == max_id else component_id
            for node, component_id in component_by_node.items()
        }
    return component_by_node


def cluster_brute_force(rows, shingle_size: int, threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_text(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return [
        (node, len(shingles[node]), component_id, node == component_id)
        for node, component_id in find_connected_components(shingles, edges).items()
    ]


def test_clusters_match_brute_force_with_small_tiles(spark):
    rng = random.Random(1)
    chain_words = generate_words(1, 400)
    original = generate_words(2, 100)
    chain = [chain_words[start : start + 100] for start in range(0, 300, 6)]
    variants = [
        [f"x{rng.randrange(3)}" if rng.random() < 0.03 else word for word in original]
        for _ in range(120)
    ]
    unique_words = [f"u{i}" for i in range(60)]
    threshold_cases = [
        unique_words[:22],
        unique_words[:19],
        unique_words[30:52],
        unique_words[30:48],
    ]
    texts = [
        *map(" ".join, chain + variants + threshold_cases),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "two words",
        "words two",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    result = cluster_near_duplicates(
        create_text_df(spark, rows), MinHash(3, 0.85), tile_documents=16
    )
    assert_same_rows(result, cluster_brute_force(rows, 3, 85))


def test_skips_pairwise_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df, size: tile_inputs.append(df.collect()) or original_tiles(df, size),
    )
    passage = [f"p{i}" for i in range(70)]
    rows = [
        (doc_id, " ".join(passage + [f"{doc_id}-{i}" for i in range(20)]))
        for doc_id in range(600)
    ]
    rows.append((600, f"{rows[7][1]} more"))
    result = cluster_near_duplicates(
        create_text_df(spark, rows), MinHash(3, 0.85), tile_documents=2
    )
    assert_same_rows(
        result.filter("NOT kept").select("doc_id", "component_id"), [(600, 7)]
    )
    assert len(tile_inputs[1]) < 100


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = " ".join(generate_words(3, 200))
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (1, None),
        (2, None),
        (3, "a"),
        (3, "b"),
    ]
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(
            create_text_df(spark, rows), "dropped_id", "repeated_id"
        )
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(5, text), (None, text), (1, None), (2, None), (3, "b")],
    )
    assert extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_text_df(spark, [])).collect() == []


def test_bayesian_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash = MinHash(shingle_words=1, threshold=0.8)
    texts = [
        " ".join(f"{group}-{word}" for word in range(size))
        for group in range(500)
        for size in (100, 80, 50)
    ]
    signatures, buckets = minhash.sketch(*compute_shingle_sets(pa.array(texts), 1))
    full_text_idx = np.arange(0, len(texts), 3)
    assert (buckets[full_text_idx] == buckets[full_text_idx + 1]).any(axis=1).all()
    assert (
        len(
            prune_candidate_pairs(
                signatures, full_text_idx, full_text_idx + 1, minhash.least_matches()
            )[0]
        )
        == 500
    )
    assert (
        len(
            prune_candidate_pairs(
                signatures, full_text_idx, full_text_idx + 2, minhash.least_matches()
            )[0]
        )
        == 0
    )
    assert (
        MinHash(1, 0.8, miss_probability=0.01).least_matches() > minhash.least_matches()
    ).all()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 140)),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(create_df(spark, "a long, b long", edges))
    assert_same_rows(
        result.rows, [pair for pair in expected.items() if pair[0] != pair[1]]
    )
