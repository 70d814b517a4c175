"""Approximate k-nearest-neighbour graph for cosine similarity, built with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each iteration collects every
node's forward and reverse neighbours, compares them pairwise, and keeps the top k edges per node. Identical
vectors share one node. Vectors are shuffled as int8 codes; searches rescore their final candidates on the originals.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    xxhash64,
)

from churn_spark.llm.tables import Table, quoted_col, deduplicate_by_id

_EDGE_SCHEMA = "node long, other long, score float"
_INITIAL_GROUP_SIZE = 100
_NUM_ENTRY_POINTS = 1024


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(id, vector, node)`` per id, excluding null ids and vectors that are null, zero or not entirely finite."""
    vector = col("vector")
    vectors = df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).cast("array<double>").alias("vector"),
    )
    is_valid = forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )
    valid_vectors = deduplicate_by_id(
        vectors.filter(col("id").isNotNull() & is_valid), "id", "vector"
    )
    return valid_vectors.withColumn("node", xxhash64(vector))


def _scale_to_int8_range(values: np.ndarray) -> np.ndarray:
    return values / np.abs(values).max() * 127


def quantise_vector(vector: Column) -> Column:
    """Quantise a vector's direction to one signed byte per component."""

    def quantise(vectors: pa.Array) -> pa.Array:
        values = (vector.values.to_numpy() for vector in vectors)
        return pa.array(
            [
                np.rint(_scale_to_int8_range(row)).astype(np.int8).tobytes()
                for row in values
            ],
            pa.binary(),
        )

    return arrow_udf(quantise, "binary")(vector)


def quantisation_angle(vector: Column, dimensions: int) -> Column:
    """Return the angle between a vector and its quantised code of ``dimensions`` bytes."""

    def compute_angle(row: np.ndarray) -> float:
        code = np.rint(row[:dimensions])
        return math.acos(
            min(
                1,
                row[:dimensions]
                @ code
                / (np.linalg.norm(row) * max(1, np.linalg.norm(code))),
            )
        )

    def compute_angles(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_angle(_scale_to_int8_range(vector.values.to_numpy()))
                for vector in vectors
            ],
            pa.float64(),
        )

    return arrow_udf(compute_angles, "double")(vector)


def decode_unit_vectors(codes: pa.Array, dimensions: int) -> np.ndarray:
    """Decode quantised vectors into a matrix of L2-normalised rows. Each binary value may hold multiple vectors."""
    binary_codes = codes.cast(pa.large_binary())
    start, end = np.frombuffer(binary_codes.buffers()[1], np.int64)[
        [binary_codes.offset, binary_codes.offset + len(binary_codes)]
    ]
    vectors = (
        np.frombuffer(binary_codes.buffers()[2][start:end], np.int8)
        .reshape(-1, dimensions)
        .astype(np.float32)
    )
    vectors /= np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))[
        :, np.newaxis
    ]
    return vectors


def pad_code(code: Column, dimensions: int) -> Column:
    return rpad(code, dimensions, lit(b"\0"))


def top_k_per_group(
    df: DataFrame, group_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by score in each group. Spark also applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc("score"), tiebreak_col)
    )
    return df.withColumn("rank", rank).filter(col("rank") <= k)


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph: ``vectors`` holds all valid rows, and ``edges`` each node's top neighbours as ``(node, other, score)``."""

    vectors: DataFrame
    codes: Table
    edges: DataFrame
    degree: int
    dimensions: int
    entry_points: list[int]


def build_neighbourhoods(edges: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """For each ``hub``, collect the ``nodes`` rows reached by its top ``size`` forward or reverse edges."""
    directions = [
        struct(col(hub).alias("hub"), col(node).alias("node"))
        for hub, node in permutations(["node", "other"])
    ]
    neighbours = edges.select("score", "is_new", inline(array(*directions))).join(
        nodes.hint("shuffle_hash"), "node"
    )
    members = collect_list(struct(*nodes.columns, "is_new")).alias("members")
    return top_k_per_group(neighbours, "hub", "node", size).groupBy("hub").agg(members)


def _local_join(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Emit candidate edges from each neighbourhood member to the ``k`` nearest other members.

    A candidate must score at least as high as the member's current worst neighbour. Pairs in which neither
    member is new are skipped because they were compared in an earlier iteration.
    """
    for batch in (
        batch[start : start + 1000]
        for batch in batches
        for start in range(0, len(batch), 1000)
    ):
        members = batch["members"].flatten()
        node, min_score, is_new = (
            members.field(name).to_numpy(False) for name in ("node", "floor", "is_new")
        )
        unit_vectors = decode_unit_vectors(members.field("code"), dimensions)
        offsets = batch["members"].offsets.to_numpy()
        candidates = []
        for start, end in pairwise(offsets - offsets[0]):
            rows = start + np.unique(node[start:end], return_index=True)[1]
            scores = unit_vectors[rows] @ unit_vectors[rows].T
            scores[
                ~(is_new[rows] | is_new[rows, np.newaxis])
                | np.eye(len(rows), dtype=bool)
            ] = -np.inf
            kth_score = np.sort(scores, axis=1)[:, -min(k, len(rows))]
            src_indices, dst_indices = np.nonzero(
                scores >= np.maximum(kth_score, min_score[rows])[:, np.newaxis]
            )
            candidates.append(
                (
                    node[rows[src_indices]],
                    node[rows[dst_indices]],
                    scores[src_indices, dst_indices],
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*candidates, strict=True))),
            ["node", "other", "score"],
        )


def _generate_candidate_edges(groups: DataFrame, dimensions: int, k: int) -> DataFrame:
    candidates = groups.mapInArrow(
        lambda batches: _local_join(batches, dimensions, k), _EDGE_SCHEMA
    )
    return candidates.withColumn("is_new", lit(True))


def _select_top_edges(candidates: DataFrame, degree: int) -> tuple[Table, int]:
    """Deduplicate candidate edges and return the top ``degree`` per node, along with the number of new edges."""
    by_edge = candidates.repartition("node").groupBy("node", "other")
    deduplicated = by_edge.agg(
        F.max("score").alias("score"), F.min("is_new").alias("is_new")
    )
    edges = Table(top_k_per_group(deduplicated, "node", "other", degree), "edges")
    return edges, edges.rows.filter("is_new").count()


def build_neighbour_graph(
    df: DataFrame,
    degree: int = 24,
    max_iterations: int = 10,
    convergence_threshold: float = 0.1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourGraph:
    """Build a k-NN graph over all valid rows.

    The graph is initialised from random groups and refined until the fraction of new edges is at most
    ``convergence_threshold``, or ``max_iterations`` is reached.

    A row is excluded if its id is null or its vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the maximum vector value. Shorter vectors are
    zero-padded to the length of the longest.
    """
    vectors = Table(select_valid_vectors(df, id_col, vector_col), "vectors").rows
    dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    codes = Table(
        vectors.select(
            "node", pad_code(quantise_vector(col("vector")), dimensions).alias("code")
        ).distinct(),
        "codes",
    )
    entry_points = [
        node
        for (node,) in codes.rows.select("node")
        .orderBy("node")
        .limit(_NUM_ENTRY_POINTS)
        .collect()
    ]

    num_groups = max(1, math.ceil(codes.count / _INITIAL_GROUP_SIZE))
    group_ids = array(
        *(
            pmod(xxhash64("node", lit(salt)), lit(num_groups)) + salt * num_groups
            for salt in range(2)
        )
    )
    default_min_score = lit(-2.0).cast("float")
    member = struct(
        "node", "code", default_min_score.alias("floor"), lit(True).alias("is_new")
    )
    initial_groups = (
        codes.rows.withColumn("hub", explode(group_ids))
        .groupBy("hub")
        .agg(collect_list(member).alias("members"))
    )
    edges, _ = _select_top_edges(
        _generate_candidate_edges(initial_groups, dimensions, degree), degree
    )
    for _ in range(max_iterations):
        min_scores = edges.rows.filter(col("rank") == degree).select("node", "score")
        nodes = codes.rows.join(min_scores, "node", "left").select(
            "node", "code", coalesce("score", default_min_score).alias("floor")
        )
        candidates = _generate_candidate_edges(
            build_neighbourhoods(edges.rows, nodes, 2 * degree),
            dimensions,
            max(2, degree // 8),
        )
        previous_edges = edges
        edges, num_new_edges = _select_top_edges(
            previous_edges.rows.select(*candidates.columns).union(candidates), degree
        )
        previous_edges.discard()
        if num_new_edges <= convergence_threshold * degree * codes.count:
            break
    return NeighbourGraph(vectors, codes, edges.rows, degree, dimensions, entry_points)
