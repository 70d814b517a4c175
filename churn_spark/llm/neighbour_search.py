"""Greedy beam search over a neighbour graph. All queries are processed together, with one join per iteration.

The search compares 8-bit quantised vectors (codes). Queries whose results are ambiguous at that precision fall
back to an exact scan. A probe is a distinct query vector.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from churn_spark.llm.neighbour_graph import (
    NeighbourGraph,
    top_k_per_group,
    build_neighbourhoods,
    pad_code,
    quantise_vector,
    quantisation_angle,
    decode_unit_vectors,
    select_valid_vectors,
)
from churn_spark.llm.neighbour_scan import find_exact_neighbours
from churn_spark.llm.tables import Checkpoint, Table

log = logging.getLogger(__name__)

RECALL_SAMPLE_SIZE = 256

_ENTRY_POINTS_PER_QUERY = 8
_CANDIDATE_SCHEMA = "probe long, node long, score float"


def _build_adjacency(graph: NeighbourGraph) -> Table:
    """Build each node's adjacency list, including a self-loop. Codes are inlined to avoid a second join per iteration."""
    self_loops = graph.codes.rows.select(
        "node", "node", lit(2.0).cast("float"), lit(False)
    )
    edges = graph.edges.select(
        "node", "other", "score", lit(False).alias("is_new")
    ).union(self_loops)
    neighbourhoods = build_neighbourhoods(edges, graph.codes.rows, 3 * graph.degree)
    return Table(
        neighbourhoods.select(
            col("hub").alias("node"), array_distinct("members").alias("members")
        ),
        "adjacency",
        "node",
    )


def _expand_nodes(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Score the neighbours of each visited node and yield those that score high enough to enter the probe's beam."""
    for batch in (
        batch[start : start + 500]
        for batch in batches
        for start in range(0, len(batch), 500)
    ):
        members = batch["members"].flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["members"].value_lengths())
        probes = decode_unit_vectors(batch["code"], dimensions)[row_indices]
        neighbours = decode_unit_vectors(members.field("code"), dimensions)
        scores = np.einsum("ij,ij->i", probes, neighbours)
        selected = np.flatnonzero(scores > batch["floor"].to_numpy()[row_indices])
        columns = [
            batch["probe"].take(row_indices[selected]),
            members.field("node").take(selected),
            scores[selected],
        ]
        yield pa.record_batch(columns, ["probe", "node", "score"])


def _beam_search(
    adjacency: DataFrame,
    probes: DataFrame,
    entry_nodes: DataFrame,
    beam_width: int,
    dimensions: int,
) -> DataFrame:
    """Return each probe's top ``beam_width`` nodes, iterating until expanding them finds no better node.

    Each frontier row carries its probe's code and ``floor``, the score a candidate must exceed to enter the beam.
    """
    default_threshold = lit(-2.0).cast("float")
    probe_window = Window.partitionBy("probe")
    frontier = entry_nodes.join(probes, "probe").withColumn("floor", default_threshold)
    beams = None
    while True:
        visited = frontier.hint("shuffle_hash").join(adjacency, "node")
        candidates = visited.mapInArrow(
            lambda batches: _expand_nodes(batches, dimensions), _CANDIDATE_SCHEMA
        ).withColumn("is_new", lit(True))
        if beams:
            candidates = candidates.union(
                beams.rows.select("probe", "node", "score", lit(False))
            )
        grouped = candidates.repartition("probe").groupBy("probe", "node")
        deduplicated = grouped.agg(
            F.max("score").alias("score"), F.min("is_new").alias("is_new")
        )
        threshold = coalesce(
            F.max(when(col("rank") == beam_width, col("score"))).over(probe_window),
            default_threshold,
        )
        top_nodes = (
            top_k_per_group(deduplicated, "probe", "node", beam_width)
            .withColumn("floor", threshold)
            .join(probes, "probe")
        )
        top_nodes = top_nodes.withColumn("code", when(col("is_new"), col("code")))
        beams = Checkpoint(top_nodes, marked="is_new")
        if not beams.n_marked:
            return beams.rows.select("probe", "node", "score", "rank")
        frontier = beams.rows.filter("is_new").select("probe", "node", "code", "floor")


def _select_entry_nodes(graph: NeighbourGraph, probes: DataFrame) -> DataFrame:
    """Select each probe's start nodes: a few entry points sampled by hash, plus its own node if its vector is indexed."""
    entry_points = lit(np.array(graph.entry_points or [0], np.int64))
    indices = (
        pmod(F.hash("probe", lit(salt)), size(entry_points))
        for salt in range(_ENTRY_POINTS_PER_QUERY)
    )
    entry_nodes = array_distinct(
        array("probe", *(get(entry_points, index) for index in indices))
    )
    return probes.select("probe", explode(entry_nodes).alias("node"))


def _sample_ground_truth(
    probes: DataFrame, vectors: Table, dimensions: int, count: int
) -> set[tuple[int, int]]:
    """Return exact ``(probe, vec_id)`` neighbours for a bounded sample of probes, excluding each probe's own node."""
    sample = Checkpoint(probes.orderBy("probe").limit(RECALL_SAMPLE_SIZE))
    nearest = find_exact_neighbours(sample, vectors, dimensions, count + 1).filter(
        "probe != node"
    )
    return set(
        map(
            tuple,
            top_k_per_group(nearest, "probe", "vec_id", count)
            .select("probe", "vec_id")
            .collect(),
        )
    )


def _estimate_recall(results: DataFrame, ground_truth: set[tuple[int, int]]) -> float:
    """Estimate recall over only the sampled probes in ``results``, so that exact scan fallbacks do not inflate it."""
    sampled = results.filter(col("probe").isin({probe for probe, _ in ground_truth}))
    retrieved_pairs = set(map(tuple, sampled.select("probe", "vec_id").collect()))
    resolved_probes = {probe for probe, _ in retrieved_pairs}
    n_expected = sum(probe in resolved_probes for probe, _ in ground_truth)
    return len(retrieved_pairs & ground_truth) / n_expected if n_expected else 1.0


def _cosine_similarity(first: Column, second: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: coalesce(a * b, lit(0.0)))
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    return try_divide(
        dot(first, second), sqrt(dot(first, first)) * sqrt(dot(second, second))
    )


def _cosine_to_angle(cosine: Column) -> Column:
    return acos(when(cosine > 1, 1.0).otherwise(cosine))


def _rerank_beams(
    beams: DataFrame,
    probes: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    count: int,
    cutoff_rank: int,
) -> DataFrame:
    """Rerank each beam at full precision and return its top ``count`` rows, unless quantisation could affect them.

    A node ranked beyond ``cutoff_rank`` can be closer than its code suggests by at most the probe's ``error``.
    The probe is omitted if that could move such a node into the result, or if its beam is shorter than the cutoff.
    """
    probe_window = Window.partitionBy("probe")
    tolerance = 2 * (dimensions + 2) * float(np.finfo(np.float32).eps)
    cutoff_score = when(
        col("rank") == cutoff_rank, col("score").cast("double") + tolerance
    ).alias("at_cut")
    score = _cosine_similarity(col("wanted"), col("vector")).alias("score")
    rescored = (
        beams.join(vectors, "node")
        .join(probes, "probe")
        .select("probe", "vec_id", "error", cutoff_score, score)
    )
    top_k = top_k_per_group(
        rescored.withColumn("at_cut", F.max("at_cut").over(probe_window)),
        "probe",
        "vec_id",
        count,
    )
    kth_score = F.max(when(col("rank") == count, col("score"))).over(probe_window)
    is_resolved = _cosine_to_angle(kth_score) + col("error") < _cosine_to_angle(
        col("at_cut")
    )
    return (
        top_k.withColumn("is_settled", is_resolved)
        .filter("is_settled")
        .select("probe", "vec_id", "score")
    )


def _search_with_recall_target(
    graph: NeighbourGraph,
    probes: DataFrame,
    vectors: Table,
    count: int,
    beam_width: int,
    min_recall: float,
) -> DataFrame:
    """Return the top ``count + 1`` rows per resolved probe, doubling the beam width while recall is below target."""
    dimensions = graph.dimensions
    adjacency = _build_adjacency(graph).rows
    ground_truth = _sample_ground_truth(probes, vectors, dimensions, count)
    max_vector_error = (
        vectors.rows.select(
            quantisation_angle(col("vector"), dimensions).alias("error")
        )
        .agg(F.max("error"))
        .first()[0]
    )
    exact_probes = probes.select(
        "probe", "wanted", (col("error") + (max_vector_error or 0.0)).alias("error")
    )
    quantised_probes = probes.select(
        "probe", pad_code(col("code"), dimensions).alias("code")
    )
    entry_nodes = _select_entry_nodes(graph, quantised_probes)
    recall = -1.0
    while True:
        beams = _beam_search(
            adjacency, quantised_probes, entry_nodes, beam_width, dimensions
        )
        # Edges are also chosen by code, so when many nodes share a code the search may reach only 2 * degree of them.
        results = Checkpoint(
            _rerank_beams(
                beams,
                exact_probes,
                vectors.rows,
                dimensions,
                count + 1,
                min(beam_width, 2 * graph.degree),
            )
        )
        previous_recall = recall
        recall = _estimate_recall(results.rows, ground_truth)
        log.info(
            "A beam of %d finds %.3f of the sampled queries' true neighbours",
            beam_width,
            recall,
        )
        if recall >= min_recall:
            return results.rows
        if recall <= previous_recall:
            log.warning(
                "Recall stalls at %.3f, under %.3f, so every query gets an exact scan",
                recall,
                min_recall,
            )
            return results.rows.limit(0)
        entry_nodes = beams.join(results.lookup, "probe", "semi").select(
            "probe", "node"
        )
        beam_width = 2 * beam_width


def _search_queries(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int,
    beam_width: int,
    min_recall: float,
) -> DataFrame:
    query_rows = Table(queries.withColumnRenamed("node", "probe"), "queries").rows
    vector = col("vector")
    error = quantisation_angle(vector, graph.dimensions).alias("error")
    quantised_queries = query_rows.select(
        "probe", vector.alias("wanted"), quantise_vector(vector).alias("code"), error
    )
    probes = Table(quantised_queries.dropDuplicates(["probe"]), "probes").rows
    # Only the first `count` rows with identical vectors can be returned. Keep one extra, as self-matches are dropped.
    capped_vectors = top_k_per_group(
        graph.vectors.withColumn("score", lit(0)), "node", "id", count + 1
    )
    candidates = Table(
        capped_vectors.select("node", col("id").alias("vec_id"), "vector"), "candidates"
    )
    results = _search_with_recall_target(
        graph, probes, candidates, count, beam_width, min_recall
    )
    unresolved = Table(probes.join(results, "probe", "anti"), "unsettled")
    log.info("%d distinct queries are answered by an exact scan", unresolved.count)
    if unresolved.count:
        results = results.union(
            find_exact_neighbours(
                unresolved, candidates, graph.dimensions, count + 1
            ).select(*results.columns)
        )
    probe_results = Checkpoint(results)
    query_results = (
        query_rows.select("probe", col("id").alias("query_id"))
        .join(probe_results.lookup, "probe")
        .filter("query_id != vec_id")
    )
    return top_k_per_group(query_results, "query_id", "vec_id", count).select(
        "query_id", "rank", "vec_id", "score"
    )


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int = 5,
    beam_width: int = 192,
    min_recall: float = 0.92,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``count`` approximate nearest neighbours as ``query_id, rank, vec_id, score``.

    The row with the query's own id is excluded. ``score`` is the double-precision cosine similarity of the
    original vectors, and ties are broken by the smaller id. Recall is measured against an exact scan of
    ``RECALL_SAMPLE_SIZE`` queries and logged, and the beam is widened while recall is below ``min_recall``.
    If widening does not improve recall, the missing neighbours are unreachable in the graph and all queries
    fall back to an exact scan.

    A single query also falls back to an exact scan if its candidates are too close to rank by their quantised
    codes, as in a large cluster of near-duplicates, or when ``count`` approaches twice the graph's degree.
    Queries are filtered the same way as rows in ``build_neighbour_graph``, and identical vectors are searched
    only once. The result is empty if there are no queries or the graph is empty.
    """

    def run_search() -> DataFrame:
        return _search_queries(
            graph,
            select_valid_vectors(queries, id_col, vector_col),
            count,
            max(beam_width, count + 1),
            min_recall,
        )

    return Table.built_by(run_search, "neighbours").rows
