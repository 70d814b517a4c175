"""Exact brute-force nearest-neighbour search by cosine similarity, in double precision over bounded-size tiles."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from churn_spark.llm.neighbour_graph import top_k_per_group
from churn_spark.llm.tables import MaterialisedRows

_BLOCK_VALUES = 1 << 20
_SCORES_AT_ONCE = 1 << 20


def _to_scaled_matrix(
    chunked_vectors: pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as matrix columns and their norms, scaled by powers of two to avoid overflow when squaring."""
    vectors = chunked_vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(lengths), max(dimensions, lengths.max())))
    padded[np.arange(padded.shape[1]) < lengths[:, np.newaxis]] = (
        vectors.flatten().to_numpy()
    )
    scaled = np.ldexp(padded.T, -np.frexp(np.abs(padded).max(axis=1))[1], order="C")
    return scaled[:dimensions], np.sqrt(
        sum(component * component for component in scaled)
    )


def _scan_tile(
    queries: pa.Table, rows: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Return the ``count`` nearest rows for each query within one tile.

    Matrix multiplication does not guarantee a summation order, so potential top-k pairs are rescored by
    summing left to right, as Spark does. This makes each score independent of the tile it was computed in.
    """
    query_vectors, query_norms = _to_scaled_matrix(queries["wanted"], dimensions)
    vectors, norms = _to_scaled_matrix(rows["vector"], dimensions)
    ids = rows["vec_id"].to_numpy()
    tolerance = 4 * (dimensions + 2) * np.finfo(np.float64).eps
    batch_size = max(1, _SCORES_AT_ONCE // len(rows))
    results = []
    for start in range(0, len(queries), batch_size):
        query_batch, norm_products = query_vectors[
            :, start : start + batch_size
        ], np.outer(query_norms[start : start + batch_size], norms)
        approx_scores = query_batch.T @ vectors / norm_products
        kth_index = max(0, len(rows) - count)
        query_indices, row_indices = np.nonzero(
            approx_scores
            >= np.partition(approx_scores, kth_index, axis=1)[:, [kth_index]]
            - tolerance
        )
        scores = sum(
            left[query_indices] * right[row_indices]
            for left, right in zip(query_batch, vectors, strict=True)
        )
        scores /= norm_products[query_indices, row_indices]
        order = np.lexsort((ids[row_indices], -scores, query_indices))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_indices, query_indices)
            < count
        ]
        id_columns = [
            queries["probe"].take(start + query_indices[top_k]),
            rows["node"].take(row_indices[top_k]),
            ids[row_indices[top_k]],
        ]
        results.append(
            pa.table([*id_columns, scores[top_k]], ["probe", "node", "vec_id", "score"])
        )
    return pa.concat_tables(results)


def find_exact_neighbours(
    queries: MaterialisedRows, rows: MaterialisedRows, dimensions: int, count: int
) -> DataFrame:
    """Return ``(probe, node, vec_id, score, rank)`` for each query's ``count`` nearest rows, breaking ties by smaller id.

    ``queries`` has the query id and vector as ``(probe, wanted)``. ``rows`` has ``(node, vec_id, vector)``,
    with at most ``dimensions`` components per vector.
    """
    num_query_blocks, num_row_blocks = (
        math.ceil(side.count * dimensions / _BLOCK_VALUES) or 1
        for side in (queries, rows)
    )
    left = queries.rows.select(
        pmod(F.hash("probe"), lit(num_query_blocks)).alias("probe_block"),
        explode(sequence(lit(0), lit(num_row_blocks - 1))).alias("row_block"),
        "probe",
        "wanted",
    )
    right = rows.rows.select(
        explode(sequence(lit(0), lit(num_query_blocks - 1))).alias("probe_block"),
        pmod(F.hash("vec_id"), lit(num_row_blocks)).alias("row_block"),
        "node",
        "vec_id",
        "vector",
    )

    def scan(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        if len(tile_queries) and len(tile_rows):
            return _scan_tile(tile_queries, tile_rows, dimensions, count)
        return pa.schema(
            {"probe": "int64", "node": "int64", "vec_id": "int64", "score": "double"}
        ).empty_table()

    tiles = left.groupBy("probe_block", "row_block").cogroup(
        right.groupBy("probe_block", "row_block")
    )
    return top_k_per_group(
        tiles.applyInArrow(scan, "probe long, node long, vec_id long, score double"),
        "probe",
        "vec_id",
        count,
    )
