"""Near-duplicate clustering using MinHash LSH, Bayesian pruning and exact verification of the remaining pairs.

Only cluster membership is needed, so pairs already known to be connected are skipped:

1. Documents with identical shingle sets are deduplicated by digest, leaving one representative.
2. Each bucket's members are compared only with its leader, which resolves a group of near duplicates
   of any size in linear time.
3. In buckets too large for one tile, documents with too many unique shingles to match any other member
   are dropped. This also takes linear time, and handles large groups that only share a common passage.
4. The remaining pairs in each bucket that are still in different clusters are compared exhaustively.

Comparisons run in bounded-size tiles, so a large bucket is split across tasks and emits only spanning edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from churn_spark.llm.components import connected_components
from churn_spark.llm.minhash import MinHash, compute_shingle_sets, prune_candidate_pairs
from churn_spark.llm.tables import (
    Checkpoint,
    Table,
    quoted_col,
    deduplicate_by_id,
    unique_column_name,
)
from churn_spark.llm.words import (
    mix_hashes,
    counts_to_offsets,
    concat_ranges,
    run_sums,
    iter_batch_slices,
)

TILE_DOCUMENTS = 200
# Longer documents count as multiple documents, which bounds a tile's text size as well as its pair count.
_SHINGLES_PER_DOCUMENT = 1500


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    binary_type = pa.binary(matrix.itemsize * matrix.shape[1])
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    ).cast(pa.binary())


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                shingles, offsets = compute_shingle_sets(
                    batch["text"][row_slice], minhash.shingle_words
                )
                signatures, buckets = minhash.sketch(shingles, offsets)
                digests = np.column_stack(
                    [
                        run_sums(shingles, offsets),
                        run_sums(mix_hashes(shingles), offsets),
                    ]
                )
                yield pa.record_batch(
                    {
                        "node": batch["node"][row_slice],
                        "n_shingles": np.diff(offsets),
                        "digest": _to_binary_array(digests),
                        "signature": _to_binary_array(signatures),
                        "buckets": pa.ListArray.from_arrays(
                            np.arange(len(offsets)) * minhash.bands, buckets.ravel()
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_batches,
        "node long, n_shingles long, digest binary, signature binary, buckets array<long>",
    )


def _find_exact_duplicates(sketches: DataFrame) -> Checkpoint:
    """Return ``(node, original)`` for each document with the same shingle set as a document with a smaller id."""
    groups = sketches.groupBy("digest").agg(
        F.min("node").alias("original"), count("*").alias("size")
    )
    originals = Checkpoint(groups.filter("size > 1"))
    duplicates = sketches.join(originals.lookup, "digest").filter("node != original")
    return Checkpoint(duplicates.select("node", "original"))


def _find_bucket_members(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(bucket, band, node, load, leader)`` for buckets with multiple members, and those members' sketches.

    The leader is the member with the most collisions across all bands, as it is the most likely to match the others.
    """
    load = greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1.0)).alias("load")
    entries = sketches.select(
        "node", load, posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = Checkpoint(entries.groupBy("bucket").count().filter("count > 1"))
    members = Table(entries.join(shared_buckets.lookup, "bucket"), "members")
    collision_counts = Checkpoint(
        members.rows.groupBy("node").agg(F.sum("count").alias("meetings"))
    )
    leader = max_by("node", struct("meetings", "node")).alias("leader")
    leaders = Checkpoint(
        members.rows.join(collision_counts.lookup, "node").groupBy("bucket").agg(leader)
    )
    members_with_leader = Table(
        members.rows.join(leaders.lookup, "bucket").drop("count"), "members"
    )
    members.discard()
    member_sketches = sketches.join(collision_counts.lookup, "node", "semi").select(
        "node", "signature", "buckets"
    )
    return members_with_leader.rows, Table(member_sketches, "signatures").rows


def _build_leader_candidates(members: DataFrame) -> DataFrame:
    """Build one comparison group (``contest``) per leader, pairing it with the members of every bucket it leads."""
    return members.select(
        col("leader").alias("contest"),
        lit(0).alias("band"),
        "node",
        "load",
        col("node").alias("component"),
        expr("node = leader").alias("is_left"),
        expr("node != leader").alias("is_right"),
    ).distinct()


def _build_cross_cluster_candidates(
    members: DataFrame, clusters: Checkpoint
) -> DataFrame:
    """Build one comparison group per multi-cluster bucket, pairing non-leaders outside its largest cluster with all non-leaders."""
    non_leaders = members.filter("node != leader").join(clusters.lookup, "node", "left")
    non_leaders = non_leaders.withColumn("component", coalesce("component", "node"))
    by_bucket = non_leaders.groupBy("bucket", "component").count().groupBy("bucket")
    largest_cluster = max_by("component", struct("count", "component")).alias("largest")
    multi_cluster_buckets = Checkpoint(
        by_bucket.agg(largest_cluster, count("*").alias("classes")).filter(
            "classes > 1"
        )
    )
    return non_leaders.join(multi_cluster_buckets.lookup, "bucket").select(
        col("bucket").alias("contest"),
        "band",
        "node",
        "load",
        "component",
        expr("component != largest").alias("is_left"),
        lit(True).alias("is_right"),
    )


def _find_isolated_documents(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return documents with too many unique shingles to reach the similarity threshold with any other document."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            shingles, offsets = compute_shingle_sets(
                chunk["text"], minhash.shingle_words
            )
            distinct_shingles, first_indices, doc_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_indices = np.searchsorted(offsets, first_indices, "right") - 1
            columns = [
                distinct_shingles.view(np.int64),
                doc_counts,
                chunk["node"].take(doc_indices),
                np.diff(offsets)[doc_indices],
            ]
            yield pa.record_batch(columns, ["shingle", "holders", "node", "size"])

    by_shingle = texts.mapInArrow(
        count_shingles, "shingle long, holders long, node long, size long"
    ).groupBy("shingle")
    doc_frequencies = by_shingle.agg(
        F.sum("holders").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1").groupBy("node", "size").count()
    )
    return unique_counts.filter(
        ~minhash.is_similar(col("size") - col("count"), col("size"))
    ).select("node")


def _drop_isolated_candidates(
    entrants: DataFrame, texts: DataFrame, minhash: MinHash, tile_documents: int
) -> DataFrame:
    """Drop candidates from oversized comparison groups if they cannot match a document in any such group."""
    group_loads = entrants.groupBy("contest").agg(
        (F.sum("load") > tile_documents).alias("is_crowded")
    )
    oversized_groups = Checkpoint(group_loads.filter("is_crowded"))
    if not oversized_groups.count:
        return entrants
    flagged = entrants.join(oversized_groups.lookup, "contest", "left")
    nodes_to_check = Checkpoint(flagged.filter("is_crowded").select("node").distinct())
    isolated_nodes = Checkpoint(
        _find_isolated_documents(
            texts.join(nodes_to_check.lookup, "node", "semi"), minhash
        ).toDF("loner")
    )
    is_isolated = col("is_crowded") & (col("node") == col("loner"))
    return Checkpoint(
        flagged.join(isolated_nodes.lookup, is_isolated, "anti").drop("is_crowded")
    ).rows


def _tiles(entrants: DataFrame, tile_documents: int) -> DataFrame:
    """Hash-partition both sides of each comparison group into chunks and replicate each candidate to its chunk's tiles."""
    chunk_counts = [
        ceil(F.sum(when(col(f"is_{side}"), col("load"))) / tile_documents).alias(
            f"{side}_chunks"
        )
        for side in ("left", "right")
    ]
    with_chunk_counts = entrants.join(
        Checkpoint(entrants.groupBy("contest").agg(*chunk_counts)).lookup, "contest"
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        chunk_id = pmod(xxhash64("node"), col(f"{side}_chunks"))
        other_chunk_ids = explode(
            sequence(lit(0).cast("long"), col(f"{other_side}_chunks") - 1)
        )
        chunked = (
            with_chunk_counts.filter(f"is_{side}")
            .withColumn(side, chunk_id)
            .withColumn(other_side, other_chunk_ids)
        )
        tile_id = concat_ws("/", "contest", "left", "right").alias("tile")
        return chunked.select(
            tile_id,
            "band",
            "node",
            "component",
            "is_left",
            lit(side == "left").alias("on_left"),
        )

    return assign_tiles("left", "right").union(assign_tiles("right", "left"))


def _prune_tile(tile: pa.Table, min_matches: np.ndarray) -> pa.Table:
    """Return the documents in the tile's pairs that pass Bayesian pruning, with each pair listed in ``partners``."""
    node, component, is_left, on_left = (
        tile[name].to_numpy() for name in ("node", "component", "is_left", "on_left")
    )
    left = np.flatnonzero(on_left)[:, np.newaxis]
    right = np.flatnonzero(~on_left)
    is_candidate = (component[left] != component[right]) & (
        ~is_left[right] | (node[left] < node[right])
    )
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    # Compare each pair only in the first band where it collides.
    for earlier_band in buckets.T[: tile["band"][0].as_py()]:
        is_candidate &= earlier_band[left] != earlier_band[right]
    rows, columns = np.nonzero(is_candidate)
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    left_indices, right_indices = prune_candidate_pairs(
        signatures, left[rows, 0], right[columns], min_matches
    )
    partners = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(left_indices, minlength=len(tile))),
        node[right_indices],
    )
    with_partners = tile.select(["tile", "node", "component"]).append_column(
        "partners", partners
    )
    unique_left = np.unique(left_indices)
    unique_right = np.unique(right_indices)
    return with_partners.take(
        np.concatenate(
            [unique_left, unique_right[~np.isin(node[unique_right], node[unique_left])]]
        )
    )


def _verify_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return a spanning forest of the matches."""
    tile = tile.sort_by("node")
    node = tile["node"].to_numpy()
    component = tile["component"].to_numpy().copy()
    shingles, offsets = compute_shingle_sets(
        tile["text"].combine_chunks(), minhash.shingle_words
    )
    encoded = pa.array(shingles).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    in_current_doc = np.zeros(len(encoded.dictionary), np.int32)
    edges = []
    for row, partners in enumerate(tile["partners"]):
        candidates = np.searchsorted(node, partners.values.to_numpy())
        candidates = candidates[component[candidates] != component[row]]
        if not len(candidates):
            continue
        current_shingle_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        in_current_doc[current_shingle_ids] = 1
        overlap = run_sums(
            in_current_doc[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            counts_to_offsets(sizes[candidates]),
        )
        in_current_doc[current_shingle_ids] = 0
        matches = candidates[
            minhash.is_similar(
                overlap.astype(np.int64), sizes[row] + sizes[candidates] - overlap
            )
        ]
        matched_components = np.unique(component[matches])
        edges += [(component[row], other) for other in matched_components]
        component[np.isin(component, matched_components)] = component[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_duplicate_edges(
    entrants: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_size: int,
) -> DataFrame:
    min_matches = minhash.least_matches()
    sketches_by_tile = (
        _tiles(entrants, tile_size).join(sketches, "node").groupBy("tile")
    )
    schema = "tile string, node long, component long, partners array<long>"
    candidates = Checkpoint(
        sketches_by_tile.applyInArrow(
            lambda tile: _prune_tile(tile, min_matches), schema
        )
    ).rows
    candidate_nodes = Checkpoint(candidates.select("node").distinct())
    texts_by_tile = candidates.join(
        texts.join(candidate_nodes.lookup, "node", "semi"), "node"
    ).groupBy("tile")
    return texts_by_tile.applyInArrow(
        lambda tile: _verify_tile(tile, minhash), "a long, b long"
    )


def _cluster_documents(texts: DataFrame, minhash: MinHash, tile_size: int) -> DataFrame:
    sketches = Table(_compute_sketches(texts, minhash), "sketches").rows
    valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    exact_duplicates = _find_exact_duplicates(valid_sketches)
    members, member_sketches = _find_bucket_members(
        valid_sketches.join(exact_duplicates.lookup, "node", "anti")
    )
    leader_candidates = Checkpoint(_build_leader_candidates(members)).rows
    clusters = connected_components(
        _find_duplicate_edges(
            leader_candidates, member_sketches, texts, minhash, tile_size
        )
    )
    unresolved = Checkpoint(_build_cross_cluster_candidates(members, clusters))
    if unresolved.count:
        cross_cluster_edges = _find_duplicate_edges(
            _drop_isolated_candidates(unresolved.rows, texts, minhash, tile_size),
            member_sketches,
            texts,
            minhash,
            tile_size,
        )
        clusters = connected_components(clusters.rows.union(cross_cluster_edges))
    with_original = sketches.join(exact_duplicates.lookup, "node", "left").withColumn(
        "original", coalesce("original", "node")
    )
    clustered = with_original.join(
        clusters.lookup.withColumnRenamed("node", "original"), "original", "left"
    )
    component = coalesce("component", "original")
    is_representative = component.eqNullSafe(col("node"))
    return clustered.select(
        "node",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def _select_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(
        quoted_col(id_col).cast("long").alias("node"),
        quoted_col(text_col).cast("string").alias("text"),
    )


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates and return each document's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are connected if the Jaccard similarity of their lower-cased word shingle sets meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Rows with null or blank text or a null id match nothing and are always kept; a null id gives a null
    ``component_id``. Rows are deduplicated by id, keeping the maximum text value. Texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(
        _select_texts(documents, id_col, text_col), "node", "text"
    )
    clusters = Table.built_by(
        lambda: _cluster_documents(texts, minhash, tile_documents), "classes"
    )
    return clusters.rows.withColumnRenamed("node", id_col)


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row that ``cluster_near_duplicates`` keeps for each cluster, with all columns unchanged."""
    unique_documents = deduplicate_by_id(documents, id_col, text_col)
    dropped_id_col = unique_column_name(documents, "dropped_id")
    texts = _select_texts(unique_documents, id_col, text_col)
    dropped_ids = Table.built_by(
        lambda: _cluster_documents(texts, minhash, TILE_DOCUMENTS)
        .filter("NOT kept")
        .select(col("node").alias(dropped_id_col)),
        "dropped",
    )
    return unique_documents.join(
        dropped_ids.lookup, quoted_col(id_col) == col(dropped_id_col), "anti"
    )
