"""Quality-based data selection using importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed n-gram counts: a target model on text labelled as good and a raw
model on the whole corpus. A document's importance weight is the ratio of its probabilities under the two.
Documents are sampled without replacement in proportion to their weights, using the Gumbel top-k trick.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    floor,
    greatest,
    lit,
    ln,
    struct,
    xxhash64,
)

from churn_spark.llm.tables import (
    Table,
    quoted_col,
    deterministic_uniform,
    flatten_struct,
    unique_column_name,
    with_lookup,
    with_row_numbers,
)
from churn_spark.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    WordTokenizer,
    combine_hashes,
    run_sums,
    iter_batch_slices,
)

BUCKET_BITS = 14
MAX_LABELLED_DOCUMENTS = 50_000

_split = WordTokenizer(ALPHANUMERIC, NOT_SPACE, lower=True)
_THRESHOLD_STEP = 0.01


def _hash_ngram_features(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature buckets, with shape ``(3, n_tokens)``, and each text's token offsets.

    Tokens are words and runs of punctuation. The features are the unigram, bigram and token-shape trigram
    ending at each token. A word's shape encodes only whether it repeats the previous token, so shape
    features are language-independent and need few labels.
    """
    tokens = _split(texts)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[tokens.offsets[:-1][tokens.counts > 0]] = 0
        return shifted

    hashes = tokens.hashes()
    previous_hashes = lag(hashes)
    shapes = np.where(
        tokens.kinds == 1, (previous_hashes == hashes) + np.uint64(1), hashes
    )
    ngrams = [
        hashes,
        combine_hashes(previous_hashes, hashes),
        combine_hashes(lag(lag(shapes)), lag(shapes), shapes),
    ]
    return (np.stack(ngrams) >> 64 - bucket_bits).view(np.int64), tokens.offsets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios, ``ln(target / raw)``, and a decision threshold that is subtracted from them when scoring.

    The threshold, ``cut``, is the mean log ratio per n-gram that best separates good labels from bad.
    """

    log_ratios: np.ndarray
    cut: float = 0.0

    def weigh(self, text: Column) -> Column:
        """Return a struct of the text's ``log_weight`` and ``n_features``, the number of n-grams summed."""
        log_ratios = self.log_ratios - self.cut
        bucket_bits = len(self.log_ratios).bit_length() - 1

        def score_chunk(texts: pa.Array) -> pa.Array:
            buckets, offsets = _hash_ngram_features(texts, bucket_bits)
            columns = [
                run_sums(log_ratios.take(buckets).sum(axis=0), offsets),
                len(buckets) * np.diff(offsets),
            ]
            return pa.StructArray.from_arrays(columns, ["log_weight", "n_features"])

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    score_chunk(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )

        return arrow_udf(score_batch, "log_weight double, n_features long")(
            text.cast("string")
        )


def _compute_log_ratios(texts: DataFrame, bucket_bits: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bucket_bits, np.int64)
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            buckets, offsets = _hash_ngram_features(chunk["text"], bucket_bits)
            is_target = np.repeat(
                chunk["is_good"].fill_null(False).cast(pa.int64()), np.diff(offsets)
            )
            counts += np.bincount(
                (2 * buckets + is_target).ravel(), minlength=len(counts)
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sparse_counts = (
        texts.mapInArrow(count_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(2 << bucket_bits)
    counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    other_counts, target_counts = counts.reshape(-1, 2).T
    raw_probs = (other_counts + target_counts + 1) / (counts.sum() + len(target_counts))
    # Smooth the target model towards the raw model, so log ratios stay near zero when there is little evidence.
    return np.log(
        (target_counts + len(target_counts) * raw_probs)
        / (target_counts.sum() + len(target_counts))
        / raw_probs
    )


def _find_best_threshold(labelled_df: DataFrame, model: ImportanceModel) -> float:
    """Return the mean log ratio threshold with the fewest misclassified labels, centred in the widest such gap."""
    weights = labelled_df.select("is_good", model.weigh(col("text")).alias("weight"))
    score_bin = floor(
        col("weight.log_weight")
        / greatest("weight.n_features", lit(1))
        / _THRESHOLD_STEP
    )
    histogram = (
        weights.groupBy(score_bin)
        .agg(count_if("is_good"), count_if(~col("is_good")))
        .collect()
    )
    bins, good_counts, bad_counts = np.array(sorted(histogram)).reshape(-1, 3).T
    if not good_counts.any():
        return 0.0
    gap_starts = np.concatenate([[2 * bins[0] - bins[-1] - 2], bins[:-1]]) + 1
    errors = np.cumsum(good_counts) - good_counts + np.cumsum(bad_counts[::-1])[::-1]
    best_index = np.lexsort([gap_starts - bins, errors])[0]
    return float(gap_starts[best_index] + bins[best_index]) / 2 * _THRESHOLD_STEP


def fit_importance_model(
    documents: DataFrame,
    labels: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_labelled: int = MAX_LABELLED_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ImportanceModel:
    """Fit the raw model on the full text of all documents, and the target model on those labelled ``is_good``.

    At most ``max_labelled`` labelled ids are used, sampled by hash. Label rows containing a null are ignored, and
    ids with conflicting labels are treated as bad. With no good text, the models are equal and every weight is 1.
    """
    deduplicated_labels = (
        labels.select(quoted_col(id_col).alias("id"), "is_good")
        .dropna()
        .groupBy("id")
        .agg(F.min("is_good").alias("is_good"))
    )
    sample = Table(
        deduplicated_labels.orderBy(xxhash64("id"), "id").limit(max_labelled), "labels"
    )
    texts = documents.select(
        quoted_col(id_col).alias("id"),
        quoted_col(text_col).cast("string").alias("text"),
    )
    texts = texts.join(sample.lookup, "id", "left").drop("id")
    model = ImportanceModel(_compute_log_ratios(texts, bucket_bits))
    return replace(
        model, cut=_find_best_threshold(texts.filter("is_good IS NOT NULL"), model)
    )


def _with_sample_rank(
    documents: DataFrame,
    output_col: str,
    model: ImportanceModel,
    size: int | None,
    seed: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    document_key = struct(
        quoted_col(id_col).alias("id"), xxhash64(quoted_col(text_col)).alias("hash")
    )
    scored_df = documents.select(
        document_key.alias("unit"), model.weigh(quoted_col(text_col)).alias("weight")
    )
    weights_df = Table(
        scored_df.select("unit", "weight.*").dropDuplicates(["unit"]), "weights"
    ).rows
    if size is None:
        size = weights_df.filter("log_weight >= 0 AND n_features > 0").count()
    gumbel_score = col("log_weight") - ln(
        -ln(deterministic_uniform(col("unit"), lit(seed)))
    )
    ranked_df = with_row_numbers(
        weights_df, [col("n_features") == 0, -gumbel_score, col("unit")], "draw_rank"
    )
    sample_struct = struct(
        "n_features", "log_weight", "draw_rank", (col("draw_rank") < size).alias("kept")
    )
    return with_lookup(
        documents,
        document_key,
        Table(ranked_df.select("unit", sample_struct.alias(output_col)), "draw"),
    )


def with_importance(
    documents: DataFrame,
    model: ImportanceModel,
    size: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_features``, ``log_weight``, ``draw_rank`` (zero-based) and ``kept`` (``draw_rank < size``).

    ``size`` defaults to the number of documents with a weight of at least 1, so a clean corpus is fully retained.
    The ranking is exact and distributed, and its noise depends only on the seed, id and text. Null and blank
    texts rank last. Rows with the same id and text count as one document. Empty input gives an empty result.
    """
    temp_col = unique_column_name(documents, "draw")
    return flatten_struct(
        _with_sample_rank(documents, temp_col, model, size, seed, id_col, text_col),
        temp_col,
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    size: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_importance`` marks as ``kept``, with their original columns unchanged."""
    temp_col = unique_column_name(documents, "draw")
    return (
        _with_sample_rank(documents, temp_col, model, size, seed, id_col, text_col)
        .filter(col(temp_col)["kept"])
        .drop(temp_col)
    )
