"""Perplexity under an interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998)."""

import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from churn_spark.llm.ngram_counts import (
    START,
    NgramCounts,
    count_ngrams,
    extended_keys,
    hash_ngrams,
    look_up_words,
    hash_tokens,
)
from churn_spark.llm.parcels import RECORDS_PER_BUCKET
from churn_spark.llm.tables import quoted_col, with_struct_fields
from churn_spark.llm.words import counts_to_offsets, run_sums, iter_batch_slices
from churn_spark.session import new_scratch_path
from churn_spark.sources.files import FileSystem

ADDITIVE_SMOOTHING = 0.1

_METADATA_FILE = "model.json"
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


def discounts(count_of_counts: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, falling back to fixed values if the corpus is too small."""
    if all(count_of_counts):
        frequencies = np.array(count_of_counts, float)
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * frequencies[0]
            / (frequencies[0] + 2 * frequencies[1])
            * frequencies[1:]
            / frequencies[:-1]
        )
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class _Scorer:
    """Per-task scorer that holds a model's memory-mapped files and discounts."""

    def __init__(self, model: NgramCounts):
        self._model = model
        self._words = model.array("words")
        self._orders = {
            order: (
                model.array("grams", order),
                model.array("contexts", order),
                discounts(counts),
            )
            for order, counts in model.count_of_counts.items()
        }

    def _context_masses(
        self, order: int, keys: np.ndarray, partitions: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's total count and backoff mass. Both are 1 for an unseen context, so it backs off fully."""
        _, contexts, discount = self._orders[order]
        total, n1, n2, n3_plus = contexts.get(
            keys, self._model.shard_of(keys, partitions)
        ).T
        return np.maximum(total, 1), discount[1] * n1 + discount[2] * n2 + discount[
            3
        ] * n3_plus + (total == 0)

    def _discounted_counts(
        self, order: int, keys: np.ndarray, partitions: np.ndarray | int
    ) -> np.ndarray:
        ngrams, _, discount = self._orders[order]
        counts = ngrams.get(keys, self._model.shard_of(keys, partitions))[:, 0]
        return counts - discount.take(np.minimum(counts, 3).astype(np.intp))

    def _probabilities(self, word_ids: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        """Return the probability of each ``word_ids[inverse[i]]`` given its context. Single-word lookups run once per word."""
        empty_context = hash_ngrams([], 1)
        keys, partitions = extended_keys(empty_context, word_ids), self._model.share_of(
            word_ids
        )
        total, backoff = self._context_masses(1, empty_context, 0)
        probability = (
            self._discounted_counts(1, keys, 0) + backoff / (self._model.vocabulary + 1)
        ) / total
        token_ids = word_ids.take(inverse)
        probability = probability.take(inverse)
        previous = np.roll(inverse, 1)
        total, backoff, keys, partitions = (
            values.take(previous)
            for values in (*self._context_masses(2, keys, partitions), keys, partitions)
        )
        keys = extended_keys(keys, token_ids)
        probability = (
            self._discounted_counts(2, keys, partitions) + backoff * probability
        ) / total
        for order in range(3, self._model.order + 1):
            contexts = np.roll(keys, 1)
            keys, (total, backoff) = extended_keys(
                contexts, token_ids
            ), self._context_masses(order, contexts, partitions)
            mass = (
                self._discounted_counts(order, keys, partitions) + backoff * probability
            )
            # Keep the lower-order probability where the context would extend past the nearest start token.
            np.divide(
                mass,
                total,
                out=probability,
                where=np.roll(token_ids, order - 2) != START,
            )
        return probability

    def score(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        hashes, positions, lengths = hash_tokens(texts, model.order)
        word_ids, counts, inverse = look_up_words(
            hashes, self._words, model.word_shards
        )
        unigram_probability = (counts + ADDITIVE_SMOOTHING) / (
            model.tokens + ADDITIVE_SMOOTHING * (model.vocabulary + 1)
        )
        probability = self._probabilities(word_ids, inverse).take(positions)
        word_indices = inverse.take(positions)
        offsets = counts_to_offsets(lengths)
        score = run_sums(np.log10(probability), offsets)
        results = {
            "n_tokens": lengths,
            "n_known": run_sums(
                (counts > 0).astype(np.int64).take(word_indices), offsets
            ),
            "base_score": run_sums(
                np.log10(unigram_probability).take(word_indices), offsets
            ),
            "score": score,
            "perplexity": 10 ** (-score / lengths),
        }
        return pa.record_batch(results).to_struct_array()


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    text_col: str = "text",
    shard_records: int = RECORDS_PER_BUCKET,
) -> NgramCounts:
    """Train a model on the full texts and save it to ``model_dir``, a new absolute path or URI shared by all workers.

    Tokens are the lower-cased, whitespace-separated words, plus one end token per text. Null text is treated as
    empty, duplicate rows are counted each time, and an empty input gives a model with an empty vocabulary.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
    spark = documents.sparkSession
    model_dir = model_dir or new_scratch_path(spark, "language-model")
    model = count_ngrams(
        documents.select(quoted_col(text_col).cast("string").alias("text")),
        order,
        model_dir,
        shard_records,
    )
    serialized_fields = {
        "count_of_counts": list(model.count_of_counts.items()),
        "files": [
            [*array_key, list(file_names.items())]
            for array_key, file_names in model.files.items()
        ],
    }
    FileSystem(spark, model_dir).create_text(
        _METADATA_FILE, json.dumps(asdict(model) | serialized_fields)
    )
    return model


def load_language_model(spark: SparkSession, model_dir: str) -> NgramCounts:
    metadata = json.loads(FileSystem(spark, model_dir).read_text(_METADATA_FILE))
    files = {
        (kind, order): dict(file_names) for kind, order, file_names in metadata["files"]
    }
    return NgramCounts(
        **metadata
        | {
            "folder": model_dir,
            "count_of_counts": dict(metadata["count_of_counts"]),
            "files": files,
        }
    )


def with_perplexity(
    documents: DataFrame, model: NgramCounts, text_col: str = "text"
) -> DataFrame:
    """Score each full text without a shuffle, using lookups in the model's memory-mapped files.

    Adds or replaces ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10
    probability), ``perplexity``, and ``base_score``, the score of an additively smoothed unigram model.
    All out-of-vocabulary words map to one unknown token. Null text is treated as empty, so only its end
    token is scored. No rows are dropped.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    scorer.score(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts, 3 << 20)
                ]
            )

    return with_struct_fields(
        documents,
        arrow_udf(score_batches, _SCORE_SCHEMA)(quoted_col(text_col).cast("string")),
    )
