"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from churn_spark.llm.words import (
    combine_hashes,
    mix_hashes,
    counts_to_offsets,
    concat_ranges,
    sliding_hashes,
    split_lower_at_spaces,
)

HASHES_PER_BATCH = 32
_MIN_HASHES = 256


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_lower_at_spaces(texts)
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(padded_starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = sliding_hashes(padded, width)[concat_ranges(padded_starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        counts_to_offsets(is_first_occurrence)[offsets],
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, including the similarity threshold and the allowed false-negative rate.

    ``miss_probability`` is split evenly between LSH banding and pruning. It applies to a pair exactly
    at the threshold; the false-negative rate falls steeply at higher similarities.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )
        if self.shingle_words < 1 or self.band_rows < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def hashes(self) -> int:
        return max(
            _MIN_HASHES,
            HASHES_PER_BATCH
            * math.ceil(self.bands * self.band_rows / HASHES_PER_BATCH),
        )

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle set's signature (one byte per min-hash) and its LSH bucket for each band."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32) | 1
        multipliers = (
            mix_hashes(
                np.arange(self.hashes, dtype=np.uint64) + (self.seed << 32)
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((self.hashes, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for min_hash, multiplier in zip(min_hashes, multipliers, strict=True):
            min_hash[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        min_hashes = mix_hashes(
            min_hashes + (multipliers.astype(np.uint64) << 32)[:, np.newaxis]
        )
        # Band on the trailing min-hashes, so that pruning starts with hashes not used for candidate generation.
        banded = min_hashes[-self.bands * self.band_rows :].reshape(
            self.band_rows, self.bands, -1
        )
        return min_hashes.T.astype(np.uint8, order="C"), np.ascontiguousarray(
            combine_hashes(*banded).T
        ).view(np.int64)

    def least_matches(self) -> np.ndarray:
        """Return the minimum cumulative match count a pair needs to remain a candidate after each hash batch.

        Below this count, the posterior probability (under a uniform prior) that the pair meets the similarity
        threshold is less than the batch's share of the miss probability (Satuluri and Parthasarathy, 2012).
        """
        similarity = (np.arange(4000) + 0.5) / 4000
        match_probability = similarity + (1 - similarity) / 256
        batch_miss_probability = (
            self.miss_probability / 2 / (self.hashes // HASHES_PER_BATCH)
        )
        min_matches = []
        for num_hashes in range(HASHES_PER_BATCH, self.hashes + 1, HASHES_PER_BATCH):
            matches = np.arange(num_hashes + 1)[:, np.newaxis]
            log_likelihood = matches * np.log(match_probability) + (
                num_hashes - matches
            ) * np.log1p(-match_probability)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_probability = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(np.argmax(tail_probability >= batch_miss_probability))
        return np.array(min_matches)

    def is_similar(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the Jaccard threshold using integer arithmetic, so that a pair exactly at the threshold passes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the signatures of each pair batch by batch, dropping a pair as soon as it has too few matches."""
    matches = np.zeros(len(left), np.int64)
    for batch, required_matches in zip(
        np.hsplit(signatures, len(min_matches)), min_matches, strict=True
    ):
        matches += np.bitwise_count((batch[left] == batch[right]).view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = matches >= required_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        if not len(left):
            break
    return left, right
