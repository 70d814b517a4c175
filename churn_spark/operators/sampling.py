"""Exact stratified train/test splits and cross-validation folds.

``randomSplit`` gives only approximate sizes and depends on the input partitioning. Here each class
is ordered by a seeded hash that depends only on the row values, and splits and folds are assigned
from the resulting ranks.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from churn_spark.domain import SEED
from churn_spark.operators.ranking import BUCKET_COL, with_row_number
from churn_spark.session import materialize

TEST_FRACTION = Fraction(1, 5)
N_FOLDS = 5

# The high bits of a row's hash are its bucket id, which distributes each class evenly over 16,384 buckets.
_BUCKET_BITS = 14
_DUPLICATES_PER_CHUNK = 50_000


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, an index that distinguishes duplicate rows so that each gets its own hash.

    To avoid skew, duplicates are counted before the shuffle and then exploded back into rows in chunks.
    """
    counts = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("_last"))
    chunk_starts = sequence(
        lit(0).cast("long"), col("_last"), lit(_DUPLICATES_PER_CHUNK).cast("long")
    )
    chunks = counts.withColumn("_start", explode(chunk_starts)).repartition(
        *df.columns, "_start"
    )
    indices = sequence(
        "_start", least(col("_start") + (_DUPLICATES_PER_CHUNK - 1), col("_last"))
    )
    return chunks.select(*df.columns, explode(indices).alias("copy_no"))


def shuffle_within_strata(
    df: DataFrame, strata: Sequence[str], key: Sequence[str] | None, seed: int = SEED
) -> DataFrame:
    """Add a 1-based pseudo-random ``rank`` within each stratum, and the stratum's ``group_size``.

    ``key`` must uniquely identify a row; pass None if there may be duplicates. ``df`` is read twice
    and should be materialised.
    """
    keyed = df if key else materialize(with_duplicate_index(df))
    key = key or keyed.columns
    hashed = keyed.withColumn("_draw", xxhash64(lit(seed), *key))
    bucketed = hashed.withColumn(BUCKET_COL, shiftright("_draw", 64 - _BUCKET_BITS))
    return materialize(
        with_row_number(bucketed, ["_draw", *key], strata).select(
            *df.columns, "rank", "group_size"
        )
    )


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row counts for classes 0 and 1."""
    return dict(
        enumerate(df.agg(*[count_if(col(label) == value) for value in (0, 1)]).first())
    )


def allocate_test_counts(
    class_counts: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(n * test_fraction)`` test rows to classes by largest remainder; ties go to the lower class."""
    n_rows = sum(class_counts.values())
    n_test = math.ceil(n_rows * test_fraction)
    exact_quotas = {
        value: Fraction(count * n_test, n_rows or 1)
        for value, count in class_counts.items()
    }
    n_remaining = n_test - sum(map(math.floor, exact_quotas.values()))
    rounded_up = sorted(
        exact_quotas, key=lambda value: (-(exact_quotas[value] % 1), value)
    )[:n_remaining]
    return {
        value: math.floor(quota) + (value in rounded_up)
        for value, quota in exact_quotas.items()
    }


def with_test_flag(
    shuffled: DataFrame, label: str, test_counts: Mapping[int, int]
) -> DataFrame:
    """Add ``is_test`` to rows already shuffled within each class, marking the first ``test_counts`` by rank."""
    test_count = when(col(label) == 1, test_counts[1]).otherwise(test_counts[0])
    return shuffled.withColumn("is_test", col("rank") <= test_count)


def stratified_split(
    df: DataFrame, label: str, key: Sequence[str] | None, seed: int = SEED
) -> DataFrame:
    """Shuffle the rows and mark 20% (rounded up) as ``is_test``, stratified by ``label``."""
    shuffled = shuffle_within_strata(materialize(df), [label], key, seed)
    return with_test_flag(
        shuffled, label, allocate_test_counts(count_by_class(shuffled, label))
    )


def stratified_sample(
    df: DataFrame, label: str, sample_sizes: Mapping[int, int], seed: int = SEED
) -> DataFrame:
    """Sample an exact number of rows from each class. The input may contain duplicates."""
    nested = df.select(label, struct("*").alias("row"))
    return (
        with_test_flag(
            shuffle_within_strata(nested, [label], None, seed), label, sample_sizes
        )
        .filter("is_test")
        .select("row.*")
    )


def stratified_folds(
    df: DataFrame,
    label: str,
    key: Sequence[str] | None,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle the rows and add ``fold``; within a class, fold sizes differ by at most one."""
    shuffled = shuffle_within_strata(materialize(df), [label], key, seed)
    return shuffled.withColumn("fold", pmod(col("rank") - 1, lit(n_folds)).cast("int"))
