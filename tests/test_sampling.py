"""Tests for train/test splits, cross-validation folds, feature scaling and class weights."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_if, desc, isnull, least, lit, when

from churn_spark.domain import MEASURES, WEEKLY
from churn_spark.operators import ranking, sampling, scaling
from churn_spark.operators.joins import salted_left_join
from churn_spark.plans import features, steps
from tests.support import assert_same_rows, create_df


@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_allocated_counts_sum_to_test_size_and_preserve_class_proportions(
    n_retained, n_churned
):
    test_counts = sampling.allocate_test_counts({0: n_retained, 1: n_churned})
    n_rows = n_retained + n_churned
    assert sum(test_counts.values()) == (n_rows + 4) // 5
    assert (
        abs(test_counts[1] * n_rows - n_churned * sum(test_counts.values())) * 2
        <= n_rows
    )


def test_tied_remainder_is_allocated_to_class_zero():
    assert sampling.allocate_test_counts({0: 2, 1: 2}) == {0: 1, 1: 0}


def test_stratified_split_is_independent_of_row_order_and_uncorrelated_with_ids(spark):
    df = spark.range(1003).withColumn("label", (col("id") < 300).cast("int"))
    first_split, second_split = (
        sampling.stratified_split(input_df, "label", ["id"])
        .select("id", "label", "is_test")
        .collect()
        for input_df in (df, df.orderBy(desc("id")).repartition(3))
    )
    assert sorted(first_split) == sorted(second_split)
    assert Counter(row.label for row in first_split if row.is_test) == {0: 141, 1: 60}
    assert (
        abs(
            np.corrcoef(
                [row.id for row in first_split], [row.is_test for row in first_split]
            )[0, 1]
        )
        < 0.1
    )


def test_stratified_folds_keep_all_duplicates_and_distribute_them_evenly(spark):
    df = spark.range(150_000).select(
        when(col("id") < 30_000, col("id")).alias("x"), lit(1).alias("label")
    )
    folds_df = sampling.stratified_folds(df, "label", key=None)
    fold_counts = (
        folds_df.groupBy("fold")
        .agg(count("*").alias("n"), count_if(isnull("x")).alias("copies"))
        .collect()
    )
    assert [row.n for row in fold_counts] == [30_000] * 5
    assert all(abs(row.copies - 24_000) < 400 for row in fold_counts)
    assert sum(row.copies for row in fold_counts) == 120_000


def test_bucketed_cumulative_sums_match_numpy_cumsum(spark):
    rows = [
        (group, position, position // 7, position * position % 11)
        for group in "ab"
        for position in range(50)
    ]
    bucketed_df = create_df(
        spark,
        f"g string, position int, {ranking.BUCKET_COL} int, amount bigint",
        rows[::-1],
    )
    sums_df = ranking.with_cumulative_sums(
        bucketed_df, {"amount": col("amount")}, ["position"], ["g"]
    )
    running_totals = np.cumsum([row[3] for row in rows[:50]]).tolist()
    expected = [
        (group, position, running_totals[position], running_totals[-1])
        for group, position, *_ in rows
    ]
    assert_same_rows(
        sums_df.select("g", "position", "amount_so_far", "amount_in_all"), expected
    )


@pytest.mark.usefixtures("unmerged_partitions")
def test_row_numbers_are_correct_when_ties_span_multiple_buckets(spark):
    df = spark.range(3000).withColumn("score", least("id", lit(2000)))
    order_by = [desc("score"), "id"]
    bucketed_df = ranking.with_range_buckets(df, order_by)
    assert (
        bucketed_df.where("score = 2000").select(ranking.BUCKET_COL).distinct().count()
        > 1
    )
    ranked_rows = (
        ranking.with_row_number(bucketed_df, order_by).orderBy("rank").collect()
    )
    assert [row.id for row in ranked_rows] == [*range(2000, 3000), *range(1999, -1, -1)]
    assert [row.rank for row in ranked_rows] == list(range(1, 3001))


def test_salted_left_join_matches_plain_left_join(spark):
    skewed_df = create_df(
        spark, "k int, id int", [(min(n, 3) if n else None, n) for n in range(40)]
    )
    lookup_df = create_df(
        spark, "k int, v string", [(3, "hot"), (1, "rare"), (9, "unused")]
    )
    assert_same_rows(
        salted_left_join(skewed_df, lookup_df, "k", "id"),
        skewed_df.join(lookup_df, "k", "left"),
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_column(spark):
    scaler = scaling.fit_scaler(
        create_df(spark, "a int, b double", [(1, 0.1), (2, 0.1), (3, 0.1)]), ["a", "b"]
    )
    assert scaler.scales == (pytest.approx(math.sqrt(2 / 3)), 1.0)
    assert_same_rows(
        create_df(spark, "b double, a int", [(2.1, 2)]).select(*scaler.columns()),
        [(0.0, 2.0)],
    )


@pytest.mark.parametrize(
    ("sizes", "expected"), [({0: 5, 1: 3}, [0.8, 4 / 3]), ({0: 4, 1: 0}, [1.0, None])]
)
def test_balanced_class_weights(spark, sizes, expected):
    weights_df = create_df(spark, "label int", [(0,), (1,)]).select(
        "label", scaling.balanced_class_weight("label", sizes)
    )
    assert_same_rows(weights_df, enumerate(expected))


def test_scaler_and_class_weights_are_fit_on_training_rows_only(spark, medium):
    prepared_pdf = features.training_set(spark, medium).toPandas()
    merged_pdf = prepared_pdf.merge(
        features.weekly_features(spark, medium).toPandas().dropna(),
        how="outer",
        validate="1:1",
    )
    train_pdf = merged_pdf[~merged_pdf.is_test]
    assert merged_pdf.is_test.sum() == math.ceil(len(merged_pdf) / 5)
    for measure, feature in zip(MEASURES, WEEKLY.features, strict=True):
        expected = (merged_pdf[feature] - train_pdf[feature].mean()) / train_pdf[
            feature
        ].std(ddof=0)
        np.testing.assert_allclose(merged_pdf[f"z_{measure}"], expected, atol=1e-9)
    assert merged_pdf.weight.isna().equals(merged_pdf.is_test)
    np.testing.assert_allclose(
        train_pdf.groupby("churned").weight.sum(), len(train_pdf) / 2
    )


def test_lifetime_split_preserves_duplicate_rows(spark, small):
    assert_same_rows(
        steps.split_lifetime_records(spark, small).drop("is_test"),
        steps.trainable_records(spark, small),
    )
