"""Tests for metrics against hand-computed values, and for approximations against exact results."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from churn_spark.domain import FORWARD_LABEL, PREDICTION, PROBABILITY, WEEKLY
from churn_spark.models.scoring import predict_label, score, score_with_models
from churn_spark.models.storage import ModelFolder
from churn_spark.operators import explain, metrics
from churn_spark.plans import evaluation, explanation, features, inputs_sql, lifecycle
from churn_spark.plans.inputs import load_complete_records, load_records_with_outcome
from tests.support import AS_OF, assert_same_rows, create_df, pairwise_auc, run_sql


def create_scored_df(spark, churned: list[float], stayed: list[float]):
    df = create_df(
        spark,
        f"label int, {PROBABILITY} double",
        [(1, p) for p in churned] + [(0, p) for p in stayed],
    )
    return df.withColumn(PREDICTION, predict_label(col(PROBABILITY)))


@pytest.fixture(scope="module")
def scored(spark):
    return create_scored_df(
        spark, churned=[0.9, 0.6, 0.5], stayed=[0.7, 0.6, 0.5, 0.2, 0.1]
    )


def test_confusion_matrix(scored):
    assert_same_rows(
        metrics.confusion_matrix(scored, "label"),
        [(0, 0, 3), (0, 1, 2), (1, 0, 1), (1, 1, 2)],
    )


def test_classification_report(scored):
    expected = [
        ("0", 0.75, 0.6, 2 / 3, 5),
        ("1", 0.5, 2 / 3, 4 / 7, 3),
        ("accuracy", 0.625, 0.625, 0.625, 8),
        ("macro avg", 0.625, 19 / 30, 13 / 21, 8),
        ("weighted avg", 21 / 32, 0.625, 53 / 84, 8),
    ]
    assert_same_rows(metrics.classification_report(scored, "label"), expected)


def test_auc_counts_tied_scores_as_half(scored):
    assert_same_rows(metrics.ranking_summary(scored, "label"), [(8, 3, 4, 2, 11 / 15)])


def test_auc_and_interval_are_null_for_single_class(spark):
    negatives_df = create_scored_df(spark, churned=[], stayed=[0.2, 0.8]).withColumn(
        "model", lit("m")
    )
    assert_same_rows(
        metrics.bootstrap_auc_interval(negatives_df, "label", "model"),
        [("m", 2, None, None, None, None)],
    )


def test_threshold_curve_breaks_ties_by_higher_threshold(spark):
    curve_df = metrics.threshold_curve(
        create_scored_df(spark, churned=[0.9, 0.1], stayed=[0.5, 0.4]), "label"
    )
    assert [float(row.threshold) for row in curve_df.collect() if row.is_best] == [0.9]


def test_bootstrap_std_error_approximates_delong(spark, medium):
    models = ModelFolder(spark, medium).of_family(WEEKLY)
    scored_pdf = score_with_models(
        load_records_with_outcome(spark, medium, AS_OF), models, [FORWARD_LABEL]
    ).toPandas()
    intervals = evaluation.auc_confidence_interval(spark, medium).collect()
    assert len(intervals) == len(models)
    for interval in intervals:
        model_pdf = scored_pdf[scored_pdf.model_name == interval.model_name]
        labels = model_pdf[FORWARD_LABEL].to_numpy()
        scores = model_pdf[PROBABILITY].round(6).to_numpy()
        concordance = (
            np.sign(scores[labels == 1, np.newaxis] - scores[labels == 0]) + 1
        ) / 2
        delong_se = np.sqrt(
            sum(
                concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
                for axis in (0, 1)
            )
        )
        assert (interval.n_customers, interval.roc_auc) == (
            len(model_pdf),
            pytest.approx(pairwise_auc(labels, scores)),
        )
        assert interval.std_error == pytest.approx(delong_se, rel=0.2)
        assert interval.ci_high - interval.ci_low == pytest.approx(
            2 * 1.96 * interval.std_error
        )


def test_permutation_importance_approximates_all_pairs_flip_rate(
    spark, small, weekly_model
):
    features_pdf = (
        load_complete_records(spark, small, WEEKLY, AS_OF)
        .toPandas()[list(WEEKLY.features)]
        .astype(float)
    )

    def predict(pdf) -> np.ndarray:
        indexed_df = spark.createDataFrame(pdf.assign(n=range(len(pdf))))
        return (
            score(indexed_df, weekly_model)
            .toPandas()
            .sort_values("n")[PREDICTION]
            .to_numpy()
        )

    target_idx, source_idx = map(
        list, zip(*itertools.product(range(len(features_pdf)), repeat=2), strict=True)
    )
    baseline = predict(features_pdf)[target_idx]
    result = explanation.permutation_importance(spark, small).collect()
    assert [row.n_customers for row in result] == [len(features_pdf)] * 4
    for row in result:
        permuted_pdf = features_pdf.iloc[target_idx].assign(
            **{row.feature: features_pdf[row.feature].to_numpy()[source_idx]}
        )
        assert row.importance == pytest.approx(
            np.mean(predict(permuted_pdf) != baseline), abs=0.03
        )
    assert sorted(result) == sorted(
        explanation.permutation_importance(spark, small).collect()
    )


def test_permutation_importance_is_zero_for_single_complete_row(spark, weekly_model):
    schema = "id int, " + ", ".join(f"{name} double" for name in WEEKLY.features)
    df = create_df(
        spark, schema, [(1, 1.0, 20.0, 0.0, 2.0), (2, None, 900.0, 0.0, 2.0)]
    )
    importances_df = explain.permutation_importance(df, weekly_model, ["id"])
    assert_same_rows(importances_df, [(name, 1, 0.0) for name in WEEKLY.features])


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, medium):
    features_by_company = (
        features.weekly_features(spark, medium).toPandas().groupby("company_id")
    )
    estimates = features.approx_feature_quantiles(spark, medium).collect()
    assert (
        len(estimates)
        == 5 * (features_by_company[list(WEEKLY.features)].count() > 0).sum().sum()
    )
    for row in estimates:
        values = (
            features_by_company.get_group(row.company_id)[row.feature]
            .dropna()
            .to_numpy()
        )
        assert row.n_values == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * len(
            values
        ) + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * len(
            values
        ) - 1


def test_approx_active_customers_is_close_to_exact_distinct_count(spark, medium):
    exact_counts_sql = """SELECT company_id, as_of_date, count(DISTINCT customer_id) FROM sundays
                      JOIN single_orders ON week_end_date BETWEEN as_of_date - 84 AND as_of_date GROUP BY ALL"""
    _, exact_rows = run_sql(
        medium,
        inputs_sql.build_query(inputs_sql.ORDERS, inputs_sql.SUNDAYS, exact_counts_sql),
    )
    estimates = {
        row[:2]: row[2]
        for row in lifecycle.approx_active_customers(spark, medium).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_rows}, rel=0.03, abs=1
    )
