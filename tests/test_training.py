"""Tests for training jobs: held-out accuracy and agreement with MLlib and brute-force reference implementations."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, avg, col

from churn_spark.domain import (
    FORWARD_LABEL,
    LABEL,
    LIFETIME,
    PREDICTION,
    PROBABILITY,
    WEEKLY,
    InsufficientDataError,
)
from churn_spark.models import fitting, per_company
from churn_spark.models.scoring import score
from churn_spark.models.storage import ModelFolder, load_model, save_model
from churn_spark.plans import (
    evaluation,
    explanation,
    features,
    scoring,
    steps,
    training,
)
from churn_spark.plans.inputs import load_complete_records, load_records_with_outcome
from churn_spark.session import materialize
from churn_spark.sources.store import Store
from tests.support import (
    AS_OF,
    assert_same_rows,
    make_source,
    pairwise_auc,
    stopped_at_commit,
)

RULE_FEATURES = {"days_since_last_order", "avg_order_count_weekly"}


def assert_valid_test_split(scored: pd.DataFrame, label: str = LABEL) -> pd.DataFrame:
    held_out = scored[scored.is_test]
    assert len(held_out) == math.ceil(len(scored) / 5)
    assert abs(held_out[label].sum() - scored[label].mean() * len(held_out)) <= 0.5
    assert (
        scored[PROBABILITY].between(0, 1).all()
        and (scored[PREDICTION] == (scored[PROBABILITY] > 0.5)).all()
    )
    return held_out


@pytest.mark.parametrize(
    ("job", "family", "n_trees"),
    [
        (training.train_lifetime, LIFETIME, 200),
        (training.train_weekly, WEEKLY, 200),
        (training.train_boosted_trees, LIFETIME, fitting.BOOSTING_ITERATIONS),
    ],
)
def test_training_learns_churn_rule_and_saves_model_and_metrics(
    spark, medium, out, job, family, n_trees
):
    result = job(spark, medium, model_dir=out)
    held_out = assert_valid_test_split(result.toPandas())
    auc = pairwise_auc(held_out[LABEL], held_out[PROBABILITY].round(6))
    accuracy = (held_out[LABEL] == held_out[PREDICTION]).mean()
    assert auc >= 0.99 and accuracy >= 0.97

    saved_model = load_model(spark, out, family)
    assert (saved_model.features, saved_model.trees.count) == (family.features, n_trees)
    assert_same_rows(
        result.drop("is_test"),
        score(load_complete_records(spark, medium, family, AS_OF), saved_model),
    )
    training_means = (
        result.where(~col("is_test")).agg(*map(avg, family.features)).first()
    )
    assert saved_model.scaler.means == pytest.approx(tuple(training_means))

    metadata = Store(spark, out).notes[family.name]
    assert metadata["n_rows"] > metadata["n_complete"] == result.count()
    assert metadata["held_out"]["roc_auc"] == pytest.approx(auc)
    assert metadata["held_out"]["classification_report"][2]["f1"] == pytest.approx(
        accuracy
    )
    assert sum(cell["n"] for cell in metadata["held_out"]["confusion_matrix"]) == len(
        held_out
    )
    importances = explanation.top_factors(spark, out).select("feature", "importance")
    assert metadata["importances"] == pytest.approx(dict(importances.collect()))


@pytest.mark.parametrize("fit", [fitting.fit_forest, fitting.fit_boosted])
def test_exported_bundle_matches_mllib_predictions(spark, small, monkeypatch, fit):
    ensembles = []
    original_export = fitting._exported_trees

    def export_spy(session, ensemble, *weights):
        ensembles.append(ensemble)
        return original_export(session, ensemble, *weights)

    monkeypatch.setattr(fitting, "_exported_trees", export_spy)
    records = materialize(load_records_with_outcome(spark, small, AS_OF))
    model = fit(records, WEEKLY, FORWARD_LABEL)
    assembled_df = score(records, model).withColumn(
        "features", array_to_vector(array(*model.scaler.columns()))
    )
    bundle_probs, mllib_probs = np.array(
        ensembles[0]
        .transform(assembled_df)
        .select(PROBABILITY, vector_to_array("probability")[1])
        .collect()
    ).T
    np.testing.assert_allclose(bundle_probs, mllib_probs, atol=1e-12)


def test_fitted_forest_is_independent_of_partitioning(spark, small):
    records = load_complete_records(spark, small, WEEKLY, AS_OF)
    first, second = (
        fitting.fit_forest(materialize(df), WEEKLY)
        for df in (records, records.repartition(5))
    )
    assert first.fingerprint == second.fingerprint


def test_max_train_rows_uses_stratified_sample_and_scores_all_records(
    spark, small, out
):
    labeled_df = spark.range(1000).withColumn(LABEL, (col("id") < 100).cast("int"))
    sample, repartitioned_sample = (
        fitting.bounded_sample(df, LABEL, {0: 900, 1: 100}, 50)[0]
        for df in (labeled_df, labeled_df.repartition(3))
    )
    assert_same_rows(sample.groupBy(LABEL).count(), [(0, 45), (1, 5)])
    assert_same_rows(sample, repartitioned_sample)

    scored = training.train_weekly(spark, small, model_dir=out, max_train_rows=40)
    assert (
        scored.dropna().count()
        == load_complete_records(spark, small, WEEKLY, AS_OF).count()
        > 100
    )
    trees = load_model(spark, out, WEEKLY).trees
    assert (trees.weight_0 + trees.weight_1)[trees.roots].mean() == pytest.approx(
        40, rel=0.05
    )


def test_minimum_training_set_produces_valid_probabilities(spark, tmp_path):
    weekly = [
        (1, n, "2025-08-17", orders, 100 * orders, 0, 0)
        for n, orders in enumerate([1, 1, 5, 6])
    ]
    assert_valid_test_split(
        training.train_weekly(
            spark, make_source(tmp_path, customer_tx_weekly=weekly)
        ).toPandas()
    )


def test_forecast_auc_is_comparable_to_order_count_baseline(spark, medium, out):
    scored = training.train_forward_churn(spark, medium, model_dir=out).toPandas()
    scored = scored.merge(
        load_records_with_outcome(spark, medium, AS_OF).toPandas(),
        how="outer",
        validate="1:1",
    )
    held_out = assert_valid_test_split(scored, FORWARD_LABEL)
    baseline_auc = pairwise_auc(
        held_out[FORWARD_LABEL], -held_out.last12weeks_order_count
    )
    assert (
        pairwise_auc(held_out[FORWARD_LABEL], held_out[PROBABILITY])
        >= baseline_auc - 0.04
    )
    assert Store(spark, out).notes["weekly"]["label"] == FORWARD_LABEL


def test_training_raises_on_missing_or_insufficient_data(spark, tmp_path):
    with pytest.raises(AnalysisException):
        training.train_weekly(spark, str(tmp_path / "nowhere"))
    with pytest.raises(InsufficientDataError, match="no weekly records"):
        training.train_weekly(
            spark, make_source(tmp_path / "empty", customer_tx_weekly=[])
        )
    one_churner = [(1, n, "2025-08-17", 5 if n else 1, 500, 0, 0) for n in range(9)]
    with pytest.raises(InsufficientDataError, match="8 staying and 1 churned"):
        training.train_weekly(
            spark, make_source(tmp_path / "lopsided", customer_tx_weekly=one_churner)
        )


def test_weekly_retraining_resumes_only_from_committed_bundle(spark, medium, out):
    with stopped_at_commit(1):
        training.retrain_and_report(spark, medium, output_dir=out)
    with pytest.raises(AnalysisException):
        load_model(spark, f"{out}/model", WEEKLY)
    with stopped_at_commit(2):
        training.retrain_and_report(spark, medium, output_dir=out)
    report = training.retrain_and_report(spark, medium, output_dir=out).toPandas()
    assert Store(spark, f"{out}/model").version == 1

    customers = (
        features.weekly_features(spark, medium)
        .toPandas()
        .dropna()
        .merge(report, how="left")
    )
    assert (customers[PROBABILITY].notna() == customers[LABEL]).mean() >= 0.98
    assert set(report.top_factor_1) < {
        "Last 12 Weeks Order Count",
        "Last 12 Weeks Order Total",
    }
    summary = Path(
        Store(spark, f"{out}/report").path("summary"), "summary.json"
    ).read_text()
    assert f'"churn_count": {len(report)},' in summary

    training.retrain_and_report(
        spark, medium, as_of=datetime(2025, 8, 31), output_dir=out
    )
    assert Store(spark, f"{out}/model").version == 2
    assert ModelFolder(spark, f"{out}/model").tables.bundles.count() == 1


def test_retrained_model_predictions_agree_with_rule_based_labels(spark, medium):
    labels = steps.label_scoring_rows(spark, medium).toPandas()
    rows = training.retrain_and_score(spark, medium).toPandas().merge(labels)
    inputs = steps.model_inputs(spark, medium).toPandas().set_index("row_id")
    assert (
        rows[PREDICTION].notna()
        == np.isfinite(inputs).all(axis=1)[rows.row_id].to_numpy()
    ).all()
    scored = rows.dropna(subset=PREDICTION)
    assert (scored[PREDICTION] == scored[LABEL]).mean() >= 0.95


def test_churn_rule_features_dominate_impurity_importance(spark, medium):
    ranked = (
        explanation.impurity_importance(spark, medium).orderBy("factor_rank").collect()
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[0].feature in RULE_FEATURES
    assert sum(row.importance for row in ranked if row.feature in RULE_FEATURES) > 0.5


def test_linear_coefficients_match_newtons_method(spark, medium, out):
    records = features.weekly_features(spark, medium).toPandas().dropna()
    values = records[list(WEEKLY.features)].to_numpy()
    labels = records[LABEL].to_numpy()
    design = np.column_stack(
        [(values - values.mean(axis=0)) / values.std(axis=0), np.ones(len(values))]
    )
    weights = 1 / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.01] * 4 + [0])
    coefficients = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coefficients
        )

    result = explanation.coefficient_importance(spark, medium).collect()
    assert [*(row.coefficient for row in result), result[0].intercept] == pytest.approx(
        coefficients, rel=1e-4
    )
    saved = (
        steps.save_linear_model(spark, medium, model_dir=out)
        .orderBy("feature_no")
        .collect()
    )
    assert [row.coefficient for row in saved] == pytest.approx(
        coefficients[:4], rel=1e-4
    )
    assert (
        load_model(spark, out, WEEKLY).factors[0].feature
        == WEEKLY.features[np.abs(coefficients[:4]).argmax()]
    )


def test_fitted_node_table_contains_200_well_formed_trees(spark, small):
    trees = steps.fitted_forest_nodes(spark, small).toPandas().groupby("tree_no")
    assert len(trees) == 200
    for _, tree in trees:
        splits = tree[tree.feature_no >= 0]
        assert sorted([0, *splits.left_no, *splits.right_no]) == sorted(tree.node_no)


def test_per_company_models_are_trained_and_loadable_for_large_companies(
    spark, medium, out
):
    result = training.train_per_company(spark, medium, model_dir=out)
    rows = result.toPandas()
    strata = rows.groupby(["company_id", LABEL]).is_test
    assert (strata.sum() == strata.size() // 5).all()
    is_large = strata.size().unstack(fill_value=0).min(axis=1) >= 25
    assert ((rows.model_scope == "own") == is_large[rows.company_id].to_numpy()).all()
    assert (rows[PREDICTION] == rows[LABEL])[rows.is_test].mean() >= 0.95

    records = load_complete_records(spark, medium, WEEKLY, AS_OF)
    assert len(rows) == records.count()
    assert_same_rows(
        scoring.score_per_company(spark, medium, model_dir=out).dropna(),
        result.drop(LABEL, "is_test"),
    )
    for company_id in map(int, (is_large.idxmax(), is_large.idxmin())):
        model = per_company.load_company_model(spark, out, company_id)
        assert (model.name != "weekly_forest") == is_large[company_id]
        prediction_dfs = (
            df.where(col("company_id") == company_id).select("customer_id", PROBABILITY)
            for df in (result, score(records, model))
        )
        assert_same_rows(*prediction_dfs)

    assert [
        row.model_name
        for row in evaluation.roc_auc(spark, medium, model_dir=out).collect()
    ] == ["weekly_forest"]
    save_model(Store(spark, out), ModelFolder(spark, medium).named("weekly_linear"))
    assert (
        per_company.load_company_model(spark, out, int(is_large.idxmax())).kind
        == "forest"
    )
    assert (
        per_company.load_company_model(spark, out, int(is_large.idxmin())).name
        == "weekly_linear"
    )
