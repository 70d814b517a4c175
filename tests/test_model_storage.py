"""Tests for saving, looking up and loading model bundles, and for scoring with each model type."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from churn_spark.domain import LIFETIME, PROBABILITY, WEEKLY
from churn_spark.models import storage
from churn_spark.models.scoring import score
from churn_spark.models.storage import ModelFolder, load_model, save_model
from churn_spark.operators.explain import compute_feature_contributions
from churn_spark.plans import at_risk, scoring, scoring_sql
from churn_spark.plans.inputs import load_complete_records
from churn_spark.sources.store import Store
from tests.support import AS_OF, assert_matches_sql, make_source


@pytest.fixture(scope="module")
def linear_model(spark, small):
    return ModelFolder(spark, small).named("weekly_linear")


def test_save_model_overwrites_only_same_family(
    spark, small, out, lifetime_model, weekly_model, linear_model
):
    for model in (linear_model, lifetime_model, weekly_model):
        save_model(Store(spark, out), model)
    names = {row.model_name for row in ModelFolder(spark, out).tables.bundles.collect()}
    assert names == {"lifetime_forest", "weekly_forest"}
    assert_matches_sql(
        scoring.customer_risk_table(spark, small, model_dir=out),
        small,
        scoring_sql.CUSTOMER_RISK_TABLE,
    )


def test_save_model_alongside_plain_tables_keeps_other_models_loadable(
    spark, small, tmp_path, lifetime_model, linear_model
):
    source = make_source(tmp_path, small)
    save_model(Store(spark, source), replace(linear_model, intercept=9.0))
    folder = ModelFolder(spark, source)
    assert (
        folder.live(LIFETIME).fingerprint == lifetime_model.fingerprint
        and folder.live(WEEKLY).intercept == 9
    )
    assert [model.name for model in folder.of_family(WEEKLY)] == [
        "weekly_forest",
        "weekly_forest_old",
        "weekly_linear",
    ]


def test_node_limit_applies_per_model_not_per_folder(spark, small, monkeypatch):
    node_counts = [
        len(model.trees.tree)
        for model in ModelFolder(spark, small).of_family(WEEKLY)
        if model.trees
    ]
    monkeypatch.setattr(storage, "MAX_NODES", max(node_counts))
    assert len(ModelFolder(spark, small).of_family(WEEKLY)) == 3


def test_at_risk_report_supports_linear_model(spark, small, out, linear_model):
    save_model(Store(spark, out), linear_model)
    row = at_risk.next_week_at_risk(spark, small, model_dir=out).first()
    assert (row.top_factor_1, row.top_factor_2) == (
        "Last 12 Weeks Order Count",
        "Last 12 Weeks Order Total",
    )
    with pytest.raises(LookupError, match="lifetime_forest"):
        load_model(spark, out, LIFETIME)


def test_linear_model_contributions_sum_to_log_odds(spark, small, linear_model):
    scored_df = score(load_complete_records(spark, small, WEEKLY, AS_OF), linear_model)
    by_customer = (
        compute_feature_contributions(scored_df, linear_model)
        .toPandas()
        .groupby(["company_id", "customer_id"])
    )
    log_odds = linear_model.intercept + by_customer.contribution.sum()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), by_customer[PROBABILITY].first()
    )


def test_top_factors_break_ties_by_feature_order(linear_model):
    tied_model = replace(linear_model, coefficients=(0.1, -0.2, 0.4, 0.2))
    assert [factor.feature for factor in tied_model.top_factors] == [
        WEEKLY.features[2],
        WEEKLY.features[1],
    ]


def test_score_resolves_features_by_name_regardless_of_column_order(
    spark, small, weekly_model
):
    records_df = load_complete_records(spark, small, WEEKLY, AS_OF)
    original_order_scores, reversed_order_scores = (
        sorted(
            score(df, weekly_model)
            .select("company_id", "customer_id", PROBABILITY)
            .collect()
        )
        for df in (records_df, records_df.select(*reversed(records_df.columns)))
    )
    assert original_order_scores == reversed_order_scores


def test_load_model_rejects_forest_with_missing_trees(spark, small, tmp_path):
    source = make_source(tmp_path, small)
    nodes = pq.read_table(tmp_path / "forest_nodes.parquet")
    pq.write_table(
        nodes.filter(pc.field("model_name") != "weekly_forest"),
        tmp_path / "forest_nodes.parquet",
    )
    with pytest.raises(ValueError, match="incomplete"):
        load_model(spark, source, WEEKLY)


def test_load_model_rejects_model_over_node_limit(spark, small, monkeypatch):
    monkeypatch.setattr(storage, "MAX_NODES", 1000)
    with pytest.raises(ValueError, match="more than 1,000 nodes"):
        load_model(spark, small, WEEKLY)
