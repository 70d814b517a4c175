"""Tests for training per-company random forests in one job and scoring with stored forests."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when

from churn_spark.domain import LABEL, PREDICTION, PROBABILITY, WEEKLY
from churn_spark.models import company_forests, per_company
from churn_spark.models.company_forests import fit_company_forests
from churn_spark.models.trees import LEAF, Trees
from churn_spark.plans import features, scoring
from churn_spark.sources.store import Store
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Build data where companies 1-3 each have a label rule on the first two features and 4 has constant features."""
    customer_id = F.col("id")
    company_id = (
        when(customer_id < 1500, 1)
        .when(customer_id < 2400, 2)
        .when(customer_id < 2700, 3)
        .otherwise(4)
        .cast("long")
    )
    feature_cols = [
        when(company_id < 4, pmod(F.hash(customer_id, lit(i)), lit(40))).otherwise(1)
        for i in range(3)
    ]
    label_rule = ((feature_cols[0] < 5 * company_id) | (feature_cols[1] > 33)) == (
        company_id != 2
    )
    return spark.range(2710).select(
        company_id.alias("company_id"),
        customer_id.alias("customer_id"),
        *[
            col.alias(name)
            for name, col in zip(WEEKLY.features, [*feature_cols, lit(5)], strict=True)
        ],
        when(company_id < 4, label_rule)
        .otherwise(customer_id % 2 == 0)
        .cast("int")
        .alias(LABEL),
        (customer_id % 3 == 0).alias("is_test"),
    )


@pytest.fixture(scope="module")
def models(spark, rows, tmp_path_factory):
    with Store(spark, str(tmp_path_factory.mktemp("models"))).commit() as commit:
        return per_company.save_company_models(
            commit, fit_company_forests(rows.where("NOT is_test"), WEEKLY)
        )


def test_each_forest_learns_its_company_label_rule(rows, models, weekly_model):
    assert_same_rows(
        models.nodes.where("node_no = 0 AND company_id < 4")
        .groupBy("company_id")
        .count()
        .drop("company_id"),
        [(200,)] * 3,
    )
    scored_pdf = per_company.score_by_company(
        rows, models, weekly_model, max_rows_per_task=400
    ).toPandas()
    assert len(scored_pdf) == 2710 and (scored_pdf.model_scope == "own").all()
    is_correct = (scored_pdf[PREDICTION] == scored_pdf[LABEL])[
        scored_pdf.company_id < 4
    ]
    assert (
        is_correct[~scored_pdf.is_test].all()
        and is_correct[scored_pdf.is_test].mean() > 0.98
    )


def test_trees_are_well_formed_and_class_balanced_with_pure_leaves(models):
    forest = Trees.from_table(models.nodes.where("company_id = 1").toArrow())
    is_split = forest.feature != LEAF
    assert sorted(
        [*forest.roots, *forest.left[is_split], *forest.right[is_split]]
    ) == list(range(len(is_split)))
    for weight in (forest.weight_0, forest.weight_1):
        np.testing.assert_allclose(
            weight[is_split],
            weight[forest.left[is_split]] + weight[forest.right[is_split]],
        )
    assert forest.outputs[forest.roots].mean() == pytest.approx(0.5, abs=0.02)
    assert (
        set(forest.outputs[~is_split]) == {0, 1}
        and forest.importances(4)[:2].sum() > 0.9
    )


def test_constant_features_produce_no_splits(models):
    assert_same_rows(
        models.nodes.where("company_id = 4").select("feature_no").distinct(), [(LEAF,)]
    )


def test_forest_is_independent_of_other_companies_and_partitioning(rows, models):
    nodes_df = fit_company_forests(
        rows.where("NOT is_test AND company_id = 3").repartition(3), WEEKLY
    )
    assert sorted(nodes_df.collect()) == sorted(
        models.nodes.where("company_id = 3").collect()
    )


def test_forest_is_unchanged_when_company_exceeds_max_rows_per_task(rows, models):
    nodes_df = fit_company_forests(
        rows.where("NOT is_test AND company_id >= 3"), WEEKLY, max_rows_per_task=100
    )
    assert sorted(nodes_df.collect()) == sorted(
        models.nodes.where("company_id >= 3").collect()
    )


def test_distributing_trees_across_groups_gives_same_forest_without_materializing_rows_per_tree(
    rows, models, monkeypatch
):
    materialized_dfs = []
    original_materialize = company_forests.materialize
    monkeypatch.setattr(
        company_forests,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(company_forests, "_ROWS_PER_GROUP", 90)
    train_df = rows.where("NOT is_test")
    assert sorted(fit_company_forests(train_df, WEEKLY).collect()) == sorted(
        models.nodes.collect()
    )
    assert sum(df.count() for df in materialized_dfs) <= train_df.count()


def test_scoring_uses_each_stored_forests_feature_order_and_scaler(spark, medium):
    scalers = (
        pq.read_table(f"{medium}/company_model_features.parquet")
        .to_pandas()
        .set_index(["company_id", "feature_no"])
    )
    nodes = (
        pq.read_table(f"{medium}/company_forest_nodes.parquet")
        .to_pandas()
        .set_index(["company_id", "tree_no", "node_no"])
    )
    scalers, nodes = (
        {row.Index: row for row in pdf.itertuples()} for pdf in (scalers, nodes)
    )

    def predict_tree(customer, tree_no: int) -> float:
        node = nodes[customer.company_id, tree_no, 0]
        while node.feature_no != LEAF:
            scaler = scalers[customer.company_id, node.feature_no]
            goes_left = (
                customer[scaler.feature] - scaler.mean
            ) / scaler.scale <= node.threshold
            node = nodes[
                customer.company_id,
                tree_no,
                node.left_no if goes_left else node.right_no,
            ]
        return node.weight_1 / (node.weight_0 + node.weight_1)

    scored_df = scoring.score_per_company(spark, medium).join(
        features.weekly_features(spark, medium), ["company_id", "customer_id"]
    )
    customers = scored_df.collect()
    assert {row.model_scope for row in customers} == {"own", "shared"}
    for customer in customers:
        assert (customer.model_scope == "own") == ((customer.company_id, 0) in scalers)
        if any(customer[name] is None for name in WEEKLY.features):
            assert customer[PROBABILITY] is None
        elif customer.model_scope == "own":
            assert customer[PROBABILITY] == pytest.approx(
                np.mean([predict_tree(customer, tree_no) for tree_no in range(200)])
            )
