"""Tests for scoring and explaining predictions with classifiers other than model bundles."""

from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import avg, col

from churn_spark.domain import (
    FEATURE_DISPLAY_NAMES,
    CUSTOMER_KEY,
    LABEL,
    PREDICTION,
    PROBABILITY,
    WEEKLY,
    InsufficientDataError,
)
from churn_spark.models.scoring import score_with_models
from churn_spark.models.storage import ModelFolder
from churn_spark.plans.explanation import explain_any_classifier
from churn_spark.plans.inputs import load_complete_records
from tests.support import AS_OF, assert_same_rows

COUNT, TOTAL, DISCOUNT, LOYALTY = (
    FEATURE_DISPLAY_NAMES[name] for name in WEEKLY.features
)


def get_top_two_factors(spark, source: str, classifier) -> tuple:
    (factors,) = {
        row[3:]
        for row in explain_any_classifier(
            spark, source, classifier=classifier
        ).collect()
    }
    return factors


def test_prefers_feature_importances_then_coefficients_then_permutation_importance(
    spark, medium
):
    base_attrs = {"predict": lambda features: features[:, 3] < 100}
    classifier_with_both = SimpleNamespace(
        **base_attrs, feature_importances_=[0.1, 0.2, 0.7, 0], coef_=[[9, 0, 0, 0]]
    )
    assert get_top_two_factors(spark, medium, classifier_with_both) == (
        DISCOUNT,
        0.7,
        TOTAL,
        0.2,
    )
    assert get_top_two_factors(
        spark, medium, SimpleNamespace(**base_attrs, coef_=[[1, -3, 3, 0]])
    ) == (TOTAL, 3, DISCOUNT, 3)
    positive_rate = (
        load_complete_records(spark, medium, WEEKLY, AS_OF).toPandas()[
            WEEKLY.features[3]
        ]
        < 100
    ).mean()
    expected_flip_rate = pytest.approx(
        2 * positive_rate * (1 - positive_rate), abs=0.02
    )
    assert get_top_two_factors(spark, medium, SimpleNamespace(**base_attrs)) == (
        LOYALTY,
        expected_flip_rate,
        COUNT,
        0,
    )


def test_bundles_and_mllib_models_use_native_feature_importances(
    spark, small, weekly_model
):
    assert get_top_two_factors(spark, small, weekly_model)[:2] == (
        weekly_model.factors[0].caption,
        weekly_model.factors[0].importance,
    )
    assembled_df = VectorAssembler(inputCols=WEEKLY.features, outputCol="x").transform(
        load_complete_records(spark, small, WEEKLY, AS_OF)
    )
    model = LogisticRegression(featuresCol="x", labelCol=LABEL, maxIter=5).fit(
        assembled_df
    )
    explained_df = explain_any_classifier(spark, small, classifier=model)
    assert (
        explained_df.first().importance_1 == np.abs(model.coefficients.toArray()).max()
    )
    expected_df = model.transform(assembled_df).select(
        *CUSTOMER_KEY, col("prediction").cast("int")
    )
    assert_same_rows(explained_df.select(*CUSTOMER_KEY, PREDICTION), expected_df)


def test_default_classifier_averages_stored_models_and_is_deterministic(spark, small):
    models = ModelFolder(spark, small).of_family(WEEKLY)
    model_scores_df = score_with_models(
        load_complete_records(spark, small, WEEKLY, AS_OF), models, keep=CUSTOMER_KEY
    )
    explained_df = explain_any_classifier(spark, small)
    expected_df = model_scores_df.groupBy(*CUSTOMER_KEY).agg(
        (avg(PROBABILITY) > 0.5).cast("int")
    )
    assert_same_rows(explained_df.select(*CUSTOMER_KEY, PREDICTION), expected_df)
    assert_same_rows(explained_df, explain_any_classifier(spark, small))
    with pytest.raises(InsufficientDataError):
        explain_any_classifier(spark, small, as_of=datetime(2040, 1, 1))
