"""Feature importance and explainability jobs for stored and newly trained models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churn_spark.domain import CUSTOMER_KEY, LIFETIME, PREDICTION, PROBABILITY, WEEKLY
from churn_spark.functions.dates import current_time
from churn_spark.models.classifiers import as_classifier, build_averaging_ensemble
from churn_spark.models.fitting import (
    MAX_TRAIN_ROWS,
    fit_forest,
    fit_logistic_regression,
)
from churn_spark.models.scoring import score
from churn_spark.models.storage import ModelFolder, load_model
from churn_spark.operators import explain
from churn_spark.operators.reports import filter_at_risk, factor_columns
from churn_spark.plans.inputs import (
    load_complete_records,
    load_report_customers,
    load_labelled_records,
)
from churn_spark.plans.training import split_train_test
from churn_spark.session import materialize, create_local_df
from churn_spark.sources.tables import SCORING_ROWS_TABLE, read_table

# Partial dependence grid for recency and order frequency, covering both sides of the churn rule's thresholds.
DEPENDENCE_GRID = {
    "days_since_last_order": (0, 30, 60, 90, 120, 150, 180),
    "avg_order_count_weekly": (0, 0.05, 0.1, 0.25, 0.5, 1),
}


def top_factors(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank each stored model's features by importance, with captions and impact percentages for the top two."""
    return explain.rank_model_features(ModelFolder(spark, model_dir or source).tables)


def impurity_importance(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a random forest on current customers and rank the lifetime features by impurity-based importance."""
    as_of = as_of or current_time()
    split_df, _ = split_train_test(
        load_labelled_records(spark, source, LIFETIME, as_of), LIFETIME
    )
    factors = fit_forest(
        split_df.filter(~col("is_test")), LIFETIME, max_train_rows=max_train_rows
    ).factors
    rows = [
        (factor.feature, factor.importance, rank)
        for rank, factor in enumerate(factors, 1)
    ]
    return create_local_df(
        spark, rows, "feature string, importance double, factor_rank int"
    )


def coefficient_importance(
    spark: SparkSession, source: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Fit a logistic regression and use each weekly feature's absolute standardised coefficient as its importance."""
    as_of = as_of or current_time()
    model = fit_logistic_regression(
        materialize(load_complete_records(spark, source, WEEKLY, as_of)), WEEKLY
    )
    feature_coefficients = zip(model.features, model.coefficients, strict=True)
    rows = [
        (feature, coefficient, abs(coefficient), model.intercept)
        for feature, coefficient in feature_coefficients
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, coefficient double, importance double, intercept double",
    )


def permutation_importance(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure how often the weekly model's predictions change when each feature is permuted across customers."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    return explain.permutation_importance(
        load_labelled_records(spark, source, WEEKLY, as_of), model, CUSTOMER_KEY
    )


def explain_any_classifier(
    spark: SparkSession,
    source: str,
    *,
    classifier: object = None,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each customer's prediction from any classifier on the weekly features, with its top two factors.

    ``classifier`` is any object accepted by :func:`~churn_spark.models.classifiers.as_classifier` and defaults
    to an averaging ensemble of all stored weekly models. Features are ranked by the classifier's own
    importances, falling back to absolute coefficients and then to permutation importance (the number of
    changed predictions). An empty window raises an error.
    """
    customers_df = materialize(
        load_report_customers(spark, source, as_of or current_time())
    )
    if classifier is None:
        classifier = build_averaging_ensemble(
            ModelFolder(spark, model_dir or source).of_family(WEEKLY), WEEKLY.features
        )
    classifier = as_classifier(classifier, WEEKLY.features)
    factors = explain.rank_feature_importances(customers_df, classifier, CUSTOMER_KEY)[
        : explain.N_TOP_FACTORS
    ]
    return classifier.predict(customers_df).select(
        *CUSTOMER_KEY, PREDICTION, *factor_columns(factors)
    )


def customer_factor_contributions(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each weekly feature's contribution to the churn probability of every at-risk customer."""
    as_of = as_of or current_time()
    model = load_model(spark, model_dir or source, WEEKLY)
    contributions_df = explain.compute_feature_contributions(
        filter_at_risk(
            score(load_complete_records(spark, source, WEEKLY, as_of), model)
        ),
        model,
    )
    return contributions_df.select(
        *CUSTOMER_KEY, "feature", "contribution", "factor_rank", PROBABILITY
    )


def partial_dependence(
    spark: SparkSession, source: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the lifetime model's partial dependence on recency and order frequency over the scoring batch."""
    model = load_model(spark, model_dir or source, LIFETIME)
    dependence_df = explain.partial_dependence(
        read_table(spark, source, SCORING_ROWS_TABLE), model, DEPENDENCE_GRID
    )
    return dependence_df.withColumn(
        "grid_value", col("grid_value").cast("decimal(5,2)")
    )
