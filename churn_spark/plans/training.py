"""Training jobs: label, split, fit, evaluate and save."""

import json
import logging
import operator
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churn_spark.domain import (
    CUSTOMER_KEY,
    FORWARD_LABEL,
    LABEL,
    LIFETIME,
    PREDICTION,
    PROBABILITY,
    WEEKLY,
    ModelFamily,
    InsufficientDataError,
)
from churn_spark.functions.dates import current_time
from churn_spark.models import per_company
from churn_spark.models.company_forests import fit_company_forests
from churn_spark.models.fitting import (
    MAX_TRAIN_ROWS,
    fit_boosted,
    fit_forest,
    forecast_forest_params,
    require_both_classes,
)
from churn_spark.models.model import Model
from churn_spark.models.scoring import score
from churn_spark.models.storage import load_model, save_model, write_models
from churn_spark.operators import metrics, sampling
from churn_spark.operators.features import drop_incomplete, count_labels
from churn_spark.plans.at_risk import publish_report
from churn_spark.plans.inputs import (
    load_complete_records,
    load_report_customers,
    load_labelled_records,
    load_records_with_outcome,
)
from churn_spark.session import run_in_parallel, materialize, new_scratch_path
from churn_spark.sources.store import Store, get_output_store
from churn_spark.sources.tables import SCORING_ROWS_TABLE, read_table
from churn_spark.sources.text_service import TextService

log = logging.getLogger(__name__)

# Future customer behaviour is noisy, so shallow trees forecast best. Use ``tune_forest`` to verify on your data.
FORECAST_MAX_DEPTH = 4
# Minimum number of customers per class for a company to get its own model.
MIN_CLASS_SIZE_FOR_OWN_MODEL = 25


def _get_class_sizes(counts: dict) -> dict[int, int]:
    return {
        0: counts["n_complete"] - counts["n_complete_churned"],
        1: counts["n_complete_churned"],
    }


def split_train_test(
    labelled_df: DataFrame, family: ModelFamily, label: str = LABEL
) -> tuple[DataFrame, dict]:
    """Return the complete records with a stratified 20% flagged ``is_test``, along with the input counts."""
    # Lifetime records come from a plain scan, which is cheaper to recompute than to checkpoint.
    labelled_df = labelled_df if family == LIFETIME else materialize(labelled_df)
    counts = count_labels(labelled_df, family.features, label).first()
    if not counts.n_rows:
        raise InsufficientDataError(
            f"The source has no {family.name} records to train on"
        )
    log.info(
        "%d %s records, churn rate %.2f%%",
        counts.n_rows,
        family.name,
        100 * counts.churn_rate,
    )
    class_sizes = _get_class_sizes(counts.asDict())
    require_both_classes(class_sizes, at_least=2)
    shuffled_df = sampling.shuffle_within_strata(
        drop_incomplete(labelled_df, family.features), [label], family.unique_key
    )
    return (
        sampling.with_test_flag(
            shuffled_df, label, sampling.allocate_test_counts(class_sizes)
        ),
        counts.asDict(),
    )


def evaluate(test_df: DataFrame, label: str) -> dict:
    """Return the confusion matrix, classification report and ROC AUC of scored rows as plain Python values."""
    metric_fns = [
        metrics.confusion_matrix,
        metrics.classification_report,
        metrics.ranking_summary,
    ]
    matrix, report, (ranking,) = run_in_parallel(
        test_df.sparkSession,
        lambda metric_fn: [row.asDict() for row in metric_fn(test_df, label).collect()],
        metric_fns,
    )
    return {
        "confusion_matrix": matrix,
        "classification_report": report,
        "roc_auc": ranking["roc_auc"],
    }


def train_and_save(
    labelled_df: DataFrame,
    family: ModelFamily,
    store: Store,
    as_of: datetime,
    max_train_rows: int,
    label: str = LABEL,
    fit: Callable[..., Model] = fit_forest,
) -> DataFrame:
    """Run the common training pipeline and return the complete records with ``is_test`` and their scores.

    The model is fitted on at most ``max_train_rows`` training rows, but every record is split and scored.
    Counts, test metrics and feature importances are logged and saved in the same commit as the model bundle,
    under the family's name in the store's ``notes``.
    """
    split_df, counts = split_train_test(labelled_df, family, label)
    class_sizes = _get_class_sizes(counts)
    train_sizes = {
        cls: class_sizes[cls] - n_test
        for cls, n_test in sampling.allocate_test_counts(class_sizes).items()
    }
    model = fit(
        split_df.filter(~col("is_test")),
        family,
        label,
        max_train_rows=max_train_rows,
        sizes=train_sizes,
    )
    scored_df = materialize(
        score(split_df.select(*labelled_df.columns, "is_test"), model)
    )
    metadata = {
        "model": model.name,
        "label": label,
        "as_of": as_of.isoformat(),
        **counts,
        "n_fitted": min(sum(train_sizes.values()), max_train_rows),
        "held_out": evaluate(scored_df.filter("is_test"), label),
        "importances": {factor.feature: factor.importance for factor in model.factors},
    }
    save_model(store, model, **metadata)
    log.info("Saved to %s: %s", store.root, json.dumps(metadata))
    return scored_df


def train_lifetime(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train, evaluate and save the lifetime random forest. Return all complete summary rows with scores."""
    as_of = as_of or current_time()
    store = get_output_store(spark, model_dir, "lifetime-model")
    return train_and_save(
        load_labelled_records(spark, source, LIFETIME, as_of),
        LIFETIME,
        store,
        as_of,
        max_train_rows,
    )


def train_weekly(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train, evaluate and save the twelve-week random forest. Return all complete customer records with scores."""
    as_of = as_of or current_time()
    store = get_output_store(spark, model_dir, "weekly-model")
    return train_and_save(
        load_labelled_records(spark, source, WEEKLY, as_of),
        WEEKLY,
        store,
        as_of,
        max_train_rows,
    )


def train_boosted_trees(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train gradient-boosted trees and save them as a drop-in replacement for the lifetime forest."""
    as_of = as_of or current_time()
    store = get_output_store(spark, model_dir, "boosted-model")
    labelled_df = load_labelled_records(spark, source, LIFETIME, as_of)
    return train_and_save(
        labelled_df, LIFETIME, store, as_of, max_train_rows, fit=fit_boosted
    )


def train_forward_churn(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    max_depth: int = FORECAST_MAX_DEPTH,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a weekly forecasting forest with features from one window and labels from the next twelve weeks.

    The other weekly models learn a label derived from their own features; this one learns future outcomes.
    """
    as_of = as_of or current_time()
    store = get_output_store(spark, model_dir, "forecast-model")
    fit = partial(fit_forest, shape=forecast_forest_params(max_depth))
    labelled_df = load_records_with_outcome(spark, source, as_of)
    return train_and_save(
        labelled_df, WEEKLY, store, as_of, max_train_rows, FORWARD_LABEL, fit
    ).drop(*WEEKLY.features)


def train_per_company(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a weekly forest for each company with enough data, and a shared fallback model for the rest.

    The test set is 20% of each class per company, rounded down. Per-company forests use all of the company's
    training rows; ``max_train_rows`` limits only the shared model. Load saved models with
    :func:`churn_spark.models.per_company.load_company_model`.
    """
    as_of = as_of or current_time()
    records_df = materialize(load_complete_records(spark, source, WEEKLY, as_of))
    test_fraction = sampling.TEST_FRACTION
    split_df = sampling.shuffle_within_strata(
        records_df, ["company_id", LABEL], CUSTOMER_KEY
    ).withColumn(
        "is_test",
        col("rank") * test_fraction.denominator
        <= col("group_size") * test_fraction.numerator,
    )
    is_large_class = (col("rank") == 1) & (
        col("group_size") >= MIN_CLASS_SIZE_FOR_OWN_MODEL
    )
    eligible_df = materialize(
        split_df.filter(is_large_class)
        .groupBy("company_id")
        .count()
        .filter(col("count") == 2)
    )
    train_df = split_df.filter(~col("is_test"))
    fit_fns = [
        partial(fit_forest, train_df, WEEKLY, max_train_rows=max_train_rows),
        partial(
            fit_company_forests,
            train_df.join(eligible_df, "company_id", "left_semi"),
            WEEKLY,
        ),
    ]
    shared_model, tree_nodes = run_in_parallel(spark, operator.call, fit_fns)
    with get_output_store(spark, model_dir, "company-models").commit() as commit:
        write_models(commit, spark, shared_model)
        company_models = per_company.save_company_models(commit, tree_nodes)
    scored_df = per_company.score_by_company(split_df, company_models, shared_model)
    return scored_df.select(
        *CUSTOMER_KEY, "model_scope", LABEL, "is_test", PROBABILITY, PREDICTION
    )


def retrain_and_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
    service: TextService | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Run the weekly job: retrain, save and reload the weekly forest, then publish the at-risk report.

    The model bundle is written to ``<output_dir>/model`` and the report to ``<output_dir>/report``. If a
    bundle already exists for the same ``as_of``, the job reuses it and skips training.
    """
    as_of = as_of or current_time()
    output_dir = output_dir or new_scratch_path(spark, "weekly-run")
    model_store = Store(spark, f"{output_dir}/model")
    if model_store.notes.get(WEEKLY.name, {}).get("as_of") == as_of.isoformat():
        customers_df = load_report_customers(spark, source, as_of)
    else:
        labelled_df = load_labelled_records(spark, source, WEEKLY, as_of)
        customers_df = train_and_save(
            labelled_df, WEEKLY, model_store, as_of, max_train_rows
        )
    model = load_model(spark, model_store.root, WEEKLY)
    return publish_report(
        customers_df, model, Store(spark, f"{output_dir}/report"), service
    )


def retrain_and_score(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime | None = None,
    model_dir: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Retrain and save the lifetime forest, then score the pending batch rows using only the saved bundle."""
    as_of = as_of or current_time()
    scoring_df = read_table(spark, source, SCORING_ROWS_TABLE)
    model_dir = model_dir or new_scratch_path(spark, "lifetime-model")
    train_lifetime(
        spark, source, as_of=as_of, model_dir=model_dir, max_train_rows=max_train_rows
    )
    scored_df = score(scoring_df, load_model(spark, model_dir, LIFETIME))
    return scored_df.select("row_id", "customer_id", PROBABILITY, PREDICTION)
